"""Analysis of sections with overlapping date ranges. Sections without a valid period are excluded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from loadaudit.functions.hours import TOTAL_TYPE, exceeds_cap
from loadaudit.functions.times import is_valid_period
from loadaudit.operators.joins import lookup
from loadaudit.operators.periods import (
    label_chains,
    mark_largest_disjoint_set,
    peak_level,
)
from loadaudit.schemas import CAP
from loadaudit.sources.scratch import checkpoint

_PERSON_KEY = ["faculty_id"]


def _prepare_periods(sections: DataFrame, *extra_columns: str) -> DataFrame:
    renames = {"section_id": "id", "start_date": "start", "end_date": "end"}
    valid_sections = sections.filter(is_valid_period()).select(
        "faculty_id", *renames, *extra_columns
    )
    return checkpoint(valid_sections.withColumnsRenamed(renames))


def compute_peak_concurrent_load(sections: DataFrame, people: DataFrame) -> DataFrame:
    """Return each faculty member's peak concurrent load, when it first occurs, and their cap."""
    peaks = peak_level(
        _prepare_periods(sections, "hours"), _PERSON_KEY, "hours"
    ).select(
        "faculty_id", col("peak").cast(TOTAL_TYPE).alias("peak_hours"), "peak_start"
    )
    with_caps = lookup(peaks, people.select("faculty_id", CAP), "faculty_id", "left")
    return with_caps.withColumn("overloaded", exceeds_cap("peak_hours"))


def find_conflict_clusters(sections: DataFrame) -> DataFrame:
    """Return sections in clusters of two or more linked by overlaps, with cluster size and date range."""
    cluster_key = ["faculty_id", "cluster_start"]
    clustered = checkpoint(
        label_chains(_prepare_periods(sections), _PERSON_KEY, "cluster_start")
    )
    cluster_stats = clustered.groupBy(*cluster_key).agg(
        F.min("id").alias("cluster_id"),
        count("*").alias("cluster_size"),
        F.max("end").alias("cluster_end"),
    )
    return lookup(
        clustered, cluster_stats.filter("cluster_size > 1"), cluster_key
    ).select(
        col("id").alias("section_id"),
        "faculty_id",
        "cluster_id",
        "cluster_size",
        "cluster_start",
        "cluster_end",
    )


def select_conflict_free_sections(sections: DataFrame) -> DataFrame:
    """Flag each faculty member's largest set of non-overlapping sections as ``kept``."""
    flagged = mark_largest_disjoint_set(_prepare_periods(sections), _PERSON_KEY, "kept")
    return flagged.select(col("id").alias("section_id"), "faculty_id", "kept")

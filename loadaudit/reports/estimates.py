"""Approximate dashboard metrics from fixed-size sketches, where exact ones would need a large shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
)

from loadaudit.operators.joins import lookup
from loadaudit.reports.loads import compute_term_loads

# 2**14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14
_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000


def build_distinct_sketches(sections: DataFrame, courses: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of faculty and courses per course department and term.

    Distinct counts are not additive, but sketches are mergeable: apply any filter to the result
    and aggregate it with ``merged_sketch_aggregates``.
    """
    enriched = lookup(
        sections, courses.select("course_code", "department"), "course_code", "left"
    )
    return enriched.groupBy("department", "term").agg(
        count("*").alias("sections"),
        hll_sketch_agg("faculty_id", _SKETCH_BITS).alias("faculty"),
        hll_sketch_agg("course_code", _SKETCH_BITS).alias("courses"),
    )


def merged_sketch_aggregates() -> list[Column]:
    """Return aggregates over sketch rows: exact ``sections``, estimated ``faculty`` and ``courses``."""
    return [
        F.sum("sections").alias("sections"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in ("faculty", "courses")
        ),
    ]


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per department and term, per department, per term and overall."""
    levels = lit(["department_term", "department", "term", "total"])
    return (
        sketches.cube("department", "term")
        .agg(
            levels[grouping_id().cast("int")].alias("level"),
            *merged_sketch_aggregates(),
        )
        .select("level", "department", "term", "sections", "faculty", "courses")
    )


def estimate_load_quantiles(sections: DataFrame, people: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile load per faculty department and term."""
    loads = lookup(
        compute_term_loads(sections),
        people.select("faculty_id", "department"),
        "faculty_id",
    )
    quantiles = percentile_approx(
        "hours", list(_PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    return loads.groupBy("department", "term").agg(
        count("*").alias("people"),
        *(quantiles[index].alias(name) for index, name in enumerate(_PERCENTILES)),
    )

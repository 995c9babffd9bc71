"""Teaching load aggregations shared by several reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull

from loadaudit.functions.hours import parse_hours, total_hours
from loadaudit.functions.text import cleaned


def workload_aggregates() -> list[Column]:
    """Return aggregates for the number of ``sections`` and their total ``hours``."""
    return [count("*").alias("sections"), total_hours().alias("hours")]


def workload_rollup_aggregates() -> list[Column]:
    """Return aggregates that roll up the results of ``workload_aggregates``."""
    return [F.sum("sections").alias("sections"), total_hours().alias("hours")]


def compute_term_loads(sections: DataFrame) -> DataFrame:
    """Aggregate sections and hours per faculty member and term, excluding null terms."""
    return (
        sections.filter(isnotnull("term"))
        .groupBy("faculty_id", "term")
        .agg(*workload_aggregates())
    )


def parse_assignment_hours(assignments: DataFrame) -> DataFrame:
    """Select cleaned faculty ID, cleaned term and parsed hours, dropping rows with no faculty ID."""
    key_columns = [cleaned(name).alias(name) for name in ("faculty_id", "term")]
    return assignments.select(*key_columns, parse_hours().alias("hours")).filter(
        isnotnull("faculty_id")
    )

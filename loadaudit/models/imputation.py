"""Impute assignment hours that are missing, unparseable or out of range."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, percentile, when

from loadaudit.frames import run_in_parallel
from loadaudit.functions.hours import hours_in_range, parse_hours
from loadaudit.functions.text import cleaned, matches_filter
from loadaudit.functions.times import meeting_columns
from loadaudit.operators.joins import lookup
from loadaudit.sources.scratch import checkpoint, staged

# Columns used to predict hours, most informative first.
_PREDICTORS = ("weekly_minutes", "course", "contact_hours_per_week")
_MIN_EXAMPLES = 5
# Hours of a typical section, used as a fallback when there is no training data.
_DEFAULT_HOURS = 3.0


def impute_hours(
    assignments: DataFrame, courses: DataFrame, held_out_term: str | None = None
) -> DataFrame:
    """Return ``predicted_hours`` for rows with invalid hours, whose ``hours`` are set to null.

    Each row gets the median hours of the valid rows matching its most informative predictor,
    falling back to the next predictor if there are too few. Medians are robust to outliers and
    stay within the valid range. Rows in ``held_out_term`` are also predicted but are excluded from
    training, so that the error can be measured.
    """
    hours = parse_hours()
    is_held_out = matches_filter("term", [held_out_term] if held_out_term else [])
    weekly_minutes = when(
        isnotnull("weekdays"), expr("size(weekdays) * (end_minute - start_minute)")
    )
    features = assignments.withColumns(meeting_columns()).select(
        "section_id",
        "course_code",
        "term",
        when(hours_in_range(hours), hours).alias("hours"),
        coalesce(is_held_out, lit(False)).alias("held_out"),
        weekly_minutes.alias("weekly_minutes"),
        cleaned("course_code").alias("course"),
    )
    catalog = courses.select(
        col("course_code").alias("course"), "contact_hours_per_week"
    )
    is_training_row = isnotnull("hours") & ~col("held_out")
    training_data = checkpoint(
        features.filter(is_training_row)
        .groupBy("weekly_minutes", "course", "hours")
        .count()
        .transform(lookup, catalog, "course", "left")
    )
    # An exact percentile keeps one counter per distinct value, and there are at most 16,800 valid values.
    median = percentile("hours", 0.5, col("count"))
    reliable_median = when(F.sum("count") >= _MIN_EXAMPLES, median)
    median_tables = (
        training_data.groupBy(column).agg(reliable_median.alias(f"by_{column}"))
        for column in _PREDICTORS
    )
    to_impute = lookup(features.filter(~is_training_row), catalog, "course", "left")
    for column, medians in zip(
        _PREDICTORS,
        run_in_parallel(*(partial(staged, table) for table in median_tables)),
    ):
        to_impute = lookup(to_impute, medians, column, "left")
    estimates = [
        *(f"by_{column}" for column in _PREDICTORS),
        training_data.agg(median).scalar(),
        lit(_DEFAULT_HOURS),
    ]
    prediction = coalesce(*estimates).alias("predicted_hours")
    return to_impute.select("section_id", "course_code", "term", "hours", prediction)

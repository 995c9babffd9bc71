"""Validate weekly faculty availability slots and merge overlapping intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, trim, when

from loadaudit.functions.text import cleaned, normalized
from loadaudit.functions.times import WEEKDAYS, minute_of_day
from loadaudit.operators.joins import lookup


def validate_slots(availability_df: DataFrame, faculty_df: DataFrame) -> DataFrame:
    """Add ``start_minute``, ``end_minute`` and a rejection ``reason`` (null for valid slots)."""
    faculty_key = cleaned("faculty_id").alias("_person")
    faculty_keys_df = faculty_df.select(
        faculty_key, lit(True).alias("_known")
    ).distinct()
    parsed_df = availability_df.select(
        "*",
        faculty_key,
        minute_of_day(trim("available_start")).alias("start_minute"),
        minute_of_day(trim("available_end")).alias("end_minute"),
    )
    reason = (
        when(isnull("_person"), "missing person")
        .when(isnull("_known"), "unknown person")
        .when(isnull("day") | ~normalized("day").isin(*WEEKDAYS), "unreadable day")
        .when(isnull("start_minute") | isnull("end_minute"), "unreadable time")
        .when(col("start_minute") >= col("end_minute"), "end not after start")
    )
    validated_df = lookup(parsed_df, faculty_keys_df, "_person", "left").withColumn(
        "reason", reason
    )
    return validated_df.drop("_person", "_known")


def merge_slots(validated_df: DataFrame) -> DataFrame:
    """Return valid slots, merging overlapping or adjacent intervals per faculty member and day."""
    # Keeping the longest slot per start minute caps each window partition below at 1,440 rows.
    longest_slots_df = (
        validated_df.filter(isnull("reason"))
        .groupBy(
            *(normalized(name).alias(name) for name in ("faculty_id", "day")),
            "start_minute",
        )
        .agg(F.max("end_minute").alias("end_minute"))
    )
    day_window = Window.partitionBy("faculty_id", "day").orderBy("start_minute")
    prev_max_end = F.max("end_minute").over(
        day_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_interval = isnull("free_until") | (col("start_minute") > col("free_until"))
    return (
        longest_slots_df.withColumn("free_until", prev_max_end)
        .withColumn(
            "start_minute",
            F.max(when(is_new_interval, col("start_minute"))).over(day_window),
        )
        .groupBy("faculty_id", "day", "start_minute")
        .agg(F.max("end_minute").alias("end_minute"))
    )


def curate_availability(availability_df: DataFrame, faculty_df: DataFrame) -> DataFrame:
    """Return slots for known faculty in minutes since midnight, merging overlapping or adjacent ones."""
    return merge_slots(validate_slots(availability_df, faculty_df))

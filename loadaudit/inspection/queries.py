"""Queries that run the inspection checks on the four input tables in a campus folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from loadaudit.frames import with_labels, union_all
from loadaudit.inspection import keys
from loadaudit.inspection.profile import preview, profile_columns
from loadaudit.schemas import (
    ASSIGNMENTS,
    AVAILABILITY,
    COURSES,
    ENTITIES,
    FACULTY,
    Entity,
)
from loadaudit.sources.campus import Campus
from loadaudit.validation.detectors import select_valid_intervals

# (child table, parent table, join key)
FOREIGN_KEYS = (
    (ASSIGNMENTS, FACULTY, "faculty_id"),
    (AVAILABILITY, FACULTY, "faculty_id"),
    (ASSIGNMENTS, COURSES, "course_code"),
)


def table_profile(spark: SparkSession, folder: str, like: str = "%") -> DataFrame:
    """Return statistics for every input column whose name matches the LIKE pattern."""
    campus = Campus(spark, folder)
    return union_all(
        with_labels(profile_columns(campus.read(entity), like), table_name=entity.name)
        for entity in ENTITIES
    )


def preview_valid_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 earliest assignments that are valid input for the overlap rule."""
    valid_df = select_valid_intervals(Campus(spark, folder).assignments)
    return preview(valid_df, 20, ["start_date", "end_date", "section_id", "faculty_id"])


def blank_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return assignments whose ``faculty_id`` is non-null but blank."""
    return keys.blank_keys(Campus(spark, folder).assignments, "faculty_id")


def orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return foreign key values with no matching faculty or course record."""
    campus = Campus(spark, folder)
    return union_all(
        with_labels(
            keys.orphan_keys(campus.read(child), campus.read(parent), join_key),
            table_name=child.name,
            column_name=join_key,
        )
        for child, parent, join_key in FOREIGN_KEYS
    )


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate keys in all four inputs, distinguishing exact duplicates from conflicting records."""
    campus = Campus(spark, folder)

    def find_duplicates(entity: Entity) -> DataFrame:
        day = col("day") if "day" in entity.key else lit(None).cast("string")
        duplicates_df = keys.duplicate_keys(campus.read(entity), entity.key).select(
            col(entity.key[0]).alias("key_value"),
            day.alias("day"),
            "row_count",
            "versions",
        )
        return with_labels(duplicates_df, table_name=entity.name)

    return union_all(map(find_duplicates, ENTITIES))


def duplicate_key_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows, distinct keys and duplicated keys in each input table."""
    campus = Campus(spark, folder)
    return union_all(
        with_labels(
            keys.key_summary(campus.read(entity), entity.key), table_name=entity.name
        )
        for entity in ENTITIES
    )


def approx_heavy_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return hot keys found in at least 1% of assignments, such as placeholder ids or very large courses."""
    assignments_df = Campus(spark, folder).assignments
    return keys.find_hot_keys(
        assignments_df, ["faculty_id", "course_code", "section_id"]
    )

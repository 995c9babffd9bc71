"""Deduplicated faculty and course dimension tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    equal_null,
    isnotnull,
    isnull,
    struct,
    when,
)

from loadaudit.frames import union_all
from loadaudit.functions.text import cleaned
from loadaudit.operators.groups import Order, first_per_key
from loadaudit.operators.sieve import split_possible_duplicates
from loadaudit.schemas import FACULTY


def curate_dimension(
    df: DataFrame,
    key: str,
    label_cols: Sequence[str] = (),
    order_by: Order | None = None,
    sieved: bool = False,
) -> DataFrame:
    """Deduplicate on the cleaned ``key``, dropping blank keys and cleaning ``label_cols``.

    The first row per key by ``order_by`` is kept in full. The default sorts by the other columns' raw
    values, so the result is independent of input order. If ``sieved`` is set, keys are counted
    eagerly and rows with a unique key skip the shuffle.
    """
    keyed_df = df.withColumn(key, cleaned(key)).filter(isnotnull(key))
    candidates_df, *unique_dfs = (
        split_possible_duplicates(keyed_df, col(key)) if sieved else [keyed_df]
    )
    deduped_df = first_per_key(
        candidates_df, [key], order_by or [name for name in df.columns if name != key]
    )
    return union_all([deduped_df, *unique_dfs]).withColumns(
        {name: cleaned(name) for name in label_cols}
    )


def curate_faculty(
    faculty_df: DataFrame, order_by: Order | None = None, sieved: bool = False
) -> DataFrame:
    """Deduplicate faculty by ID, cleaning the ID and department."""
    return curate_dimension(faculty_df, "faculty_id", ["department"], order_by, sieved)


def curate_courses(courses_df: DataFrame) -> DataFrame:
    """Deduplicate courses by code, cleaning the code, department, term and delivery mode."""
    return curate_dimension(
        courses_df, "course_code", ["department", "term", "delivery_mode"]
    )


def upsert_faculty(faculty_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert records into curated faculty and add an ``action``: inserted, updated or unchanged.

    The latest record per faculty member, by file name and line number, replaces the entire row.
    """
    latest_df = curate_faculty(updates_df, [desc("file_name"), desc("line_no")])
    attributes = struct(*FACULTY.columns[1:])
    target_df = faculty_df.select("faculty_id", attributes.alias("before"))
    source_df = latest_df.select("faculty_id", attributes.alias("after"))
    action = (
        when(isnull("before"), "inserted")
        .when(equal_null("before", "after"), "unchanged")
        .otherwise("updated")
    )
    return (
        target_df.join(source_df, "faculty_id", "full")
        .withColumn("after", coalesce("after", "before"))
        .select("faculty_id", "after.*", action.alias("action"))
    )

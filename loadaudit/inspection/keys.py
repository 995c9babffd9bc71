"""Checks for blank, duplicate, orphan and hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    nullif,
    trim,
    when,
)

from loadaudit.functions.text import cleaned, collated, normalized
from loadaudit.operators.joins import lookup


def blank_keys(df: DataFrame, key_col: str) -> DataFrame:
    """Return rows whose key is empty or contains only spaces, which a null check would miss."""
    return df.filter(trim(key_col) == "")


def orphan_rows(child_df: DataFrame, parent_df: DataFrame, key_col: str) -> DataFrame:
    """Return child rows whose normalized key is non-blank and has no match in the parent."""
    join_key = cleaned(key_col).alias("_key")
    keyed_df = child_df.select("*", join_key).filter(isnotnull("_key"))
    return lookup(keyed_df, parent_df.select(join_key), "_key", "anti").drop("_key")


def orphan_keys(child_df: DataFrame, parent_df: DataFrame, key_col: str) -> DataFrame:
    """Return each ``key_value`` missing from the parent, with its ``row_count`` in the child."""
    counts_df = child_df.groupBy(cleaned(key_col).alias(key_col)).agg(
        count("*").alias("row_count")
    )
    return orphan_rows(counts_df, parent_df, key_col).withColumnRenamed(
        key_col, "key_value"
    )


def duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``row_count`` and distinct ``versions`` (1 for exact duplicates)."""
    versions_df = (
        df.withColumns({name: collated(name) for name in key_cols})
        .groupBy(*df.columns)
        .count()
    )
    return (
        versions_df.groupBy(*key_cols)
        .agg(F.sum("count").alias("row_count"), count("*").alias("versions"))
        .filter("row_count > 1")
    )


def key_summary(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return one row with counts of rows, distinct keys, duplicated keys and surplus rows."""
    row_count = coalesce(F.sum("count"), lit(0))
    return (
        df.groupBy(*map(collated, key_cols))
        .count()
        .agg(
            row_count.alias("row_count"),
            count("*").alias("distinct_keys"),
            count_if(col("count") > 1).alias("duplicated_keys"),
            (row_count - count("*")).alias("surplus_rows"),
        )
    )


def find_hot_keys(
    df: DataFrame, key_cols: Sequence[str], min_fraction: float = 0.01
) -> DataFrame:
    """Return each key column's normalized values that occur in at least ``min_fraction`` of rows.

    Counting every value would shuffle a whole column of unique ids. Instead, a first pass keeps
    ``2 / min_fraction`` candidates per column, guaranteed to include every hot key, and a second
    pass counts only those. Null and blank values are grouped together and reported as null.
    """
    normalized_df = df.select(
        *(coalesce(normalized(key), lit("")).alias(key) for key in key_cols)
    )
    candidates = normalized_df.freqItems(list(key_cols), min_fraction / 2).first()
    candidates_df = normalized_df.select(
        *(
            when(col(key).isin(values), col(key)).alias(key)
            for key, values in zip(key_cols, candidates)
        )
    )
    total_count = df.agg(count("*")).scalar()
    return (
        candidates_df.unpivot([], list(key_cols), "column_name", "key_value")
        .filter(isnotnull("key_value"))
        .groupBy("column_name", "key_value")
        .agg(count("*").alias("row_count"))
        .filter(col("row_count") / total_count >= min_fraction)
        .withColumn("key_value", nullif("key_value", lit("")))
    )

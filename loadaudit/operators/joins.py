"""Skew-resistant joins that distribute hot keys across multiple tasks."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from loadaudit.frames import run_in_parallel, union_all
from loadaudit.operators.groups import find_hot_keys
from loadaudit.operators.sieve import BloomFilter
from loadaudit.session import (
    BROADCAST_ROWS,
    FAN_OUT_ROWS,
    PAIR_ROWS,
    SORT_ROWS,
    shuffle_partitions,
    threshold,
)
from loadaudit.sources.scratch import checkpoint, staged

# Keep tiles well below a task's capacity so that hash partitioning distributes them evenly.
_BANDS_PER_TASK = 8


def lookup(
    rows: DataFrame,
    other: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Run an inner, left, semi or anti join on same-named keys, allowing AQE to handle skew.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a
    shuffle. It silently skips this when ``other`` was just grouped by the key, as dimension tables
    usually are. Also joining on a hash of the keys forces a separate shuffle on each side and
    gives the sort a numeric leading key. The hash is not stored as a column because it would not
    compress in the shuffle. Spark can still broadcast a side that is small enough.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if any(rows.schema[key].dataType != other.schema[key].dataType for key in keys):
        raise TypeError(f"The keys {keys} must have the same types on both sides")
    if how in ("semi", "anti"):
        other = other.select(*keys).distinct()

    key_aliases = {key: f"_other_{key}" for key in keys}
    hashes_match = xxhash64(*keys) == xxhash64(*key_aliases.values())
    equality_op = "<=>" if nulls_match else "="
    keys_match = expr(
        " AND ".join(f"`{key}` {equality_op} `{key_aliases[key]}`" for key in keys)
    )
    return rows.join(
        other.withColumnsRenamed(key_aliases), hashes_match & keys_match, how
    ).drop(*key_aliases.values())


def sparse_lookup(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Run a ``lookup`` where most rows have no match, avoiding a shuffle of those rows.

    ``other`` is broadcast if it is small; otherwise its keys are used to build a Bloom filter. Both
    sides may be read more than once, so stage expensive plans first.
    """
    if other.count() <= threshold(rows.sparkSession, BROADCAST_ROWS):
        return lookup(rows, broadcast(other), keys, how, nulls_match)
    candidates, unmatched = BloomFilter(other.select(*keys)).split(rows, *keys)
    joined = lookup(candidates, other, keys, how, nulls_match)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how in ("left", "anti")
        else joined
    )


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a salted inner join for keys that have many rows on both sides.

    On each side, a key's rows are hashed into bands (salt buckets), and each pair of bands is
    joined as a separate tile. This balances tasks by output size, which AQE cannot do because it
    only sees input sizes. Identical rows hash to the same band, so use
    ``count_distinct_row_copies`` first if there are many duplicates.
    """
    spark = left.sparkSession
    num_bands = ceil(
        count("*") / math.ceil(threshold(spark, PAIR_ROWS) / _BANDS_PER_TASK)
    )
    left_bands = left.groupBy(*keys).agg(num_bands.alias("_left_bands"))
    right_bands = right.groupBy(*keys).agg(num_bands.alias("_right_bands"))
    band_counts = staged(lookup(left_bands, right_bands, keys))
    tile_keys = [*keys, "_left_band", "_right_band"]

    def salt_and_replicate(
        df: DataFrame, band_col: str, other_band_col: str
    ) -> DataFrame:
        other_bands = sequence(lit(0).cast("long"), col(f"{other_band_col}s") - 1)
        return (
            lookup(df, band_counts, keys)
            .withColumn(band_col, pmod(xxhash64(*df.columns), col(f"{band_col}s")))
            .select(*df.columns, band_col, explode(other_bands).alias(other_band_col))
            .repartition(shuffle_partitions(spark), *tile_keys)
        )

    left_tiles = salt_and_replicate(left, "_left_band", "_right_band")
    right_tiles = salt_and_replicate(right, "_right_band", "_left_band")
    return left_tiles.join(right_tiles.hint("merge"), tile_keys).drop(
        "_left_band", "_right_band"
    )


def many_to_many_join(
    rows: DataFrame, *joins: tuple[DataFrame, Sequence[str]]
) -> DataFrame:
    """Inner join ``rows`` to each (table, keys) pair in turn, allowing duplicate keys on any side.

    Rows with low fan-out use ``lookup``, since task output is then proportional to input. Rows with
    high fan-out use ``tiled_join``, with duplicates collapsed to counts first and restored last.
    """
    spark = rows.sparkSession
    max_fan_out = threshold(spark, FAN_OUT_ROWS)
    hot_dfs = []
    hot_key_jobs = [
        partial(find_hot_keys, other.dropna(subset=list(keys)), keys, max_fan_out)
        for other, keys in joins
    ]
    for hot_keys in run_in_parallel(*hot_key_jobs):
        if hot_keys:
            rows, hot_rows = hot_keys.split(rows)
            hot_dfs.append(hot_rows)
    for other, keys in joins:
        rows = lookup(rows, other, keys)
    if not hot_dfs:
        return rows

    hot_counts = count_distinct_row_copies(union_all(hot_dfs), "_times")
    for other, keys in joins:
        match_counts = count_distinct_row_copies(
            lookup(other, hot_counts, keys, "semi"), "_copies"
        )
        joined = tiled_join(hot_counts, match_counts, keys)
        hot_counts = checkpoint(
            joined.withColumn("_times", expr("_times * _copies")).drop("_copies")
        )
    repartitioned = hot_counts.repartition(shuffle_partitions(spark), *rows.columns)
    return rows.unionByName(
        repeat_rows(repartitioned, col("_times"), "_copy").drop("_times", "_copy")
    )


def count_distinct_row_copies(rows: DataFrame, count_col: str) -> DataFrame:
    """Deduplicate rows, add their occurrence counts as ``count_col`` and checkpoint eagerly."""
    return checkpoint(rows.groupBy(*rows.columns).agg(count("*").alias(count_col)))


def repeat_rows(rows: DataFrame, num_copies: Column, index_col: str) -> DataFrame:
    """Repeat each row ``num_copies`` times, with a 1-based copy index in ``index_col``.

    Large repeat counts are first split into batches so that multiple tasks generate the copies.
    """
    spark = rows.sparkSession
    batch_size = lit(threshold(spark, SORT_ROWS)).cast("long")
    first, last = col("_first"), col("_last")
    ranges = rows.withColumns(
        {"_first": lit(1).cast("long"), "_last": num_copies.cast("long")}
    )
    batches = (
        ranges.filter(last > batch_size)
        .withColumn("_first", explode(sequence(first, last, batch_size)))
        .withColumn("_last", least(last, first + batch_size - 1))
        .repartition(shuffle_partitions(spark), *rows.columns, "_first")
    )
    bounded_ranges = ranges.filter(last.between(1, batch_size)).unionByName(batches)
    return bounded_ranges.select(
        *rows.columns, explode(sequence(first, last)).alias(index_col)
    )


def cross_join_values(rows: DataFrame, values: DataFrame) -> DataFrame:
    """Cross join ``rows`` with the distinct values of a single-column DataFrame to densify a report.

    The column usually has low cardinality (terms, for example), so its values are exploded from an
    array literal. This is not guaranteed, so larger sets use ``tiled_join`` instead of being sent
    to every task.
    """
    (field,) = values.schema
    max_values = threshold(rows.sparkSession, PAIR_ROWS)
    distinct_values = [
        value for (value,) in values.distinct().limit(max_values + 1).collect()
    ]
    if len(distinct_values) <= max_values:
        values_array = lit(distinct_values).cast(ArrayType(field.dataType))
        return rows.withColumn(field.name, explode(values_array))
    left, right = (
        df.withColumn("_grid", lit("all")) for df in (rows, values.distinct())
    )
    return tiled_join(left, right, ["_grid"]).drop("_grid")

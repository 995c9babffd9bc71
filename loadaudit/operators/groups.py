"""Top-N selection per group, duplicate flagging and hot key detection."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from loadaudit.frames import literal_table
from loadaudit.session import BROADCAST_ROWS, SORT_ROWS, threshold
from loadaudit.sources.scratch import checkpoint

Order = Sequence[Column | str]


def _sort_order(order: Order) -> list[Column]:
    """Convert column names to ascending, nulls-last sort expressions, leaving Columns unchanged."""
    return [
        asc_nulls_last(column) if isinstance(column, str) else column
        for column in order
    ]


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    limit: int,
    rank_column: str = "position",
) -> DataFrame:
    """Return the first ``limit`` rows per key, with their 1-based row number in ``rank_column``.

    Spark also applies a constant limit of up to 1,000 before the shuffle, so each input task
    emits at most ``limit`` rows per key, even for hot keys.
    """
    window = Window.partitionBy(*keys).orderBy(*_sort_order(order))
    return rows.withColumn(rank_column, row_number().over(window)).filter(
        col(rank_column) <= limit
    )


def first_per_key(rows: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Deduplicate by key, keeping the first row in ``order`` with all its columns."""
    return top_per_key(rows, keys, order, 1, "_position").drop("_position")


def mark_surplus(
    rows: DataFrame, key: Column, order: Order, flag_column: str
) -> DataFrame:
    """Keep all rows and add a duplicate flag that is false only for each key's first row in ``order``.

    Regular keys are shuffled once. Hot keys are ranked within each input partition first, and only the
    top rows are then compared globally, so no task sees more than one partition's share of a hot key.
    """
    sort_order = _sort_order(order)

    def is_duplicate(*extra_keys: str) -> Column:
        return (
            row_number().over(
                Window.partitionBy("_hash", "_key", *extra_keys).orderBy(*sort_order)
            )
            > 1
        )

    keyed = rows.withColumn("_key", key).withColumn("_hash", xxhash64("_key"))
    hot_keys = find_hot_keys(keyed, ["_key"], threshold(rows.sparkSession, SORT_ROWS))
    if hot_keys is None:
        return keyed.select(*rows.columns, is_duplicate().alias(flag_column))
    regular_rows, hot_rows = hot_keys.split(
        keyed.withColumn("_contest", spark_partition_id())
    )
    hot_flagged = (
        hot_rows.withColumn(flag_column, is_duplicate("_contest"))
        .withColumn("_contest", when(col(flag_column), col("_contest")))
        .withColumn(flag_column, col(flag_column) | is_duplicate("_contest"))
    )
    return (
        regular_rows.withColumn(flag_column, is_duplicate())
        .unionByName(hot_flagged)
        .select(*rows.columns, flag_column)
    )


@dataclass(frozen=True)
class HotKeys:
    """Keys whose groups are too large for one task, stored as 8-byte hashes.

    A hash collision only routes a regular key through the hot key path, which is also exact.
    """

    keys: Sequence[str]
    hashes: DataFrame

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The rows of ordinary keys, and the rows of hot keys."""
        is_hot = xxhash64(*self.keys) == col("_hot_hash")
        return rows.join(self.hashes, is_hot, "anti"), rows.join(
            self.hashes, is_hot, "semi"
        )


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], more_than: int
) -> HotKeys | None:
    """Return the keys whose row count exceeds ``more_than``, or None if there are none.

    This eagerly runs a Spark job that reads only the key columns and pre-aggregates before the shuffle.
    """
    spark = rows.sparkSession
    key_counts = rows.groupBy(xxhash64(*keys).alias("_hot_hash")).count()
    hashes = key_counts.filter(col("count") > more_than).drop("count")
    broadcast_limit = threshold(spark, BROADCAST_ROWS)
    hash_rows = hashes.orderBy("_hot_hash").limit(broadcast_limit + 1).collect()
    if len(hash_rows) > broadcast_limit:
        return HotKeys(keys, checkpoint(hashes))
    return (
        HotKeys(keys, broadcast(literal_table(spark, hash_rows, hashes.schema)))
        if hash_rows
        else None
    )

"""Consecutive ID generation without moving all rows to a single partition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from loadaudit.frames import literal_table
from loadaudit.operators.joins import lookup
from loadaudit.operators.ordered import SUM, OrderedGroups
from loadaudit.schemas import INTEGER, LONG, columns
from loadaudit.session import BROADCAST_ROWS, threshold
from loadaudit.sources.scratch import checkpoint

_BLOCK_KEYS = ["_rank", "_partition"]
_OFFSETS_SCHEMA = columns(_rank=INTEGER, _partition=INTEGER, _shift=LONG)


def number_rows(
    rows: DataFrame, id_col: str, start_id: int, rank: Column
) -> tuple[DataFrame, int]:
    """Assign consecutive IDs from ``start_id`` and return the numbered rows and the row count.

    ``rank`` must be a non-null integer; rows with a lower rank get lower IDs. Rows are numbered
    within their partitions, then an offset is added to each (rank, partition) block. Checkpointing
    fixes the row positions, so IDs are stable across task retries. The rows are not shuffled if
    the block offsets are small enough to broadcast.
    """
    indexed = checkpoint(
        rows.withColumn("_rank", rank.cast("int"))
        .sortWithinPartitions("_rank")
        .withColumn("_partition", spark_partition_id())
        .withColumn("_place", monotonically_increasing_id())
    )
    blocks = indexed.groupBy(*_BLOCK_KEYS).agg(
        F.min("_place").alias("first_place"), count("*").alias("size")
    )
    broadcast_limit = threshold(rows.sparkSession, BROADCAST_ROWS)
    collected_blocks = blocks.orderBy(*_BLOCK_KEYS).limit(broadcast_limit + 1).collect()
    if len(collected_blocks) <= broadcast_limit:
        offset_rows, row_count = [], 0
        for block_rank, partition_id, first_position, block_size in collected_blocks:
            offset_rows.append(
                (block_rank, partition_id, start_id + row_count - first_position)
            )
            row_count += block_size
        offsets = broadcast(
            literal_table(rows.sparkSession, offset_rows, _OFFSETS_SCHEMA)
        )
    else:
        ordered_blocks = OrderedGroups.of(
            checkpoint(blocks.withColumn("line", lit(0))), ["line"], _BLOCK_KEYS
        )
        offset = start_id + col("end") - col("size") - col("first_place")
        offsets = (
            ordered_blocks.through("end", SUM, "size")
            .rows()
            .select(*_BLOCK_KEYS, offset.alias("_shift"))
        )
        row_count = indexed.count()
    row_id = (col("_place") + col("_shift")).alias(id_col)
    return (
        lookup(indexed, offsets, _BLOCK_KEYS).select(row_id, *rows.columns),
        row_count,
    )

"""Uniformly shuffle and shard a table of any size with a two-pass external shuffle.

Assigning rows to random buckets, shuffling each bucket and concatenating the buckets makes every
permutation equally likely (Sanders, "Random Permutations on Distributed, External and Hierarchical
Memory", 1998).
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadaudit.llm.row_keys import ROW_KEY, RowKeyIndex
from loadaudit.llm.rows import ROW, pack_rows, unpack_rows
from loadaudit.llm.tasks import ship_library
from loadaudit.operators.ordered import SUM, OrderedGroups
from loadaudit.sources.scratch import staged

_MIN_BUCKETS_PER_SHARD = 16
_FIELD_OVERHEAD_BYTES = 16


def shuffle_into_shards(
    df: DataFrame, num_shards: int, seed: int = 0, bucket_bytes: int = 32 * 2**20
) -> DataFrame:
    """Shuffle the rows, adding a zero-based ``shard`` and a contiguous zero-based ``slot`` within it.

    Shard row counts differ by at most one. The order depends only on row values and the arguments,
    not on input partitioning, so it is deterministic across reruns and task retries. Nulls are
    treated as ordinary values. Duplicate rows are preserved and bucketed independently to avoid
    skew. A task holds one bucket of about ``bucket_bytes`` at a time; larger rows are not split.
    Empty input produces no shards, and existing ``shard`` or ``slot`` columns are replaced.

    ``df`` is first read only to measure its size, and must return the same rows on every read.
    """
    if num_shards < 1 or bucket_bytes < 1:
        raise ValueError("shards and bucket_bytes must be positive")
    ship_library(df.sparkSession)
    packed = pack_rows(df)
    key_index = RowKeyIndex(
        packed.withColumn("size", _estimate_row_bytes(packed.schema[ROW].dataType))
    )
    num_rows, total_bytes = (
        key_index.keyed_measures().agg(F.count("*"), F.sum("size")).first()
    )
    if not num_rows:
        empty = pack_rows(df, shard=lit(0), slot=lit(0).cast("long"))
        return unpack_rows(empty, "shard", "slot")

    num_buckets = max(
        math.ceil(total_bytes / bucket_bytes), num_shards * _MIN_BUCKETS_PER_SHARD
    )
    bucket = pmod(xxhash64(lit(seed), *ROW_KEY), lit(num_buckets)).alias("bucket")
    bucketed = key_index.keyed_rows().select("*", bucket)
    offsets = _compute_bucket_offsets(
        key_index.keyed_measures().groupBy(bucket).count()
    )

    schema = bucketed.select(ROW).schema.add("shard", "integer").add("slot", "long")
    # Spark sends timestamps in the session time zone but expects them back in UTC.
    use_large_types = (
        df.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    arrow_schema = to_arrow_schema(schema, prefers_large_types=use_large_types)

    def shuffle_bucket(rows: pa.Table, offset: pa.Table) -> pa.Table:
        return _shuffle_and_shard_bucket(seed, num_rows, num_shards, rows, offset).cast(
            arrow_schema
        )

    shuffled = (
        bucketed.groupBy("bucket")
        .cogroup(offsets.groupBy("bucket"))
        .applyInArrow(shuffle_bucket, schema)
    )
    return unpack_rows(shuffled, "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write Parquet partitioned by shard, with each file sorted by slot, and read it back."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return sharded.sparkSession.read.schema(sharded.schema).parquet(path)


def fisher_yates_permutation(count: int, *seeds: int) -> list[int]:
    """Return a uniformly random permutation of ``range(count)``, determined by the seeds."""
    order = list(range(count))
    random_values = (
        np.random.PCG64([seed % 2**64 for seed in seeds]).random_raw(count).tolist()
    )
    for i in range(count - 1, 0, -1):
        j = random_values[i] % (i + 1)
        order[i], order[j] = order[j], order[i]
    return order


def _estimate_row_bytes(schema: StructType) -> Column:
    """Estimate the in-memory size of a packed row in bytes."""
    string_cols = [col(ROW)[name].cast("string") for name in schema.names]
    lengths = [
        coalesce(octet_length(column), lit(0)).cast("long") for column in string_cols
    ]
    return sum(lengths, lit(_FIELD_OVERHEAD_BYTES * (len(schema) + 4)))


def _compute_bucket_offsets(counts: DataFrame) -> DataFrame:
    """Return each bucket's start offset: the number of rows in all preceding buckets."""
    ordered = OrderedGroups.of(
        staged(counts.withColumn("line", lit(0))), ["line"], ["bucket"]
    )
    start = col("end") - col("count")
    return (
        ordered.through("end", SUM, "count")
        .rows()
        .select("bucket", start.alias("start"))
    )


def _shuffle_and_shard_bucket(
    seed: int, num_rows: int, num_shards: int, rows: pa.Table, offset: pa.Table
) -> pa.Table:
    """Shuffle one bucket and map each row's global position to a shard and slot."""
    (bucket,) = offset.to_pylist()
    sorted_indices = np.lexsort([rows[name].to_numpy() for name in ROW_KEY])
    order = sorted_indices[fisher_yates_permutation(len(rows), seed, bucket["bucket"])]
    positions = bucket["start"] + np.arange(len(rows))
    shard = positions * num_shards // num_rows
    slot = positions - (shard * num_rows + num_shards - 1) // num_shards
    return pa.table(
        {ROW: rows[ROW].take(order), "shard": shard.astype(np.int32), "slot": slot}
    )

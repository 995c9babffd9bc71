"""Utilities for building DataFrames and running Spark actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def with_labels(df: DataFrame, **labels: str) -> DataFrame:
    """Prepend literal string columns that identify the rows' source in a union."""
    return df.select(*(lit(value).alias(name) for name, value in labels.items()), "*")


def literal_table(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a small DataFrame inlined in the query plan, so reading it starts no Python worker."""
    records = [dict(zip(schema.fieldNames(), row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_in_parallel(*actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and wait for all results.

    The actions inherit the caller's job group, so cancelling the caller cancels them too.
    """
    if len(actions) < 2:
        return [action() for action in actions]
    spark = SparkSession.active()
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]

"""Running this package's Python helpers inside Spark tasks."""

from __future__ import annotations

import io
import uuid
from collections.abc import Callable
from pathlib import Path
from typing import Any
from weakref import WeakSet
from zipfile import ZIP_DEFLATED, ZipFile

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from loadaudit.sources.files import Folder
from loadaudit.sources.scratch import new_scratch_path

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on the executors, unless it already came as an archive."""
    context = spark.sparkContext
    package = Path(__file__).parents[1]
    if context in _shipped_contexts or not package.is_dir():
        return
    content = io.BytesIO()
    with ZipFile(content, "w", ZIP_DEFLATED, strict_timestamps=False) as archive:
        for module in sorted(package.rglob("*.py")):
            archive.write(module, module.relative_to(package.parent))
    folder = Folder(spark, new_scratch_path(spark, "library"))
    context.addPyFile(
        folder.publish(f"{package.name}-{uuid.uuid4().hex}.zip", content.getvalue())
    )
    _shipped_contexts.add(context)


def make_batch_udf(function: Callable[..., Any], returns: str) -> Callable[..., Column]:
    """A column function from one that takes Arrow arrays and gives a value for each row."""
    ship_library(SparkSession.active())
    spark_type = DataType.fromDDL(returns)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(function(*columns), arrow_type)

    apply.__name__ = function.__name__
    return arrow_udf(apply, spark_type)


def make_row_udf(function: Callable[..., Any], returns: str) -> Callable[..., Column]:
    """A column function from one that takes a row's values, with arrays as NumPy arrays.

    Rows travel in Arrow batches and are unpacked one at a time, so a task needs working memory
    for its longest text only.
    """

    def plain(value: pa.Scalar) -> Any:
        is_array = isinstance(value, pa.ListScalar) and value.is_valid
        return value.values.to_numpy() if is_array else value.as_py()

    def each_row(*columns: pa.Array) -> list:
        return [function(*map(plain, row)) for row in zip(*columns)]

    each_row.__name__ = function.__name__
    return make_batch_udf(each_row, returns)

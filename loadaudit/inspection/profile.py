"""Table profiling: row previews and column statistics."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    isnull,
    lit,
    posexplode,
    trim,
    when,
)

from loadaudit.frames import literal_table
from loadaudit.schemas import LONG, TEXT, columns

_COLUMN_INFO_SCHEMA = columns(column_name=TEXT, data_type=TEXT)
_METRICS = ("row_count", "null_count", "blank_count", "distinct_count")


def preview(
    df: DataFrame, num_rows: int = 20, order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the first rows sorted by ``order_by`` (nulls last), or arbitrary rows if it is empty."""
    ordered_df = df.orderBy(*map(asc_nulls_last, order_by)) if order_by else df
    return ordered_df.limit(num_rows)


def profile_columns(df: DataFrame, like: str = "%") -> DataFrame:
    """Return the data type and exact row, null, blank and distinct counts of columns matching ``like``."""
    spark = df.sparkSession
    pattern = re.escape(like).replace("%", ".*").replace("_", ".")
    column_types = {
        name: dtype
        for name, dtype in df.dtypes
        if re.fullmatch(pattern, name, re.IGNORECASE)
    }
    column_info_df = literal_table(
        spark, list(column_types.items()), _COLUMN_INFO_SCHEMA
    )
    if not column_types:
        return column_info_df.withColumns(
            {name: lit(0).cast(LONG) for name in _METRICS}
        )

    # Unpivot to one narrow row per cell so all columns share a single scan and a single wide shuffle.
    cells_df = df.select(
        posexplode(array(*(col(name).cast("string") for name in column_types)))
    )
    occurrences = col("count")
    metrics_df = (
        cells_df.toDF("place", "value")
        .groupBy("place", "value")
        .count()
        .groupBy(lit(list(column_types))[col("place")].alias("column_name"))
        .agg(
            F.sum(occurrences).alias("row_count"),
            F.sum(when(isnull("value"), occurrences)).alias("null_count"),
            F.sum(when(trim("value") == "", occurrences)).alias("blank_count"),
            count("value").alias("distinct_count"),
        )
    )
    return column_info_df.join(metrics_df, "column_name", "left").fillna(
        0, list(_METRICS)
    )

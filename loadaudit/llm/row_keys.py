"""Deterministic surrogate keys for tables whose ids may be null or duplicated.

A key depends on a row's values, never on its partition or position. It is therefore stable across
runs and task retries, and can be hashed for reproducible sampling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, map_entries, transform, xxhash64
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from loadaudit.llm.rows import ROW, split_by_key_bitmap
from loadaudit.operators.joins import repeat_rows
from loadaudit.sources.scratch import staged

# The two halves of a 128-bit hash of all of a row's values.
FINGERPRINT = ("high", "low")
# The "twin" column distinguishes duplicate rows with a 1-based index.
ROW_KEY = (*FINGERPRINT, "twin")


def with_fingerprint(records: DataFrame) -> DataFrame:
    """Add the ``FINGERPRINT`` columns to the output of ``pack_rows``."""
    row_schema = records.schema[ROW].dataType
    return records.withColumns(
        {name: _hash(col(ROW), row_schema, lit(name)) for name in FINGERPRINT}
    )


class RowKeyIndex:
    """Assigns a unique ``ROW_KEY`` to each row from ``pack_rows``, even if a third of them are identical.

    Columns other than the packed row are measures and must be derived from its values. The input is
    counted on construction and read again by ``keyed_rows``, so both reads must return the same rows.
    """

    def __init__(self, records: DataFrame):
        self._records = with_fingerprint(records)
        measures = self._records.drop(ROW)
        self._counts = staged(measures.groupBy(*measures.columns).count())
        self._repeated = self._counts.filter(col("count") > 1)
        self._has_twins = not self._repeated.isEmpty()

    def keyed_measures(self) -> DataFrame:
        """Return each row's key and measures, without the packed row."""
        return (
            _expand_duplicates(self._counts)
            if self._has_twins
            else _number_unique_rows(self._counts.drop("count"))
        )

    def keyed_rows(self) -> DataFrame:
        """Return each row with its key. Only duplicates and a few bitmap false positives are shuffled."""
        df = self._records.select(ROW, *FINGERPRINT)
        if not self._has_twins:
            return _number_unique_rows(df)
        candidates, unique_rows = split_by_key_bitmap(
            df, self._repeated, FINGERPRINT[0]
        )
        return _expand_duplicates(candidates.groupBy(*df.columns).count()).unionByName(
            _number_unique_rows(unique_rows)
        )


def _number_unique_rows(df: DataFrame) -> DataFrame:
    return df.withColumn("twin", lit(1).cast("long"))


def _expand_duplicates(row_counts: DataFrame) -> DataFrame:
    return repeat_rows(row_counts, col("count"), "twin").drop("count")


def _hash(value: Column, data_type: DataType, seed: Column) -> Column:
    """Hash a value recursively, since Spark's built-in hash rejects maps, skips nulls and ignores nesting."""
    match data_type:
        case StructType():
            parts = [
                _hash(value[field.name], field.dataType, seed) for field in data_type
            ]
        case ArrayType():
            parts = [
                transform(value, lambda item: _hash(item, data_type.elementType, seed))
            ]
        case MapType():
            entry_type = (
                StructType()
                .add("key", data_type.keyType)
                .add("value", data_type.valueType)
            )
            parts = [_hash(map_entries(value), ArrayType(entry_type), seed)]
        case _:
            parts = [value]
    return xxhash64(seed, value.isNull(), *parts)

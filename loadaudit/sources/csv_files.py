"""Read and write spreadsheet-compatible CSV files that round-trip without data loss."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, to_json
from pyspark.sql.types import ArrayType, MapType, StructField, StructType

from loadaudit.functions.text import folder_label
from loadaudit.schemas import TEXT, Entity

MAX_SPREADSHEET_ROWS = 1_048_576

# Quotes are doubled inside quoted fields, and leading and trailing whitespace is preserved.
DIALECT = {
    "escape": '"',
    # If unset, this defaults to the NUL character, which the parser then drops from the data.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_EXPORT_OPTIONS = {
    **DIALECT,
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def export_csv(
    df: DataFrame,
    folder: str,
    folders_by: str | None = None,
    lines_per_file: int = MAX_SPREADSHEET_ROWS,
) -> None:
    """Write ``df`` to a new folder as CSV files of at most ``lines_per_file`` rows, including the header.

    Nulls are written as empty fields, empty strings as ``""`` and nested types as JSON. ``folders_by``
    partitions the output by that column; a large partition is still written by multiple tasks.
    """
    df = df.withColumns(
        {field.name: to_json(field.name) for field in _get_nested_fields(df.schema)}
    )
    if folders_by is None:
        writer = df.write
    else:
        partition_column = f"{folders_by}_folder"
        output_df = df.withColumn(partition_column, folder_label(folders_by))
        writer = output_df.hint("rebalance", partition_column).write.partitionBy(
            partition_column
        )
    writer.options(**_EXPORT_OPTIONS, maxRecordsPerFile=lines_per_file - 1).csv(folder)


def read_export(
    spark: SparkSession, folder: str | list[str], schema: StructType
) -> DataFrame:
    """Read the output of ``export_csv``, including subfolders."""
    # Spark reads both "" and an empty field as null unless nullValue is set to some other string.
    null_sentinel = uuid.uuid4().hex
    nested_fields = _get_nested_fields(schema)
    csv_fields = [
        StructField(field.name, TEXT) if field in nested_fields else field
        for field in schema
    ]
    df = spark.read.options(
        **_EXPORT_OPTIONS,
        nullValue=null_sentinel,
        multiLine=True,
        recursiveFileLookup=True,
        mode="FAILFAST",
    ).csv(folder, schema=StructType(csv_fields))
    return df.withColumns(
        {field.name: from_json(field.name, field.dataType) for field in nested_fields}
    )


def _get_nested_fields(schema: StructType) -> list[StructField]:
    return [
        field
        for field in schema
        if isinstance(field.dataType, (ArrayType, MapType, StructType))
    ]


def read_entity_csv(spark: SparkSession, path: str, entity: Entity) -> DataFrame:
    """Read a full input table from CSV files with the entity's header.

    Dirty strings are preserved for validation, but a mismatched header or malformed line fails the
    read. Load files that may contain such lines through the intake pipeline, which quarantines them.
    """
    fields = zip(entity.header.split(","), entity.schema)
    csv_schema = StructType(
        [StructField(name, field.dataType) for name, field in fields]
    )
    reader = spark.read.options(
        **DIALECT, header=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(path, schema=csv_schema).toDF(*entity.columns)

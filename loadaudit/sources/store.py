"""A job's output tables, with atomic multi-table commits.

Plain Parquet cannot be updated in place, and overwriting a directory destroys the old table before
the new one is complete. Each write therefore goes to a new directory, and a small versioned
manifest, published last, lists the directories that make up each table::

    <location>/<table>/<version>-<suffix>/   Parquet or CSV files, written by Spark
    <location>/manifests/<version>.json      table directories and job metadata (``notes``)

An interrupted job leaves only orphaned directories that no manifest references. Nothing is ever
deleted, but ``superseded`` lists what can be cleaned up. A store supports one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    regexp_extract,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from loadaudit.frames import run_in_parallel, literal_table, union_all
from loadaudit.functions.text import folder_label
from loadaudit.session import FILE_ROWS, threshold
from loadaudit.sources.csv_files import export_csv, read_export
from loadaudit.sources.files import Folder

# Ids and messages are highly repetitive, so zstd compresses them better than Spark's default codec.
PARQUET_CODEC = "zstd"

_SPLIT_COLUMN = "split"
# Extracts the table part from a file path, including the split partition directory if there is one.
_PART_PATH_PATTERN = rf"(\d{{10}}-[0-9a-f]{{8}}(?:/{_SPLIT_COLUMN}=-?\d+)?)/[^/]+$"


@dataclass(frozen=True)
class Append:
    """Append rows to a Parquet table, creating it if it does not exist.

    The integer ``split_by`` partitions the rows into directories that can later be read or
    rewritten independently. The ``paths`` listed in ``in_place_of`` are removed from the table.
    ``settled`` holds additional rows that are already clustered by ``split_by`` and skip the shuffle.
    """

    table: str
    rows: DataFrame
    split_by: Column | None = None
    in_place_of: Sequence[str] = ()
    settled: DataFrame | None = None


@dataclass(frozen=True)
class Replace:
    """Overwrite a table with these rows, optionally partitioned by the ``folders_by`` column.

    Rows are shuffled by partition value first. For Parquet rows that are already clustered, set
    ``in_order_of`` to skip the shuffle and sort each file by that column instead.
    """

    table: str
    rows: DataFrame
    folders_by: str | None = None
    as_csv: bool = False
    in_order_of: str | None = None


@dataclass(frozen=True)
class Clear:
    """Truncate a table, creating it if it does not exist."""

    table: str
    schema: StructType


Write = Append | Replace | Clear


@dataclass(frozen=True)
class _ManifestEntry:
    """Manifest metadata for one table."""

    schema_json: dict[str, Any]
    parts: list[str]
    folders_by: str | None = None
    as_csv: bool = False

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.schema_json).toNullable()


class Store:
    """A snapshot of the tables at ``location`` taken when opened, plus this instance's own commits."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self.version = 0
        self.notes: dict[str, Any] = {}
        self._entries: dict[str, _ManifestEntry] = {}
        self._manifests = Folder(spark, f"{self.location}/manifests")
        if latest := self._manifests.last_match("*.json"):
            manifest = json.loads(self._manifests.read_text(latest))
            self.version = manifest["version"]
            self.notes = manifest["notes"]
            self._entries = {
                table: _ManifestEntry(**entry)
                for table, entry in manifest["tables"].items()
            }

    def __contains__(self, table: str) -> bool:
        return table in self._entries

    @property
    def tables(self) -> list[str]:
        return list(self._entries)

    def paths(self, table: str) -> list[str]:
        """Return the table's current data directories, for tools that read them directly."""
        parts = self._entries[table].parts if table in self else []
        return [f"{self.location}/{part}" for part in parts]

    def splits(self, table: str) -> dict[int, list[str]]:
        """Group the table's ``paths`` by split value. Every append must have used ``split_by``."""
        paths_by_split: dict[int, list[str]] = {}
        for path in self.paths(table):
            name, _, value = path.rpartition("/")[2].partition("=")
            if name != _SPLIT_COLUMN:
                raise ValueError(f"{path} was not written in splits")
            paths_by_split.setdefault(int(value), []).append(path)
        return paths_by_split

    def superseded(self) -> list[str]:
        """List the directories that no table references. They can be deleted while no job is running."""
        unreferenced = []
        for table in self.tables:
            active_paths = set(self.paths(table))
            active_parents = {path.rpartition("/")[0] for path in active_paths}
            to_visit = [f"{self.location}/{table}"]
            for directory in to_visit:
                for name in Folder(self.spark, directory).matches("[^_.]*"):
                    if (path := f"{directory}/{name}") not in active_paths:
                        (to_visit if path in active_parents else unreferenced).append(
                            path
                        )
        return unreferenced

    def read_folders(self, table: str, paths: Sequence[str]) -> DataFrame:
        """Read a subset of an appendable table's ``paths``."""
        schema = self._entries[table].schema
        if not paths:
            return literal_table(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def read_with_folder(self, table: str) -> DataFrame:
        """Read an appendable table, adding each row's source directory from ``paths`` as ``folder``."""
        file_path = col("_metadata.file_path") if self.paths(table) else lit("")
        folder = concat(
            lit(f"{self.location}/{table}/"),
            regexp_extract(file_path, _PART_PATH_PATTERN, 1),
        )
        return self.read(table).withColumn("folder", folder)

    def read(self, table: str, only: Sequence[Column | str] | None = None) -> DataFrame:
        """Read a table. For a partitioned Parquet table, ``only`` selects the partition values to read."""
        if table not in self:
            raise KeyError(f"There is no table {table!r} in {self.location}")
        entry = self._entries[table]
        paths = self.paths(table)
        if only is not None and (entry.as_csv or not entry.folders_by):
            raise ValueError(f"{table!r} is not a Parquet table in folders")
        if paths and entry.as_csv:
            return read_export(self.spark, paths, entry.schema)
        if not paths or not entry.folders_by:
            return self.read_folders(table, paths)
        partition_col = _get_partition_column(entry.folders_by, entry.schema.names)
        df = self.spark.read.schema(entry.schema.add(partition_col, "string")).parquet(
            *paths
        )
        if only is not None:
            df = df.filter(
                col(partition_col).isin([folder_label(lit(value)) for value in only])
            )
        return df.drop(partition_col)

    def commit(self, *writes: Write, **notes: Any) -> None:
        """Run the writes in parallel, then publish them and the ``notes`` metadata atomically."""
        tables = [write.table for write in writes]
        if len(set(tables)) < len(tables):
            raise ValueError(f"A commit can write each table only once, not {tables}")
        new_entries = run_in_parallel(
            *(partial(self._write, write) for write in writes)
        )
        entries = self._entries | dict(zip(tables, new_entries))
        version = self.version + 1
        notes = self.notes | notes
        manifest = {"version": version, "notes": notes, "tables": entries}
        self._manifests.publish_text(
            f"{version:010d}.json", json.dumps(manifest, default=asdict)
        )
        self.version, self.notes, self._entries = version, notes, entries

    def _write(self, write: Write) -> _ManifestEntry:
        if isinstance(write, Clear):
            return _ManifestEntry(write.schema.jsonValue(), [])
        if isinstance(write, Replace):
            return self._replace(write)
        return self._append(write)

    def _append(self, write: Append) -> _ManifestEntry:
        entry = self._entries.get(write.table) or _ManifestEntry(
            write.rows.schema.jsonValue(), []
        )
        if entry.as_csv or entry.folders_by:
            raise ValueError(f"{write.table!r} can only be replaced")
        removed_paths = set(write.in_place_of)
        if not removed_paths.issubset(self.paths(write.table)):
            raise ValueError(f"Only folders of {write.table!r} can leave it")
        part = self._new_part(write.table)
        path = f"{self.location}/{part}"
        inputs = [write.rows] if write.settled is None else [write.rows, write.settled]
        conformed = [
            df.select(*entry.schema.fieldNames()).to(entry.schema) for df in inputs
        ]
        if write.split_by is None:
            union_all(conformed).write.parquet(path, compression=PARQUET_CODEC)
            added_parts = [part]
        else:
            unclustered, *clustered = (
                df.withColumn(_SPLIT_COLUMN, write.split_by) for df in conformed
            )
            _write_partitioned(
                union_all(
                    [_rebalance_for_write(unclustered, _SPLIT_COLUMN), *clustered]
                ),
                _SPLIT_COLUMN,
                path,
            )
            added_parts = [
                f"{part}/{name}"
                for name in Folder(self.spark, path).matches(f"{_SPLIT_COLUMN}=*")
            ]
        retained_parts = [
            old for old in entry.parts if f"{self.location}/{old}" not in removed_paths
        ]
        return replace(entry, parts=[*retained_parts, *added_parts])

    def _replace(self, write: Replace) -> _ManifestEntry:
        part = self._new_part(write.table)
        path = f"{self.location}/{part}"
        if write.as_csv:
            export_csv(write.rows, path, write.folders_by)
        elif write.folders_by:
            partition_col = _get_partition_column(write.folders_by, write.rows.columns)
            df = write.rows.withColumn(partition_col, folder_label(write.folders_by))
            _write_partitioned(
                _rebalance_for_write(df, partition_col, write.in_order_of),
                partition_col,
                path,
            )
        else:
            write.rows.write.parquet(path, compression=PARQUET_CODEC)
        return _ManifestEntry(
            write.rows.schema.jsonValue(), [part], write.folders_by, write.as_csv
        )

    def _new_part(self, table: str) -> str:
        """Return a new part path. The random suffix keeps a retry from colliding with a failed attempt."""
        return f"{table}/{self.version + 1:010d}-{uuid.uuid4().hex[:8]}"


def has_enough_rows_per_file(df: DataFrame, partition_col: Column | str) -> bool:
    """Check whether writing without a shuffle would average enough rows per file. Triggers a Spark job."""
    rows_per_file = df.groupBy(spark_partition_id().alias("_task"), partition_col).agg(
        count("*").alias("_rows")
    )
    task_stats = (
        rows_per_file.groupBy("_task").agg(F.sum("_rows"), count("*")).collect()
    )
    min_rows = threshold(df.sparkSession, FILE_ROWS)
    return (
        sum(
            row_count - min_rows * file_count for _, row_count, file_count in task_stats
        )
        > 0
    )


def _get_partition_column(source_col: str, data_columns: Sequence[str]) -> str:
    """Return a partition column name that does not collide with any of the table's data columns."""
    name = f"{source_col}_folder"
    return (
        _get_partition_column(name, data_columns)
        if name.lower() in map(str.lower, data_columns)
        else name
    )


def _rebalance_for_write(
    df: DataFrame, partition_col: str, sort_col: str | None = None
) -> DataFrame:
    """Rebalance by ``partition_col``, or only sort within partitions if ``sort_col`` is given.

    Without the rebalance, unclustered rows would produce a small file per task in every directory.
    """
    return (
        df.sortWithinPartitions(partition_col, sort_col)
        if sort_col
        else df.hint("rebalance", partition_col)
    )


def _write_partitioned(df: DataFrame, partition_col: str, path: str) -> None:
    df.write.partitionBy(partition_col).parquet(path, compression=PARQUET_CODEC)

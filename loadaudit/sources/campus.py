"""Read the input tables of one campus from a folder."""

from __future__ import annotations

from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from loadaudit import schemas
from loadaudit.sources.csv_files import read_entity_csv
from loadaudit.sources.files import Folder, build_file_stream_reader


class Records(NamedTuple):
    """The three input tables for validation and curation.

    Department pairs in the optional ``allowlist`` are not reported as mismatches.
    """

    assignments: DataFrame
    faculty: DataFrame
    courses: DataFrame
    allowlist: DataFrame | None = None


class Campus:
    """A folder with a ``<table>.parquet`` file or directory for each input.

    The four entities may be ``<table>.csv`` instead. Tables are loaded lazily, so a job
    requires only the ones it reads.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def has(self, table: schemas.Table) -> bool:
        """Return whether the folder contains the table in a supported format."""
        return self._files.contains(f"{table.name}.parquet") or self._is_csv(table)

    def read(self, table: schemas.Table) -> DataFrame:
        """Read the full table with its declared schema."""
        path = f"{self.folder}/{table.name}"
        if self._is_csv(table):
            return read_entity_csv(self.spark, f"{path}.csv", table)
        return self.spark.read.schema(table.schema).parquet(f"{path}.parquet")

    def create_views(self) -> None:
        """Register each table in the folder as a temporary view of the same name for SQL queries."""
        for table in filter(self.has, schemas.TABLES):
            self.read(table).createOrReplaceTempView(table.name)

    def stream(
        self, table: schemas.Table, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the table as a stream of its existing and newly arriving Parquet files."""
        reader = build_file_stream_reader(self.spark, files_per_batch).schema(
            table.schema
        )
        # A streaming source cannot be a single file path, but a glob can match a file or a directory.
        return reader.parquet(f"{self.folder}/{{{table.name}.parquet}}")

    def _is_csv(self, table: schemas.Table) -> bool:
        return (
            isinstance(table, schemas.Entity)
            and self._files.contains(f"{table.name}.csv")
            and not self._files.contains(f"{table.name}.parquet")
        )

    @cached_property
    def _files(self) -> Folder:
        return Folder(self.spark, self.folder)

    @cached_property
    def assignments(self) -> DataFrame:
        return self.read(schemas.ASSIGNMENTS)

    @cached_property
    def faculty(self) -> DataFrame:
        return self.read(schemas.FACULTY)

    @cached_property
    def courses(self) -> DataFrame:
        return self.read(schemas.COURSES)

    @cached_property
    def availability(self) -> DataFrame:
        return self.read(schemas.AVAILABILITY)

    @cached_property
    def allowlist(self) -> DataFrame:
        return self.read(schemas.ALLOWLIST)

    @cached_property
    def issue_log(self) -> DataFrame:
        return self.read(schemas.ISSUE_LOG)

    @property
    def logged_history(self) -> DataFrame | None:
        """The issue log, or None if the campus has never been validated."""
        return self.issue_log if self.has(schemas.ISSUE_LOG) else None

    @cached_property
    def closures(self) -> DataFrame:
        return self.read(schemas.CLOSURES)

    @cached_property
    def changes(self) -> DataFrame:
        return self.read(schemas.CHANGES)

    @cached_property
    def intake_lines(self) -> DataFrame:
        return self.read(schemas.INTAKE_LINES)

    @property
    def records(self) -> Records:
        return Records(self.assignments, self.faculty, self.courses)

    @property
    def records_with_allowlist(self) -> Records:
        return self.records._replace(allowlist=self.allowlist)

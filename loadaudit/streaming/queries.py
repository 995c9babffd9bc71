"""Entry points that run the streaming jobs over the data available in a directory of campus tables.

Each job starts from scratch in the session's shared directory unless given the ``location`` of a
previous run, in which case it resumes and processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadaudit.curation.dimensions import curate_faculty
from loadaudit.schemas import ASSIGNMENTS, CHANGES, CLOSURES, INTAKE_LINES, ISSUE_LOG
from loadaudit.sources.campus import Campus
from loadaudit.sources.scratch import resolve_output_folder
from loadaudit.streaming.assignments import (
    DoubleBookings,
    DuplicateSections,
    RowFindings,
    TermOverloads,
)
from loadaudit.streaming.changes import LiveLoads
from loadaudit.streaming.intake import ValidatedIntake
from loadaudit.streaming.issues import TimelyClosures, WeeklyIssueCounts


def _resolve_input_and_output(
    spark: SparkSession, input_dir: str, location: str | None
) -> tuple[Campus, str]:
    return Campus(spark, input_dir), resolve_output_folder(spark, location)


def stream_intake_validation(
    spark: SparkSession, input_dir: str, location: str | None = None
) -> DataFrame:
    """Ingest and validate assignment files as they arrive, returning one row of counts per file."""
    campus, location = _resolve_input_and_output(spark, input_dir, location)
    job = ValidatedIntake(spark, location, campus.faculty, campus.courses)
    return job.catch_up(campus.stream(INTAKE_LINES))


def stream_row_rules(
    spark: SparkSession, input_dir: str, location: str | None = None
) -> DataFrame:
    """Detect unassigned sections, department mismatches and invalid hours as assignments arrive."""
    campus, location = _resolve_input_and_output(spark, input_dir, location)
    job = RowFindings(spark, location, campus.faculty, campus.courses)
    return job.catch_up(campus.stream(ASSIGNMENTS))


def stream_overload(
    spark: SparkSession, input_dir: str, location: str | None = None
) -> DataFrame:
    """Return the faculty who currently exceed their hours cap in a term."""
    campus, location = _resolve_input_and_output(spark, input_dir, location)
    job = TermOverloads(spark, location, curate_faculty(campus.faculty))
    return job.catch_up(campus.stream(ASSIGNMENTS))


def stream_duplicate_sections(
    spark: SparkSession, input_dir: str, location: str | None = None
) -> DataFrame:
    """Return the duplicate section ids detected so far."""
    campus, location = _resolve_input_and_output(spark, input_dir, location)
    return DuplicateSections(spark, location).catch_up(campus.stream(ASSIGNMENTS))


def stream_time_overlap(
    spark: SparkSession, input_dir: str, location: str | None = None
) -> DataFrame:
    """Report each double booking once, when the second of its sections arrives."""
    campus, location = _resolve_input_and_output(spark, input_dir, location)
    return DoubleBookings(spark, location).catch_up(campus.stream(ASSIGNMENTS))


def stream_changes_load(
    spark: SparkSession, input_dir: str, location: str | None = None
) -> DataFrame:
    """Apply the registrar's change feed and return each faculty member's load per term."""
    campus, location = _resolve_input_and_output(spark, input_dir, location)
    return LiveLoads(spark, location, campus.assignments).catch_up(
        campus.stream(CHANGES)
    )


def stream_issue_counts(
    spark: SparkSession, input_dir: str, location: str | None = None
) -> DataFrame:
    """Return weekly issue counts, updated incrementally from the issue log."""
    campus, location = _resolve_input_and_output(spark, input_dir, location)
    return WeeklyIssueCounts(spark, location).catch_up(campus.stream(ISSUE_LOG))


def stream_issue_closures(
    spark: SparkSession, input_dir: str, location: str | None = None
) -> DataFrame:
    """Join the issue and closure streams to find close requests made within 30 days of detection."""
    campus, location = _resolve_input_and_output(spark, input_dir, location)
    job = TimelyClosures(spark, location)
    return job.catch_up(campus.stream(ISSUE_LOG), campus.stream(CLOSURES))

"""Curation queries over a directory of campus tables.

Tables are written to ``location``, overwriting those from an earlier run. If it is not set, they
are written to a new store in the session's shared directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadaudit.curation import changes, sections, tables
from loadaudit.sources.campus import Campus
from loadaudit.sources.scratch import open_output_store
from loadaudit.sources.store import Replace


def curate_faculty(
    spark: SparkSession, input_dir: str, location: str | None = None
) -> DataFrame:
    """Write and return the curated faculty table, one row per faculty member."""
    store = open_output_store(spark, location)
    store.commit(*tables.faculty_writes(Campus(spark, input_dir).faculty))
    return store.read(tables.FACULTY)


def curate_courses(
    spark: SparkSession, input_dir: str, location: str | None = None
) -> DataFrame:
    """Write and return the curated courses table, one row per course."""
    store = open_output_store(spark, location)
    store.commit(*tables.course_writes(Campus(spark, input_dir).courses))
    return store.read(tables.COURSES)


def curate_availability(
    spark: SparkSession, input_dir: str, location: str | None = None
) -> DataFrame:
    """Write and return the merged weekly slots, quarantining invalid rows."""
    campus = Campus(spark, input_dir)
    store = open_output_store(spark, location)
    store.commit(*tables.availability_writes(campus.availability, campus.faculty))
    return store.read(tables.AVAILABILITY)


def curate_assignments(
    spark: SparkSession, input_dir: str, location: str | None = None
) -> DataFrame:
    """Write and return the curated sections table, quarantining rejected rows."""
    store = open_output_store(spark, location)
    store.commit(*tables.section_writes(Campus(spark, input_dir).records))
    return store.read(tables.SECTIONS)


def curation_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count kept and rejected rows by term and reason; totals must match the input."""
    return sections.reconcile(
        sections.with_curation_outcome(Campus(spark, input_dir).records)
    )


def merge_assignment_changes(
    spark: SparkSession, input_dir: str, location: str | None = None
) -> DataFrame:
    """Merge the registrar's changes into a stored copy of the assignments and return it."""
    campus = Campus(spark, input_dir)
    table = changes.AssignmentTable(open_output_store(spark, location))
    table.create(campus.assignments)
    table.merge(campus.changes)
    return table.read()


def assignment_history(
    spark: SparkSession, input_dir: str, location: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 assignment history of each changed section."""
    store = open_output_store(spark, location)
    store.commit(
        Replace("history", changes.section_history(Campus(spark, input_dir).changes))
    )
    return store.read("history")

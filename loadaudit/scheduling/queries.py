"""Timetable analyses and proposals for a folder of raw campus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadaudit.curation.sections import curate_sections
from loadaudit.curation.view import CuratedCampus
from loadaudit.scheduling import conflicts, meetings
from loadaudit.sources.campus import Campus
from loadaudit.validation.detectors import find_unassigned_rows


def peak_concurrent_load(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each faculty member's peak load, summing only sections that run concurrently."""
    campus = CuratedCampus(spark, folder)
    return conflicts.compute_peak_concurrent_load(campus.sections, campus.people)


def conflict_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster overlapping sections so that related conflicts can be reviewed together."""
    return conflicts.find_conflict_clusters(CuratedCampus(spark, folder).sections)


def conflict_free_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Flag the sections each faculty member keeps after the fewest removals that resolve all overlaps."""
    return conflicts.select_conflict_free_sections(
        CuratedCampus(spark, folder).sections
    )


def meeting_clashes(spark: SparkSession, folder: str) -> DataFrame:
    """Find double bookings: pairs of a faculty member's sections that meet at the same date and time."""
    return meetings.meeting_clashes(CuratedCampus(spark, folder).sections)


def outside_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Find weekly meetings scheduled outside the faculty member's availability."""
    campus = CuratedCampus(spark, folder)
    return meetings.find_meetings_outside_availability(campus.sections, campus.slots)

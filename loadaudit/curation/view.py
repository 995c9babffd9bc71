"""Reporting views of the curated tables, with the shared dashboard filters applied."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loadaudit.curation import tables
from loadaudit.curation.availability import curate_availability
from loadaudit.curation.dimensions import curate_courses, curate_faculty
from loadaudit.curation.sections import curate_sections
from loadaudit.functions.text import matches_filter, normalized
from loadaudit.operators.joins import lookup
from loadaudit.schemas import ISSUE_LOG
from loadaudit.sources.campus import Campus
from loadaudit.sources.store import Store


@dataclass(frozen=True)
class CampusFilter:
    """Filter values, matched ignoring case and padding. Unset filters are skipped; nulls never match."""

    terms: Sequence[str] | None = None
    departments: Sequence[str] | None = None
    course_codes: Sequence[str] | None = None
    faculty_ids: Sequence[str] | None = None


NO_FILTER = CampusFilter()


class CuratedCampus:
    """Read access to the curated tables for a directory.

    For a refresh output directory, reads the materialized tables and prunes to the selected terms.
    For a directory of raw tables, derives them on the fly, which suits a one-off report.
    """

    def __init__(
        self, spark: SparkSession, input_dir: str, only: CampusFilter = NO_FILTER
    ):
        self.raw = Campus(spark, input_dir)
        self._stored = Store(spark, f"{self.raw.folder}/{tables.STORE}")
        self._only = only

    @cached_property
    def term_sections(self) -> DataFrame:
        """All sections in the selected terms, used to compute faculty workload."""
        terms = self._only.terms
        if tables.SECTIONS not in self._stored:
            return curate_sections(self.raw.records).filter(
                matches_filter("term", terms)
            )
        partition_values = (
            None if terms is None else [normalized(lit(term)) for term in terms]
        )
        return self._stored.read(tables.SECTIONS, only=partition_values).filter(
            matches_filter("term", terms)
        )

    @cached_property
    def sections(self) -> DataFrame:
        """Sections matching all filters. The department filter applies to the course's department."""
        filters = self._only
        predicate = matches_filter(
            "course_code", filters.course_codes
        ) & matches_filter("faculty_id", filters.faculty_ids)
        sections_df = self.term_sections.filter(predicate)
        return (
            sections_df
            if filters.departments is None
            else lookup(sections_df, self.courses, "course_code", "semi")
        )

    @cached_property
    def courses(self) -> DataFrame:
        """Courses matching the course code and department filters."""
        is_stored = tables.COURSES in self._stored
        filters = self._only
        courses_df = (
            self._stored.read(tables.COURSES)
            if is_stored
            else curate_courses(self.raw.courses)
        )
        predicate = matches_filter(
            "course_code", filters.course_codes
        ) & matches_filter("department", filters.departments)
        return courses_df.filter(predicate)

    @cached_property
    def people(self) -> DataFrame:
        """All faculty, unfiltered."""
        is_stored = tables.FACULTY in self._stored
        return (
            self._stored.read(tables.FACULTY)
            if is_stored
            else curate_faculty(self.raw.faculty)
        )

    @cached_property
    def selected_people(self) -> DataFrame:
        """Faculty filtered by ID, home department and, if a course filter is set, courses taught."""
        filters = self._only
        predicate = matches_filter("faculty_id", filters.faculty_ids) & matches_filter(
            "department", filters.departments
        )
        faculty_df = self.people.filter(predicate)
        if filters.course_codes is None:
            return faculty_df
        sections_df = self.term_sections.filter(
            matches_filter("course_code", filters.course_codes)
        )
        return lookup(faculty_df, sections_df, "faculty_id", "semi")

    @cached_property
    def slots(self) -> DataFrame:
        if tables.AVAILABILITY in self._stored:
            return self._stored.read(tables.AVAILABILITY)
        return curate_availability(self.raw.availability, self.raw.faculty)

    @cached_property
    def issues(self) -> DataFrame:
        log_store = Store(self.raw.spark, f"{self.raw.folder}/{ISSUE_LOG.name}")
        return (
            log_store.read(ISSUE_LOG.name)
            if ISSUE_LOG.name in log_store
            else self.raw.issue_log
        )

"""Queries that run the validation rules and their detectors on a folder of campus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadaudit.curation.dimensions import curate_courses, curate_faculty
from loadaudit.functions.text import collated
from loadaudit.sources.campus import Campus, Records
from loadaudit.sources.scratch import staged
from loadaudit.validation import detectors, flags, rules

_MISMATCH_COLUMNS = (
    "section_id",
    "faculty_id",
    "course_code",
    *detectors.DEPARTMENT_COLUMNS,
)


def rule_overload(spark: SparkSession, folder: str) -> DataFrame:
    """Report faculty whose total hours across all terms exceed their weekly cap."""
    return rules.OVERLOAD.findings(Campus(spark, folder).records)


def rule_unassigned(spark: SparkSession, folder: str) -> DataFrame:
    """Report one finding per assignment with a blank or unknown faculty ID."""
    return rules.UNASSIGNED.findings(Campus(spark, folder).records)


def rule_department_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Report assignments whose faculty member and course belong to different departments."""
    return rules.DEPARTMENT_MISMATCH.findings(Campus(spark, folder).records)


def rule_duplicate_section(spark: SparkSession, folder: str) -> DataFrame:
    """Report one finding per duplicated section ID."""
    return rules.DUPLICATE_SECTION.findings(Campus(spark, folder).records)


def rule_time_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report one finding per pair of overlapping sections assigned to the same faculty member."""
    return rules.TIME_OVERLAP.findings(Campus(spark, folder).records)


def rule_bad_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Report assignments whose hours are missing, unparseable, non-positive or exceed a full week."""
    return rules.BAD_HOURS.findings(Campus(spark, folder).records)


def rule_unknown_course(spark: SparkSession, folder: str) -> DataFrame:
    """Report assignments with a blank or unknown course code, which the department check skips."""
    return rules.UNKNOWN_COURSE.findings(Campus(spark, folder).records)


def rule_bad_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Report assignments whose dates are missing, out of order or more than a year apart."""
    return rules.BAD_DATES.findings(Campus(spark, folder).records)


def rule_mismatch_allowlist(spark: SparkSession, folder: str) -> DataFrame:
    """Report department mismatches, excluding allowlisted department pairs."""
    campus = Campus(spark, folder)
    return rules.make_mismatch_rule(campus.allowlist).findings(campus.records)


def validate_all(
    spark: SparkSession,
    folder: str,
    rule_list: tuple[rules.Rule, ...] = rules.WORKLOAD_RULES,
) -> DataFrame:
    """Run the rules against curated faculty and courses to avoid false positives from duplicates."""
    campus = Campus(spark, folder)
    # Three rules read the curated faculty table, so materialize it once up front.
    faculty = staged(curate_faculty(campus.faculty))
    courses = curate_courses(campus.courses)
    return rules.validate(Records(campus.assignments, faculty, courses), rule_list)


def flag_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Return every assignment row with the names of the rules it violates."""
    return flags.tag_assignments(Campus(spark, folder).records)


def join_capacity(spark: SparkSession, folder: str) -> DataFrame:
    """Join each assignment to its faculty member's weekly cap. These rows feed the overload totals."""
    campus = Campus(spark, folder)
    return detectors.with_caps(campus.assignments, campus.faculty)


def overloaded_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ID, total hours across all terms and cap of each overloaded faculty member."""
    campus = Campus(spark, folder)
    return detectors.find_overloaded_totals(campus.assignments, campus.faculty)


def unmatched_with_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Return full assignment rows without a valid faculty ID, labelled missing or invalid."""
    campus = Campus(spark, folder)
    return detectors.find_unassigned_rows(campus.assignments, campus.faculty)


def enrich_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each assignment with the raw faculty and course departments."""
    return detectors.with_departments(Campus(spark, folder).records).select(
        *_MISMATCH_COLUMNS
    )


def mismatch_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Return department mismatches as structured columns, with normalized departments."""
    return detectors.find_mismatches(Campus(spark, folder).records).select(
        *_MISMATCH_COLUMNS
    )


def mismatch_detail_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Return mismatches using source system semantics: untrimmed IDs and raw departments."""
    mismatches = detectors.find_raw_mismatches(
        Campus(spark, folder).records, match_as=collated
    )
    return mismatches.select(*_MISMATCH_COLUMNS)


def valid_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Return assignments eligible for the overlap rule: with a faculty ID and a start before the end."""
    return detectors.select_valid_intervals(Campus(spark, folder).assignments)


def section_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return all section pairs per faculty member, as input for additional conflict rules."""
    return detectors.section_pairs(Campus(spark, folder).assignments)


def overlapping_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return overlapping section pairs as structured columns, including the overlap interval."""
    return detectors.find_overlapping_pairs(Campus(spark, folder).assignments)

"""The validation rules and the findings they report.

A finding has a ``rule_name``, a ``severity``, the ``table_name`` that was checked, a ``row_key``
that locates the problem and ``details`` that describe it. Equal findings are never merged.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, expr, isnotnull, isnull, lit, when

from loadaudit.frames import run_in_parallel, literal_table, union_all
from loadaudit.functions.hours import HOURS_IN_A_WEEK, hours_in_range, parse_hours
from loadaudit.functions.text import as_column, is_blank, format_message
from loadaudit.functions.times import format_minute, is_valid_period
from loadaudit.schemas import ASSIGNMENTS, CAP, TEXT, columns
from loadaudit.sources.campus import Records
from loadaudit.validation import detectors

FINDINGS = columns(
    rule_name=TEXT, severity=TEXT, table_name=TEXT, row_key=TEXT, details=TEXT
)

# The wording of the findings. Logged issues carry these texts, so changing one changes history.
OVERLOAD_TEXT = "Assigned {} > Maxload {}"
MISSING_PERSON_TEXT = "Missing Faculty ID"
UNKNOWN_PERSON_TEXT = "Invalid FacultyID: {} (not found in campus_faculty)"
MISMATCH_TEXT = "FacultyDept={}; CourseDept={}; FacultyID={}; CourseCode={}"
DUPLICATE_TEXT = "SectionID appears {} times"
OVERLAP_TEXT = "FacultyID={}; A={} [{} - {}]; B={} [{} - {}]"
MISSING_HOURS_TEXT = "Missing hours"
UNREADABLE_HOURS_TEXT = "Non-numeric hours: {}"
HOURS_OUT_OF_RANGE_TEXT = "Hours out of range: {}"
MISSING_COURSE_TEXT = "Missing course code"
UNKNOWN_COURSE_TEXT = "Unknown course code: {}"
MISSING_DATE_TEXT = "Missing start or end date"
EMPTY_PERIOD_TEXT = "End is not after start: {} - {}"
ENDLESS_PERIOD_TEXT = "Runs for more than a year: {} - {}"


@dataclass(frozen=True)
class Rule:
    """A named check. ``detect`` returns the offending rows, passed through ``described``."""

    name: str
    severity: str
    detect: Callable[[Records], DataFrame]
    table_name: str = ASSIGNMENTS.name

    def findings(self, records: Records, keep: Sequence[str] = ()) -> DataFrame:
        """The rule's findings, followed by the ``keep`` columns of the offending rows."""
        return self.detect(records).select(
            lit(self.name).alias("rule_name"),
            lit(self.severity).alias("severity"),
            lit(self.table_name).alias("table_name"),
            "row_key",
            "details",
            *keep,
        )


def with_finding_details(
    rows: DataFrame, row_key: Column | str, details: Column
) -> DataFrame:
    """Offending rows with the key and the message that a rule reports them under."""
    return rows.withColumns(
        {"row_key": as_column(row_key).cast("string"), "details": details}
    )


def _detect_overload(records: Records) -> DataFrame:
    totals = detectors.find_overloaded_totals(records.assignments, records.faculty)
    return with_finding_details(
        totals, "faculty_id", format_message(OVERLOAD_TEXT, "hours", CAP)
    )


def _unassigned(records: Records) -> DataFrame:
    rows = detectors.find_unassigned_rows(records.assignments, records.faculty)
    unknown = format_message(UNKNOWN_PERSON_TEXT, "faculty_id")
    details = when(col("reason") == "missing", MISSING_PERSON_TEXT).otherwise(unknown)
    return with_finding_details(rows, "faculty_id", details)


def _detect_department_mismatch(records: Records) -> DataFrame:
    details = format_message(
        MISMATCH_TEXT, *detectors.DEPARTMENT_COLUMNS, "faculty_id", "course_code"
    )
    return with_finding_details(
        detectors.find_mismatches(records), "section_id", details
    )


def _detect_duplicate_section(records: Records) -> DataFrame:
    repeated = detectors.count_rows_per_section(records.assignments).filter(
        "row_count > 1"
    )
    return with_finding_details(
        repeated, "section_id", format_message(DUPLICATE_TEXT, "row_count")
    )


def _detect_time_overlap(records: Records) -> DataFrame:
    def side(name: str) -> list[Column | str]:
        return [
            f"{name}_section",
            format_minute(f"{name}_start"),
            format_minute(f"{name}_end"),
        ]

    pairs = detectors.find_overlapping_pairs(records.assignments)
    details = format_message(OVERLAP_TEXT, "faculty_id", *side("a"), *side("b"))
    return with_finding_details(
        pairs, concat_ws("|", "a_section", "b_section"), details
    )


def _detect_bad_hours(records: Records, max_hours: int = HOURS_IN_A_WEEK) -> DataFrame:
    text = "scheduled_hours_per_week"
    hours = parse_hours()
    details = (
        when(is_blank(text), MISSING_HOURS_TEXT)
        .when(hours.isNull(), format_message(UNREADABLE_HOURS_TEXT, text))
        .otherwise(format_message(HOURS_OUT_OF_RANGE_TEXT, text))
    )
    rows = records.assignments.filter(~hours_in_range(hours, max_hours))
    return with_finding_details(rows, "section_id", details)


def _detect_unknown_course(records: Records) -> DataFrame:
    rows = detectors.find_unmatched_rows(
        records.assignments, records.courses, "course_code"
    )
    unknown = format_message(UNKNOWN_COURSE_TEXT, "course_code")
    details = when(col("reason") == "missing", MISSING_COURSE_TEXT).otherwise(unknown)
    return with_finding_details(rows, "section_id", details)


def _detect_bad_dates(records: Records) -> DataFrame:
    period = [format_minute("start_date"), format_minute("end_date")]
    details = (
        when(isnull("start_date") | isnull("end_date"), MISSING_DATE_TEXT)
        .when(~is_valid_period(), format_message(EMPTY_PERIOD_TEXT, *period))
        .when(
            expr("end_date > start_date + INTERVAL 1 YEAR"),
            format_message(ENDLESS_PERIOD_TEXT, *period),
        )
    )
    return with_finding_details(records.assignments, "section_id", details).filter(
        isnotnull("details")
    )


OVERLOAD = Rule("Overload", "High", _detect_overload)
UNASSIGNED = Rule("Unassigned", "High", _unassigned)
DEPARTMENT_MISMATCH = Rule("DepartmentMismatch", "Medium", _detect_department_mismatch)
DUPLICATE_SECTION = Rule("DuplicateSection", "Medium", _detect_duplicate_section)
TIME_OVERLAP = Rule("TimeOverlap", "High", _detect_time_overlap)
BAD_HOURS = Rule("BadHours", "Medium", _detect_bad_hours)
UNKNOWN_COURSE = Rule("UnknownCourse", "Medium", _detect_unknown_course)
BAD_DATES = Rule("BadDates", "Medium", _detect_bad_dates)

STANDARD_RULES = (
    OVERLOAD,
    UNASSIGNED,
    DEPARTMENT_MISMATCH,
    DUPLICATE_SECTION,
    TIME_OVERLAP,
)
WORKLOAD_RULES = (*STANDARD_RULES, BAD_HOURS)
# These report the rows that the department rule and the overlap rule have to pass over.
SUPPLEMENTAL_RULES = (UNKNOWN_COURSE, BAD_DATES)
# These check each assignment on its own, so they also work on a batch or any part of a table.
ROW_RULES = (UNASSIGNED, DEPARTMENT_MISMATCH, BAD_HOURS)


def make_mismatch_rule(allowlist: DataFrame) -> Rule:
    """The department rule without the permitted pairs, which are directed and not transitive."""

    def detect(records: Records) -> DataFrame:
        return _detect_department_mismatch(records._replace(allowlist=allowlist))

    return replace(DEPARTMENT_MISMATCH, detect=detect)


def make_bad_hours_rule(max_hours: int) -> Rule:
    """The hours rule with a stricter upper limit than a whole week."""
    return replace(BAD_HOURS, detect=partial(_detect_bad_hours, max_hours=max_hours))


def validate(
    records: Records, rules: Sequence[Rule] = STANDARD_RULES, keep: Sequence[str] = ()
) -> DataFrame:
    """The findings of any list of rules, a caller's own included, as one plan."""
    if not rules:
        return literal_table(records.assignments.sparkSession, [], FINDINGS)
    # A rule may run a job to choose its plan, which need not hold up the other rules.
    return union_all(
        run_in_parallel(*(partial(rule.findings, records, keep) for rule in rules))
    )

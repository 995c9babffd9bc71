"""Detectors that return rule violations as typed rows. ``rules`` converts them to findings for the log.

Inputs are not deduplicated: every occurrence of a row counts. Detectors that aggregate or pair
rows compare ``collated`` ids; those that look up a record compare ``normalized`` ids.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    least,
    nullif,
    when,
)

from loadaudit.functions.hours import TOTAL_TYPE, exceeds_cap, parse_hours
from loadaudit.functions.text import (
    cleaned,
    collated,
    is_blank,
    normalized,
    values_differ,
)
from loadaudit.functions.times import is_valid_period
from loadaudit.operators.joins import lookup, many_to_many_join, sparse_lookup
from loadaudit.operators.pairs import self_join_by_key, overlap_join
from loadaudit.operators.sieve import BloomFilter
from loadaudit.schemas import CAP
from loadaudit.sources.campus import Records
from loadaudit.sources.scratch import staged

DEPARTMENT_COLUMNS = ("faculty_department", "course_department")
# The unknown-faculty and department-mismatch checks depend only on these assignment columns.
FACULTY_COURSE_KEY = ("faculty_id", "course_code")


def with_caps(assignments: DataFrame, faculty: DataFrame) -> DataFrame:
    """Add the weekly cap to each assignment, producing one row per matching faculty record."""
    faculty_key = collated("faculty_id")
    caps = faculty.select(faculty_key.alias("_person"), CAP)
    return many_to_many_join(
        assignments.withColumn("_person", faculty_key), (caps, ["_person"])
    ).drop("_person")


def find_overloaded_totals(
    assignments: DataFrame, faculty: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Sum ``hours`` by faculty member, cap and ``group_cols``, and return the totals above the cap.

    Unparseable hours are skipped and negative hours are included. Two faculty records with the same
    id and cap double the hours, as in ``with_caps``, but both sides are aggregated before the join.
    """
    faculty_key = collated("faculty_id").alias("faculty_id")
    totals = assignments.groupBy(faculty_key, *group_cols).agg(
        F.sum(parse_hours()).alias("hours")
    )
    caps = faculty.groupBy(faculty_key, CAP).agg(count("*").alias("records"))
    hours = (col("hours") * col("records")).cast(TOTAL_TYPE).alias("hours")
    # With one total per faculty member there is no skew, and the join reuses the totals' partitioning.
    loads = (
        lookup(totals, caps, "faculty_id")
        if group_cols
        else totals.join(caps, "faculty_id")
    )
    return loads.select("faculty_id", *group_cols, hours, CAP).filter(
        exceeds_cap("hours")
    )


def find_unmatched_rows(df: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return rows whose foreign key is blank (``reason`` is "missing") or not in ``parent`` ("invalid")."""
    join_key = cleaned(key).alias("_key")
    unmatched = lookup(
        df.select("*", join_key), parent.select(join_key), "_key", "anti"
    )
    reason = when(isnull("_key"), "missing").otherwise("invalid")
    return unmatched.withColumn("reason", reason).drop("_key")


def find_unassigned_rows(assignments: DataFrame, faculty: DataFrame) -> DataFrame:
    """Return assignments with no matching faculty record, each with its ``reason``.

    Each distinct id is looked up once, and rows with a known id are not shuffled.
    """
    unmatched_ids = staged(
        find_unmatched_rows(
            assignments.select("faculty_id").distinct(), faculty, "faculty_id"
        )
    )
    return sparse_lookup(assignments, unmatched_ids, ["faculty_id"], nulls_match=True)


def with_departments(
    records: Records, match_as: Callable[[str], Column] = normalized
) -> DataFrame:
    """Add faculty and course departments to each assignment, one row per pair of matching records."""
    faculty_key = match_as("faculty_id").alias("_person")
    course_key = match_as("course_code").alias("_course")
    faculty = records.faculty.select(
        faculty_key, col("department").alias("faculty_department")
    )
    courses = records.courses.select(
        course_key, col("department").alias("course_department")
    )
    keyed = records.assignments.select("*", faculty_key, course_key)
    return many_to_many_join(
        keyed, (faculty, ["_person"]), (courses, ["_course"])
    ).drop("_person", "_course")


def find_raw_mismatches(
    records: Records, match_as: Callable[[str], Column] = normalized
) -> DataFrame:
    """Return the rows of ``with_departments`` whose departments are both present and differ.

    Each distinct faculty-course pair is checked once, and only rows of mismatched pairs are joined.
    """
    pairs = records._replace(
        assignments=records.assignments.select(*FACULTY_COURSE_KEY).distinct()
    )
    mismatched_pairs = staged(
        with_departments(pairs, match_as).filter(values_differ(*DEPARTMENT_COLUMNS))
    )
    candidates, _ = BloomFilter(mismatched_pairs.select(*FACULTY_COURSE_KEY)).split(
        records.assignments, *FACULTY_COURSE_KEY
    )
    return many_to_many_join(candidates, (mismatched_pairs, FACULTY_COURSE_KEY))


def find_mismatches(records: Records) -> DataFrame:
    """Return department mismatches with normalized departments, excluding allowlisted pairs."""
    mismatches = find_raw_mismatches(records).withColumns(
        {name: normalized(name) for name in DEPARTMENT_COLUMNS}
    )
    if records.allowlist is None:
        return mismatches
    return lookup(
        mismatches, get_allowed_pairs(records.allowlist), DEPARTMENT_COLUMNS, "anti"
    )


def get_allowed_pairs(allowlist: DataFrame) -> DataFrame:
    """Return the distinct allowed pairs: faculty of the first department may teach courses of the second."""
    return (
        allowlist.select(*(cleaned(name).alias(name) for name in DEPARTMENT_COLUMNS))
        .dropna()
        .distinct()
    )


def count_rows_per_section(assignments: DataFrame) -> DataFrame:
    """Return the ``row_count`` for each section id, including null."""
    section_key = collated("section_id").alias("section_id")
    return assignments.groupBy(section_key).agg(count("*").alias("row_count"))


def has_person_and_period() -> Column:
    """Check that an assignment has a non-blank faculty id and a valid period. Never null."""
    return ~is_blank("faculty_id") & is_valid_period()


def select_valid_intervals(assignments: DataFrame) -> DataFrame:
    """Select the section id, faculty id and period of assignments that can be checked for overlaps."""
    valid_df = assignments.filter(has_person_and_period())
    return valid_df.select("section_id", "faculty_id", "start_date", "end_date")


def get_booked_periods(assignments: DataFrame) -> DataFrame:
    """Return valid intervals in the schema that the period operators expect, keyed by ``person``."""
    return (
        select_valid_intervals(assignments)
        .filter(isnotnull("section_id"))
        .select(
            collated("faculty_id").alias("person"),
            collated("section_id").alias("id"),
            col("start_date").alias("start"),
            col("end_date").alias("end"),
            col("section_id").alias("section"),
            "faculty_id",
        )
    )


def section_pairs(assignments: DataFrame) -> DataFrame:
    """Return each pair of a faculty member's sections once. Output is quadratic in sections per person."""
    is_ordered = col("a_id") < col("b_id")
    return _restore_raw_ids(
        self_join_by_key(
            _get_compact_periods(assignments), ["person"], is_ordered, apart="id"
        )
    )


def find_overlapping_pairs(assignments: DataFrame) -> DataFrame:
    """Return each pair of a faculty member's overlapping sections, with the overlap interval.

    Back-to-back sections do not count as overlapping, and neither do two rows of the same section.
    """
    periods = _get_compact_periods(assignments)
    pairs = overlap_join(
        periods, periods, ["person"], col("a_id") < col("b_id"), apart="id"
    )
    return _restore_raw_ids(pairs).withColumns(
        {
            "overlap_start": greatest("a_start", "b_start"),
            "overlap_end": least("a_end", "b_end"),
        }
    )


def _get_compact_periods(assignments: DataFrame) -> DataFrame:
    """Return booked periods with each raw id set to null where it equals the collated id."""
    raw_ids = {name: nullif(name, collated(name)) for name in ("section", "faculty_id")}
    return get_booked_periods(assignments).withColumns(raw_ids)


def _restore_raw_ids(pairs: DataFrame) -> DataFrame:
    pair_cols = [
        f"{side}_{name}" for side in "ab" for name in ("section", "start", "end")
    ]
    raw_ids = {
        f"{side}_section": coalesce(f"{side}_section", f"{side}_id") for side in "ab"
    }
    # ``person`` is never null. Referencing b's id keeps both join sides identical, so they reuse one shuffle.
    faculty_id = coalesce("a_faculty_id", "person", "b_faculty_id").alias("faculty_id")
    return pairs.withColumns(raw_ids).select(faculty_id, *pair_cols)

"""Row-level flags for the rules each assignment violates. The row count is preserved."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    nullif,
    sort_array,
    struct,
    when,
)

from loadaudit.functions.hours import hours_in_range, parse_hours
from loadaudit.functions.text import cleaned, collated, is_blank, normalized
from loadaudit.operators.groups import mark_surplus
from loadaudit.operators.joins import lookup, sparse_lookup
from loadaudit.operators.periods import mark_overlaps
from loadaudit.operators.sieve import split_possible_duplicates
from loadaudit.schemas import ASSIGNMENTS
from loadaudit.sources.campus import Records
from loadaudit.sources.scratch import staged
from loadaudit.validation import detectors, rules

# Maps each flag column to its rule.
FLAGS = {
    "overload": rules.OVERLOAD,
    "unassigned": rules.UNASSIGNED,
    "department_mismatch": rules.DEPARTMENT_MISMATCH,
    "duplicate_section": rules.DUPLICATE_SECTION,
    "time_overlap": rules.TIME_OVERLAP,
    "bad_hours": rules.BAD_HOURS,
}
ROW_FLAGS = tuple(flag for flag, rule in FLAGS.items() if rule in rules.ROW_RULES)

# Deduplication order: a section's first row is canonical. It uses only column values, so it is deterministic.
ROW_ORDER = (*ASSIGNMENTS.columns[1:], "section_id")

_ANY_PAIR_DIFFERS = "_home.low != _host.high OR _home.high != _host.low"
_ANY_PAIR_IS_FORBIDDEN = """
    exists(_home, home -> exists(_host, host ->
        home.name != host.name AND NOT array_contains(home.admitted_to, host.name)
    ))
"""


def is_clean(flags: Iterable[str]) -> Column:
    """Return a predicate that is true when none of the flags is set.

    A single expression stops Spark from pushing down each condition and re-parsing the hours for each.
    """
    return ~greatest(*flags)


def flag_row_rules(records: Records) -> DataFrame:
    """Add parsed ``hours`` and the flags ``unassigned``, ``department_mismatch``, ``bad_hours``.

    A faculty member or course with multiple records is a mismatch if any record mismatches. Assignments
    are scanned several times, but the shuffle is mostly limited to rows with an invalid faculty ID or
    a department mismatch.
    """
    assignments = records.assignments
    invalid_pairs = staged(_find_invalid_faculty_course_pairs(records))
    keyed = assignments.select("*", *_faculty_course_join_keys())
    flagged = sparse_lookup(
        keyed, invalid_pairs, ["_person", "_course"], "left", nulls_match=True
    ).select(
        *assignments.columns,
        parse_hours().alias("hours"),
        coalesce("_unassigned", lit(False)).alias("unassigned"),
        coalesce("_mismatch", lit(False)).alias("department_mismatch"),
    )
    return flagged.withColumn("bad_hours", ~hours_in_range("hours"))


def _faculty_course_join_keys() -> tuple[Column, Column]:
    """Return the normalized join keys ``_person`` and ``_course``."""
    return normalized("faculty_id").alias("_person"), normalized("course_code").alias(
        "_course"
    )


def _find_invalid_faculty_course_pairs(records: Records) -> DataFrame:
    """Return the distinct (``_person``, ``_course``) pairs flagged ``_unassigned`` or ``_mismatch``."""
    faculty_key, course_key = _faculty_course_join_keys()
    if records.allowlist is None:
        faculty = _get_department_bounds(records.faculty, faculty_key)
        courses = _get_department_bounds(records.courses, course_key)
        mismatch_sql = _ANY_PAIR_DIFFERS
    else:
        allowlist_departments = _get_allowlist_departments(records.allowlist)
        faculty = _get_representative_departments(
            records.faculty, faculty_key, allowlist_departments
        )
        courses = _get_representative_departments(
            records.courses, course_key, allowlist_departments
        )
        mismatch_sql = _ANY_PAIR_IS_FORBIDDEN
    return (
        records.assignments.select(faculty_key, course_key)
        .distinct()
        .transform(lookup, faculty.toDF("_person", "_home"), "_person", "left")
        .transform(lookup, courses.toDF("_course", "_host"), "_course", "left")
        .select(
            "_person",
            "_course",
            (is_blank("_person") | isnull("_home")).alias("_unassigned"),
            expr(mismatch_sql).alias("_mismatch"),
        )
        .filter("_unassigned OR _mismatch")
    )


def _get_department_bounds(df: DataFrame, key: Column) -> DataFrame:
    """Return the min and max department per key. These match if and only if all its departments do."""
    department = cleaned("department")
    return df.groupBy(key).agg(
        struct(F.min(department).alias("low"), F.max(department).alias("high"))
    )


def _get_allowlist_departments(allowlist: DataFrame) -> DataFrame:
    """Return each department ``name`` on either side of the allowlist, with its ``admitted_to`` hosts."""
    pairs = detectors.get_allowed_pairs(allowlist).toDF("name", "host")
    both_sides = pairs.unionByName(
        pairs.select(col("host").alias("name")), allowMissingColumns=True
    )
    return both_sides.groupBy("name").agg(
        sort_array(collect_list("host")).alias("admitted_to")
    )


def _get_representative_departments(
    df: DataFrame, key: Column, allowlist_departments: DataFrame
) -> DataFrame:
    """Collect each key's allowlisted departments, plus the min and max of the rest.

    This keeps the array size bounded by the size of the allowlist.
    """
    joined = lookup(
        df.select(key, cleaned("department")).toDF("key", "name"),
        allowlist_departments,
        "name",
        "left",
    )
    department = struct("name", coalesce("admitted_to", array()).alias("admitted_to"))
    unlisted = when(isnull("admitted_to") & isnotnull("name"), department)
    unlisted_bounds = array_compact(array(F.min(unlisted), F.max(unlisted)))
    allowlisted = collect_set(when(isnotnull("admitted_to"), department))
    return joined.groupBy("key").agg(concat(allowlisted, unlisted_bounds))


def flag_duplicates(assignments: DataFrame) -> DataFrame:
    """Flag all but the first row per section as ``duplicate_section``. Blank IDs count as one section."""
    candidates, unique_rows = split_possible_duplicates(
        assignments, cleaned("section_id")
    )
    flagged = mark_surplus(
        candidates, cleaned("section_id"), ROW_ORDER, "duplicate_section"
    )
    return staged(flagged).unionByName(
        unique_rows.withColumn("duplicate_section", lit(False))
    )


def _flag_overloads_and_overlaps(df: DataFrame, records: Records) -> DataFrame:
    """Add the ``overload`` and ``time_overlap`` flags. Both rows of an overlapping pair are flagged."""
    overloaded = (
        detectors.find_overloaded_totals(records.assignments, records.faculty)
        .select(col("faculty_id").alias("person"), lit(True).alias("overload"))
        .distinct()
    )
    keyed = df.withColumn("person", collated("faculty_id"))
    is_comparable = detectors.has_person_and_period() & isnotnull("section_id")
    # Every row is shuffled and sorted, so keep a raw ID only when it differs from its collated form.
    id_columns = {"faculty_id": "person", "section_id": "id"}
    intervals = (
        keyed.filter(is_comparable)
        .withColumns(
            {
                "id": collated("section_id"),
                "start": col("start_date"),
                "end": col("end_date"),
            }
        )
        .withColumns(
            {
                raw_col: nullif(raw_col, key_col)
                for raw_col, key_col in id_columns.items()
            }
        )
        .drop("start_date", "end_date")
    )
    flagged_intervals = (
        mark_overlaps(intervals, ["person"], "time_overlap", overloaded)
        .withColumns(
            {
                raw_col: coalesce(raw_col, key_col)
                for raw_col, key_col in id_columns.items()
            }
        )
        .withColumnsRenamed({"start": "start_date", "end": "end_date"})
    )
    remaining_rows = lookup(keyed.filter(~is_comparable), overloaded, "person", "left")
    flags = ["overload", "time_overlap"]
    flagged = flagged_intervals.unionByName(remaining_rows, allowMissingColumns=True)
    return flagged.select(*df.columns, *flags).fillna(False, flags)


def flag_all_rules(records: Records) -> DataFrame:
    """Return the assignments with one boolean column per entry in ``FLAGS``."""
    flagged = flag_row_rules(
        records._replace(assignments=flag_duplicates(records.assignments))
    )
    # This step shuffles every row, so it runs after the steps that scan their input several times.
    return _flag_overloads_and_overlaps(flagged, records).select(
        *records.assignments.columns, *FLAGS
    )


def tag_assignments(records: Records) -> DataFrame:
    """Return the assignments with a ``rules`` array of violated rule names, sorted alphabetically."""
    sorted_flags = sorted((rule.name, flag) for flag, rule in FLAGS.items())
    tags = array_compact(array(*(when(col(flag), name) for name, flag in sorted_flags)))
    return flag_all_rules(records).select(
        *records.assignments.columns, tags.alias("rules")
    )


def tags_to_flags(tagged: DataFrame) -> DataFrame:
    """Restore the boolean flag columns from the ``rules`` array produced by ``tag_assignments``."""
    return tagged.withColumns(
        {flag: array_contains("rules", rule.name) for flag, rule in FLAGS.items()}
    )

"""Curate assignments to one valid row per section, with a reason for each rejected row.

Overloads and overlaps are retained because reports must show them. Rows with unknown courses or
invalid dates are also retained, since neither invalidates a section's hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when

from loadaudit.functions.hours import total_hours
from loadaudit.functions.text import cleaned, is_blank, normalized
from loadaudit.operators.groups import first_per_key
from loadaudit.operators.sieve import split_possible_duplicates
from loadaudit.schemas import ASSIGNMENTS
from loadaudit.sources.campus import Records
from loadaudit.validation.flags import (
    FLAGS,
    ROW_FLAGS,
    ROW_ORDER,
    flag_duplicates,
    flag_row_rules,
    is_clean,
)

KEPT = "Kept"
# In priority order: the first flag set on a row determines its rejection reason.
_EXCLUDING_FLAGS = (
    "duplicate_section",
    "unassigned",
    "department_mismatch",
    "bad_hours",
)


def flag_sections(records: Records) -> DataFrame:
    """Keep the first row per non-blank section ID and add the flags from ``flag_row_rules``."""
    non_blank_df = records.assignments.filter(~is_blank("section_id"))
    keyed_df = non_blank_df.withColumn("section_id", normalized("section_id"))
    candidates_df, unique_df = split_possible_duplicates(keyed_df, col("section_id"))
    deduped_df = first_per_key(candidates_df, ["section_id"], ROW_ORDER).unionByName(
        unique_df
    )
    return flag_row_rules(records._replace(assignments=deduped_df))


def valid_sections(flagged_df: DataFrame) -> DataFrame:
    """Return sections that pass all row-level rules, in the curated schema."""
    return to_curated_schema(flagged_df.filter(is_clean(ROW_FLAGS)))


def curate_sections(records: Records) -> DataFrame:
    """Return each section's first row if it has a known faculty member and valid department and hours."""
    return valid_sections(flag_sections(records))


def to_curated_schema(flagged_df: DataFrame) -> DataFrame:
    """Select the curated columns: cleaned IDs and term, parsed hours, and the rest unchanged."""
    label_cols = ("section_id", "faculty_id", "course_code", "term")
    passthrough_cols = ("meeting_pattern", "hours", "start_date", "end_date")
    return flagged_df.select(
        *(cleaned(name).alias(name) for name in label_cols), *passthrough_cols
    )


def with_curation_outcome(records: Records) -> DataFrame:
    """Return every assignment row with its parsed ``hours`` and curation ``outcome``.

    Rows with outcome ``KEPT`` correspond to the output of ``curate_sections``.
    """
    outcome = when(is_blank("section_id"), "MissingSectionID")
    for flag in _EXCLUDING_FLAGS:
        outcome = outcome.when(col(flag), FLAGS[flag].name)
    flagged_df = flag_row_rules(
        records._replace(assignments=flag_duplicates(records.assignments))
    )
    return flagged_df.select(
        *ASSIGNMENTS.columns, "hours", outcome.otherwise(KEPT).alias("outcome")
    )


def reconcile(outcomes_df: DataFrame) -> DataFrame:
    """Aggregate row counts and parsed hours by term and outcome. Totals match the raw table."""
    return outcomes_df.groupBy(cleaned("term").alias("term"), "outcome").agg(
        count("*").alias("row_count"), total_hours().alias("hours")
    )

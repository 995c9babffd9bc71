"""Writes for the curated tables and the quarantine tables of rejected slots and assignments.

Writes are returned uncommitted so a caller can replace one table or all four in a single commit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from loadaudit import schemas
from loadaudit.curation.availability import validate_slots, merge_slots
from loadaudit.curation.dimensions import curate_courses, curate_faculty, upsert_faculty
from loadaudit.curation.sections import KEPT, to_curated_schema, with_curation_outcome
from loadaudit.sources.campus import Records
from loadaudit.sources.scratch import checkpoint
from loadaudit.sources.store import Replace, Store, Write, has_enough_rows_per_file

# Subdirectory of the job's output that holds these tables.
STORE = "curated"

FACULTY = "curated_faculty"
COURSES = "curated_courses"
AVAILABILITY = "curated_availability"
SECTIONS = "curated_assignments"
AVAILABILITY_QUARANTINE = "quarantined_availability"
SECTIONS_QUARANTINE = "quarantined_assignments"


def faculty_writes(faculty_df: DataFrame) -> list[Write]:
    """Build the write for the deduplicated faculty table."""
    return [Replace(FACULTY, curate_faculty(faculty_df, sieved=True))]


def course_writes(courses_df: DataFrame) -> list[Write]:
    """Build the write for the deduplicated courses table."""
    return [Replace(COURSES, curate_courses(courses_df))]


def availability_writes(
    availability_df: DataFrame, faculty_df: DataFrame
) -> list[Write]:
    """Build the writes for merged slots and for quarantined raw rows with their rejection reasons."""
    validated_df = validate_slots(availability_df, faculty_df)
    invalid_df = validated_df.filter(isnotnull("reason")).select(
        *schemas.AVAILABILITY.columns, "reason"
    )
    return [
        Replace(AVAILABILITY, merge_slots(validated_df)),
        Replace(AVAILABILITY_QUARANTINE, invalid_df),
    ]


def section_writes(records: Records) -> list[Write]:
    """Build the section and quarantine writes. Sections are partitioned by term for partition pruning."""
    outcomes_df = checkpoint(with_curation_outcome(records))
    outcome = col("outcome")
    valid_df = outcomes_df.filter(outcome == KEPT)
    rejected_df = outcomes_df.filter(outcome != KEPT)
    sections_df = to_curated_schema(valid_df)
    sort_col = "section_id" if has_enough_rows_per_file(sections_df, "term") else None
    return [
        Replace(SECTIONS, sections_df, folders_by="term", in_order_of=sort_col),
        Replace(
            SECTIONS_QUARANTINE,
            rejected_df.drop("hours").withColumnRenamed("outcome", "reason"),
        ),
    ]


def record_writes(records: Records) -> list[Write]:
    """Build the writes for faculty, courses and sections."""
    return [
        *faculty_writes(records.faculty),
        *course_writes(records.courses),
        *section_writes(records),
    ]


def all_writes(records: Records, availability_df: DataFrame) -> list[Write]:
    return [
        *record_writes(records),
        *availability_writes(availability_df, records.faculty),
    ]


def apply_faculty_deliveries(store: Store, updates_df: DataFrame) -> DataFrame:
    """Upsert records into the stored faculty table and return all rows with their ``action``."""
    merged_df = checkpoint(upsert_faculty(store.read(FACULTY), updates_df))
    store.commit(Replace(FACULTY, merged_df.drop("action")))
    return merged_df

"""Incremental revalidation of pending edits, without validating the whole table twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from loadaudit.curation.changes import (
    filter_edited_rows,
    get_upserted_rows,
    filter_unedited_rows,
)
from loadaudit.frames import run_in_parallel
from loadaudit.functions.text import collated
from loadaudit.operators.joins import lookup
from loadaudit.schemas import ASSIGNMENTS
from loadaudit.sources.campus import Records
from loadaudit.sources.scratch import checkpoint
from loadaudit.validation import rules

_SECTION_RULES = (rules.DEPARTMENT_MISMATCH, rules.DUPLICATE_SECTION)
_PERSON_RULES = (rules.OVERLOAD, rules.UNASSIGNED, rules.TIME_OVERLAP)
_PERSON_RULE_COLUMNS = (
    "section_id",
    "faculty_id",
    "scheduled_hours_per_week",
    "start_date",
    "end_date",
)


def diff_findings(records: Records, changes: DataFrame) -> DataFrame:
    """Return the standard-rule findings whose counts change once the edits are applied.

    Edits replace whole sections, so section-level findings depend only on the removed and added
    rows. Person-level findings also depend on the unchanged rows with the same person ID, even if
    that ID is null.
    """
    removed, added = run_in_parallel(
        lambda: checkpoint(filter_edited_rows(records.assignments, changes)),
        lambda: checkpoint(get_upserted_rows(changes).select(*ASSIGNMENTS.columns)),
    )
    person_key = collated("faculty_id").alias("_person")
    affected_people = removed.unionByName(added).select(person_key)
    unchanged = filter_unedited_rows(records.assignments, changes).select(
        *_PERSON_RULE_COLUMNS, person_key
    )
    related_rows = checkpoint(
        lookup(unchanged, affected_people, "_person", "semi", nulls_match=True).drop(
            "_person"
        )
    )

    def compute_findings(edited: DataFrame, is_after: bool) -> DataFrame:
        section_findings = rules.validate(
            records._replace(assignments=edited), _SECTION_RULES
        )
        person_records = records._replace(
            assignments=edited.select(*related_rows.columns).unionByName(related_rows)
        )
        findings = section_findings.unionByName(
            rules.validate(person_records, _PERSON_RULES)
        )
        return findings.withColumn("is_after", lit(is_after))

    return (
        compute_findings(removed, is_after=False)
        .unionByName(compute_findings(added, is_after=True))
        .groupBy("rule_name", "row_key", "details")
        .agg(
            count_if(~col("is_after")).alias("before_count"),
            count_if("is_after").alias("after_count"),
        )
        .filter("before_count != after_count")
    )

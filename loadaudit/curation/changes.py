"""Apply the registrar's change data capture (CDC) records to assignments.

Each change is a full-row upsert or a delete for one section. Only the latest change per section
applies, by ``changed_at`` and then ``change_id``, so merges are idempotent and order-independent.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, isnotnull, lit

from loadaudit.functions.text import cleaned, is_blank, normalized
from loadaudit.operators.groups import first_per_key
from loadaudit.operators.joins import sparse_lookup
from loadaudit.operators.ordered import MIN, OrderedGroups
from loadaudit.operators.sieve import BloomFilter
from loadaudit.schemas import ASSIGNMENTS, CHANGES
from loadaudit.sources.buckets import BucketedTable
from loadaudit.sources.scratch import checkpoint, staged
from loadaudit.sources.store import Append, Clear, Store

DELETE = "delete"


def latest_edits(changes_df: DataFrame) -> DataFrame:
    """Return the latest change per section, ignoring changes without a section ID."""
    keyed_df = changes_df.withColumn("_section", cleaned("section_id")).filter(
        isnotnull("_section")
    )
    newest_first = [desc("changed_at"), desc("change_id")]
    return first_per_key(keyed_df, ["_section"], newest_first).drop("_section")


def get_upserted_rows(changes_df: DataFrame) -> DataFrame:
    """Return the assignment row and ``change_id`` for each section whose latest change is an upsert."""
    upserts_df = latest_edits(changes_df).filter(col("op") != DELETE)
    return upserts_df.select(*ASSIGNMENTS.columns, "change_id")


def filter_edited_rows(df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Return rows whose section has a change record."""
    return _join_changed_sections(df, changes_df, "semi")


def filter_unedited_rows(df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Return rows whose section has no change record, including rows without a section ID."""
    return _join_changed_sections(df, changes_df, "anti")


def _join_changed_sections(df: DataFrame, changes_df: DataFrame, how: str) -> DataFrame:
    join_key = cleaned("section_id").alias("_section")
    joined_df = sparse_lookup(
        df.select("*", join_key), changes_df.select(join_key), ["_section"], how
    )
    return joined_df.drop("_section")


def merge_changes(assignments_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Apply changes to assignments, tagging each upserted row with its latest ``change_id``."""
    unchanged_df = filter_unedited_rows(assignments_df, changes_df)
    return unchanged_df.unionByName(
        get_upserted_rows(changes_df), allowMissingColumns=True
    )


def section_history(changes_df: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: one version per upsert, valid until the section's next upsert or delete."""
    attribute_cols = ("faculty_id", "course_code", "term", "scheduled_hours_per_week")
    deduped_df = (
        changes_df.filter(~is_blank("section_id"))
        .withColumn("section_id", normalized("section_id"))
        .select("change_id", "section_id", *attribute_cols, "changed_at", "op")
        .distinct()
    )
    return (
        OrderedGroups.of(
            checkpoint(deduped_df), ["section_id"], ["changed_at", "change_id"]
        )
        .after("valid_to", MIN, "changed_at")
        .rows()
        .filter(col("op") != DELETE)
        .withColumnRenamed("changed_at", "valid_from")
        .drop("op")
    )


class MergeResult(NamedTuple):
    """Pending writes for a merge, with the rows it removes (``going``) and adds (``coming``)."""

    rewrites: list[Append]
    quarantine: Append
    going: DataFrame
    coming: DataFrame


class AssignmentTable:
    """A persisted assignments table that supports incremental merges.

    The latest change per section is stored alongside the rows, including delete tombstones, so a
    late-arriving change cannot overwrite a newer one. Both tables are bucketed by section, and a
    merge reads and rewrites only the affected buckets.
    """

    ROWS = "assignments"
    EDITS = "merged_edits"
    QUARANTINE = "quarantined_edits"

    def __init__(self, store: Store):
        self.store = store
        self._rows = BucketedTable(store, self.ROWS, cleaned("section_id"))
        self._edits = BucketedTable(store, self.EDITS, cleaned("section_id"))

    def create(self, assignments_df: DataFrame) -> None:
        """Create the table from the initial assignments if it does not exist."""
        if self.ROWS not in self.store:
            self.store.commit(
                self._rows.appending(
                    assignments_df.withColumn("change_id", lit(None).cast("long"))
                ),
                *(
                    Clear(name, CHANGES.schema)
                    for name in (self.EDITS, self.QUARANTINE)
                ),
            )

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        return self.store.read(self.ROWS)

    def quarantined(self) -> DataFrame:
        """Return the distinct changes quarantined for a missing section ID."""
        return self.store.read(self.QUARANTINE).distinct()

    def merge(self, changes_df: DataFrame) -> None:
        """Apply the changes in a single commit."""
        result = self.merging(changes_df)
        self.store.commit(*result.rewrites, result.quarantine)

    def merging(self, changes_df: DataFrame) -> MergeResult:
        """Prepare a merge without committing it, so the caller can add other writes to the commit."""
        buckets = self._rows.buckets_of(changes_df)
        current_df = self._rows.read(buckets)
        latest_df = staged(
            latest_edits(self._edits.read(buckets).unionByName(changes_df))
        )
        key = cleaned("section_id")
        candidates_df, unchanged_df = BloomFilter(
            latest_df.select(key.alias("section"))
        ).split(current_df, key)
        return MergeResult(
            [
                self._rows.rewriting(
                    buckets, unchanged_df, merge_changes(candidates_df, latest_df)
                ),
                self._edits.replacing(buckets, latest_df),
            ],
            Append(self.QUARANTINE, changes_df.filter(is_blank("section_id"))),
            going=filter_edited_rows(current_df, changes_df),
            coming=get_upserted_rows(filter_edited_rows(latest_df, changes_df)),
        )

"""Streaming merge of the registrar's change data capture (CDC) feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from loadaudit.curation.changes import AssignmentTable
from loadaudit.functions.hours import total_hours
from loadaudit.reports.loads import parse_assignment_hours
from loadaudit.sources.scratch import staged
from loadaudit.sources.store import Write
from loadaudit.streaming.job import MergeOnReadTable, StreamJob


class LiveLoads(StreamJob):
    """Merges a change stream into a stored copy of the assignments and tracks load per person and term.

    Each micro-batch rewrites the buckets of the changed sections and updates the loads with the
    delta between added and removed rows. ``assignments`` seeds the table on the first run.
    """

    def __init__(self, spark: SparkSession, location: str, assignments: DataFrame):
        super().__init__(spark, location)
        self.assignments = AssignmentTable(self.store)
        self.assignments.create(assignments)
        self._loads = MergeOnReadTable(self.store, "loads", _sum_load_deltas)
        if self._loads.name not in self.store:
            self.store.commit(
                self._loads.write(
                    _sum_load_deltas(_to_signed_deltas(self.assignments.read(), 1))
                )
            )

    def writes(self, batch: DataFrame, batch_id: int) -> Sequence[Write]:
        merge = self.assignments.merging(staged(batch))
        deltas = _sum_load_deltas(
            _to_signed_deltas(merge.going, -1).unionByName(
                _to_signed_deltas(merge.coming, 1)
            )
        )
        return [
            *merge.rewrites,
            self.compacting(merge.quarantine, batch_id),
            self._loads.write(deltas),
        ]

    def read(self) -> DataFrame:
        """Return the row count and hours for each person and term with at least one assignment."""
        return self._loads.read()


def _to_signed_deltas(assignments: DataFrame, sign: int) -> DataFrame:
    parsed = parse_assignment_hours(assignments)
    return parsed.withColumns({"row_count": lit(sign), "hours": col("hours") * sign})


def _sum_load_deltas(loads: DataFrame) -> DataFrame:
    return (
        loads.groupBy("faculty_id", "term")
        .agg(F.sum("row_count").alias("row_count"), total_hours().alias("hours"))
        .filter("row_count != 0 OR hours != 0")
    )

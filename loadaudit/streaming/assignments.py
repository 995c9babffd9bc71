"""Streaming jobs that apply the validation rules to assignments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit

from loadaudit.functions.hours import exceeds_cap
from loadaudit.operators.joins import lookup
from loadaudit.operators.pairs import overlap_join
from loadaudit.reports.loads import parse_assignment_hours
from loadaudit.schemas import CAP
from loadaudit.sources.buckets import BucketedTable
from loadaudit.sources.campus import Records
from loadaudit.sources.scratch import staged
from loadaudit.sources.store import Append, Write
from loadaudit.streaming.job import AggregateJob, StreamJob
from loadaudit.validation.detectors import get_booked_periods, count_rows_per_section
from loadaudit.validation.rules import ROW_RULES, validate


class RowFindings(StreamJob):
    """Stateless job that applies the row-level rules against static faculty and course tables."""

    table = "findings"

    def __init__(
        self, spark: SparkSession, location: str, faculty: DataFrame, courses: DataFrame
    ):
        super().__init__(spark, location)
        self._faculty, self._courses = faculty, courses

    def writes(self, batch: DataFrame, batch_id: int) -> Sequence[Write]:
        findings = validate(Records(batch, self._faculty, self._courses), ROW_RULES)
        return [self.compacting(Append(self.table, findings), batch_id)]

    def read(self) -> DataFrame:
        return self.store.read(self.table)


class TermOverloads(AggregateJob):
    """Tracks faculty who exceed their hours cap in a term. State is one total per person and term."""

    table = "overloads"
    keys = ("faculty_id", "term")

    def __init__(self, spark: SparkSession, location: str, people: DataFrame):
        super().__init__(spark, location)
        self._caps = people.select("faculty_id", CAP)

    def transform(self, assignments: DataFrame) -> DataFrame:
        totals = (
            parse_assignment_hours(assignments)
            .groupBy(*self.keys)
            .agg(
                F.sum("hours").alias("hours"),
                F.sum(greatest("hours", lit(0))).alias("ceiling"),
            )
        )
        # Negative hours can bring a total back under the cap, and that update must be emitted too.
        # A total whose positive hours alone are within the cap was never reported as an overload.
        return (
            lookup(totals, self._caps, "faculty_id")
            .filter(exceeds_cap("ceiling"))
            .drop("ceiling")
        )

    def read(self) -> DataFrame:
        return super().read().filter(exceeds_cap("hours"))


class DuplicateSections(AggregateJob):
    """Tracks duplicate section ids, however far apart they arrive. State is one count per id."""

    table = "duplicates"
    keys = ("section_id",)

    def transform(self, assignments: DataFrame) -> DataFrame:
        return count_rows_per_section(assignments).filter("row_count > 1")


class DoubleBookings(StreamJob):
    """Records each pair of a faculty member's overlapping sections once, when the second arrives.

    Past periods are kept in a table rather than the state store. Streaming state keeps each key on
    one task, whereas ``overlap_join`` can spread a skewed key across the cluster. Periods and pairs
    are bucketed by ``faculty_id``, and a micro-batch reads only the buckets for its own ids.
    """

    PERIODS = "periods"
    PAIRS = "double_bookings"

    def transform(self, assignments: DataFrame) -> DataFrame:
        periods = get_booked_periods(assignments)
        return periods.select(col("person").alias("faculty_id"), "id", "start", "end")

    def writes(self, batch: DataFrame, batch_id: int) -> Sequence[Write]:
        incoming = staged(batch.distinct())
        periods_table = BucketedTable(self.store, self.PERIODS, col("faculty_id"))
        pairs_table = BucketedTable(self.store, self.PAIRS, col("faculty_id"))
        if self.PERIODS not in self.store:
            return [
                periods_table.appending(incoming),
                pairs_table.appending(self._pairs(incoming, incoming)),
            ]
        buckets = periods_table.buckets_of(incoming)
        existing_periods = lookup(
            periods_table.read(buckets), incoming, "faculty_id", "semi"
        )
        existing_pairs = lookup(
            pairs_table.read(buckets), incoming, "faculty_id", "semi"
        )
        pairs = self._pairs(incoming, staged(existing_periods.unionByName(incoming)))
        return [
            periods_table.appending(incoming),
            pairs_table.appending(lookup(pairs, existing_pairs, pairs.columns, "anti")),
        ]

    def read(self) -> DataFrame:
        return self.store.read(self.PAIRS)

    @staticmethod
    def _pairs(incoming: DataFrame, candidates: DataFrame) -> DataFrame:
        overlaps = overlap_join(
            incoming, candidates, ["faculty_id"], lit(True), apart="id"
        )
        min_id = least("a_id", "b_id")
        max_id = greatest("a_id", "b_id")
        return overlaps.select(
            "faculty_id", min_id.alias("a_section"), max_id.alias("b_section")
        ).distinct()

"""Streaming metrics over the issue log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull

from loadaudit.issues.reports import weekly_counts
from loadaudit.operators.joins import lookup
from loadaudit.sources.buckets import BucketedTable
from loadaudit.sources.scratch import staged
from loadaudit.sources.store import Append, Write
from loadaudit.streaming.job import AggregateJob, StreamJob


class WeeklyIssueCounts(AggregateJob):
    """Counts total and open issues per week, rule and severity, including the current week."""

    table = "weekly_counts"
    keys = ("week_start", "rule_name", "severity")

    def transform(self, issues: DataFrame) -> DataFrame:
        return weekly_counts(issues)


class TimelyClosures(StreamJob):
    """Finds close requests made within ``max_delay`` of their issue's detection, in any arrival order.

    Either side can be arbitrarily late, so a stream-stream join could never evict its state and
    would keep all requests for a hot key on one task. Past events are kept in a table instead, and
    a micro-batch reads only the buckets and time range that it could match.
    """

    SEEN = "seen"
    MATCHES = "timely_closures"

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        max_delay: timedelta = timedelta(days=30),
    ):
        super().__init__(spark, location)
        self._within = max_delay

    def transform(self, issues: DataFrame, requests: DataFrame) -> DataFrame:
        """Union both inputs into one event stream. An event with a null ``closure_id`` is a detection."""
        detection_events = issues.select(
            "issue_id", "rule_name", col("detected_on").alias("at")
        )
        request_events = requests.select(
            "closure_id", "issue_id", col("closed_on").alias("at")
        )
        events = request_events.unionByName(detection_events, allowMissingColumns=True)
        return events.filter(isnotnull("issue_id") & isnotnull("at"))

    def writes(self, batch: DataFrame, batch_id: int) -> Sequence[Write]:
        incoming = staged(batch.distinct())
        history = BucketedTable(self.store, self.SEEN, col("issue_id"))
        if self.SEEN not in self.store:
            return [
                history.appending(incoming),
                Append(self.MATCHES, self._match(incoming, incoming)),
            ]

        earliest, latest = (
            incoming.agg(bound).scalar() for bound in (F.min("at"), F.max("at"))
        )
        in_time_range = col("at").between(
            earliest - self._within, latest + self._within
        )
        candidates = history.read(history.buckets_of(incoming)).filter(in_time_range)
        existing = staged(lookup(candidates, incoming, "issue_id", "semi"))
        # A redelivered request is an exact duplicate, so the original falls within the time range.
        new_events = staged(incoming.subtract(existing))
        matches = self._match(new_events, new_events.unionByName(existing)).unionByName(
            self._match(existing, new_events)
        )
        return [
            history.appending(new_events),
            self.compacting(Append(self.MATCHES, matches), batch_id),
        ]

    def read(self) -> DataFrame:
        return self.store.read(self.MATCHES)

    def _match(self, left_events: DataFrame, right_events: DataFrame) -> DataFrame:
        """Join requests in ``left_events`` to detections in ``right_events`` within the allowed delay."""
        requests = left_events.filter(isnotnull("closure_id")).drop("rule_name")
        issues = right_events.filter(isnull("closure_id")).drop("closure_id")
        detected_on = col("detected_on")
        return (
            lookup(requests, issues.withColumnRenamed("at", "detected_on"), "issue_id")
            .filter(col("at").between(detected_on, detected_on + self._within))
            .select(
                "closure_id",
                "issue_id",
                "rule_name",
                detected_on,
                col("at").alias("closed_on"),
            )
        )

"""Base classes for streaming jobs that commit each micro-batch to a store exactly once."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.streaming import StreamingQuery

from loadaudit.frames import literal_table
from loadaudit.operators.groups import first_per_key
from loadaudit.session import STREAM_STATE_DEFAULTS, unless_set
from loadaudit.sources.scratch import short_lived_staging
from loadaudit.sources.store import Append, Replace, Store, Write

logger = logging.getLogger(__name__)

_FOLDERS_PER_MERGE = 4


class StreamJob(ABC):
    """A streaming job whose tables and checkpoint are both stored under ``location``.

    Each micro-batch's writes are committed with its batch id. After a restart, Spark replays the
    in-flight batch, and the id shows whether that batch was already committed.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, location: str):
        self.store = Store(spark, location)

    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame that feeds ``writes``. Defaults to the single input, unchanged."""
        (stream,) = streams
        return stream

    @abstractmethod
    def writes(self, batch: DataFrame, batch_id: int) -> Sequence[Write]:
        """Return the writes to commit for one micro-batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last committed micro-batch."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. ``"1 minute"``), or ``availableNow`` if unset."""
        stream_df = self.transform(*streams)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with unless_set(stream_df.sparkSession, STREAM_STATE_DEFAULTS):
            return (
                stream_df.writeStream.outputMode(self.output_mode)
                .option("checkpointLocation", f"{self.store.location}/checkpoint")
                .foreachBatch(self._store_batch)
                .trigger(**trigger)
                .start()
            )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start(*streams).awaitTermination()
        if "batch_id" not in self.store.notes:
            # No data has arrived yet. Commit an empty batch with id -1 to create the tables.
            self._store_batch(
                literal_table(self.store.spark, [], self.transform(*streams).schema), -1
            )
        return self.read()

    def compacting(self, write: Append, batch_id: int) -> Append:
        """Extend an append to also compact the table's newest directories when compaction is due.

        Compaction is tiered: four similarly sized directories merge into one. After n batches a table
        has at most 3 log4(n) directories, and no row has been rewritten more than log4(n) times.
        """
        num_to_compact, batch_count = 0, batch_id + 1
        while batch_count and batch_count % _FOLDERS_PER_MERGE == 0:
            num_to_compact = num_to_compact + _FOLDERS_PER_MERGE - 1
            batch_count = batch_count // _FOLDERS_PER_MERGE
        if not (paths := self.store.paths(write.table)[::-1][:num_to_compact]):
            return write
        compacted = self.store.read_folders(write.table, paths).unionByName(write.rows)
        return Append(write.table, compacted, in_place_of=paths)

    def _store_batch(self, batch: DataFrame, batch_id: int) -> None:
        last_committed_id = self.store.notes.get("batch_id")
        if last_committed_id is None or last_committed_id < batch_id:
            with short_lived_staging():
                self.store.commit(*self.writes(batch, batch_id), batch_id=batch_id)
            logger.info("Stored batch %d in %s", batch_id, self.store.location)
        elif last_committed_id == batch_id:
            # Already committed, but the batch must still run for Spark to rebuild its own state.
            batch.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"The checkpoint in {self.store.location} is older than its tables"
            )


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table that appends each micro-batch as a small part and merges the parts on read.

    A batch writes only its changes instead of rewriting the table. Once the table has
    ``max_parts`` parts, the next batch compacts them into one.
    """

    store: Store
    name: str
    combine: Callable[[DataFrame], DataFrame]
    max_parts: int = 16

    def write(self, df: DataFrame) -> Write:
        """Return the write that adds a batch's rows, which must already be merged within the batch."""
        if len(self.store.paths(self.name)) < self.max_parts:
            return Append(self.name, df)
        return Replace(
            self.name, self.combine(self.store.read(self.name).unionByName(df))
        )

    def read(self) -> DataFrame:
        df = self.store.read(self.name)
        return self.combine(df) if len(self.store.paths(self.name)) > 1 else df


class AggregateJob(StreamJob):
    """A job whose ``transform`` aggregates by ``keys``. The result is the latest row for each key."""

    output_mode = "update"
    table: str
    keys: Sequence[str]

    def writes(self, batch: DataFrame, batch_id: int) -> Sequence[Write]:
        return [
            self._totals.write(batch.withColumn("batch_id", lit(batch_id).cast("long")))
        ]

    def read(self) -> DataFrame:
        return self._totals.read().drop("batch_id")

    @property
    def _totals(self) -> MergeOnReadTable:
        def get_latest_per_key(df: DataFrame) -> DataFrame:
            return first_per_key(df, self.keys, [desc("batch_id")])

        return MergeOnReadTable(self.store, self.table, get_latest_per_key)

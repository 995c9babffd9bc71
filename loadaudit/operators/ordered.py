"""Running aggregates over ordered groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    isnotnull,
    least,
    spark_partition_id,
)

from loadaudit.functions.text import as_column
from loadaudit.operators.groups import find_hot_keys
from loadaudit.operators.joins import lookup
from loadaudit.session import SORT_ROWS, shuffle_partitions, threshold
from loadaudit.sources.scratch import checkpoint


class Aggregator(NamedTuple):
    """An aggregate function and a null-safe function that merges two partial results."""

    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


SUM = Aggregator(F.sum, lambda left, right: coalesce(left + right, left, right))
MIN = Aggregator(F.min, least)
MAX = Aggregator(F.max, greatest)


@dataclass(frozen=True)
class OrderedGroups:
    """Builds running aggregates over rows grouped by ``keys`` and sorted by ``order``.

    Regular groups use a plain window. A group too large for one task is range-partitioned into
    consecutive slices. Each slice is windowed separately and combined with the aggregate of the
    preceding slices. The order of rows that tie on ``order`` is undefined.
    """

    keys: Sequence[str]
    order: Sequence[str]
    ordinary: DataFrame
    sliced: DataFrame | None

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Eagerly detect and slice hot groups. ``rows`` is reread, so checkpoint expensive plans."""
        spark = rows.sparkSession
        hot_keys = find_hot_keys(rows, keys, threshold(spark, SORT_ROWS))
        if hot_keys is None:
            return cls(keys, order, rows, None)
        regular_rows, hot_rows = hot_keys.split(rows)
        # Break ties on the input partition ID so that long runs of equal rows are also split.
        sliced_rows = (
            hot_rows.withColumn("_slice", spark_partition_id())
            .repartitionByRange(shuffle_partitions(spark), *keys, *order, "_slice")
            .withColumn("_slice", spark_partition_id())
        )
        return cls(keys, order, regular_rows, checkpoint(sliced_rows))

    def before(
        self, output_col: str, aggregator: Aggregator, value: Column | str
    ) -> OrderedGroups:
        """Add the aggregate of ``value`` over the group's preceding rows, or null if there are none."""
        return self._running(output_col, aggregator, value, asc, -1)

    def through(
        self, output_col: str, aggregator: Aggregator, value: Column | str
    ) -> OrderedGroups:
        """Add the aggregate of ``value`` over the group's preceding rows and the current row."""
        return self._running(output_col, aggregator, value, asc, 0)

    def after(
        self, output_col: str, aggregator: Aggregator, value: Column | str
    ) -> OrderedGroups:
        """Add the aggregate of ``value`` over the group's following rows, or null if there are none."""
        return self._running(output_col, aggregator, value, desc, -1)

    def rows(self, group_attrs: DataFrame | None = None) -> DataFrame:
        """Return all rows with their running aggregates, optionally left joined to ``group_attrs``.

        ``group_attrs`` must have at most one row per key. Regular groups are joined while already
        partitioned by key, so they need no extra shuffle.
        """
        regular_rows = (
            self.ordinary
            if group_attrs is None
            else self.ordinary.join(group_attrs, list(self.keys), "left")
        )
        if self.sliced is None:
            return regular_rows
        sliced_rows = (
            self.sliced
            if group_attrs is None
            else lookup(self.sliced, group_attrs, self.keys, "left")
        )
        return regular_rows.unionByName(sliced_rows.drop("_slice"))

    def _running(
        self,
        output_col: str,
        aggregator: Aggregator,
        value: Column | str,
        sort_direction: Callable[[str], Column],
        frame_end: int,
    ) -> OrderedGroups:
        def aggregate_over(
            column: Column,
            partition_by: Sequence[str],
            order_by: Sequence[str],
            end: int,
        ) -> Column:
            window = Window.partitionBy(*partition_by).orderBy(
                *map(sort_direction, order_by)
            )
            return aggregator.aggregate(column).over(
                window.rowsBetween(Window.unboundedPreceding, end)
            )

        value = as_column(value)
        regular_rows = self.ordinary.withColumn(
            output_col, aggregate_over(value, self.keys, self.order, frame_end)
        )
        if self.sliced is None:
            return replace(self, ordinary=regular_rows)

        slice_keys = [*self.keys, "_slice"]
        # Only groups spanning a partition boundary carry over, so this has fewer rows than partitions.
        carryover = (
            self.sliced.groupBy(*slice_keys)
            .agg(aggregator.aggregate(value).alias("_carried"))
            .withColumn(
                "_carried", aggregate_over(col("_carried"), self.keys, ["_slice"], -1)
            )
            .filter(isnotnull("_carried"))
        )
        combined = aggregator.combine(col("_carried"), col(output_col)).cast(
            regular_rows.schema[output_col].dataType
        )
        sliced_rows = (
            self.sliced.withColumn(
                output_col, aggregate_over(value, slice_keys, self.order, frame_end)
            )
            .transform(
                lookup, broadcast(carryover), slice_keys, "left", nulls_match=True
            )
            .withColumn(output_col, combined)
            .drop("_carried")
        )
        return replace(self, ordinary=regular_rows, sliced=sliced_rows)

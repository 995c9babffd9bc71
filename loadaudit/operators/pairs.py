"""Joins that pair rows sharing a key, optionally restricted to overlapping periods.

Each output row has the join keys, then the remaining left columns as ``a_<name>`` and the right
columns as ``b_<name>``. Duplicate rows produce duplicate pairs. Rows with the same value in the
``apart`` column are never paired, and for very frequent values the comparison is skipped entirely.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    log,
    sequence,
    when,
)

from loadaudit.functions.times import epoch_micros
from loadaudit.operators.groups import find_hot_keys
from loadaudit.operators.joins import (
    count_distinct_row_copies,
    lookup,
    repeat_rows,
    tiled_join,
)
from loadaudit.operators.numbering import number_rows
from loadaudit.session import PAIR_ROWS, threshold
from loadaudit.sources.scratch import staged

OVERLAP = "a_start < b_end AND b_start < a_end"

HotJoin = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]


def self_join_by_key(
    rows: DataFrame, keys: Sequence[str], condition: Column, apart: str | None = None
) -> DataFrame:
    """Return all pairs of rows that share a key and satisfy ``condition``.

    The cost is quadratic in the rows per key, so use this only when the output is quadratic too.
    """
    return _join_pairs(rows, rows, keys, condition, apart, tiled_join)


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    condition: Column,
    apart: str | None = None,
) -> DataFrame:
    """Return the pairs that satisfy ``condition`` and whose periods overlap (end-exclusive).

    Both sides need date or timestamp columns ``start`` and ``end``, with ``start < end``. For hot
    keys, only periods that are close in time are compared.
    """
    return _join_pairs(
        left, right, keys, expr(OVERLAP) & condition, apart, _join_on_time_cells
    )


def join_small_groups(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all unfiltered pairs for keys known to have few rows on the right side."""
    # Both sides are fact tables. Broadcasting one would run every comparison in the scan tasks.
    return lookup(
        _prefix_columns(left, keys, "a"),
        _prefix_columns(right, keys, "b").hint("merge"),
        keys,
    )


def _prefix_columns(rows: DataFrame, keys: Sequence[str], prefix: str) -> DataFrame:
    return rows.toDF(
        *(name if name in keys else f"{prefix}_{name}" for name in rows.columns)
    )


def _join_pairs(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    condition: Column,
    apart: str | None,
    hot_join: HotJoin,
) -> DataFrame:
    if apart:
        condition &= col(f"a_{apart}") != col(f"b_{apart}")
    hot_keys = find_hot_keys(right, keys, threshold(right.sparkSession, PAIR_ROWS))
    if hot_keys is None:
        return join_small_groups(left, right, keys).filter(condition)

    regular_left, hot_left = hot_keys.split(left)
    regular_right, hot_right = hot_keys.split(right)
    regular_pairs = join_small_groups(regular_left, regular_right, keys).filter(
        condition
    )
    # Deduplicate before comparing, then restore duplicates only for rows that matched.
    b = count_distinct_row_copies(hot_right, "_copies")
    a = b if left is right else count_distinct_row_copies(hot_left, "_copies")
    a, b, exclusion_keys = (
        _add_exclusion_keys(a, b, keys, apart) if apart else (a, b, [])
    )
    join_keys = [*keys, *exclusion_keys]
    distinct_pairs = (
        hot_join(
            _prefix_columns(a, join_keys, "a"),
            _prefix_columns(b, join_keys, "b"),
            join_keys,
        )
        .filter(condition)
        .drop(*exclusion_keys)
    )
    hot_pairs = repeat_rows(
        distinct_pairs, col("a__copies") * col("b__copies"), "_copy"
    )
    return regular_pairs.unionByName(hot_pairs.drop("a__copies", "b__copies", "_copy"))


def _add_exclusion_keys(
    a: DataFrame, b: DataFrame, keys: Sequence[str], apart: str
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Add join keys to both sides that prevent a frequent ``apart`` value from matching itself.

    Frequent values get IDs starting at 1, and all others get 0. Two different IDs match exactly
    once, at their highest differing bit. Rows with ID 0 match each other at a bit that no ID uses.
    Returns both sides and the names of the added keys.
    """
    value_keys = [*keys, apart]
    frequent_values = (
        b.groupBy(*value_keys)
        .count()
        .filter(col("count") > threshold(b.sparkSession, PAIR_ROWS))
    )
    value_ids, id_count = number_rows(
        frequent_values.select(*value_keys), "_number", 1, lit(0)
    )
    if not id_count:
        return a, b, []
    bit = col("_bit")
    value_id = coalesce("_number", lit(0))
    unused_bit = id_count.bit_length()
    left_branch = call_function("shiftright", value_id, bit)

    def add_branch_keys(rows: DataFrame, branch: Column) -> DataFrame:
        bit_positions = sequence(
            lit(0), when(value_id == 0, unused_bit).otherwise(unused_bit - 1)
        )
        exploded = lookup(rows, value_ids, value_keys, "left").withColumn(
            "_bit", explode(bit_positions)
        )
        return staged(exploded.withColumn("_branch", branch).drop("_number"))

    right_branch = left_branch.bitwiseXOR((bit < unused_bit).cast("long"))
    return (
        add_branch_keys(a, left_branch),
        add_branch_keys(b, right_branch),
        ["_bit", "_branch"],
    )


def _join_on_time_cells(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each overlap candidate once, by matching the later start against the earlier period."""
    b_starts_later = col("a_start") <= col("b_start")
    return (
        _join_periods_to_starts(a, "a", b, "b", keys)
        .filter(b_starts_later)
        .unionByName(
            _join_periods_to_starts(b, "b", a, "a", keys).filter(~b_starts_later)
        )
    )


def _join_periods_to_starts(
    periods: DataFrame,
    period_prefix: str,
    starts: DataFrame,
    start_prefix: str,
    keys: Sequence[str],
) -> DataFrame:
    """Join each period to the start times that fall into one of its time bins.

    Bin widths are powers of four, and each period uses the smallest width that is at least its
    duration, so it spans at most two bins regardless of length. Each start time is probed once per
    bin width used by its key.
    """

    def get_time_bin(time_col: str) -> Column:
        return call_function("shiftright", epoch_micros(time_col), col("_width_bits"))

    start_col = f"{period_prefix}_start"
    end_col = f"{period_prefix}_end"
    duration = epoch_micros(end_col) - epoch_micros(start_col)
    with_width = periods.withColumn(
        "_width_bits", (ceil(log(4.0, duration)) * 2).cast("int")
    )
    binned = with_width.withColumn(
        "_cell", explode(sequence(get_time_bin(start_col), get_time_bin(end_col)))
    )
    bin_widths = with_width.select(*keys, "_width_bits").distinct()
    probes = lookup(starts, bin_widths, keys).withColumn(
        "_cell", get_time_bin(f"{start_prefix}_start")
    )
    return tiled_join(binned, probes, [*keys, "_width_bits", "_cell"]).drop(
        "_width_bits", "_cell"
    )

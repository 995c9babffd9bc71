"""An exact edit-distance join that avoids comparing all pairs of strings.

Each string is split into segments. After at most k edits, all but k segments are unchanged,
though they may have shifted. Each indexed string is therefore bucketed under every way of omitting
k segments, and each probe string looks up every way those gaps could have grown or shrunk.
This is the pigeonhole filter of Li et al., "Pass-Join" (2011), with more and smaller segments.

Strings in the same bucket match outside the gaps. If a bucket is skewed, for example when many IDs
share a long prefix, the same step is repeated on the text inside the gaps.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import combinations, pairwise, product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    concat_ws,
    explode,
    from_json,
    length,
    levenshtein,
    lit,
    octet_length,
    spark_partition_id,
    substring,
    xxhash64,
)

from loadaudit.frames import union_all
from loadaudit.operators.groups import find_hot_keys
from loadaudit.session import PAIR_ROWS, shuffle_partitions, threshold
from loadaudit.sources.scratch import staged

_INTACT_PIECES = 3
# Edit distance is expensive to compute, so buckets are split at a lower threshold than other groups.
_CROWDED_BUCKET = 200
# Maximum hash table size per task, and the overhead per entry excluding its text, in bytes.
_HASHED_BYTES = 256 * 2**20
_ENTRY_BYTES = 128


class Gap(NamedTuple):
    """A run of adjacent omitted segments and its change in length in the probe string."""

    first: int
    after: int
    growth: int


Layout = list[Gap]


def fuzzy_join(
    index_rows: DataFrame,
    probe_rows: DataFrame,
    keys: Sequence[str],
    max_distance: int,
    probe_may_be_shorter: bool = True,
) -> DataFrame:
    """Return the distinct pairs of ``text`` values with equal keys within ``max_distance`` edits.

    Each side should be unique on the keys and ``text``, and is read more than once. The result has
    the keys, ``indexed_text``, ``probing_text`` and their Levenshtein ``distance``. A self-join only
    needs to match in one direction, so it can disable ``probe_may_be_shorter``.
    """
    length_deltas = range(
        -max_distance if probe_may_be_shorter else 0, max_distance + 1
    )
    probe_layouts = _gap_layouts(max_distance, length_deltas)
    index_layouts = [
        gaps for gaps in probe_layouts if not any(gap.growth for gap in gaps)
    ]
    max_bucket_size = min(
        threshold(index_rows.sparkSession, PAIR_ROWS), _CROWDED_BUCKET
    )

    def init_buckets(df: DataFrame, text_alias: str) -> DataFrame:
        text = col("text")
        bucket = xxhash64(*keys).alias("bucket")
        return df.select(*keys, text.alias(text_alias), bucket, text.alias("rest"))

    index = init_buckets(index_rows, "indexed_text")
    probes = init_buckets(probe_rows, "probing_text")
    candidates = []
    while True:
        join_strategy = _choose_join_strategy(index, keys, len(index_layouts))
        index = _bucket_by_gaps(index, index_layouts)
        probes = _bucket_by_gaps(probes, probe_layouts)
        # Once the remaining text is this short, a hot bucket consists of true matches, so don't split it.
        splittable = index.filter(length("rest") > max_distance)
        hot_buckets = find_hot_keys(splittable, ["bucket"], max_bucket_size)
        if hot_buckets is None:
            candidates.append(_join_on_bucket(index, probes, keys, join_strategy))
            break
        regular_index, index = hot_buckets.split(index)
        regular_probes, probes = hot_buckets.split(probes)
        candidates.append(
            _join_on_bucket(regular_index, regular_probes, keys, join_strategy)
        )
        index, probes = staged(index), staged(probes)

    distance = levenshtein("indexed_text", "probing_text", max_distance)
    return (
        union_all(candidates)
        .withColumn("distance", distance)
        .filter("distance >= 0")
        .distinct()
    )


def _choose_join_strategy(
    index: DataFrame, keys: Sequence[str], num_layouts: int
) -> str:
    """Choose a hash join if the index fits in task memory, to avoid sorting the far larger probe side."""
    # A hash table stores each entry's keys twice.
    entry_bytes = (
        octet_length(concat_ws("", "indexed_text", *keys, *keys)) + _ENTRY_BYTES
    )
    total_bytes = sum(
        size
        for _, size in index.groupBy(spark_partition_id())
        .agg(F.sum(entry_bytes))
        .collect()
    )
    fits_in_memory = total_bytes * num_layouts <= _HASHED_BYTES * shuffle_partitions(
        index.sparkSession
    )
    return "shuffle_hash" if fits_in_memory else "merge"


def _join_on_bucket(
    index: DataFrame, probes: DataFrame, keys: Sequence[str], join_strategy: str
) -> DataFrame:
    # Spark's size estimate ignores the exploded layouts, so use a hint to prevent a broadcast.
    hinted_index = index.drop("rest").hint(join_strategy)
    return probes.drop("rest").join(hinted_index, ["bucket", *keys]).drop("bucket")


def _gap_layouts(max_distance: int, length_deltas: range) -> list[Layout]:
    """Enumerate all combinations of edited segments and their possible length changes.

    Edits that touch fewer segments are covered by widening their gaps, so each gap can be assumed
    to contain an edit.
    """
    num_segments = max_distance + _INTACT_PIECES
    layouts = []
    for edited in combinations(range(num_segments), max_distance):
        gap_starts = [segment for segment in edited if segment - 1 not in edited]
        gap_ends = [segment + 1 for segment in edited if segment + 1 not in edited]
        # Pad with empty trailing gaps so that all layouts have the same number of gaps.
        padding = [Gap(num_segments, num_segments, 0)] * (
            max_distance - len(gap_starts)
        )
        for deltas in product(
            range(-max_distance, max_distance + 1), repeat=len(gap_starts)
        ):
            if (
                sum(max(abs(delta), 1) for delta in deltas) <= max_distance
                and sum(deltas) in length_deltas
            ):
                layouts.append([*map(Gap, gap_starts, gap_ends, deltas), *padding])
    return layouts


def _bucket_by_gaps(rows: DataFrame, layouts: list[Layout]) -> DataFrame:
    """Expand each row per layout, keeping gap text in ``rest`` and hashing other text into ``bucket``."""
    with_length = rows.withColumn("_length", length("rest"))
    # Safe to broadcast: n distinct lengths require at least about n * n / 2 characters, so n is small.
    offsets = broadcast(_cuts(with_length.select("_length").distinct(), layouts))
    span_indices = range(2 * len(layouts[0]) + 1)
    substrings = [
        substring("rest", col(f"_from_{n}"), col(f"_size_{n}")) for n in span_indices
    ]
    bucket = xxhash64("bucket", "_shape", *substrings[::2])
    return (
        with_length.join(offsets, "_length")
        .withColumns({"bucket": bucket, "rest": concat(*substrings[1::2])})
        .select(*rows.columns)
    )


def _cuts(lengths: DataFrame, layouts: list[Layout]) -> DataFrame:
    """Compute substring offsets per layout and ``_length``, alternating intact spans and gaps.

    Corresponding splits of an indexed string and a probe string have the same ``_shape``.
    """
    num_gaps = len(layouts[0])
    num_segments = num_gaps + _INTACT_PIECES
    layouts_json = json.dumps([[gap._asdict() for gap in layout] for layout in layouts])
    layouts_array = from_json(
        lit(layouts_json), "array<array<struct<first:int,after:int,growth:int>>>"
    )
    gaps = [[col("layout")[i][field] for field in Gap._fields] for i in range(num_gaps)]

    def get_offset(segment: Column, shift: Column) -> Column:
        return (col("indexed_length") * segment / num_segments).cast("int") + shift

    # Process gaps left to right, since each gap's length change shifts all later offsets.
    shape_cols = [col("indexed_length")]
    is_valid = col("indexed_length") >= 0
    boundaries, shift = [lit(0)], lit(0)
    for start_segment, end_segment, delta in gaps:
        start = get_offset(start_segment, shift)
        end = get_offset(end_segment, shift + delta)
        shape_cols += [start_segment, end_segment]
        boundaries += [start, end]
        is_valid &= start <= end
        shift += delta
    span_cols = []
    for n, (start, end) in enumerate(pairwise([*boundaries, col("_length")])):
        span_cols += [
            (start + 1).alias(f"_from_{n}"),
            (end - start).alias(f"_size_{n}"),
        ]

    return (
        lengths.withColumn("layout", explode(layouts_array))
        .withColumn("indexed_length", col("_length") - shift)
        .filter(is_valid)
        .select("_length", xxhash64(*shape_cols).alias("_shape"), *span_cols)
    )

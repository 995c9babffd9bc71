"""Mix sources to target weights using pivotal dependent rounding.

A source's target implies a fractional number of copies of each document. Rounding independently
would add random error to the total. The pivotal method (Deville and Tillé, 1998) instead transfers
mass, measured in words, between pairs of documents until one has an integer copy count. This
preserves both the source's total and each document's expected number of copies.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from loadaudit.frames import union_all
from loadaudit.llm.row_keys import ROW_KEY, RowKeyIndex
from loadaudit.llm.rows import pack_rows, text_or_empty, unpack_rows
from loadaudit.llm.tasks import ship_library
from loadaudit.operators.joins import lookup
from loadaudit.operators.ordered import SUM, OrderedGroups
from loadaudit.sources.scratch import staged, run_staged_job

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]

_WORD = r"[^\x20\x09-\x0D]+"


def named_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Weight sources by name. Unlisted sources get weight 0 and are excluded from the mixture."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        weight_exprs = [
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources_df.withColumn("weight", coalesce(*weight_exprs, lit(0.0)))

    return assign_weights


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources sorted in code point order, nulls last."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        keyed_df = sources_df.withColumns({"line": lit(0), "unnamed": isnull("source")})
        ranked_sources = OrderedGroups.of(
            keyed_df, ["line"], ["unnamed", "source"]
        ).through("rank", SUM, lit(1))
        weight = lit([float(weight) for weight in weights])[
            (col("rank") - 1) % len(weights)
        ]
        return ranked_sources.rows().select(*sources_df.columns, weight.alias("weight"))

    return assign_weights


@dataclass(frozen=True)
class Mixture:
    """Resamples sources to target weights. Sizes are counts of words separated by ASCII whitespace.

    A budget of ``volume`` times the corpus size is allocated by weight. Each source is capped at
    ``max_copies`` times its own size, and any excess is redistributed to the others. Each node
    of the rounding tree handles about ``fan_in`` documents, regardless of source size.
    """

    weighting: Weighting
    volume: float = 1.0
    max_copies: int = 2
    seed: int = 0
    fan_in: int = 512

    def __post_init__(self) -> None:
        if self.volume < 0 or self.max_copies < 1 or self.fan_in < 2:
            raise ValueError(
                "volume must be at least 0, max_copies at least 1 and fan_in at least 2"
            )

    def plan(self, docs_df: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` per row.

        A source's sampled size differs from its target by at most half of its last fractional
        document, whose copy count is rounded to the nearest integer. Documents are never truncated.
        Random draws are hashes of the seed and row values, so the plan is deterministic.
        Null is treated as a separate source. Text that is null or has no words gets size 0 and no
        copies. Every row is a separate document, including duplicates and rows with a null id.
        Empty input produces an empty plan.
        """
        return run_staged_job(
            lambda: self._plan(_build_row_key_index(docs_df)).drop(*ROW_KEY)
        )

    def apply(self, docs_df: DataFrame) -> DataFrame:
        """Return each row unchanged, repeated as many times as ``plan`` specifies."""
        key_index = _build_row_key_index(docs_df)
        plan_df = run_staged_job(
            lambda: self._plan(key_index)
            .filter("copies > 0")
            .select(*ROW_KEY, "copies")
        )
        # The plan grows with the corpus, so use a sort-merge join instead of broadcasting it.
        sampled_df = lookup(key_index.keyed_rows(), plan_df.hint("merge"), ROW_KEY)
        return unpack_rows(
            sampled_df.withColumn("copy", explode(sequence(lit(1), "copies")))
        )

    def _plan(self, key_index: RowKeyIndex) -> DataFrame:
        doc_sizes_df = key_index.keyed_measures()
        ship_library(doc_sizes_df.sparkSession)
        sources_df = doc_sizes_df.groupBy("source").agg(
            F.sum("size").alias("source_size"),
            ceil(count("*") / self.fan_in).alias("leaves"),
        )
        sources_df = self._with_targets(staged(self.weighting(staged(sources_df))))

        expected_copies = when(
            col("size") > 0, col("target") / col("source_size")
        ).otherwise(0.0)
        pending_df = lookup(
            doc_sizes_df, sources_df, "source", nulls_match=True
        ).select(
            *doc_sizes_df.columns,
            "source_size",
            "target",
            floor(expected_copies).alias("whole"),
            ((expected_copies - floor(expected_copies)) * col("size")).alias("mass"),
            pmod(xxhash64(lit(self.seed), *ROW_KEY), col("leaves")).alias("node"),
        )
        rounded_df = self._round_in_tree(
            pending_df, sources_df.agg(F.max("leaves")).first()[0] or 1
        )
        copies = col("whole") + (2 * col("mass") > col("size")).cast("long")
        return rounded_df.select(
            *doc_sizes_df.columns, "source_size", "target", copies.alias("copies")
        )

    def _with_targets(self, sources_df: DataFrame) -> DataFrame:
        """Add targets by water-filling: raise words per unit weight until uncapped sources fill the budget."""
        max_size = col("source_size") * self.max_copies
        weight = col("weight")
        scale, prev_num_uncapped = 0.0, None
        while True:
            is_capped = max_size <= weight * scale
            corpus_size, capped_size, uncapped_weight, num_uncapped, min_weight = (
                sources_df.agg(
                    F.sum("source_size"),
                    F.sum(when(is_capped, max_size).otherwise(0)),
                    F.sum(when(~is_capped, weight)),
                    count_if(~is_capped),
                    F.min(weight),
                ).first()
            )
            if min_weight is not None and min_weight < 0:
                raise ValueError("A source's weight cannot be negative")
            if not uncapped_weight or num_uncapped == prev_num_uncapped:
                return sources_df.withColumn(
                    "target", least(max_size.cast("double"), weight * scale)
                )
            scale = max(
                scale, (self.volume * corpus_size - capped_size) / uncapped_weight
            )
            prev_num_uncapped = num_uncapped

    def _round_in_tree(self, pending_df: DataFrame, num_leaves: int) -> DataFrame:
        """Apply pivotal rounding within each node, passing any remaining fractional document to its parent."""
        is_fractional = (col("mass") > 0) & (col("mass") < col("size"))
        rounded_dfs, num_nodes = [], num_leaves
        while True:
            random_cols = {
                name: self._draw(name, len(rounded_dfs)) for name in ("turn", "luck")
            }
            randomized_df = pending_df.withColumns(random_cols)
            level_df = randomized_df.groupBy("source", "node").applyInArrow(
                _round_node_masses, randomized_df.schema
            )
            if num_nodes == 1:
                return union_all([*rounded_dfs, level_df])
            level_df = staged(level_df)
            rounded_dfs.append(level_df.filter(~is_fractional))
            pending_df = level_df.filter(is_fractional).withColumn(
                "node", floor(col("node") / self.fan_in)
            )
            num_nodes = -(-num_nodes // self.fan_in)

    def _draw(self, salt: str, level: int) -> Column:
        """Return a pseudorandom value in [0, 1), deterministic for a given document, salt and tree level."""
        hash_value = xxhash64(lit(self.seed), lit(salt), lit(level), *ROW_KEY)
        return shiftrightunsigned(hash_value, 11) / 2.0**53


def pivotal_rounding(
    masses: Sequence[float], sizes: Sequence[int], draws: Sequence[float]
) -> list[float]:
    """Transfer mass between items until at most one has a mass strictly between 0 and its size.

    Preserves the total mass and, for uniform ``draws``, each item's expected mass.
    """
    masses, pivot = list(masses), None
    for i, (size, draw) in enumerate(zip(sizes, draws)):
        if not 0 < masses[i] < size:
            continue
        if pivot is not None:
            pair_mass = masses[pivot] + masses[i]
            max_mass = min(size, pair_mass)
            min_mass = max(0.0, pair_mass - sizes[pivot])
            if draw * (max_mass - min_mass) < masses[i] - min_mass:
                masses[i], masses[pivot] = max_mass, pair_mass - max_mass
            else:
                masses[i], masses[pivot] = min_mass, min(sizes[pivot], pair_mass)
        if 0 < masses[i] < size:
            pivot = i
        elif not 0 < masses[pivot] < sizes[pivot]:
            pivot = None
    return masses


def _round_node_masses(node: pa.Table) -> pa.Table:
    node = node.sort_by([(name, "ascending") for name in ("turn", *ROW_KEY)])
    masses = pivotal_rounding(
        *(node[name].to_pylist() for name in ("mass", "size", "luck"))
    )
    mass_idx = node.schema.get_field_index("mass")
    return node.set_column(
        mass_idx, node.field(mass_idx), [np.array(masses, np.float64)]
    )


def _build_row_key_index(docs_df: DataFrame) -> RowKeyIndex:
    word_count = regexp_count(text_or_empty(), lit(_WORD)).cast("long")
    return RowKeyIndex(
        pack_rows(
            docs_df,
            doc_id=col("doc_id"),
            source=col("source").cast("string"),
            size=word_count,
        )
    )

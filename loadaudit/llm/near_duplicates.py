"""Cluster near-duplicate documents using Order MinHash LSH and banded alignment.

1. Exact duplicates collapse into one node, which is assigned to one LSH bucket per band.
2. Each bucket member is aligned with the bucket's leader, so the cost is linear in the bucket size.
3. A bucket that still spans several connected components may contain more matches. A prefix filter
   on the rarest shingles finds these candidate pairs with no false negatives. They are verified in
   growing batches, skipping pairs whose components have already been merged.
4. The clusters (classes) are the connected components of the verified pairs.

Buckets are never truncated, loaded into a single task or expanded into all their pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    explode_outer,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from loadaudit.llm.order_minhash import (
    TOLERANCE,
    meets_alignment_threshold,
    label_occurrences,
    hash_shingles,
    sketch,
)
from loadaudit.llm.rows import (
    ROW,
    content_hash,
    pack_rows,
    split_by_key_bitmap,
    text_or_empty,
    unpack_rows,
)
from loadaudit.llm.tasks import make_row_udf
from loadaudit.llm.words import word_hashes
from loadaudit.operators.components import connected_components
from loadaudit.operators.groups import first_per_key
from loadaudit.operators.joins import lookup, tiled_join
from loadaudit.sources.scratch import staged, run_staged_job

# Partners with the same values in these columns are equivalent for candidate filtering.
_COHORT = ("shingle", "partner_group", "partner_size")
# Joined rows per prefix shingle in the first batch. Each later batch covers more of the partners.
_FIRST_BATCH = 4
_BATCH_GROWTH = 4
_LOTS = 2**40


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Matches texts whose word shingle sequences align with at least the given ``similarity``.

    Similarity is the fraction of alignment columns that match. It equals the Jaccard index of the
    shingles when the shared ones are in the same order, and is lower when passages are reordered.
    Case and punctuation are ignored. A text with fewer than ``shingle_words`` words matches only the
    same words, and a text with no words only its exact duplicates. Null text is treated as empty.

    With the default ``bands`` and ``picks``, a pair with similarity 0.8 has a false negative rate of
    about three in a million. Pairs below the threshold are never matched.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    picks: int = 4

    def __post_init__(self) -> None:
        if (
            not 0 < self.similarity <= 1
            or min(self.shingle_words, self.bands, self.picks) < 1
        ):
            raise ValueError(
                "similarity must be in (0, 1], and the other settings positive"
            )

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``class_id``, the smallest id in its cluster.

        Duplicate input rows produce duplicate output rows. Null ids sort last.
        """
        members = self._members(docs).withColumn(
            "copy", explode(sequence(lit(1), "rows"))
        )
        return members.select("doc_id", "class_id")

    def drop(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to exactly one unmodified row per cluster, keeping the smallest id."""
        members = self._members(docs)
        is_repeated = col("rows") > 1
        representatives = members.filter("is_kept")
        join_keys = ["doc_id", "address"]
        packed = pack_rows(docs, doc_id=col("doc_id"), address=content_hash())
        candidates, unique_rows = split_by_key_bitmap(
            packed, members.filter(~col("is_kept") | is_repeated), "doc_id"
        )
        deduplicated = lookup(
            candidates, representatives.select(*join_keys), join_keys, nulls_match=True
        )
        if not representatives.filter(is_repeated).isEmpty():
            deduplicated = first_per_key(
                deduplicated, join_keys, [xxhash64(col(ROW).cast("string"))]
            )
        return unpack_rows(deduplicated).union(unpack_rows(unique_rows))

    def _members(self, docs: DataFrame) -> DataFrame:
        texts = docs.select(
            "doc_id", content_hash().alias("address"), text_or_empty().alias("text")
        )
        return run_staged_job(lambda: self._classify(texts))

    def _classify(self, texts: DataFrame) -> DataFrame:
        """Return the ``rows`` count, ``class_id`` and ``is_kept`` flag for each distinct id and text."""
        sketches = staged(
            texts.select(
                "doc_id", "address", self._bucket_keys(col("text")).alias("keys")
            )
        )
        nodes = staged(
            sketches.groupBy("address", "keys")
            .agg(F.min("doc_id").alias("doc_id"))
            .withColumn("node", monotonically_increasing_id())
        )
        nodes_with_root = _with_root(
            nodes.drop("keys"), self._roots(nodes, texts), "node", "root"
        )
        representatives = first_per_key(
            nodes_with_root, ["root"], ["doc_id", "address"]
        ).select(
            "root", col("doc_id").alias("class_id"), col("node").alias("kept_node")
        )
        clusters = lookup(nodes_with_root.drop("doc_id"), representatives, "root")
        members = sketches.groupBy("doc_id", "address").agg(count("*").alias("rows"))
        is_kept = (col("node") == col("kept_node")) & col("doc_id").eqNullSafe(
            col("class_id")
        )
        clustered = lookup(members, clusters, "address")
        return clustered.select(*members.columns, "class_id", is_kept.alias("is_kept"))

    def _roots(self, nodes: DataFrame, texts: DataFrame) -> DataFrame:
        """Map each non-root ``node`` to its ``root``, the smallest node in its cluster."""
        buckets = _shared_buckets(nodes)
        candidate_nodes = staged(lookup(nodes.drop("keys"), buckets, "node", "semi"))
        prefiltered, _ = split_by_key_bitmap(texts, candidate_nodes, "doc_id")
        candidate_texts = lookup(
            prefiltered, candidate_nodes, ["doc_id", "address"], nulls_match=True
        )
        hashes = make_row_udf(_signed_word_hashes, "array<long>")("text")
        words = staged(
            candidate_texts.select("node", hashes.alias("words")).dropDuplicates(
                ["node"]
            )
        )

        roots = connected_components(self._aligned(_pairs_with_leaders(buckets), words))
        unresolved = staged(_get_unresolved_nodes(buckets, roots))
        if unresolved.isEmpty():
            return roots
        return self._join_groups(
            roots, self._rare_shingles(lookup(words, unresolved, "node")), words
        )

    def _bucket_keys(self, text: Column) -> Column:
        def order_minhash(text: str) -> np.ndarray | None:
            shingles = hash_shingles(word_hashes(text), self.shingle_words)
            return (
                sketch(shingles, self.bands, self.picks).view(np.int64)
                if shingles.size
                else None
            )

        return make_row_udf(order_minhash, "array<long>")(text)

    def _aligned(self, pairs: DataFrame, words: DataFrame) -> DataFrame:
        """Return the pairs whose ``node`` and ``partner`` meet the similarity threshold."""

        def banded_alignment(left: np.ndarray, right: np.ndarray) -> bool:
            size = self.shingle_words
            return meets_alignment_threshold(
                hash_shingles(left, size), hash_shingles(right, size), self.similarity
            )

        pairs_with_words = lookup(
            lookup(pairs, words, "node"),
            words.toDF("partner", "partner_words"),
            "partner",
        )
        is_similar = make_row_udf(banded_alignment, "boolean")("words", "partner_words")
        return pairs_with_words.filter(is_similar).select(*pairs.columns)

    def _suffices(self, overlap_col: str, total_size: Column) -> Column:
        """Check whether the overlap meets the threshold for two texts with ``total_size`` shingles combined."""
        return (
            col(overlap_col)
            >= total_size * self.similarity / (1 + self.similarity) - TOLERANCE
        )

    def _rare_shingles(self, unresolved: DataFrame) -> DataFrame:
        """Return each text's prefix-filter shingles. Any near duplicate must share at least one.

        Shingles are ordered globally, rarest first. The overlap of two texts is then bounded by the
        number each has remaining (``left``) from their first shared shingle. Common boilerplate
        sorts last, so it only produces candidates when it makes up nearly all of the text.
        """

        def label_shingles(words: np.ndarray) -> np.ndarray:
            return label_occurrences(hash_shingles(words, self.shingle_words)).view(
                np.int64
            )

        shingles = unresolved.select(
            "node",
            "group",
            greatest(F.size("words") - self.shingle_words + 1, lit(1)).alias("size"),
            explode_outer(make_row_udf(label_shingles, "array<long>")("words")).alias(
                "shingle"
            ),
        )
        # A shingle confined to one component cannot cause a merge, so treat it as rarer than all others.
        shingle_stats = shingles.groupBy("shingle").agg(
            count("*").alias("holders"),
            (F.min("group") < F.max("group")).alias("crosses"),
        )
        most_frequent_first = Window.partitionBy("node").orderBy(
            desc("holders"), desc("shingle")
        )
        return staged(
            lookup(shingles, shingle_stats.filter("crosses"), "shingle")
            .select(
                "shingle",
                "node",
                "group",
                "size",
                row_number().over(most_frequent_first).alias("left"),
            )
            .filter(self._suffices("left", col("size") * (1 + self.similarity)))
        )

    def _join_groups(
        self, roots: DataFrame, prefixes: DataFrame, words: DataFrame
    ) -> DataFrame:
        """Merge all components connected by a near-duplicate pair and return the updated roots."""
        total_size = col("size") + col("partner_size")
        # The partner is the shorter text of a pair, so a larger fraction of its shingles must match.
        partners = prefixes.filter(self._suffices("left", 2 * col("size"))).toDF(
            "shingle", "partner", "partner_group", "partner_size", "partner_left"
        )
        # Join to cohorts first to prune, in bulk, a text's own component and partners that cannot match.
        cohorts = partners.groupBy(*_COHORT).agg(
            F.max("partner_left").alias("most_left"), count("*").alias("partners")
        )
        candidates = staged(
            tiled_join(prefixes, staged(cohorts), ["shingle"])
            .filter(
                "group != partner_group AND (partner_size, partner_group) < (size, group)"
            )
            .filter(
                self._suffices("left", total_size)
                & self._suffices("most_left", total_size)
            )
            .select("node", "size", "partners", *_COHORT)
        )

        unit_hash = pmod(xxhash64("partner"), lit(_LOTS)) / _LOTS
        first_batch_rows = _FIRST_BATCH * prefixes.count()
        batch_start = 0.0
        while pair_count := candidates.agg(F.sum("partners")).first()[0]:
            batch_end = max(
                _BATCH_GROWTH * batch_start, batch_start + first_batch_rows / pair_count
            )
            batch = tiled_join(
                candidates,
                partners.filter((unit_hash >= batch_start) & (unit_hash < batch_end)),
                _COHORT,
            )
            pairs = (
                batch.filter(self._suffices("partner_left", total_size))
                .select("node", "partner")
                .distinct()
            )
            roots = connected_components(roots.union(self._aligned(pairs, words)))
            if batch_end >= 1:
                break
            with_roots = _with_root(
                _with_root(candidates, roots, "node", "own"),
                roots,
                "partner_group",
                "other",
            )
            candidates = staged(
                with_roots.filter("own != other").select(*candidates.columns)
            )
            batch_start = batch_end
        return roots


def _signed_word_hashes(text: str) -> np.ndarray:
    return word_hashes(text).view(np.int64)


def _shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``node``, ``bucket`` and bucket size (``members``) for buckets with more than one node."""
    entries = nodes.select("node", explode("keys").alias("bucket"))
    bucket_sizes = (
        entries.groupBy("bucket")
        .agg(count("*").alias("members"))
        .filter(col("members") > 1)
    )
    return staged(lookup(entries, bucket_sizes, "bucket"))


def _pairs_with_leaders(buckets: DataFrame) -> DataFrame:
    """Pair each node with the leader (``partner``) of each of its buckets.

    The leader is the member with the largest total bucket size. This favours the original among a
    set of edited copies, which is the text most likely to be similar to all the others.
    """
    weights = buckets.groupBy("node").agg(F.sum("members").alias("pull"))
    leader = F.max(struct("pull", col("node").alias("partner"))).alias("leader")
    leaders = (
        lookup(buckets, weights, "node")
        .groupBy("bucket")
        .agg(leader)
        .select("bucket", "leader.*")
    )
    pairs = lookup(buckets, leaders, "bucket").select("node", "partner")
    return pairs.filter(col("node") != col("partner")).distinct()


def _get_unresolved_nodes(buckets: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the nodes in buckets that span several components, each with its component (``group``).

    Buckets of size two are skipped because their only pair has already been checked.
    """
    grouped = _with_root(buckets.filter(col("members") > 2), roots, "node", "group")
    bucket_flags = grouped.groupBy("bucket").agg(
        (F.min("group") < F.max("group")).alias("divided")
    )
    return (
        lookup(grouped, bucket_flags.filter("divided"), "bucket")
        .select("node", "group")
        .distinct()
    )


def _with_root(df: DataFrame, roots: DataFrame, node: str, root: str) -> DataFrame:
    return lookup(df, roots.toDF(node, root), node, "left").withColumn(
        root, coalesce(root, node)
    )

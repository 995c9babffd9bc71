"""Detect benchmark items in a training corpus using BM25 retrieval followed by an overlap check."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    floor,
    inline,
    left,
    lit,
    regexp_extract,
    struct,
    substr,
    when,
)

from loadaudit.frames import union_all
from loadaudit.llm.bm25 import Bm25Index
from loadaudit.llm.row_keys import FINGERPRINT, with_fingerprint
from loadaudit.llm.rows import (
    pack_rows,
    split_by_key_bitmap,
    text_or_empty,
    unpack_rows,
)
from loadaudit.llm.tasks import make_row_udf
from loadaudit.llm.words import ngram_hashes, find_sorted_indices, word_hashes
from loadaudit.operators.joins import lookup
from loadaudit.operators.ordered import SUM, OrderedGroups
from loadaudit.sources.scratch import staged

_LEAKS_SCHEMA = "array<struct<item_id long, score double, question_overlap double, answer_overlap double>>"


def split_questions_and_answers(items_df: DataFrame) -> DataFrame:
    """Split each item's ``text`` into ``question`` and ``answer`` columns.

    The answer is the text after the last question mark. Text without one is treated as a completion
    task whose answer is the last third, split at whitespace. Null text yields two empty strings.
    """
    text = text_or_empty()
    prefix = left(text, ceil(F.length(text) * 2 / 3).cast("int"))
    question = when(
        text.contains("?"), regexp_extract(text, r"(?s)^.*\?", 0)
    ).otherwise(regexp_extract(prefix, r"(?s)^.*\s", 0))
    answer = substr(text, F.length(question) + 1)
    return items_df.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


@dataclass(frozen=True)
class Decontamination:
    """Queries every passage of every document against an index of benchmark items.

    Index terms are n-grams of ``term_words`` words, ignoring case and punctuation. Passages are
    sliding windows of ``passage_terms`` terms with 50% overlap. Items are indexed in chunks of half
    that length, so a copied chunk always fits within one passage. Every chunk with a normalized
    BM25 score of at least ``min_score`` is retrieved, with no top-k limit.

    An item has leaked if matching terms around such a passage cover at least ``min_overlap`` of the
    words in its question and answer combined, or in either part alone if at least ``min_part_words``
    of that part's words match. A short answer such as "42" is therefore not a leak by itself.

    Items are batched by start offset into indexes of ``index_characters`` characters, which bounds
    the data collected and broadcast. Each additional index requires another scan of the corpus.
    """

    term_words: int = 3
    passage_terms: int = 128
    min_score: float = 0.25
    min_overlap: float = 0.7
    min_part_words: int = 13
    index_characters: int = 16_000_000

    def __post_init__(self) -> None:
        if (
            min(self.term_words, self.passage_terms // 2, self.index_characters) < 1
            or self.min_score <= 0
        ):
            raise ValueError(
                "Sizes and min_score must be positive, and a passage at least two terms"
            )

    def leaks(self, docs_df: DataFrame, items_df: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``item_id``, ``score`` and both overlaps for each leak in each document.

        Items have an ``item_id``, a ``question`` and an ``answer``. Null text is treated as empty,
        and an empty part has a null overlap. Items shorter than one term never match. Items are
        deduplicated, but duplicate documents produce duplicate leaks. The corpus is not shuffled.
        """
        text_cols = [text_or_empty(name).alias(name) for name in ("question", "answer")]
        distinct_df = items_df.select(
            col("item_id").cast("long"), *text_cols
        ).distinct()
        length = F.length("question") + F.length("answer") + 1
        ordered_items = OrderedGroups.of(
            distinct_df.withColumn("line", lit(0)), ["line"], distinct_df.columns
        )
        batch_id_col = floor((col("end") - length) / self.index_characters)
        batched_df = staged(
            ordered_items.through("end", SUM, length)
            .rows()
            .withColumn("index", batch_id_col)
        )
        batch_ids = range((batched_df.agg(F.max("index")).first()[0] or 0) + 1)
        batches = (
            batched_df.filter(col("index") == batch_id).select(*distinct_df.columns)
            for batch_id in batch_ids
        )
        return union_all(self._scan(docs_df, batch_df) for batch_df in batches)

    def clean(self, docs_df: DataFrame, items_df: DataFrame) -> DataFrame:
        """Return uncontaminated rows unchanged. Each row is checked by its text, regardless of its id.

        All rows are kept if there are no items. Few uncontaminated rows are shuffled.
        """
        packed_df = with_fingerprint(pack_rows(docs_df, text=text_or_empty()))
        texts_df = packed_df.select(struct(*FINGERPRINT).alias("doc_id"), "text")
        contaminated_keys_df = staged(
            self.leaks(texts_df, items_df).select("doc_id.*").distinct()
        )
        candidates_df, clean_df = split_by_key_bitmap(
            packed_df.drop("text"), contaminated_keys_df, FINGERPRINT[0]
        )
        return unpack_rows(
            lookup(candidates_df, contaminated_keys_df, FINGERPRINT, "anti").union(
                clean_df
            )
        )

    def _scan(self, docs_df: DataFrame, items_df: DataFrame) -> DataFrame:
        broadcast_index = docs_df.sparkSession.sparkContext.broadcast(
            BenchmarkIndex(items_df.collect(), self)
        )

        def find_leaks(text: str) -> list[tuple]:
            return broadcast_index.value.leaks_in(text)

        leaks_df = staged(
            docs_df.select(
                "doc_id",
                inline(make_row_udf(find_leaks, _LEAKS_SCHEMA)(text_or_empty())),
            )
        )
        broadcast_index.unpersist()
        return leaks_df


class _BenchmarkItem(NamedTuple):
    item_id: int | None
    terms: np.ndarray
    question_words: int


class BenchmarkIndex:
    """A search index over a batch of benchmark items, reusable across documents."""

    def __init__(
        self, items: Iterable[tuple[int | None, str, str]], settings: Decontamination
    ):
        self._settings = settings
        self._stride = settings.passage_terms // 2
        self._items: list[_BenchmarkItem] = []
        self._item_of_piece: list[int] = []
        chunks = []
        for item_id, question, answer in sorted(items, key=lambda item: item[1:]):
            question_hashes = word_hashes(question)
            terms = ngram_hashes(
                np.concatenate([question_hashes, word_hashes(answer)]),
                settings.term_words,
            )
            if terms.size:
                item_chunks = np.array_split(terms, -(-terms.size // self._stride))
                chunks += item_chunks
                self._item_of_piece += [len(self._items)] * len(item_chunks)
                self._items.append(_BenchmarkItem(item_id, terms, len(question_hashes)))
        self._index = Bm25Index(chunks) if chunks else None

    def leaks_in(self, text: str) -> list[tuple]:
        """Return each leaked item's id, score and both overlaps for its best-scoring passage."""
        if self._index is None:
            return []
        terms = ngram_hashes(word_hashes(text), self._settings.term_words)
        best_matches: dict[int, tuple] = {}
        for start, chunk_idx, score in self._retrieve(terms):
            item_idx = self._item_of_piece[chunk_idx]
            if item_idx in best_matches and best_matches[item_idx][1] >= score:
                continue
            item = self._items[item_idx]
            context_terms = terms[
                max(start - len(item.terms), 0) : start
                + 2 * self._stride
                + len(item.terms)
            ]
            if overlaps := self._confirmed_overlaps(item, context_terms):
                best_matches[item_idx] = (item.item_id, score, *overlaps)
        return list(best_matches.values())

    def _retrieve(self, terms: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """Yield (passage start, chunk index, score) for every chunk each passage retrieves."""
        index = self._index
        threshold = self._settings.min_score
        term_ids = find_sorted_indices(index.terms, terms)
        starts = np.arange(0, max(len(terms) - self._stride, 1), self._stride)
        ends = np.minimum(starts + 2 * self._stride, len(terms))
        # Vectorize WAND's first step across all passages: most have no pivot and need no cursors.
        cumulative_bounds = np.concatenate(
            [[0.0], (index.term_max[term_ids] * (term_ids >= 0)).cumsum()]
        )
        has_pivot = (
            cumulative_bounds[ends] - cumulative_bounds[starts] >= threshold - 1e-9
        )
        for start, end in zip(starts[has_pivot].tolist(), ends[has_pivot].tolist()):
            for chunk_idx, score in index.search(
                sorted(set(term_ids[start:end].tolist()) - {-1}), threshold
            ):
                yield start, chunk_idx, score

    def _confirmed_overlaps(
        self, item: _BenchmarkItem, context_terms: np.ndarray
    ) -> list[float | None] | None:
        """Return the fractions of question and answer words covered, or None if the match is not a leak."""
        settings = self._settings
        is_shared = find_sorted_indices(np.sort(context_terms), item.terms) >= 0
        is_covered = np.convolve(is_shared, np.ones(settings.term_words)) > 0
        parts = np.split(is_covered, [item.question_words])
        eligible_masks = [
            is_covered,
            *(
                part
                for part in parts
                if part.size and part.sum() >= settings.min_part_words
            ),
        ]
        if all(mask.mean() < settings.min_overlap for mask in eligible_masks):
            return None
        return [float(part.mean()) if part.size else None for part in parts]

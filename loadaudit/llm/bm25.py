"""A BM25 inverted index that uses block-max WAND to find every entry meeting a score threshold.

The search is from Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011),
with a fixed threshold in place of the k-th best score.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate
from operator import attrgetter

import numpy as np

_K1 = 1.2
_B = 0.75


class Bm25Index:
    """Posting lists over entries, each a non-empty array of term hashes.

    A query is a set of terms. Each entry's BM25 score is normalized by its score against its own
    terms, so a single threshold between 0 and 1 works for entries of any length.
    """

    def __init__(self, entries: Sequence[np.ndarray], block_size: int = 32):
        lengths = np.array([len(entry) for entry in entries])
        term_counts = [np.unique(entry, return_counts=True) for entry in entries]
        terms, term_freqs = map(np.concatenate, zip(*term_counts))
        entry_ids = np.repeat(
            np.arange(len(entries)),
            [len(unique_terms) for unique_terms, _ in term_counts],
        )
        order = terms.argsort(kind="stable")
        self.terms, offsets, doc_freqs = np.unique(
            terms[order], return_index=True, return_counts=True
        )
        self.entries = entry_ids[order]
        term_freqs = term_freqs[order]

        idf = np.log1p((len(entries) - doc_freqs + 0.5) / (doc_freqs + 0.5))
        length_norm = _K1 * (1 - _B + _B * lengths / lengths.mean())
        scores = (
            np.repeat(idf, doc_freqs)
            * term_freqs
            * (_K1 + 1)
            / (term_freqs + length_norm[self.entries])
        )
        self.weights = scores / np.bincount(self.entries, scores)[self.entries]
        self.term_max = np.maximum.reduceat(self.weights, offsets)

        block_starts = np.flatnonzero(
            (np.arange(len(scores)) - np.repeat(offsets, doc_freqs)) % block_size == 0
        )
        self.block_max = np.maximum.reduceat(self.weights, block_starts)
        self.block_last = self.entries[np.append(block_starts[1:], len(scores)) - 1]
        self.first_posting = np.append(offsets, len(scores))
        self.first_block = block_starts.searchsorted(self.first_posting)

    def search(
        self, term_ids: Iterable[int], threshold: float
    ) -> Iterator[tuple[int, float]]:
        """Yield (entry, score) pairs scoring at least ``threshold``, given distinct indices into ``terms``."""
        cursors = [_PostingCursor(self, term) for term in term_ids]
        while True:
            cursors.sort(key=attrgetter("entry"))
            upper_bounds = accumulate(cursor.bound for cursor in cursors)
            candidates = (
                cursor.entry
                for cursor, bound in zip(cursors, upper_bounds)
                if bound >= threshold
            )
            pivot = next(candidates, math.inf)
            if pivot == math.inf:
                return
            active_cursors = [cursor for cursor in cursors if cursor.entry <= pivot]
            block_maxima, block_ends = zip(
                *(cursor.block_around(pivot) for cursor in active_cursors)
            )
            if sum(block_maxima) >= threshold:
                if (
                    score := sum(cursor.weight_at(pivot) for cursor in active_cursors)
                ) >= threshold:
                    yield pivot, min(float(score), 1.0)
                target = pivot + 1
            else:
                next_entry = (
                    cursors[len(active_cursors)].entry
                    if len(active_cursors) < len(cursors)
                    else math.inf
                )
                target = min(min(block_ends) + 1, next_entry)
            for cursor in active_cursors:
                cursor.advance(target)


class _PostingCursor:
    """A cursor over one term's posting list. ``entry`` is infinity once the list is exhausted."""

    __slots__ = ("_index", "_posting", "_end", "_block", "_end_block", "bound", "entry")

    def __init__(self, index: Bm25Index, term: int):
        self._index = index
        self._posting, self._end = index.first_posting[term : term + 2].tolist()
        self._block, self._end_block = index.first_block[term : term + 2].tolist()
        self.bound = index.term_max.item(term)
        self.entry = index.entries.item(self._posting)

    def block_around(self, entry: int) -> tuple[float, float]:
        """Seek to the block that would contain ``entry`` and return its maximum weight and last entry."""
        self._block = bisect_left(
            self._index.block_last, entry, self._block, self._end_block
        )
        if self._block == self._end_block:
            return 0.0, math.inf
        return self._index.block_max.item(self._block), self._index.block_last.item(
            self._block
        )

    def advance(self, target: float) -> None:
        if self.entry < target:
            self._posting = bisect_left(
                self._index.entries, target, self._posting + 1, self._end
            )
            self.entry = (
                self._index.entries.item(self._posting)
                if self._posting < self._end
                else math.inf
            )

    def weight_at(self, entry: int) -> float:
        self.advance(entry)
        return self._index.weights.item(self._posting) if self.entry == entry else 0.0

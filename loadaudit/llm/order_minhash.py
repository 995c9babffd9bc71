"""Order MinHash sketches of shingle sequences, and banded alignment to verify candidate matches.

The sketch is from Marçais et al., "Locality-sensitive hashing for the edit distance" (2019).
"""

from __future__ import annotations

import math

import numpy as np

from loadaudit.llm.words import ngram_hashes, find_sorted_indices, mix64

# Absorbs floating-point error in threshold * length, so a pair exactly at the threshold is kept.
TOLERANCE = 1e-6

_HASH_BATCH_SIZE = 2**18
_MIN_BAND_WIDTH = 32


def hash_shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hash each window of ``size`` consecutive words. A shorter, non-empty input yields one shingle."""
    return ngram_hashes(words.view(np.uint64), min(size, max(len(words), 1)))


def label_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Hash each shingle with its occurrence index so that repeated shingles become distinct."""
    order = shingles.argsort(kind="stable")
    sorted_shingles = shingles[order]
    occurrence_idx = np.empty_like(shingles)
    occurrence_idx[order] = np.arange(len(order)) - sorted_shingles.searchsorted(
        sorted_shingles
    )
    return mix64(shingles + occurrence_idx)


def sketch(shingles: np.ndarray, bands: int, picks: int) -> np.ndarray:
    """Compute one LSH key per band from its ``picks`` lowest-hashing shingles, taken in text order.

    Two texts with similarity s share a band's key with a probability of about s ** picks or higher.
    """
    labelled = label_occurrences(shingles)
    picks = min(picks, len(labelled))
    multipliers = mix64(np.arange(1, bands + 1, dtype=np.uint64)) | np.uint64(1)
    batch_size = max(_HASH_BATCH_SIZE // len(labelled), 1)
    min_positions = [
        np.sort(
            np.outer(multipliers[start : start + batch_size], labelled).argpartition(
                picks - 1
            )[:, :picks]
        )
        for start in range(0, bands, batch_size)
    ]
    keys = multipliers
    for selected in labelled[np.concatenate(min_positions)].T:
        keys = mix64(keys + selected)
    return keys


def meets_alignment_threshold(
    left: np.ndarray, right: np.ndarray, threshold: float
) -> bool:
    """Check whether the fraction of matching columns in the best alignment is at least ``threshold``.

    Only insertions and deletions are allowed, so m matches give ``len(left) + len(right) - m`` columns.
    The search uses a band around the diagonal that widens only as far as the threshold allows.
    """
    min_matches = math.ceil(
        (len(left) + len(right)) * threshold / (1 + threshold) - TOLERANCE
    )
    left, right = _filter_shared_items(left, right), _filter_shared_items(right, left)
    shorter, longer = sorted((left, right), key=len)
    prefix_len = _common_prefix_length(shorter, longer)
    suffix_len = _common_prefix_length(shorter[prefix_len:][::-1], longer[::-1])
    shorter = shorter[prefix_len : len(shorter) - suffix_len]
    longer = longer[prefix_len : len(longer) - suffix_len]
    min_matches -= prefix_len + suffix_len
    if min_matches <= 0:
        return True
    max_skips = len(shorter) - min_matches
    band_width = _MIN_BAND_WIDTH
    while band_width < max_skips:
        if count_banded_matches(shorter, longer, band_width) >= min_matches:
            return True
        band_width *= 8
    return (
        max_skips >= 0
        and count_banded_matches(shorter, longer, max_skips) >= min_matches
    )


def count_banded_matches(
    shorter: np.ndarray, longer: np.ndarray, band_width: int
) -> int:
    """Return the longest common subsequence length within ``band_width`` of the start and end diagonals.

    The result is exact if the optimal alignment skips at most ``band_width`` items of ``shorter``.
    """
    upper_offset = len(longer) - len(shorter) + band_width + 1
    lcs = np.zeros(len(longer) + 1, np.int32)
    for row, item in enumerate(shorter):
        low = max(row - band_width, 0)
        high = min(row + upper_offset, len(longer))
        row_scores = np.maximum(
            lcs[low + 1 : high + 1], lcs[low:high] + (longer[low:high] == item)
        )
        np.maximum.accumulate(row_scores, out=lcs[low + 1 : high + 1])
    return int(lcs[-1])


def _filter_shared_items(items: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Keep only the items that also occur in ``others``, since the rest cannot match in an alignment."""
    return items[find_sorted_indices(np.sort(others), items) >= 0]


def _common_prefix_length(shorter: np.ndarray, longer: np.ndarray) -> int:
    mismatches = np.flatnonzero(shorter != longer[: len(shorter)])
    return int(mismatches[0]) if mismatches.size else len(shorter)

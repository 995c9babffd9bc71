"""Code points, word hashes and n-gram hashes as NumPy arrays, avoiding per-element Python objects."""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import regex

_WORD_CHARACTERS = r"[\p{L}\p{M}\p{N}]"
# Scripts that are written without spaces. Each of their characters counts as a word.
_UNSPACED_SCRIPTS = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)

# The increment and the two multipliers of the SplitMix64 generator.
_HASH_BASE = 0x9E3779B97F4A7C15
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def code_points(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), "<u4")


@cache
def folding(characters: str) -> np.ndarray:
    """Build a lookup table mapping code points in the given regex class to lowercase, and others to 0."""
    all_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_characters = all_points.tobytes().decode("utf-32-le", "surrogatepass")
    table = np.zeros_like(all_points)
    for match in regex.finditer(f"{characters}+", all_characters):
        table[match.start() : match.end()] = all_points[match.start() : match.end()]
    for upper_char in regex.findall(r"[\p{Lu}\p{Lt}]", all_characters):
        if table[ord(upper_char)]:
            table[ord(upper_char)] = ord(upper_char.lower()[0])
    return table


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection where each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def word_hashes(text: str | None) -> np.ndarray:
    """Return a case-insensitive 64-bit hash of each word (a run of letters or digits), in order."""
    points = code_points((text or "").casefold())
    folded = folding(_WORD_CHARACTERS).take(points)
    word_mask = folded != 0
    can_extend_word = word_mask & (folding(_UNSPACED_SCRIPTS).take(points) == 0)
    word_mask[1:] &= ~(can_extend_word[1:] & can_extend_word[:-1])
    starts = np.flatnonzero(word_mask)
    if not starts.size:
        return np.empty(0, np.uint64)
    # Sum the text's polynomial hash terms per word, then rescale to power 0 so position has no effect.
    powers = np.full(points.size, _HASH_BASE, np.uint64).cumprod()
    sums = np.add.reduceat(folded * powers, starts)
    return mix64(
        sums
        * powers[points.size - 1 - starts]
        * np.uint64(pow(_HASH_BASE, -points.size, 2**64))
    )


def ngram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Return a 64-bit hash of each n-gram of ``size`` words, in order; empty if there are too few words."""
    count = max(len(words) - size + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for offset in range(size):
        hashes = hashes * np.uint64(_HASH_BASE) + words[offset : offset + count]
    return mix64(hashes)


def find_sorted_indices(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in a sorted array, or -1 if it is not found."""
    if not sorted_array.size:
        return np.full(values.size, -1)
    indices = np.minimum(sorted_array.searchsorted(values), sorted_array.size - 1)
    return np.where(sorted_array[indices] == values, indices, -1)

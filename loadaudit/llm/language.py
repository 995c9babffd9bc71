"""Language identification by rank-order profiles.

The method is from Cavnar and Trenkle, "N-Gram-Based Text Categorization" (1994). A profile ranks
the most frequent character n-grams of a text or language. Profiles are compared by out-of-place
distance, the sum of their n-gram rank differences.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from loadaudit.llm.rows import ROW, pack_rows, text_or_empty, unpack_rows
from loadaudit.llm.tasks import make_row_udf, ship_library
from loadaudit.llm.words import code_points, folding, find_sorted_indices
from loadaudit.operators.groups import top_per_key

UNDETERMINED = "und"

# Profiles are broadcast, so label columns with more distinct values than this are rejected.
MAX_LANGUAGES = 1_000

_LETTER = regex.compile(r"\p{L}")
_CODE_POINT_BITS = 21
_WORD_BOUNDARY = ord(" ")
_CHUNK_CHARACTERS = 2**18


@dataclass(frozen=True)
class LanguageProfiles:
    """An inverted index from sorted n-grams to the languages containing them and their rank in each."""

    languages: list[str]
    size: int
    ngrams: np.ndarray
    entry_starts: np.ndarray
    entry_languages: np.ndarray
    entry_ranks: np.ndarray

    def identify(self, text: str) -> tuple[str, float]:
        """Return the nearest language and its similarity score, ``1 - distance / max_distance``."""
        if not self.languages or not _LETTER.search(text):
            return UNDETERMINED, 0.0
        ngrams, counts = ngram_counts(text)
        profile = ngrams[np.argsort(-counts, kind="stable")[: self.size]]
        ngram_indices = find_sorted_indices(self.ngrams, profile)
        ranks = np.flatnonzero(ngram_indices >= 0)
        offsets = self.entry_starts[ngram_indices[ranks]]
        lengths = self.entry_starts[ngram_indices[ranks] + 1] - offsets
        entry_indices = np.repeat(
            offsets - (lengths.cumsum() - lengths), lengths
        ) + np.arange(lengths.sum())
        # An n-gram missing from a language incurs the maximum penalty, equal to the profile size.
        similarities = self.size - np.abs(
            self.entry_ranks[entry_indices] - np.repeat(ranks, lengths)
        )
        max_distance = self.size * len(profile)
        distances = max_distance - np.bincount(
            self.entry_languages[entry_indices], similarities, len(self.languages)
        )
        nearest_idx = int(distances.argmin())
        return self.languages[nearest_idx], float(
            1 - distances[nearest_idx] / max_distance
        )


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct character 1- to 3-grams of lowercased, space-padded words, and their counts.

    Each n-gram is encoded by packing its code points into one integer, so there are no collisions.
    """
    letters = np.concatenate(
        [[0], folding(r"[\p{L}\p{M}]").take(code_points(text)), [0]]
    )
    is_letter = letters != 0
    unigrams = np.maximum(letters, _WORD_BOUNDARY)
    bigrams = unigrams[:-1] << _CODE_POINT_BITS | unigrams[1:]
    trigrams = bigrams[:-1] << _CODE_POINT_BITS | unigrams[2:]
    ngrams = [
        unigrams[is_letter],
        bigrams[is_letter[:-1] | is_letter[1:]],
        trigrams[is_letter[1:-1]],
    ]
    return np.unique(np.concatenate(ngrams), return_counts=True)


def learn_profiles(labelled_df: DataFrame, size: int = 400) -> LanguageProfiles:
    """Build a profile of the ``size`` most frequent n-grams in ``text`` for each ``lang``.

    Rows with a null in either column are skipped, and duplicates count each time. Frequency ties are
    broken by n-gram length, then code point. Counts are pre-aggregated before the shuffle.
    """
    ship_library(labelled_df.sparkSession)
    counts_df = (
        labelled_df.select(col("lang").cast("string"), col("text").cast("string"))
        .dropna()
        .mapInArrow(_count_by_language, "lang string, ngram long, occurrences long")
        .groupBy("lang", "ngram")
        .agg(F.sum("occurrences").alias("occurrences"))
    )
    ranked_df = top_per_key(
        counts_df, ["lang"], [desc("occurrences"), "ngram"], size, "rank"
    )
    entries = ranked_df.limit(MAX_LANGUAGES * size + 1).toArrow().sort_by("ngram")
    languages, entry_languages = np.unique(
        entries["lang"].to_numpy(), return_inverse=True
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"The lang column has more than {MAX_LANGUAGES} values")
    ngrams, offsets = np.unique(entries["ngram"].to_numpy(), return_index=True)
    entry_starts = np.append(offsets, len(entries))
    entry_ranks = entries["rank"].to_numpy() - 1
    return LanguageProfiles(
        list(languages), size, ngrams, entry_starts, entry_languages, entry_ranks
    )


def with_language(docs_df: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 (no shared n-grams) to 1, based only on the text.

    Text that is null or has no letters is labelled ``und`` with score 0, as is all text if the
    profiles are empty. Ties go to the first language in code point order. No shuffle is required.
    """
    broadcast_profiles = docs_df.sparkSession.sparkContext.broadcast(profiles)

    def identify(text: str) -> tuple[str, float]:
        return broadcast_profiles.value.identify(text)

    prediction = make_row_udf(identify, "lang_pred string, score double")(
        text_or_empty()
    )
    return unpack_rows(
        pack_rows(docs_df, guess=prediction).select(ROW, "guess.*"),
        "lang_pred",
        "score",
    )


def filter_identified_languages(
    docs_df: DataFrame, profiles: LanguageProfiles, min_score: float = 0.05
) -> DataFrame:
    """Drop rows predicted as ``und`` or scoring below ``min_score``, and return the rest unchanged."""
    predictions_df = with_language(pack_rows(docs_df, text=text_or_empty()), profiles)
    return unpack_rows(
        predictions_df.filter(
            (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
        )
    )


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        indices_by_language = defaultdict(list)
        for row_idx, language in enumerate(batch["lang"].to_pylist()):
            indices_by_language[language].append(row_idx)
        for language, row_indices in indices_by_language.items():
            chunks = _chunk_texts(
                batch["text"][row_idx].as_py() for row_idx in row_indices
            )
            ngrams, counts = map(np.concatenate, zip(*map(ngram_counts, chunks)))
            unique_ngrams, inverse_indices = np.unique(ngrams, return_inverse=True)
            totals = np.bincount(inverse_indices, counts).astype(np.int64)
            labels = pa.repeat(
                pa.scalar(language, batch["lang"].type), len(unique_ngrams)
            )
            yield pa.record_batch(
                {"lang": labels, "ngram": unique_ngrams, "occurrences": totals}
            )


def _chunk_texts(texts: Iterator[str]) -> Iterator[str]:
    """Concatenate texts into chunks large enough to amortize NumPy call overhead."""
    buffer, length = [], 0
    for text in texts:
        buffer.append(text)
        length += len(text)
        if length >= _CHUNK_CHARACTERS:
            yield " ".join(buffer)
            buffer, length = [], 0
    yield " ".join(buffer)

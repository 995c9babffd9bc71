"""Bloom filtering to avoid shuffling rows that cannot have a match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    collect_list,
    expr,
    map_from_entries,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from loadaudit.session import BROADCAST_ROWS, threshold
from loadaudit.sources.scratch import staged

# A page holds 32 words of 64 bits, which gives 16 bits per key.
_KEYS_PER_PAGE = 128
# The lowest 24 hash bits select four bits in a word, the next 5 the word, and the rest the page.
_MASK = " | ".join(
    f"shiftleft(1L, int(shiftright(_sieve_hash, {bit}) & 63))" for bit in (0, 6, 12, 18)
)
_WORD = "int(shiftright(_sieve_hash, 24) & 31)"
_ALL_WORDS = (
    "transform(sequence(0, 31), word -> coalesce(try_element_at(words, word), 0L))"
)


class BloomFilter:
    """A Bloom filter with one key per row of ``key_rows``, built eagerly in two passes.

    The number of 256-byte pages is capped at the broadcast row limit. Beyond that capacity the
    false positive rate increases, but there are never false negatives.
    """

    def __init__(self, key_rows: DataFrame):
        max_pages = max(threshold(key_rows.sparkSession, BROADCAST_ROWS), 1)
        num_pages = min(key_rows.count() // _KEYS_PER_PAGE + 1, max_pages)
        self._page = shiftrightunsigned("_sieve_hash", 29) % num_pages
        self._pages = staged(
            key_rows.select(xxhash64(*key_rows.columns).alias("_sieve_hash"))
            .groupBy(self._page.alias("_sieve_page"), expr(_WORD).alias("word"))
            .agg(bit_or(expr(_MASK)).alias("bits"))
            .groupBy("_sieve_page")
            .agg(map_from_entries(collect_list(struct("word", "bits"))).alias("words"))
            .select("_sieve_page", expr(_ALL_WORDS).alias("_sieve_words"))
        )

    def split(
        self, rows: DataFrame, *keys: Column | str
    ) -> tuple[DataFrame, DataFrame]:
        """Return (possible matches, definite non-matches). Key types must match the filter's."""
        hashed = rows.withColumn("_sieve_hash", xxhash64(*keys))
        with_pages = hashed.join(
            broadcast(self._pages), self._page == col("_sieve_page"), "left"
        )
        might_contain = expr(f"coalesce(({_MASK}) & ~_sieve_words[{_WORD}], 1) = 0")
        temp_cols = ("_sieve_hash", *self._pages.columns)
        return with_pages.filter(might_contain).drop(*temp_cols), with_pages.filter(
            ~might_contain
        ).drop(*temp_cols)


def split_possible_duplicates(
    rows: DataFrame, key: Column
) -> tuple[DataFrame, DataFrame]:
    """Split rows by ``key`` into (possibly duplicated, definitely unique), treating nulls as equal."""
    duplicate_keys = (
        rows.groupBy(key.alias("key")).count().filter("count > 1").drop("count")
    )
    return BloomFilter(staged(duplicate_keys)).split(rows, key)

"""URL filtering: apply explicit allow/block rules first, then fall back to a weighted vocabulary."""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Literal, NamedTuple
from urllib.parse import unquote

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    struct,
    translate,
    when,
)

from loadaudit.llm.rows import pack_rows, text_or_empty, unpack_rows
from loadaudit.llm.tasks import make_row_udf

# The vocabulary is broadcast, so its total character count is capped.
MAX_VOCABULARY_CHARACTERS = 10_000_000

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_FINDINGS_SCHEMA = "strict_terms array<string>, soft_terms array<string>, soft_weight double, rejected boolean"


class UrlRule(NamedTuple):
    """An allow/block rule for a ``path`` prefix on a lowercase host and its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class Vocabulary:
    """Lowercase terms used to detect unwanted URLs.

    A single ``strict`` term rejects a URL. ``soft`` terms also appear in benign URLs, so rejection
    requires at least ``min_soft_terms`` distinct ones with a total weight of at least ``min_soft_weight``.
    """

    strict: Collection[str]
    soft: Mapping[str, float]
    min_soft_terms: int = 2
    min_soft_weight: float = 1.5

    def judge(self, url: str | None) -> tuple[list[str], list[str], float, bool]:
        """Return a URL's strict terms, soft terms, total soft weight, and whether it is rejected."""
        matched_terms = self.terms_in(unquote(url or "").casefold())
        strict = [term for term in matched_terms if term in self.strict]
        soft = [term for term in matched_terms if term in self.soft]
        weight = float(sum(self.soft[term] for term in soft))
        meets_soft_threshold = (
            len(soft) >= self.min_soft_terms and weight >= self.min_soft_weight
        )
        return strict, soft, weight, bool(strict) or meets_soft_threshold

    def terms_in(self, text: str) -> list[str]:
        """Return the distinct terms that form whole words, alone or concatenated with other terms.

        For example, ``cheappills`` matches two terms, but ``essex`` matches none.
        """
        if not len(self._automaton):
            return []
        matches = sorted(
            (last + 1 - len(term), last + 1, term)
            for last, term in self._automaton.iter(text)
        )
        matches_by_end = defaultdict(list)
        for start, end, term in matches:
            if start in matches_by_end or not text[start - 1 : start].isalpha():
                matches_by_end[end].append((start, term))
        matched_terms = set()
        valid_ends = {
            end for end in matches_by_end if not text[end : end + 1].isalpha()
        }
        for end in sorted(matches_by_end, reverse=True):
            if end in valid_ends:
                valid_ends.update(start for start, _ in matches_by_end[end])
                matched_terms.update(term for _, term in matches_by_end[end])
        return sorted(matched_terms)

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for term in (*self.strict, *self.soft):
            automaton.add_word(term, term)
        automaton.make_automaton()
        return automaton


# Terms common on adult, gambling, drug-selling, piracy and spam sites. Marketing terms get a lower weight.
DEFAULT_VOCABULARY = Vocabulary(
    strict=frozenset(
        "porn porno xxx hentai camgirl camgirls viagra cialis warez keygen".split()
    ),
    soft={
        **dict.fromkeys(
            "adult erotic escort escorts nude nudes sex sexy webcam".split(), 1.0
        ),
        **dict.fromkeys(
            "bet betting casino jackpot lottery poker roulette slots".split(), 1.0
        ),
        **dict.fromkeys(
            "pharmacy pills steroids crack torrent replica payday loans spam".split(),
            1.0,
        ),
        **dict.fromkeys(
            "bonus buy cash cheap discount free hot live online win".split(), 0.5
        ),
    },
)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Add the ``host``, ``path``, matched ``rule``, ``verdict`` and matched terms for each ``url``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased.
    The path runs from there to the next ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.
    The longest matching rule takes precedence, and block rules win ties. If no rule matches, the whole
    percent-decoded URL is checked against the vocabulary; null URLs are allowed. Every row, including
    duplicates, is classified within its partition, without a shuffle.
    """
    if (
        sum(map(len, (*vocabulary.strict, *vocabulary.soft)))
        > MAX_VOCABULARY_CHARACTERS
    ):
        raise ValueError(
            f"The vocabulary has more than {MAX_VOCABULARY_CHARACTERS} characters"
        )
    broadcast_vocabulary = pages.sparkSession.sparkContext.broadcast(vocabulary)

    def find_terms(url: str | None) -> tuple:
        return broadcast_vocabulary.value.judge(url)

    url = text_or_empty("url")
    host, path = (regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    parsed = pack_rows(
        pages,
        host=translate(host, string.ascii_uppercase, string.ascii_lowercase),
        path=path,
        found=make_row_udf(find_terms, _FINDINGS_SCHEMA)(url),
    )
    with_rule = parsed.select(
        "*", "found.*", _match_longest_rule(rules).alias("ruling")
    )
    vocabulary_verdict = when(col("rejected"), "block").otherwise("allow")
    verdict = coalesce("ruling.verdict", vocabulary_verdict)
    classified = with_rule.withColumns({"rule": col("ruling.rule"), "verdict": verdict})
    return unpack_rows(
        classified,
        "host",
        "path",
        "rule",
        "verdict",
        "strict_terms",
        "soft_terms",
        "soft_weight",
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        host_matches = (col("host") == rule.host) | col("host").endswith(
            f".{rule.host}"
        )
        result = struct(
            lit(str(rule)).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        return when(host_matches & col("path").startswith(rule.path), result)

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(str(rule)), rule.verdict != "block", str(rule))
    )
    return coalesce(
        *map(match_rule, sorted_rules),
        lit(None).cast("struct<rule string, verdict string>"),
    )

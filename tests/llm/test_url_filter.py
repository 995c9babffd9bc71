"""All URLs in this file are synthetic test data."""

import re
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadaudit.llm.queries import url_verdicts
from loadaudit.llm.url_filter import (
    DEFAULT_VOCABULARY,
    UrlRule,
    Vocabulary,
    classify_urls,
)
from tests.compare import bag, records
from tests.llm.corpora import table, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string"


@pytest.mark.parametrize(
    ("url", "rejected"),
    [
        ("https://warez.example/", True),
        ("https://a.example/?q=%57AREZ", True),
        ("https://specialist.example/", False),
        ("https://casino.example/casino/casino", False),
        ("https://casino.example/poker24", True),
        ("https://buycheappills.example/", True),
        ("https://essex.example/alphabet/spills", False),
        ("https://free.example/online", False),
        (None, False),
    ],
)
def test_rejects_urls_with_one_strict_term_or_multiple_soft_terms(url, rejected):
    assert DEFAULT_VOCABULARY.judge(url)[-1] is rejected


@settings(deadline=None, database=None, max_examples=300)
@given(st.text("abc-", max_size=14))
def test_terms_match_only_in_words_composed_entirely_of_terms(text):
    terms = ["a", "ab", "bc", "cab", "bb"]
    pattern = re.compile(f"(?:{'|'.join(terms)})*")
    expected = {
        word[start:end]
        for word in text.split("-")
        for start, end in combinations(range(len(word) + 1), 2)
        if word[start:end] in terms
        and pattern.fullmatch(word[:start])
        and pattern.fullmatch(word[end:])
    }
    assert Vocabulary(terms, {}).terms_in(text) == sorted(expected)


def test_longest_matching_rule_takes_precedence_over_vocabulary(spark, tmp_path):
    long_path = "/" + "page/" * 100_000
    cases = [
        (
            "https://Blog.EXAMPLE.org/es/1?x",
            "blog.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "https://example.org/en/15#top",
            "example.org",
            "/en/15",
            "example.org/en/1",
            "block",
        ),
        ("https://example.org/ES/warez", "example.org", "/ES/warez", "org/", "allow"),
        ("https://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
        ("https://example.org?to=http://a.com/de/", "example.org", "", None, "allow"),
        ("https://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
        ("x://com/de/a\nb", "com", "/de/a\nb", "com/de/", "block"),
        (
            "http://ÉCOLE.example.com/fr/",
            "École.example.com",
            "/fr/",
            "com/fr/",
            "allow",
        ),
        (
            f"http://example.net{long_path}warez",
            "example.net",
            f"{long_path}warez",
            None,
            "block",
        ),
        ("example.com/de/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    table(spark, enumerate(case[0] for case in cases), PAGE_SCHEMA).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    rows = records(url_verdicts(spark, tmp_path).orderBy("page_id"))
    assert [(row.host, row.path, row.rule, row.verdict) for row in rows] == [
        case[1:] for case in cases
    ]


def test_handles_tied_rules_duplicates_column_conflicts_and_empty_input(spark):
    pages_df = with_conflicting_columns(
        table(spark, [(None, "http://a.example/")] * 2, PAGE_SCHEMA)
    )
    tied_rules = [UrlRule("allow", "example"), UrlRule("block", "example")]
    assert bag(
        classify_urls(pages_df, tied_rules).select("host", "verdict", "row")
    ) == {("a.example", "block", "own"): 2}
    assert bag(
        classify_urls(pages_df, vocabulary=Vocabulary([], {})).select("verdict")
    ) == {("allow",): 2}
    assert classify_urls(pages_df.limit(0)).isEmpty()

"""Decontamination tests. The items in this file are synthetic and do not come from a real benchmark."""

import math
from collections import Counter

import numpy as np
import pytest

from loadaudit.llm import bm25
from loadaudit.llm.decontamination import Decontamination, split_questions_and_answers
from loadaudit.llm.queries import benchmark_leaks, read_table
from tests.compare import bag, records
from tests.llm.corpora import (
    TextGenerator,
    make_documents,
    table,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, question string, answer string"


def reference_scores(entries, query):
    doc_freqs = Counter(term for entry in entries for term in set(entry))
    avg_length = sum(map(len, entries)) / len(entries)

    def score(entry, terms):
        length_norm = 1.2 * (0.25 + 0.75 * len(entry) / avg_length)
        return sum(
            math.log((len(entries) + 1) / (doc_freqs[term] + 0.5))
            * 2.2
            * term_freq
            / (term_freq + length_norm)
            for term, term_freq in Counter(entry).items()
            if term in terms
        )

    return [score(entry, query) / score(entry, entry) for entry in entries]


@pytest.mark.parametrize("block_size", [1, 4, 1000])
def test_search_returns_exactly_the_entries_meeting_threshold(block_size):
    rng = np.random.default_rng(block_size)
    entries = [rng.zipf(1.3, rng.integers(1, 30)) % 60 for _ in range(200)]
    index = bm25.Bm25Index(entries, block_size)
    for threshold in rng.uniform(0.05, 0.95, 30):
        query_term_ids = np.flatnonzero(rng.random(len(index.terms)) < rng.random())
        scores = reference_scores(
            [entry.tolist() for entry in entries],
            set(index.terms[query_term_ids].tolist()),
        )
        expected = {
            entry: score for entry, score in enumerate(scores) if score >= threshold
        }
        assert dict(index.search(query_term_ids, threshold)) == pytest.approx(expected)


def test_search_prunes_blocks_below_threshold(monkeypatch):
    entries = [np.array([0, n]) for n in range(1, 3_200)] + [np.array([0])]
    calls = []
    weight_at = bm25._PostingCursor.weight_at
    monkeypatch.setattr(
        bm25._PostingCursor,
        "weight_at",
        lambda *args: calls.append(args) or weight_at(*args),
    )
    assert list(bm25.Bm25Index(entries, block_size=32).search([0], 0.5)) == [
        (3_199, 1.0)
    ]
    assert len(calls) == 32


@pytest.mark.parametrize("index_characters", [1_000_000, 300])
def test_detects_exact_and_near_duplicates_but_not_weak_matches(
    spark, index_characters
):
    gen = TextGenerator(8)
    question = gen.words(30)
    long_question = gen.words(400)
    long_answer = gen.words(150)
    items = [
        (1, " ".join(question), "Forty two"),
        (2, " ".join(long_question), " ".join(long_answer)),
        (3, "too short", None),
        (None, None, None),
    ]
    snippets = [
        " ".join(question).upper() + "? forty-two!",
        " ".join(question),
        " ".join(gen.edited(question, 2)),
        " ".join(long_question + long_answer),
        " ".join(long_answer),
        "forty two, too short",
        " ".join(sorted(question)),
        " ".join(question[:10]),
        " ".join([*question[:15], *gen.words(500), *question[15:]]),
    ]
    texts = [
        f"{gen.prose(57 * n)} {snippet} {gen.prose(90)}"
        for n, snippet in enumerate(snippets)
    ]
    texts += [None, "", f"{gen.prose(200_000)} {snippets[0]}"]
    job = Decontamination(index_characters=index_characters)
    leaks = records(
        job.leaks(
            make_documents(spark, texts), table(spark, items * 2, ITEM_SCHEMA)
        ).orderBy("doc_id")
    )
    assert [
        (r.doc_id, r.item_id, round(r.question_overlap), round(r.answer_overlap))
        for r in leaks
    ] == [
        (0, 1, 1, 1),
        (1, 1, 1, 0),
        (2, 1, 1, 0),
        (3, 2, 1, 1),
        (4, 2, 0, 1),
        (11, 1, 1, 1),
    ]


def test_unigram_terms_detect_reordered_item(spark):
    question = TextGenerator(9).words(30)
    docs = make_documents(spark, [" ".join(sorted(question))])
    items = [(1, " ".join(question), None)]
    leaks = Decontamination(term_words=1).leaks(docs, table(spark, items, ITEM_SCHEMA))
    assert bag(leaks) == {(0, 1, 1.0, 1.0, None): 1}


def test_sample_corpus_leaks_match_substring_search(spark, medium_campus):
    docs, items = (
        records(read_table(spark, medium_campus, name))
        for name in ("documents", "benchmark")
    )
    expected = {
        (d.doc_id, i.item_id)
        for d in docs
        for i in items
        if i.text.casefold() in d.text.casefold()
    }
    assert (
        set(bag(benchmark_leaks(spark, medium_campus).select("doc_id", "item_id")))
        == expected
        != set()
    )


def test_splits_text_at_question_mark_or_before_last_third(spark):
    texts = [(1, "Who?\nWhy? So."), (2, "one two three four"), (3, None)]
    items = table(spark, texts, "item_id long, text string")
    expected = {(1, "Who?\nWhy?", " So."), (2, "one two ", "three four"), (3, "", "")}
    assert set(bag(split_questions_and_answers(items))) == expected


def test_keeps_clean_document_sharing_id_with_contaminated_document(spark):
    leaked_text = TextGenerator(11).prose(20)
    clean_text = TextGenerator(12).prose(20)
    docs = table(
        spark,
        [(None, leaked_text), (None, clean_text), (1, leaked_text), (1, clean_text)],
        "doc_id long, text string",
    )
    clean_docs = Decontamination().clean(
        docs, table(spark, [(1, leaked_text, None)], ITEM_SCHEMA)
    )
    assert bag(clean_docs) == {(None, clean_text): 1, (1, clean_text): 1}


def test_handles_null_ids_duplicates_conflicting_columns_and_empty_tables(spark):
    leaked_text = TextGenerator(10).prose(20)
    docs = with_conflicting_columns(
        table(
            spark,
            [
                (None, leaked_text),
                (1, leaked_text),
                (1, leaked_text),
                (2, None),
                (2, None),
            ],
        )
    )
    items = with_conflicting_columns(
        table(spark, [(None, leaked_text, None)], ITEM_SCHEMA)
    )
    job = Decontamination()
    assert bag(job.clean(docs, items)) == bag(docs.filter("doc_id = 2"))
    assert bag(job.clean(docs, items.limit(0))) == bag(docs)
    assert job.clean(docs.limit(0), items).isEmpty()

import re
import zlib
from collections import Counter

import pytest

from loadaudit.llm.language import (
    filter_identified_languages,
    learn_profiles,
    with_language,
)
from loadaudit.llm.queries import predicted_languages, read_table
from tests.compare import bag, records
from tests.llm.corpora import (
    SYLLABLES,
    TextGenerator,
    make_documents,
    table,
    with_conflicting_columns,
)


def reference_profile(texts, size):
    counts = Counter()
    for word in re.findall(r"[^\W\d_]+", " ".join(texts).lower()):
        padded = f" {word} "
        counts.update(
            [
                *word,
                *(
                    padded[i : i + n]
                    for n in (2, 3)
                    for i in range(len(padded) - n + 1)
                ),
            ]
        )
    ranked = sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))
    return {ngram: rank for rank, ngram in enumerate(ranked[:size])}


@pytest.fixture(scope="module")
def labelled():
    gen = TextGenerator(4)
    return [
        (n, gen.prose(60, lang), lang) for n, lang in enumerate(list(SYLLABLES) * 8)
    ]


def test_predictions_match_reference_out_of_place_distance(spark, labelled):
    gen, size = TextGenerator(5), 50
    texts = [
        f"{gen.prose(n % 7, 'ka').title()}, 4 {gen.prose(1 + n % 5, 'sch')}"
        for n in range(70)
    ]
    profiles = learn_profiles(table(spark, labelled).repartition(3), size)
    predicted = records(
        with_language(make_documents(spark, texts), profiles).orderBy("doc_id")
    )

    expected_profiles = {
        lang: reference_profile([row[1] for row in labelled if row[2] == lang], size)
        for lang in SYLLABLES
    }
    for row, text in zip(predicted, texts, strict=True):
        doc_profile = reference_profile([text], size)
        distance, lang = min(
            (
                sum(
                    abs(ranks[ngram] - doc_profile[ngram]) if ngram in ranks else size
                    for ngram in doc_profile
                ),
                lang,
            )
            for lang, ranks in expected_profiles.items()
        )
        assert (row.lang_pred, row.score) == (
            lang,
            pytest.approx(1 - distance / size / len(doc_profile)),
        )


def test_identifies_language_of_held_out_documents(spark, medium_campus):
    labels = read_table(spark, medium_campus, "documents").select("doc_id", "lang")
    predicted = records(
        predicted_languages(spark, medium_campus).join(labels, "doc_id")
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predicted
    )
    is_correct = [row.lang_pred == row.lang for row in predicted if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct) > 0


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    rows = [
        (n, "kati", "aa" if zlib.crc32(str(n).encode()) % 4 == 2 else "ka")
        for n in range(20)
    ]
    table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert {row.lang_pred for row in records(predicted_languages(spark, tmp_path))} == {
        "ka"
    }


def test_edge_case_rows_are_undetermined_or_filtered_out(spark, labelled):
    invalid_rows = [(None, None, "xx"), (None, "qqq", None), (None, "123", "yy")]
    profiles = learn_profiles(
        with_conflicting_columns(table(spark, labelled + invalid_rows))
    )
    long_text = (
        f"{TextGenerator(0).prose(2_000, 'ka')} {TextGenerator(0).prose(200_000, 'ру')}"
    )
    rows = [
        (0, None),
        (1, ""),
        (2, "12 + \u0301"),
        (3, "漢字"),
        (4, long_text),
        (None, "kati"),
        (None, "kati"),
    ]
    docs = with_conflicting_columns(table(spark, rows))

    predicted = records(with_language(docs, profiles))
    assert [row.lang_pred for row in predicted] == [
        "und",
        "und",
        "und",
        "ka",
        "ру",
        "ka",
        "ka",
    ]
    assert [row.score for row in predicted[:4]] == [0] * 4
    assert bag(filter_identified_languages(docs, profiles)) == bag(
        docs.filter("doc_id = 4 OR doc_id IS NULL")
    )


def test_language_is_undetermined_without_training_data(spark):
    profiles = learn_profiles(table(spark, []))
    assert bag(with_language(make_documents(spark, ["kati"]), profiles)) == {
        (0, "kati", "und", 0.0): 1
    }
    assert with_language(make_documents(spark, []), profiles).isEmpty()

import math
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadaudit.llm import near_duplicates
from loadaudit.llm.near_duplicates import NearDuplicateDetector
from loadaudit.llm.order_minhash import (
    meets_alignment_threshold,
    count_banded_matches,
    label_occurrences,
    hash_shingles,
    sketch,
)
from loadaudit.llm.words import word_hashes
from tests.compare import bag
from tests.llm.corpora import (
    TextGenerator,
    make_documents,
    table,
    with_conflicting_columns,
)

SEQUENCES = st.lists(st.integers(0, 4), min_size=1, max_size=90)


def lcs_length(first, second):
    row = [0] * (len(second) + 1)
    for item in first:
        prev_row, row = row, [0]
        for column, other in enumerate(second):
            row.append(
                prev_row[column] + 1
                if item == other
                else max(prev_row[column + 1], row[-1])
            )
    return row[-1]


def reference_classes(texts):
    shingles = [list(zip(*(words[n:] for n in range(5)))) for words in texts]
    class_ids = list(range(len(texts)))
    for (a, first), (b, second) in combinations(enumerate(shingles), 2):
        total, first_set = len(first) + len(second), set(first)
        if (
            class_ids[a] != class_ids[b]
            and 9 * sum(shingle in first_set for shingle in second) >= 4 * total
        ):
            if 9 * lcs_length(first, second) >= 4 * total:
                low, high = sorted([class_ids[a], class_ids[b]])
                class_ids = [
                    low if class_id == high else class_id for class_id in class_ids
                ]
    return dict(enumerate(class_ids))


def classes(spark, texts):
    return dict(
        NearDuplicateDetector()
        .classes(make_documents(spark, map(" ".join, texts)))
        .collect()
    )


def compute_band_keys(words):
    return sketch(hash_shingles(word_hashes(" ".join(words)), 5), bands=400, picks=4)


@settings(deadline=None, database=None, max_examples=300)
@given(SEQUENCES, SEQUENCES)
def test_banded_alignment_matches_full_alignment(first, second):
    matches = lcs_length(first, second)
    similarity = matches / (len(first) + len(second) - matches)
    shorter, longer = sorted(map(np.array, (first, second)), key=len)
    assert count_banded_matches(shorter, longer, len(shorter) - matches) == matches
    assert meets_alignment_threshold(
        longer, shorter, similarity
    ) and not meets_alignment_threshold(shorter, longer, similarity + 1e-4)


def test_sketch_is_sensitive_to_edits_order_and_repetition():
    generator = TextGenerator(1)
    words = generator.words(400)
    assert (
        0.5
        < np.mean(
            compute_band_keys(words) == compute_band_keys(generator.edited(words, 4))
        )
        < 0.85
    )
    assert (
        np.mean(
            compute_band_keys(words) == compute_band_keys(words[200:] + words[:200])
        )
        < 0.2
    )
    assert (
        np.mean(compute_band_keys(words[:10] * 4) == compute_band_keys(words[:10] * 40))
        < 0.02
    )
    assert len(set(label_occurrences(np.array([7, 7, 70, 7], np.uint64)))) == 4


def test_classes_match_all_pairs_alignment(spark, either_plan):
    generator, texts = TextGenerator(2), []
    passage = generator.words(60)
    for length in (12, 50, 90, 150, 150):
        original = generator.words(length)
        texts += [
            generator.edited(original, generator.randint(1, 5)) for _ in range(25)
        ]
        texts.append(original[length // 2 :] + original[: length // 2])
    for _ in range(25):
        texts.append(generator.edited(texts[-1], 2))
    texts += [passage + generator.words(generator.randint(4, 25)) for _ in range(30)]
    texts += [["la", "di"] * length for length in range(10, 60, 4)]
    generator.shuffle(texts)
    expected = reference_classes(texts)
    assert 30 < len(set(expected.values())) < 150
    assert classes(spark, texts) == expected


def test_large_groups_avoid_all_pairs_alignment(spark, monkeypatch):
    generator = TextGenerator(3)
    pair_counts = []
    align = NearDuplicateDetector._aligned
    original = generator.words(150)
    template = generator.words(120)
    duplicates = [original] * 1_000 + [
        generator.edited(original, generator.randint(1, 3)) for _ in range(1_000)
    ]
    templated_texts = [template + generator.words(25) for _ in range(1_000)]

    def count_and_align(self, pairs, words):
        pair_counts.append(pairs.count())
        return align(self, pairs, words)

    monkeypatch.setattr(NearDuplicateDetector, "_aligned", count_and_align)
    assert classes(spark, duplicates + templated_texts) == {
        n: n if n >= 2_000 else 0 for n in range(3_000)
    }
    pairs_within_groups = 2 * math.comb(1_000, 2)
    assert sum(pair_counts) < pairs_within_groups / 50


def test_variants_without_their_original_are_clustered_across_batches(
    spark, monkeypatch
):
    generator = TextGenerator(6)
    original = generator.words(90)
    texts = [generator.edited(original, 2) for _ in range(250)]
    monkeypatch.setattr(near_duplicates, "_FIRST_BATCH", 0.01)
    assert classes(spark, texts) == reference_classes(texts)


def test_edge_case_rows_are_clustered_and_deduplicated(spark):
    long_doc = TextGenerator(4).words(200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "Ka ti."),
        (5, "ka, TI"),
        (6, "ka ti no"),
        (6, "ka ti no"),
    ]
    rows += [(6, "other words"), (None, "ka ti"), (None, "no id"), (None, "no id")]
    rows += [
        (7, " ".join(long_doc)),
        (8, " ".join(TextGenerator(5).edited(long_doc, 500))),
        (9, " ".join(long_doc[:150_000])),
    ]
    docs_df = with_conflicting_columns(table(spark, rows))
    unique_pairs = [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
        (5, 4),
        (None, 4),
        (7, 7),
        (8, 7),
        (9, 9),
    ]
    assert bag(NearDuplicateDetector().classes(docs_df)) == dict.fromkeys(
        unique_pairs, 1
    ) | {(6, 6): 3, (None, None): 2}
    expected_df = with_conflicting_columns(
        table(spark, [rows[n] for n in (0, 2, 3, 5, 7, 9, 11, 13)])
    )
    assert bag(NearDuplicateDetector().drop(docs_df)) == bag(expected_df)


def test_rejects_out_of_range_similarity():
    with pytest.raises(ValueError, match="similarity"):
        NearDuplicateDetector(similarity=0)

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from loadaudit.llm.mixing import Mixture, named_weights, pivotal_rounding
from loadaudit.llm.queries import source_mix
from tests.compare import bag, records
from tests.llm.corpora import table, with_conflicting_columns


def test_pivotal_rounding_preserves_total_and_expected_values():
    rng = np.random.default_rng(0)
    sizes = np.array([1, 7, 7, 40, 3, 0, 12, 5])
    masses = sizes * np.array([0.5, 0.1, 0.9, 0.35, 0.0, 0.0, 1.0, 0.6])
    outcomes = np.array(
        [pivotal_rounding(masses, sizes, rng.random(8)) for _ in range(8_000)]
    )
    assert np.allclose(outcomes.sum(axis=1), masses.sum())
    assert ((outcomes >= 0) & (outcomes <= sizes)).all()
    assert ((outcomes > 0) & (outcomes < sizes)).sum(axis=1).max() == 1
    assert (abs(outcomes.mean(axis=0) - masses) <= 0.02 * sizes).all()


def test_targets_are_capped_and_excess_is_redistributed(spark, either_plan, tmp_path):
    # 150% of 1,000 words with weights 5, 2, 1, 5: Z and null are capped at 200 and 400, then a at 500.
    doc_counts = {"Z": 10, "a": 25, "é": 45, None: 20}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    text = " one\ttwo\nthree\x0bfour\x0cfive\rsix  seven eight nine ten\xa0words "
    rows = [(n, text, None, source) for n, source in enumerate(sources)] + [
        (-1, None, None, "a")
    ]
    table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    mix = records(source_mix(spark, tmp_path))
    sampled_words = Counter()
    for row in mix:
        sampled_words[row.source] += row.taken
        assert (row.size, row.source_size) == (
            10 * (row.doc_id >= 0),
            10 * doc_counts[row.source],
        )
        assert row.taken in (0, row.size, 2 * row.size)
    assert sampled_words == {"Z": 200, "a": 500, "é": 400, None: 400} and len(
        mix
    ) == len(rows)
    assert {row.source: row.target for row in mix} == pytest.approx(dict(sampled_words))


def test_multilevel_rounding_stays_within_half_a_document_of_each_target(spark):
    rng = random.Random(1)
    rows = [
        (n, "w " * rng.randint(1, 60), None, rng.choice("hhhhabc"))
        for n in range(1_500)
    ]
    mixture = Mixture(named_weights({"h": 3, "a": 2, "b": 1}), volume=0.7, fan_in=6)
    plan_df = mixture.plan(table(spark, rows))
    assert bag(plan_df) == bag(mixture.plan(table(spark, rows[::-1]).repartition(3)))

    by_source = defaultdict(list)
    for row in records(plan_df):
        by_source[row.source].append(row)
    assert (
        sum(map(len, by_source.values())) == len(rows) and by_source["c"][0].target == 0
    )
    for source_rows in by_source.values():
        assert (
            abs(
                sum(row.copies * row.size for row in source_rows)
                - source_rows[0].target
            )
            <= 30
        )
        assert all(
            abs(row.copies - row.target / row.source_size) < 1 for row in source_rows
        )


def test_handles_null_ids_duplicates_column_conflicts_and_empty_input(spark):
    rows = [
        (None, "a b"),
        (None, "c"),
        (1, "d"),
        (1, "d"),
        (2, "w " * 500_000),
        (3, " ", None, "empty"),
    ]
    docs_df = with_conflicting_columns(table(spark, rows))
    mixture = Mixture(named_weights({None: 1}), volume=5)
    nonempty_rows = bag(docs_df.filter("source IS NULL"))
    assert bag(mixture.apply(docs_df)) == nonempty_rows + nonempty_rows
    assert mixture.apply(docs_df.limit(0)).isEmpty()


def test_rows_with_duplicate_ids_or_values_are_rounded_individually(spark):
    null_id_rows = [(None, f"word {n}") for n in range(200)]
    docs_df = table(spark, null_id_rows + [(7, "said again")] * 200)
    mixture = Mixture(named_weights({None: 1}), volume=0.25, fan_in=32)
    assert bag(mixture.plan(docs_df).select("size", "copies")) == {
        (2, 0): 300,
        (2, 1): 100,
    }
    counts = Counter(row.text for row in records(mixture.apply(docs_df)))
    assert (
        counts.total() == 100
        and 30 < counts.pop("said again") < 70
        and set(counts.values()) == {1}
    )

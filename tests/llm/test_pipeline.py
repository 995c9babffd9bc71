from collections import Counter

import pytest

import corpus_pipeline
from loadaudit.sources.store import Store
from tests.compare import bag, records
from tests.llm.corpora import TextGenerator, table, with_conflicting_columns

LEAKED_TEXT = TextGenerator(0).prose(25)


def write_corpus(spark, folder, rows):
    docs_df = with_conflicting_columns(table(spark, rows))
    docs_df.write.parquet(f"{folder}/documents.parquet")
    table(spark, [(1, LEAKED_TEXT)], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return docs_df


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, monkeypatch):
    generator = TextGenerator(1)
    clean = [(n, generator.prose(100), "ka", "abc"[n % 3]) for n in range(60)]
    unknown_language = [(100, None), (101, ""), (102, "12345"), (103, "漢字")]
    duplicates = [
        clean[0],
        (200, *clean[1][1:]),
        (201, f"{clean[2][1]} kato", None, None),
    ]
    contaminated = [(300, f"{generator.prose(50)} {LEAKED_TEXT}", "ka", "a")]
    docs_df = write_corpus(
        spark, tmp_path, clean + unknown_language + duplicates + contaminated
    )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(corpus_pipeline, "benchmark_items", lambda *_: 1 / 0)
        corpus_pipeline.run(spark, tmp_path, f"{tmp_path}/out")
    sharded_df = corpus_pipeline.run(spark, tmp_path, f"{tmp_path}/out")

    store = Store(spark, f"{tmp_path}/out")
    assert store.version == len(corpus_pipeline.STAGES)
    expected = {
        "language_id": clean + duplicates + contaminated,
        "near_dedup": clean + contaminated,
        "decontamination": clean,
    }
    for stage, rows in expected.items():
        assert bag(store.read(stage)) == bag(
            with_conflicting_columns(table(spark, rows))
        )
    mixed_df = store.read("mixing")
    assert mixed_df.columns == docs_df.columns
    assert Counter(row.source for row in records(mixed_df)) == {
        "a": 40,
        "b": 33,
        "c": 17,
    }
    assert bag(sharded_df.drop("shard", "slot")) == bag(mixed_df.drop("shard", "slot"))
    assert set(Counter(row.shard for row in records(sharded_df)).values()) == {5, 6}
    assert bag(store.read("sharding", only=["3"])) == bag(
        sharded_df.filter("shard = 3")
    )


def test_empty_corpus_produces_no_shards(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, tmp_path).isEmpty()

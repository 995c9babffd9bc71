"""Test that fuzzy joins avoid redundant probes and use a sort-merge join only for very large indexes."""

from loadaudit.operators import similarity
from tests.compare import bag
from tests.test_shuffle_volume import count_shuffled_rows


def test_fuzzy_join_limits_probes_and_avoids_sort_merge_join(
    spark, monkeypatch, capsys
):
    text_expr = "concat(md5(string(id div 2)), repeat('x', int(id % 2) * 2)) AS text"
    texts_df = spark.range(100).selectExpr("string(id div 50) AS key", text_expr)

    def run_fuzzy_join():
        return similarity.fuzzy_join(
            texts_df, texts_df, ["key"], 2, probe_may_be_shorter=False
        )

    matches_df = run_fuzzy_join()
    assert len(matches_df.collect()) == 150
    assert count_shuffled_rows("bucket", matches_df) <= 100 * (48 + 10)
    matches_df.explain()
    assert "SortMergeJoin" not in capsys.readouterr().out
    monkeypatch.setattr(similarity, "_HASHED_BYTES", 1)
    assert bag(run_fuzzy_join()) == bag(matches_df)

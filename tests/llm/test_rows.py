from loadaudit.llm.rows import split_by_key_bitmap
from tests.compare import bag
from tests.llm.corpora import table


def test_bitmap_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = table(spark, [(None,), *((n,) for n in range(30_000))])
    keys_df = df.filter("doc_id % 10 = 0 OR doc_id IS NULL")
    candidates, excluded = map(bag, split_by_key_bitmap(df, keys_df, "doc_id"))
    assert candidates >= bag(keys_df) and candidates.total() < 4_500
    assert candidates + excluded == bag(df)
    assert [
        part.count() for part in split_by_key_bitmap(df, keys_df.limit(0), "doc_id")
    ] == [0, 30_001]


def test_all_rows_pass_when_keys_exceed_bitmap_capacity(spark, monkeypatch):
    monkeypatch.setattr("loadaudit.llm.rows._MOST_PAGES", 1)
    assert [
        part.count()
        for part in split_by_key_bitmap(spark.range(50_000), spark.range(40_000), "id")
    ] == [50_000, 0]

from loadaudit.llm.row_keys import ROW_KEY, RowKeyIndex
from loadaudit.llm.rows import pack_rows
from tests.compare import bag
from tests.llm.corpora import table


def test_row_keys_are_unique_and_independent_of_partitioning(spark, either_plan):
    similar_rows = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        (None, None, {}),
        (None, None, {"a": None}),
    ]
    df = table(
        spark,
        similar_rows + [(None, None, None)] * 20,
        "x string, y string, tags map<string, int>",
    )
    keys = bag(RowKeyIndex(pack_rows(df)).keyed_rows().select(*ROW_KEY))
    assert sorted(occurrence for *_, occurrence in keys) == [1] * len(
        similar_rows
    ) + list(range(1, 21))
    assert keys == bag(RowKeyIndex(pack_rows(df.repartition(3))).keyed_measures())

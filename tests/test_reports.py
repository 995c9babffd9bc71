"""Test report parameters and approximate reports."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, when
from loadaudit.inspection import queries as inspection
from loadaudit.inspection.keys import find_hot_keys
from loadaudit.sources.campus import Campus
from tests.compare import bag, records


@pytest.fixture(params=["medium_campus", "awkward_campus"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    ("like", "found"),
    [
        (
            "%HOUR%",
            {
                "scheduled_hours_per_week",
                "max_load_hours_per_week",
                "contact_hours_per_week",
            },
        ),
        ("d_y", {"day"}),
        ("d.y", set()),
    ],
)
def test_table_profile_filters_columns_by_like_pattern(
    spark, awkward_campus, like, found
):
    profile_df = inspection.table_profile(spark, awkward_campus, like)
    assert {row.column_name for row in records(profile_df)} == found


def test_heavy_keys_match_exact_counts_at_one_percent_threshold(spark, folder):
    rows = records(Campus(spark, folder).assignments)
    counts = Counter(
        (column, (getattr(row, column) or "").strip(" ").upper() or None)
        for row in rows
        for column in ("faculty_id", "course_code", "section_id")
    )
    expected = [
        (*key, count) for key, count in counts.items() if 100 * count >= len(rows)
    ]
    assert bag(inspection.approx_heavy_keys(spark, folder)) == Counter(expected)


def test_detects_hot_key_at_threshold_among_many_unique_keys(spark):
    key = when(col("id") < 300, "early").otherwise(col("id").cast("string"))
    df = spark.range(30_000, numPartitions=3).select(key.alias("key"))
    assert bag(find_hot_keys(df, ["key"])) == {("key", "EARLY", 300): 1}

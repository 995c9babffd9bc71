"""Test that joining faculty totals to load caps reuses the aggregation's partitioning."""

from loadaudit.schemas import CAP
from loadaudit.validation.detectors import find_overloaded_totals
from tests.test_shuffle_volume import count_shuffled_rows


def test_totals_are_not_reshuffled(spark):
    assignments_df = spark.range(300).selectExpr(
        "string(id % 100) AS faculty_id", "'4' AS scheduled_hours_per_week"
    )
    faculty_df = spark.range(100).selectExpr(
        "string(id) AS faculty_id", f"int(id) AS {CAP}"
    )
    overloaded_df = find_overloaded_totals(assignments_df, faculty_df)
    assert (
        count_shuffled_rows("hours", overloaded_df) == 0 and overloaded_df.count() == 12
    )

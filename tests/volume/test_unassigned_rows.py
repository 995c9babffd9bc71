"""Test that finding unassigned rows avoids shuffling rows with a matching faculty record."""

from loadaudit.session import BROADCAST_ROWS
from loadaudit.validation.detectors import find_unassigned_rows, find_unmatched_rows
from tests.compare import bag
from tests.test_shuffle_volume import count_shuffled_rows


def test_rows_with_matching_faculty_are_not_shuffled(spark, settings):
    settings({BROADCAST_ROWS: 1})
    faculty_id_expr = "CASE id % 100 WHEN 0 THEN NULL WHEN 1 THEN ' ' ELSE concat(' f', id % 100) END AS faculty_id"
    assignments_df = spark.range(1000).selectExpr("id AS section_id", faculty_id_expr)
    faculty_df = spark.range(99).selectExpr("concat('F', id) AS faculty_id")
    unassigned_df = find_unassigned_rows(assignments_df, faculty_df)
    assert (
        count_shuffled_rows("section_id", unassigned_df) < 100
        and unassigned_df.count() == 30
    )
    assert bag(unassigned_df) == bag(
        find_unmatched_rows(assignments_df, faculty_df, "faculty_id")
    )

"""Test that recommendations avoid shuffling a row per faculty member and ranked course."""

from loadaudit.models import recommendations
from tests.compare import bag
from tests.test_shuffle_volume import count_shuffled_rows


def test_short_course_histories_skip_rank_shuffle_without_changing_results(
    spark, monkeypatch
):
    section_exprs = [
        "string(id % 40) AS faculty_id",
        "string(pmod(hash(id), 25)) AS course_code",
        "'T' AS term",
    ]
    sections_df = spark.range(100).selectExpr(*section_exprs)
    faculty_df = spark.range(38).selectExpr(
        "string(id) AS faculty_id", "string(nullif(id % 9, 0)) AS department"
    )
    input_dfs = (
        sections_df,
        faculty_df,
        spark.range(25).selectExpr("string(id) AS course_code"),
    )
    recommended_df = recommendations.recommend_courses(*input_dfs)
    assert (
        count_shuffled_rows("rank", recommended_df) == 0
        and len(recommended_df.collect()) == 200
    )
    monkeypatch.setattr(recommendations, "_SHORT_REPERTOIRE", 2)
    assert bag(recommendations.recommend_courses(*input_dfs)) == bag(recommended_df)

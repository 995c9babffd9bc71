"""Test that merges keep unedited rows in their bucket without a shuffle."""

from datetime import datetime

from loadaudit.curation.changes import AssignmentTable
from loadaudit.schemas import ASSIGNMENTS, CHANGES
from loadaudit.sources import buckets
from loadaudit.sources.store import Store
from tests.campuses import assignment
from tests.compare import make_dataframe
from tests.test_shuffle_volume import count_shuffled_rows


def test_unedited_rows_are_shuffled_only_when_bucket_needs_compaction(
    spark, tmp_path, monkeypatch, written
):
    table = AssignmentTable(Store(spark, tmp_path))
    table.create(
        make_dataframe(
            spark, ASSIGNMENTS, [assignment(f"S{n}", "F1") for n in range(1600)]
        )
    )

    def delete_and_count_shuffled_rows(section_id):
        table.merge(
            make_dataframe(
                spark, CHANGES, [(1, "delete", datetime(2024, 1, 1), section_id)]
            )
        )
        *_, rewritten_df = (df for df in written("split") if "op" not in df.columns)
        return count_shuffled_rows("faculty_id", rewritten_df)

    assert delete_and_count_shuffled_rows("S1") < 10
    monkeypatch.setattr(buckets, "_MOST_FILES_PER_BUCKET", 1)
    assert delete_and_count_shuffled_rows("S2") > 50
    assert table.read().count() == 1598

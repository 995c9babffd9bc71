"""Test that term-partitioned writes skip the shuffle when tasks have enough sections per term."""

from loadaudit.curation import tables
from loadaudit.schemas import ASSIGNMENTS, COURSES, FACULTY
from loadaudit.sources.campus import Campus
from loadaudit.sources.store import Store
from tests.campuses import assignment, course, person, write_campus
from tests.test_shuffle_volume import count_shuffled_rows


def test_sections_are_not_shuffled_when_files_reach_target_row_count(
    spark, settings, tmp_path, written
):
    settings({"spark.loadaudit.fileRows": 50})
    rows = [
        assignment(f"S{n}", "F1", term=("Fall", "Winter", None)[n % 3])
        for n in range(600)
    ]
    raw_tables = {ASSIGNMENTS: rows, FACULTY: [person("F1")], COURSES: [course("P1")]}
    store = Store(spark, tmp_path / "store")
    store.commit(
        *tables.section_writes(
            Campus(spark, write_campus(tmp_path / "raw", raw_tables)).records
        )
    )
    assert count_shuffled_rows("section_id", *written("term_folder")) == 0
    assert [
        store.read(tables.SECTIONS, terms).count() for terms in (["FALL"], None)
    ] == [200, 600]

"""Test that rows shuffled for flagging contain no redundant copies of their values."""

from datetime import datetime

from loadaudit.schemas import ASSIGNMENTS, COURSES, FACULTY
from loadaudit.sources.campus import Campus
from loadaudit.validation.flags import flag_all_rules
from tests.campuses import assignment, course, person, write_campus
from tests.compare import bag
from tests.test_shuffle_volume import count_shuffled_rows


def test_flagging_shuffles_dates_once_and_preserves_raw_ids(spark, tmp_path):
    period = (datetime(2023, 9, 4), datetime(2023, 12, 1))
    rows = [
        assignment(*ids, "P1", "3", *period)
        for ids in [("S1", "F1"), ("s2 ", "f1 "), ("", " F1")]
    ]
    tables = {ASSIGNMENTS: rows, FACULTY: [person("F1")], COURSES: [course("P1")]}
    campus = Campus(spark, write_campus(tmp_path, tables))
    flagged_df = flag_all_rules(campus.records)
    assert count_shuffled_rows("start_date", flagged_df) + count_shuffled_rows(
        "start", flagged_df
    ) == len(rows)
    assert bag(flagged_df.select(*ASSIGNMENTS.columns)) == bag(campus.assignments)

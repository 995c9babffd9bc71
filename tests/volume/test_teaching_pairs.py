"""Test that each faculty-course pair is validated once, regardless of ID case or surrounding spaces."""

from loadaudit.schemas import ASSIGNMENTS, COURSES, FACULTY
from loadaudit.sources.campus import Campus
from loadaudit.validation.flags import flag_row_rules
from tests.campuses import assignment, course, person, write_campus


def test_each_normalized_pair_is_validated_once(spark, tmp_path, written):
    rows = [
        assignment("S1", faculty_id, course_code)
        for faculty_id in ("F1", " f1")
        for course_code in ("L1", "l1 ")
    ]
    tables = {
        ASSIGNMENTS: rows,
        FACULTY: [person("F1")],
        COURSES: [course("L1", "Law")],
    }
    flagged_df = flag_row_rules(Campus(spark, write_campus(tmp_path, tables)).records)
    assert flagged_df.filter("department_mismatch AND NOT unassigned").count() == 4
    assert [violations_df.count() for violations_df in written("_mismatch")] == [1]

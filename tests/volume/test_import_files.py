"""Test that records validated without a join are written only to their import file."""

from loadaudit.plans.queries import erp_import_export
from loadaudit.schemas import ASSIGNMENTS, COURSES, FACULTY
from tests.campuses import assignment, course, person, write_campus


def test_sections_are_written_once(spark, tmp_path, written):
    tables = {
        ASSIGNMENTS: [assignment("S1", "F1")],
        FACULTY: [person("F1")],
        COURSES: [course("P1")],
    }
    totals_df = erp_import_export(spark, write_campus(tmp_path, tables))
    assert totals_df.filter("import_file = 'sections'").first().exported == 1
    assert len(written("SECTION_ID")) == 1

from collections import Counter

import pytest

from loadaudit.curation import tables
from loadaudit.curation.changes import AssignmentTable
from loadaudit.curation.sections import curate_sections
from loadaudit.plans.queries import revalidate_changes
from loadaudit.schemas import ALLOWLIST, ASSIGNMENTS, AVAILABILITY, CHANGES, FACULTY
from loadaudit.sources.campus import Campus
from loadaudit.sources.store import Store
from tests.campuses import (
    DST_GAP_TIMESTAMP,
    generate_dirty_tables,
    person,
    write_campus,
)
from tests.compare import bag, run_reference_sql, make_dataframe, records
from tests.plain import ReferenceCampus


@pytest.fixture
def campus(spark, awkward_campus):
    return Campus(spark, awkward_campus)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path)


@pytest.mark.parametrize(
    "guests", [[], ["Midwifery"], ["Midwifery", "Languages & Letters", " none", None]]
)
def test_section_is_retained_only_if_all_department_pairs_are_allowed(
    spark, tmp_path, guests
):
    pairs = [(faculty_dept, "Foundation Studies") for faculty_dept in guests]
    pairs += [
        (course_dept.lower(), faculty_dept) for faculty_dept, course_dept in pairs
    ]
    folder = write_campus(tmp_path, generate_dirty_tables() | {ALLOWLIST: pairs * 2})
    curated_ids = {
        row.section_id
        for row in records(
            curate_sections(Campus(spark, folder).records_with_allowlist)
        )
    }
    reference = ReferenceCampus(folder)
    lenient_ids, strict_ids = (
        {row.section_id for row in reference.sections(allow)} for allow in (True, False)
    )
    assert curated_ids == lenient_ids and (curated_ids > strict_ids) == bool(guests)


def test_availability_slots_are_merged_transitively_or_quarantined(spark, store):
    valid = [
        ("F1", "Mon", "09:00", "12:00"),
        ("F1", "Mon", "09:30", "10:00"),
        (" f1", " mon ", " 11:00", "13:00 "),
        ("F1", "Mon", "13:00", "14:00"),
        ("F1", "Mon", "14:01", "15:00"),
    ]
    invalid = {
        (" ", "Mon", "09:00", "10:00"): "missing person",
        ("F2", "Mon", "09:00", "10:00"): "unknown person",
        ("F1", None, "09:00", "10:00"): "unreadable day",
        ("F1", "Thurs", "09:00", "10:00"): "unreadable day",
        ("F1", "Mon", "9am", "25:00"): "unreadable time",
        ("F1", "Mon", "16:00", "16:00"): "end not after start",
    }
    slots_df = make_dataframe(spark, AVAILABILITY, [*valid, *invalid])
    store.commit(
        *tables.availability_writes(
            slots_df, make_dataframe(spark, FACULTY, [person("F1")] * 2)
        )
    )
    assert bag(store.read(tables.AVAILABILITY)) == {
        ("F1", "MON", 540, 840): 1,
        ("F1", "MON", 841, 900): 1,
    }
    quarantined = [(*row, reason) for row, reason in invalid.items()]
    assert bag(store.read(tables.AVAILABILITY_QUARANTINE)) == Counter(quarantined)


def test_late_arriving_changes_do_not_overwrite_newer_changes(campus, store):
    table = AssignmentTable(store)
    table.create(campus.assignments)
    expected = bag(run_reference_sql("merge_assignment_changes", campus.folder))

    table.merge(campus.changes.filter("hour(changed_at) >= 4"))
    table.merge(campus.changes.filter("hour(changed_at) < 4"))
    assert bag(table.read()) == expected
    table.create(campus.assignments)
    table.merge(campus.changes)
    assert bag(table.read()) == expected
    missing_section_rows = {
        row for row in bag(campus.changes) if not (row[3] or "").strip(" ")
    }
    assert bag(table.quarantined()) == Counter(missing_section_rows)


def test_merge_reads_and_rewrites_only_the_affected_bucket(spark, campus, store):
    table = AssignmentTable(store)
    table.create(campus.assignments)
    original_paths = set(store.paths(table.ROWS))
    merge = table.merging(
        make_dataframe(spark, CHANGES, [(1, "delete", DST_GAP_TIMESTAMP, " é7")])
    )
    store.commit(*merge.rewrites)
    (rewritten_path,) = original_paths - set(store.paths(table.ROWS))
    assert len(original_paths) > 16 and store.superseded() == [rewritten_path]
    assert all(f"{rewritten_path}/" in file for file in merge.going.inputFiles())
    assert bag(table.read().drop("change_id")) == bag(campus.assignments) - bag(
        merge.going.drop("change_id")
    )
    assert not merge.going.isEmpty()

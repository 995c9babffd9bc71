"""Test that writing the faculty table shuffles only records with duplicate IDs."""

from loadaudit.curation.dimensions import curate_faculty
from loadaudit.curation.tables import faculty_writes
from loadaudit.schemas import FACULTY
from tests.campuses import person
from tests.compare import bag, make_dataframe
from tests.test_shuffle_volume import count_shuffled_rows


def test_unique_faculty_records_are_not_shuffled(spark):
    rows = [
        *(person(f"F{n}") for n in range(500)),
        person(" f1", "Law"),
        person(None),
        person(" "),
    ]
    faculty_df = make_dataframe(spark, FACULTY, rows)
    (write,) = faculty_writes(faculty_df)
    assert count_shuffled_rows("email", write.rows) < 50
    assert bag(write.rows) == bag(curate_faculty(faculty_df))

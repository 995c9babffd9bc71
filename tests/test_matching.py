"""Test fuzzy matching against a brute-force all-pairs comparison. All names are synthetic."""

import random
from collections import Counter
from itertools import product

import pytest

from loadaudit.frames import literal_table
from loadaudit.matching import queries
from loadaudit.matching.typos import suggest_departments
from loadaudit.operators.similarity import fuzzy_join
from loadaudit.schemas import ASSIGNMENTS, COURSES, FACULTY, TEXT, columns
from loadaudit.sources.campus import Campus
from tests.campuses import person
from tests.compare import bag, make_dataframe, records


@pytest.fixture(params=["small_campus", "awkward_campus"])
def folder(request):
    return request.getfixturevalue(request.param)


def edit_distance(source, target):
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_costs, costs = costs, [i]
        for j, target_char in enumerate(target):
            costs.append(
                min(
                    prev_costs[j] + (source_char != target_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def generate_random_texts(seed):
    """Generate (key, text) pairs with multi-byte characters, some sharing a prefix or suffix."""
    rng = random.Random(seed)
    templates = ["{}", "{}", "STAFF-{}", "{}-TUTOR", "A{}𝐙"]
    texts = (
        rng.choice(templates).format("".join(rng.choices("abé𝐙", k=rng.randrange(7))))
        for _ in range(260)
    )
    return sorted({(rng.choice("xxy"), text) for text in texts})


@pytest.mark.parametrize(
    ("max_distance", "both_ways"), [(1, True), (2, True), (2, False)]
)
def test_fuzzy_join_matches_brute_force(spark, either_plan, max_distance, both_ways):
    index_rows = generate_random_texts(1)
    probe_rows = generate_random_texts(2)
    expected = [
        (key, a, b, distance)
        for (key, a), (probe_key, b) in product(index_rows, probe_rows)
        if key == probe_key and (both_ways or len(a) <= len(b))
        if (distance := edit_distance(a, b)) <= max_distance
    ]
    input_dfs = (
        literal_table(spark, rows, columns(key=TEXT, text=TEXT))
        for rows in (index_rows, probe_rows)
    )
    matches_df = fuzzy_join(
        *input_dfs, ["key"], max_distance, probe_may_be_shorter=both_ways
    )
    assert bag(
        matches_df.select("key", "indexed_text", "probing_text", "distance")
    ) == Counter(expected)


def test_department_spellings_match_brute_force(spark, medium_campus):
    campus = Campus(spark, medium_campus)
    rows = records(campus.faculty) + records(campus.courses)
    counts = Counter(
        name for row in rows if (name := (row.department or "").strip(" ").upper())
    )
    expected = []
    for name, count in counts.items():
        candidates = [other for other in counts if counts[other] >= 5 * count]
        distance, _, best = min(
            ((edit_distance(name, c), -counts[c], c) for c in candidates),
            default=[9] * 3,
        )
        if distance <= 2:
            expected.append((name, best, distance, count, counts[best]))
    assert expected
    assert bag(queries.department_spellings(spark, medium_campus)) == Counter(expected)


def test_suggests_only_much_more_frequent_departments(spark):
    names = ["Optics"] * 5 + [" optcs", "Óptics", "Óptics", "Law", "Lab", None, " "]
    faculty_df = make_dataframe(spark, FACULTY, [person("F1", name) for name in names])
    assert bag(suggest_departments(faculty_df, make_dataframe(spark, COURSES, []))) == {
        ("OPTCS", "OPTICS", 1, 1, 5): 1
    }


def test_never_suggests_a_misspelling(spark):
    names = ["Physics"] * 100 + ["Physic"] * 5 + ["Physi"]
    faculty_df = make_dataframe(spark, FACULTY, [person("F1", name) for name in names])
    suggestions_df = suggest_departments(faculty_df, make_dataframe(spark, COURSES, []))
    assert set(bag(suggestions_df)) == {
        ("PHYSIC", "PHYSICS", 1, 5, 100),
        ("PHYSI", "PHYSICS", 2, 1, 100),
    }

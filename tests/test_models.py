"""Evaluate the models on a holdout term and check that it does not leak into their predictions."""

from collections import Counter, defaultdict
from statistics import mean, median

import numpy as np
import pytest
from pyspark.sql.functions import col, trim, upper, when

from loadaudit.curation.view import CuratedCampus
from loadaudit.models import queries
from loadaudit.models.forecast import forecast_course_hours
from loadaudit.models.history import Horizon
from loadaudit.models.imputation import impute_hours
from loadaudit.models.overload_risk import overload_risk
from loadaudit.models.recommendations import recommend_courses
from loadaudit.schemas import ASSIGNMENTS, FACULTY
from tests.campuses import assignment, person, write_campus
from tests.compare import bag, run_reference_sql, records

HOLDOUT_TERM = "FALL 2023"
HORIZON = Horizon("Winter 2022", HOLDOUT_TERM)


def has_valid_hours(row):
    return row.hours is not None and 0 < row.hours <= 168


def sum_term_hours(term, key, campus_dir):
    hours = Counter()
    for section in records(run_reference_sql("curate_assignments", campus_dir)):
        if section.term == term:
            hours[getattr(section, key)] += section.hours
    return hours


def get_train_and_holdout_courses(campus_dir):
    """Return each faculty member's known courses, split into training and holdout sets by term."""
    known_codes = {
        row.course_code
        for row in records(run_reference_sql("curate_courses", campus_dir))
    }
    train = defaultdict(set)
    holdout = defaultdict(set)
    for section in records(run_reference_sql("curate_assignments", campus_dir)):
        if section.course_code in known_codes:
            (holdout if section.term == HOLDOUT_TERM else train)[
                section.faculty_id
            ].add(section.course_code)
    return train, holdout


def test_imputation_halves_median_baseline_error(spark, medium_campus):
    rows = records(run_reference_sql("parsed_assignments", medium_campus))
    median_hours = median(
        row.hours
        for row in rows
        if has_valid_hours(row) and row.term_key != HOLDOUT_TERM
    )
    holdout_rows = [
        row
        for row in records(queries.impute_bad_hours(spark, medium_campus))
        if row.hours
    ]
    mae = mean(abs(row.predicted_hours - float(row.hours)) for row in holdout_rows)
    assert mae <= mean(abs(median_hours - row.hours) for row in holdout_rows) / 2


def test_imputes_valid_hours_for_all_invalid_and_holdout_rows(spark, awkward_campus):
    expected = [
        (
            row.section_id,
            row.course_code,
            row.term,
            row.hours if has_valid_hours(row) else None,
        )
        for row in records(run_reference_sql("parsed_assignments", awkward_campus))
        if not has_valid_hours(row) or row.term_key == HOLDOUT_TERM
    ]
    imputed = list(bag(queries.impute_bad_hours(spark, awkward_campus)).elements())
    assert Counter(row[:4] for row in imputed) == Counter(expected)
    assert all(0 < row[4] <= 168 for row in imputed)


def test_faculty_with_identical_features_share_a_segment(spark, tmp_path):
    tables = {
        ASSIGNMENTS: [assignment(n, n) for n in "ABCDE"],
        FACULTY: [person(n) for n in "ABCDE"],
    }
    segments_df = queries.faculty_load_segments(spark, write_campus(tmp_path, tables))
    assert bag(segments_df.drop("faculty_id")) == {(4, 1, 1, 0): 5}


@pytest.mark.parametrize(
    "predict",
    [
        lambda sections_df, campus: overload_risk(sections_df, campus.people, HORIZON),
        lambda sections_df, campus: forecast_course_hours(
            sections_df, campus.courses, HORIZON
        ),
        lambda sections_df, campus: recommend_courses(
            sections_df, campus.people, campus.courses, HOLDOUT_TERM
        ),
    ],
    ids=["risk", "forecast", "recommendations"],
)
def test_holdout_sections_do_not_leak_into_predictions(spark, awkward_campus, predict):
    campus = CuratedCampus(spark, awkward_campus)
    train_df = campus.sections.filter(~col("term").eqNullSafe(HOLDOUT_TERM))
    with_holdout, without_holdout = (
        bag(predict(sections_df, campus).drop("overloaded", "actual_hours"))
        for sections_df in (campus.sections, train_df)
    )
    assert with_holdout and with_holdout == without_holdout


def test_holdout_hours_do_not_leak_into_predictions(spark, awkward_campus):
    campus = CuratedCampus(spark, awkward_campus)
    hours_col = "scheduled_hours_per_week"
    perturbed_hours = when(upper(trim("term")) == HOLDOUT_TERM, "99").otherwise(
        col(hours_col)
    )
    baseline, perturbed = (
        bag(impute_hours(df, campus.courses, HOLDOUT_TERM).drop("hours"))
        for df in (
            campus.raw.assignments,
            campus.raw.assignments.withColumn(hours_col, perturbed_hours),
        )
    )
    assert baseline == perturbed

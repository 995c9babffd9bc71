"""Queries that train models on a folder of raw campus tables, holding out one term for evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadaudit.curation.view import CuratedCampus
from loadaudit.models.forecast import forecast_course_hours
from loadaudit.models.history import Horizon
from loadaudit.models.imputation import impute_hours
from loadaudit.models.overload_risk import overload_risk
from loadaudit.models.recommendations import recommend_courses
from loadaudit.models.segments import segment_teaching_loads

FIRST_TERM = "Winter 2022"
TARGET_TERM = "Fall 2023"


def impute_bad_hours(
    spark: SparkSession, folder: str, term: str | None = TARGET_TERM
) -> DataFrame:
    """Impute hours for rows with missing or invalid values and for rows in the held-out term."""
    campus = CuratedCampus(spark, folder)
    return impute_hours(campus.raw.assignments, campus.courses, term)


def overload_risk_model(
    spark: SparkSession,
    folder: str,
    first_term: str = FIRST_TERM,
    term: str = TARGET_TERM,
    example_terms: int | None = None,
) -> DataFrame:
    """Predict each person's overload risk for a term from the preceding terms."""
    campus = CuratedCampus(spark, folder)
    return overload_risk(
        campus.sections, campus.people, Horizon(first_term, term), example_terms
    )


def course_hours_forecast(
    spark: SparkSession,
    folder: str,
    first_term: str = FIRST_TERM,
    term: str = TARGET_TERM,
) -> DataFrame:
    """Forecast each course's hours for a term from the preceding terms."""
    campus = CuratedCampus(spark, folder)
    return forecast_course_hours(
        campus.sections, campus.courses, Horizon(first_term, term)
    )


def faculty_load_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster faculty into four segments with similar teaching patterns."""
    return segment_teaching_loads(CuratedCampus(spark, folder).sections)


def course_recommendations(
    spark: SparkSession, folder: str, term: str | None = TARGET_TERM
) -> DataFrame:
    """Recommend five new courses for each person to teach, excluding the held-out term from training."""
    campus = CuratedCampus(spark, folder)
    return recommend_courses(campus.sections, campus.people, campus.courses, term)

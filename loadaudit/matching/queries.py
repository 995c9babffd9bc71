"""Record matching queries over a folder of campus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadaudit.curation.view import CuratedCampus
from loadaudit.matching import identities, typos
from loadaudit.sources.campus import Campus


def unknown_key_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest corrections for mistyped faculty ids and course codes."""
    return typos.suggest_keys(Campus(spark, folder).records)


def near_duplicate_faculty(spark: SparkSession, folder: str) -> DataFrame:
    """Find faculty records in the same department whose names differ by at most two edits."""
    return typos.near_duplicate_people(CuratedCampus(spark, folder).people)


def faculty_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each faculty id to a cluster of ids linked by email or by name and department."""
    return identities.identity_clusters(CuratedCampus(spark, folder).people)


def hidden_overloads(spark: SparkSession, folder: str) -> DataFrame:
    """Find overloads that appear only when loads are summed across all of a person's ids."""
    campus = CuratedCampus(spark, folder)
    clusters = identities.identity_clusters(campus.people)
    return identities.hidden_overloads(clusters, campus.sections, campus.people)


def department_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest corrections for misspelled department names, a common cause of false mismatches."""
    campus = Campus(spark, folder)
    return typos.suggest_departments(campus.faculty, campus.courses)

"""Dashboard reports computed from a folder of raw campus tables.

Reports that accept a filter can also run on the stored tables in the output folder of a refresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadaudit.curation import tables
from loadaudit.curation.view import NO_FILTER, CuratedCampus, CampusFilter
from loadaudit.reports import estimates
from loadaudit.reports.drilldown import drill_down
from loadaudit.sources.campus import Campus
from loadaudit.sources.scratch import resolve_output_folder, open_output_store
from loadaudit.sources.store import Replace, Store
from loadaudit.validation.flags import flag_all_rules

_LATEST_TERM = CampusFilter(terms=["Fall 2023"])
_SAMPLE_SLICE = CampusFilter(
    terms=["Spring 2023", "Fall 2023"],
    departments=["Foundation Studies", "Languages & Letters", "Midwifery"],
)


def dashboard_drilldown(
    spark: SparkSession,
    folder: str,
    only: CampusFilter = _LATEST_TERM,
    location: str | None = None,
) -> DataFrame:
    """Drill down by term, department, course, faculty member and section using stored curated tables.

    If ``folder`` does not contain the curated tables, they are first written to ``location``.
    """
    if tables.SECTIONS not in Store(spark, f"{folder}/{tables.STORE}"):
        records = Campus(spark, folder).records
        folder = resolve_output_folder(spark, location)
        Store(spark, f"{folder}/{tables.STORE}").commit(*tables.record_writes(records))
    campus = CuratedCampus(spark, folder, only)
    return drill_down(
        campus.sections, campus.term_sections, campus.people, campus.courses
    )


def approx_distinct_counts(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Store sketches and use them to estimate distinct faculty and courses for every dashboard filter."""
    campus = CuratedCampus(spark, folder)
    store = open_output_store(spark, location)
    store.commit(
        Replace(
            "reach", estimates.build_distinct_sketches(campus.sections, campus.courses)
        )
    )
    return estimates.estimate_distinct_counts(store.read("reach"))


def approx_load_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate term load percentiles for each department."""
    campus = CuratedCampus(spark, folder)
    return estimates.estimate_load_quantiles(campus.sections, campus.people)

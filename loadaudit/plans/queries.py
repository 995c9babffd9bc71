"""Job entry points that take a folder of campus tables as read-only input.

Outputs are written to ``location``, and later runs resume from the state stored there. If it is
omitted, outputs go to a new path in the session's shared folder, giving a dry run on real data.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadaudit.curation import tables
from loadaudit.curation.view import CuratedCampus
from loadaudit.frames import with_labels, union_all
from loadaudit.plans.erp import IMPORT_LAYOUT, Layout, export_import_files
from loadaudit.plans.revalidation import diff_findings
from loadaudit.schemas import ASSIGNMENTS, AVAILABILITY, COURSES, FACULTY
from loadaudit.sources.campus import Campus
from loadaudit.sources.scratch import resolve_output_folder, open_output_store
from loadaudit.validation.rules import STANDARD_RULES

# Use a fixed default so that dry runs on the same data produce the same log.
RUN_TIME = datetime(2024, 1, 1, 6)


def revalidate_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the findings that the registrar's pending edits would resolve or introduce."""
    campus = Campus(spark, folder)
    return diff_findings(campus.records, campus.changes)


def erp_import_export(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    layout: Layout = IMPORT_LAYOUT,
) -> DataFrame:
    """Export the curated tables as ERP import files and return the control totals."""
    campus = CuratedCampus(spark, folder)
    store = open_output_store(spark, location)
    return export_import_files(
        store, campus.sections, campus.people, campus.courses, layout
    )

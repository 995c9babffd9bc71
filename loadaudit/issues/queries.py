"""Maintenance and reporting queries for the issue log in a campus folder.

The input folder is never modified. Updated logs and exports are written to ``location``, which
defaults to a new path in the session's shared folder.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from loadaudit.curation.dimensions import curate_courses, curate_faculty
from loadaudit.issues import status
from loadaudit.schemas import ISSUE_LOG
from loadaudit.sources.campus import Campus
from loadaudit.sources.scratch import open_output_store
from loadaudit.sources.store import Replace
from loadaudit.validation.rules import validate


def open_exceptions(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the view of open issues and return its rows."""
    return status.publish_open_view(Campus(spark, folder).issue_log)


def not_yet_logged(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run validation and return the findings that are not yet in the issue log."""
    campus = Campus(spark, folder)
    return status.filter_unlogged_findings(validate(campus.records), campus.issue_log)


def export_issue_log(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Export the issue log to CSV as audit evidence and return the rows read back from the export."""
    store = open_output_store(spark, location)
    store.commit(Replace(ISSUE_LOG.name, Campus(spark, folder).issue_log, as_csv=True))
    return store.read(ISSUE_LOG.name)

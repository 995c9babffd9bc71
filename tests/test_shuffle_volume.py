"""Test that data quality checks avoid shuffling valid rows."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from loadaudit.curation.changes import filter_unedited_rows
from loadaudit.curation.sections import curate_sections
from loadaudit.issues import status
from loadaudit.operators.joins import lookup, sparse_lookup
from loadaudit.schemas import ASSIGNMENTS, COURSES, FACULTY
from loadaudit.session import BROADCAST_ROWS
from loadaudit.sources.campus import Campus
from loadaudit.sources.store import Append, Replace, Store
from loadaudit.validation.detectors import find_mismatches
from loadaudit.validation.flags import flag_all_rules
from tests.campuses import assignment, course, person, write_campus
from tests.compare import bag

NUM_SECTIONS = 2000


@pytest.fixture
def campus(spark, settings, tmp_path):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1, BROADCAST_ROWS: 1})
    period = (datetime(2023, 9, 4), datetime(2023, 12, 1))
    rows = [
        assignment(f"S{n}", f"F{n}", "P1", "3", *period) for n in range(NUM_SECTIONS)
    ]
    tables = {
        ASSIGNMENTS: [
            *rows,
            rows[0],
            assignment("VACANT", "TBA"),
            assignment("ABROAD", "F1", "L1"),
        ],
        FACULTY: [person(f"F{n}") for n in range(NUM_SECTIONS)],
        COURSES: [course("P1"), course("L1", "Law")],
    }
    return Campus(spark, write_campus(tmp_path / "campus", tables))


def count_shuffled_rows(column, df):
    """Execute the DataFrame and count the rows written by shuffles that include the given column."""
    df.collect()
    total = 0
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        node_type, children = node.getClass().getSimpleName(), node.children()
        nodes += [children.apply(i) for i in range(children.size())]
        if node_type == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            nodes.append(node.plan())
        elif node_type == "ShuffleExchangeExec" and column in list(
            node.schema().fieldNames()
        ):
            total += node.metrics().apply("shuffleRecordsWritten").value()
    return total


@pytest.mark.parametrize("pages", [1, 100, 1000])
@pytest.mark.parametrize(
    ("how", "nulls_match"),
    [("inner", False), ("left", True), ("semi", True), ("anti", False)],
)
def test_sparse_lookup_matches_lookup_at_any_filter_saturation(
    spark, settings, pages, how, nulls_match
):
    settings({BROADCAST_ROWS: pages})
    left_df = spark.range(6000).selectExpr("id", "string(nullif(id % 3000, 0)) AS key")
    right_df = spark.range(0, 4000, 5).selectExpr(
        "string(nullif(id % 3500, 0)) AS key", "id AS value"
    )
    args = (left_df, right_df, ["key"], how, nulls_match)
    assert bag(sparse_lookup(*args)) == bag(lookup(*args))


def test_flag_all_rules_shuffles_full_rows_once(campus):
    assert (
        NUM_SECTIONS
        <= count_shuffled_rows("meeting_pattern", flag_all_rules(campus.records))
        < NUM_SECTIONS * 1.1
    )


def test_stored_tables_use_zstd_compression(spark, tmp_path):
    df = spark.range(2)
    writes = (
        Append("a", df),
        Append("b", df, col("id")),
        Replace("c", df),
        Replace("d", df, "id"),
    )
    Store(spark, tmp_path).commit(*writes)
    footers = [
        footer
        for footer in map(pq.read_metadata, tmp_path.rglob("*.parquet"))
        if footer.num_rows
    ]
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}


def test_curation_does_not_shuffle_valid_sections(campus):
    sections_df = curate_sections(campus.records)
    assert (
        count_shuffled_rows("section_id", sections_df) < NUM_SECTIONS / 10
        and sections_df.count() == NUM_SECTIONS
    )


def test_unlogged_findings_are_not_shuffled(campus):
    issue_key_exprs = [
        "'Rule' AS rule_name",
        "'table' AS table_name",
        "section_id AS row_key",
    ]
    findings_df = campus.assignments.selectExpr(*issue_key_exprs, "'text' AS details")
    unlogged_df = status.filter_unlogged_findings(
        findings_df, findings_df.filter("row_key IN ('S0', 'VACANT')")
    )
    assert (
        count_shuffled_rows("details", unlogged_df) < NUM_SECTIONS / 10
        and unlogged_df.count() == NUM_SECTIONS
    )


def test_unedited_sections_are_not_shuffled(campus):
    unedited_df = filter_unedited_rows(
        campus.assignments, campus.assignments.filter("section_id IN ('S0', 'VACANT')")
    )
    assert (
        count_shuffled_rows("faculty_id", unedited_df) < NUM_SECTIONS / 10
        and unedited_df.count() == NUM_SECTIONS
    )


def test_department_rule_shuffles_only_mismatched_rows(campus):
    mismatches_df = find_mismatches(campus.records)
    assert count_shuffled_rows("section_id", mismatches_df) < NUM_SECTIONS / 10
    assert bag(mismatches_df.select("section_id")) == {("ABROAD",): 1}


def test_overlap_recheck_shuffles_only_sections_referenced_by_issues(
    spark, campus, monkeypatch
):
    captured_dfs = []
    monkeypatch.setattr(status, "checkpoint", lambda df: captured_dfs.append(df) or df)
    issue_key_exprs = [
        "'TimeOverlap' AS rule_name",
        f"'{ASSIGNMENTS.name}' AS table_name",
        "'S1|S2' AS row_key",
    ]
    issues_df = spark.range(1).selectExpr(*issue_key_exprs, "'Open' AS status")
    assert (
        status.close_resolved(issues_df, campus.records, [status.TIME_OVERLAP])
        .first()
        .status
        == "Closed"
    )
    assert count_shuffled_rows("section_id", *captured_dfs) < NUM_SECTIONS / 10

"""Issue lifecycle: identifying open issues, matching entries by problem key and closing issues."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    isnull,
    lit,
    split,
    substring_index,
    when,
)

from loadaudit.functions.text import collated, matches_filter, normalized
from loadaudit.operators.joins import lookup, sparse_lookup
from loadaudit.sources.campus import Records
from loadaudit.sources.scratch import checkpoint
from loadaudit.validation.detectors import select_valid_intervals
from loadaudit.validation.rules import TIME_OVERLAP, WORKLOAD_RULES, Rule, validate

OPEN = "Open"
CLOSED = "Closed"
OPEN_VIEW = "v_exceptions_open"

PROBLEM = ("_rule_name", "_table_name", "_row_key")


def is_open() -> Column:
    """Check whether an issue's status is Open, ignoring case and trailing spaces."""
    return collated("status") == OPEN.upper()


def publish_open_view(issues_df: DataFrame, name: str = OPEN_VIEW) -> DataFrame:
    """Create or replace the temp view of open issues and return its rows."""
    issues_df.filter(is_open()).createOrReplaceTempView(name)
    return issues_df.sparkSession.table(name)


def with_problem_key(df: DataFrame) -> DataFrame:
    """Add the ``PROBLEM`` join keys (collated rule name, table name and row key) to issues or findings."""
    return df.withColumns({name: collated(name.lstrip("_")) for name in PROBLEM})


def filter_unlogged_findings(findings_df: DataFrame, issues_df: DataFrame) -> DataFrame:
    """Return findings whose problem key matches no logged issue of any status."""
    new_df = sparse_lookup(
        with_problem_key(findings_df),
        with_problem_key(issues_df),
        PROBLEM,
        "anti",
        nulls_match=True,
    )
    return new_df.drop(*PROBLEM)


def close_requested(issues_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Return all issues, closing open ones whose ``issue_id`` appears in ``requests_df``."""
    requested_ids_df = requests_df.select(
        "issue_id", lit(True).alias("_requested")
    ).distinct()
    joined_df = lookup(issues_df, requested_ids_df, "issue_id", "left")
    return _close_where(joined_df, col("_requested")).select(*issues_df.columns)


def close_resolved(
    issues_df: DataFrame, records: Records, rules: Sequence[Rule] = WORKLOAD_RULES
) -> DataFrame:
    """Return all issues, closing open ones that one of ``rules`` logged but no longer detects."""
    findings_df = validate(
        records, [_scope_rule_to_open_issues(rule, issues_df) for rule in rules]
    )
    current_df = with_problem_key(findings_df).select(
        *PROBLEM, lit(True).alias("_current")
    )
    is_revalidated = lit(False)
    for rule in rules:
        matches_rule = col("_rule_name") == collated(lit(rule.name))
        is_revalidated |= matches_rule & (
            col("_table_name") == collated(lit(rule.table_name))
        )
    joined_df = lookup(
        with_problem_key(issues_df),
        current_df.distinct(),
        PROBLEM,
        "left",
        nulls_match=True,
    )
    return _close_where(joined_df, is_revalidated & isnull("_current")).select(
        *issues_df.columns
    )


def _scope_rule_to_open_issues(rule: Rule, issues_df: DataFrame) -> Rule:
    """Restrict the overlap rule to sections in open issues, since overlaps can far outnumber input rows."""

    def detect_in_open_issue_sections(records: Records) -> DataFrame:
        open_issues_df = issues_df.filter(
            is_open() & matches_filter("rule_name", [rule.name], collated)
        )
        key_parts_df = open_issues_df.select(
            explode(split("row_key", r"\|")).alias("piece")
        )
        keys_df = key_parts_df.select(normalized("piece").alias("_piece"))
        # A section id may itself contain the "|" pair delimiter, so join on its first segment.
        section_prefix = normalized(substring_index("section_id", "|", 1))
        scoped_df = sparse_lookup(
            records.assignments.withColumn("_piece", section_prefix),
            keys_df,
            ["_piece"],
            "semi",
        )
        return rule.detect(
            records._replace(assignments=checkpoint(select_valid_intervals(scoped_df)))
        )

    return (
        replace(rule, detect=detect_in_open_issue_sections)
        if rule == TIME_OVERLAP
        else rule
    )


def _close_where(issues_df: DataFrame, condition: Column) -> DataFrame:
    status = when(is_open() & condition, CLOSED).otherwise(col("status"))
    return issues_df.withColumn("status", status)

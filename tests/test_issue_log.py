from collections import Counter
from datetime import datetime

import pytest
from loadaudit.issues.status import close_resolved
from loadaudit.plans.queries import RUN_TIME
from loadaudit.schemas import ASSIGNMENTS, ISSUE_LOG
from loadaudit.sources.campus import Campus
from loadaudit.validation.rules import (
    BAD_HOURS,
    DUPLICATE_SECTION,
    STANDARD_RULES,
    TIME_OVERLAP,
)
from tests.campuses import assignment
from tests.compare import bag, make_dataframe, records


@pytest.fixture
def campus(spark, awkward_campus):
    return Campus(spark, awkward_campus)


def check_new_issues(issues, findings, max_existing_id):
    issues = sorted(issues)
    rule_names = [rule.name for rule in STANDARD_RULES]
    rule_indices = [rule_names.index(issue[1]) for issue in issues]
    assert [issue[0] for issue in issues] == list(
        range(max_existing_id + 1, max_existing_id + 1 + len(issues))
    )
    assert rule_indices == sorted(rule_indices)
    assert Counter(issue[1:6] for issue in issues) == bag(findings)
    assert {issue[6:] for issue in issues} == {(RUN_TIME, "Open")}


def test_unresolved_overlap_stays_open_regardless_of_id_formatting(spark, campus):
    period = (datetime(2023, 9, 4), datetime(2023, 9, 18))
    rows = [
        assignment(section, "F1", "P1", "1", *period) for section in (" a ", "B|c", "")
    ]
    rows.append(assignment("D", "F2", "P1", "1", *period))
    expected_statuses = {
        " A |b|C  ": "Open",
        "| a": "Open",
        "A|B|c": "Closed",
        "B|c|D": "Closed",
        None: "Closed",
    }
    issues = [
        (issue_id, "timeoverlap ", "High", ASSIGNMENTS.name, row_key, "", None, "Open")
        for issue_id, row_key in enumerate(expected_statuses)
    ]
    current_records = campus.records._replace(
        assignments=make_dataframe(spark, ASSIGNMENTS, rows)
    )
    updated_log_df = close_resolved(
        make_dataframe(spark, ISSUE_LOG, issues), current_records, [TIME_OVERLAP]
    )
    assert bag(updated_log_df.select("row_key", "status")) == Counter(
        expected_statuses.items()
    )

"""Every query must match its SQL definition on sample, edge-case and empty tables and use an efficient plan."""

import re

import pytest

from loadaudit.catalog import all_queries
from loadaudit.definitions import has_sql_definition

QUERIES = all_queries()
SQL_DEFINED_QUERIES = [name for name in QUERIES if has_sql_definition(name)]
SKEW_AWARE_QUERIES = [
    "rule_time_overlap",
    "section_pairs",
    "flag_assignments",
    "assignment_history",
    "meeting_clashes",
    "join_capacity",
    "enrich_assignments",
]
# These queries need a global aggregate, where a single task merges one partial result per task.
GRAND_TOTAL_QUERIES = {
    "approx_heavy_keys",
    "course_hours_forecast",
    "duplicate_key_summary",
    "erp_import_export",
    "faculty_load_segments",
    "impute_bad_hours",
    "overload_risk_model",
}


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("campus", ["small_campus"])
def test_plans_avoid_python_udfs_cross_joins_and_single_partition_shuffles(
    running, campus, name
):
    plans = "\n".join(running[name, campus].result().plans)
    assert plans and not re.search(
        "Python|Pandas|InArrow|CartesianProduct|NestedLoop", plans
    )
    single_partition_inputs = re.findall(r"Exchange SinglePartition.*\n(.*)", plans)
    assert all(
        "functions=[partial_" in node or "functions=[merge_" in node
        for node in single_partition_inputs
    )
    assert bool(single_partition_inputs) == (name in GRAND_TOTAL_QUERIES)

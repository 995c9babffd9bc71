"""Reference SQL definitions of the queries, in the DuckDB dialect.

Each lives in the ``sql`` directory of its query's package. They favour clarity over scalability,
and the tests compare the Spark results against them. A ``-- uses: a, b`` line declares dependencies
on other definitions, which can then be referenced as tables.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def has_sql_definition(name: str) -> bool:
    return name in _load_statements()


def sql_definition(name: str) -> str:
    """Build a single SQL statement over the input tables, with its dependencies as CTEs."""
    *dependencies, _ = TopologicalSorter(_build_dependency_graph(name)).static_order()
    statement = _load_statements()[name]
    if not dependencies:
        return statement
    ctes = ",\n".join(
        f"{dependency} AS (\n{_load_statements()[dependency]})"
        for dependency in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"


def _build_dependency_graph(name: str) -> dict[str, list[str]]:
    lines = re.findall(r"^-- uses: (.+)$", _load_statements()[name], re.MULTILINE)
    graph = {name: [dependency for line in lines for dependency in line.split(", ")]}
    for dependency in graph[name]:
        graph |= _build_dependency_graph(dependency)
    return graph

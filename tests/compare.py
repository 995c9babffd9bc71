"""Helpers for comparing Spark and reference SQL results as plain Python values."""

from collections import Counter
from types import SimpleNamespace

import duckdb

from loadaudit.definitions import sql_definition
from loadaudit.frames import literal_table
from loadaudit.schemas import TABLES


def make_dataframe(spark, table, rows):
    return literal_table(spark, rows, table.schema)


def as_arrow(result):
    return result.toArrow() if hasattr(result, "toArrow") else result


def records(result):
    """Collect the rows of a Spark or Arrow result as objects with one attribute per column."""
    return [SimpleNamespace(**row) for row in as_arrow(result).to_pylist()]


def bag(result):
    """Collect the rows as a multiset of tuples, ignoring order but preserving duplicate counts."""

    def normalize_value(value):
        if isinstance(value, float):
            return float(f"{value:.10g}")
        return tuple(value) if isinstance(value, list) else value

    return Counter(
        tuple(map(normalize_value, row.values()))
        for row in as_arrow(result).to_pylist()
    )


def run_reference_sql(name, folder, **table_overrides):
    """Run a SQL definition in DuckDB on a campus folder, optionally overriding inputs with Arrow tables."""
    with duckdb.connect() as conn:
        for table in TABLES:
            if table.name in table_overrides:
                conn.register(
                    table.name, table_overrides[table.name].select(table.columns)
                )
            else:
                conn.read_parquet(f"{folder}/{table.name}.parquet").create_view(
                    table.name
                )
        return conn.sql(sql_definition(name)).to_arrow_table()

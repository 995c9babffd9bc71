"""Registry of built-in queries: the public functions of the ``queries`` modules, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "inspection",
    "validation",
    "issues",
    "curation",
    "reports",
    "scheduling",
    "matching",
    "models",
    "plans",
    "streaming",
)


def queries_of(package: str) -> dict[str, Query]:
    module = import_module(f"loadaudit.{package}.queries")
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def all_queries() -> dict[str, Query]:
    return {
        name: query
        for package in PACKAGES
        for name, query in queries_of(package).items()
    }

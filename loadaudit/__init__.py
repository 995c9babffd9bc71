"""Validation, curation and reporting of teaching workloads on Apache Spark."""

__version__ = "0.1.0"

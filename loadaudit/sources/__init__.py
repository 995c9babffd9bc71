"""Readers and writers for Parquet tables, incoming CSV files and exports."""

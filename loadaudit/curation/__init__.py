"""Curated reporting tables and their incremental updates."""

"""Fuzzy matching and entity resolution for mistyped keys, similar names and people with multiple ids."""

"""Report tables for the dashboard pages.

Parameters named ``sections``, ``people``, ``courses`` and ``slots`` expect the curated tables.
"""

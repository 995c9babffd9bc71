"""Faculty timetable analysis and proposals for resolving scheduling problems.

Parameters named ``sections``, ``people``, ``courses`` and ``slots`` expect the curated tables.
"""

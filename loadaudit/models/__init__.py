"""Models trained on past terms to support planning for the next term.

Parameters named ``sections``, ``people`` and ``courses`` take the curated tables.
"""

"""Data profiling checks for exploring any table before writing validation rules for it."""

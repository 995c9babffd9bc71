"""Data quality rules for teaching assignments."""

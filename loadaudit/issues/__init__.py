"""Audit logging and reporting for detected issues."""

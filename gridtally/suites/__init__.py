"""Validation suites. Each validates the tables of one pipeline stage and returns a report with one row per check."""

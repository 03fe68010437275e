"""Reusable DataFrame operators: joins, counts, quality checks, numbering and graphs."""

"""Whole jobs composed from the operators: scoring runs, report rebuilding and daily merging."""

"""Data quality checks.

A check takes a DataFrame and returns its violations; an empty result means it passed. Row-level
checks (``rows``) and aggregate checks (``measures``) are objects that expose their condition, so
multiple checks can share a single scan. All other checks are plain functions of a DataFrame.
``suite`` runs any combination of checks and assigns a status to each result.
"""

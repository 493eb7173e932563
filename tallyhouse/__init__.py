"""Tallyhouse: a layered loan warehouse, data quality checks and calendars as plain PySpark jobs."""

__version__ = "0.1.0"

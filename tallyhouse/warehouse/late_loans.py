"""Backfill already loaded dates that have late-arriving loans."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.functions.periods import is_in_dates
from tallyhouse.operators.incremental import upsert
from tallyhouse.sources.stored_table import StoredTable
from tallyhouse.warehouse.rules import LOAN_KEY, clean_loans

IS_LATE = "file_date > record_date"


def load_on_time_loans(table: StoredTable, loans: DataFrame) -> None:
    """Load loans that arrived on time, skipping dates already in the table."""
    loaded_dates = {
        date.fromisoformat(c.partition) for c in table.version().chunks if c.partition
    }
    on_time_loans = loans.where(f"NOT ({IS_LATE})")
    _upsert_loans(
        table, on_time_loans.where(~is_in_dates("record_date", sorted(loaded_dates)))
    )


def reload_late_days(table: StoredTable, loans: DataFrame) -> list[date]:
    """Fully reload every date that has a late-arriving loan and return those dates.

    Key matching is null-safe, so the reload is idempotent and adds no duplicates. Only the dates
    are collected to the driver, so they can be used to prune the loan scan.
    """
    late_dates_df = loans.where(IS_LATE).select("record_date").distinct()
    late_dates = sorted(row.record_date for row in late_dates_df.collect())
    if late_dates:
        _upsert_loans(table, loans.where(is_in_dates("record_date", late_dates)))
    return late_dates


def _upsert_loans(table: StoredTable, loans: DataFrame) -> None:
    upsert(table, clean_loans(loans).drop("file_date"), LOAN_KEY, nulls_equal=True)

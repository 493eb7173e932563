"""Data freshness checks. ``now`` is in UTC and defaults to the current time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, when

from tallyhouse.functions.clock import utc_now
from tallyhouse.functions.columns import Expression, all_not_null
from tallyhouse.functions.periods import add_periods, as_timestamp
from tallyhouse.quality.suite import ERROR, PASS, WARN


class Age(NamedTuple):
    """A duration in calendar units, such as ``Age(7, "day")``."""

    amount: int
    unit: str

    def exceeded_by(self, timestamp: Expression, now: datetime) -> Column:
        """Return whether ``timestamp`` is older than this age, or null if it is null."""
        return as_timestamp(timestamp) < add_periods(now, -self.amount, self.unit)


def get_latest_timestamps(
    table: DataFrame, column: Expression, now: datetime
) -> DataFrame:
    """Return one row: the max timestamp overall (``latest_any``) and to now (``latest_past``)."""
    timestamp = as_timestamp(column)
    past_timestamp = when(timestamp <= as_timestamp(now), timestamp)
    return table.agg(
        F.max(timestamp).alias("latest_any"), F.max(past_timestamp).alias("latest_past")
    )


def status(warn_after: Age, error_after: Age, now: datetime) -> Column:
    """Map a ``get_latest_timestamps`` row to pass, warn or error, ignoring future timestamps."""
    return (
        when(isnull("latest_past") | error_after.exceeded_by("latest_past", now), ERROR)
        .when(warn_after.exceeded_by("latest_past", now), WARN)
        .otherwise(PASS)
    )


def no_recent_rows(
    table: DataFrame, column: Expression, age: Age, now: datetime | None = None
) -> DataFrame:
    """Return one row if no timestamp falls between ``age`` ago and now. An empty table fails."""
    now = now or utc_now()
    return get_latest_timestamps(table, column, now).where(
        status(age, age, now) == ERROR
    )


def latest_too_old(
    table: DataFrame, column: Expression, age: Age, now: datetime | None = None
) -> DataFrame:
    """Return one row if the max timestamp is stale. Future timestamps and empty tables pass."""
    now = now or utc_now()
    return get_latest_timestamps(table, column, now).where(
        age.exceeded_by("latest_any", now)
    )


def find_stale_groups(
    table: DataFrame,
    column: Expression,
    group_by: Sequence[str],
    age: Age,
    now: datetime | None = None,
) -> DataFrame:
    """Return groups with a stale ``latest_at``, ignoring future timestamps and keys with a null."""
    now = now or utc_now()
    timestamp = as_timestamp(column)
    return (
        table.where(all_not_null(group_by) & (timestamp <= as_timestamp(now)))
        .groupBy(*group_by)
        .agg(F.max(timestamp).alias("latest_at"))
        .where(age.exceeded_by("latest_at", now))
    )

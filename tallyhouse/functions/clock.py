"""Relative date expressions based on an explicit reference time."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import Column

from tallyhouse.functions import periods


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how all timestamps are stored."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


@dataclass(frozen=True)
class Clock:
    """A UTC reference time and a local time zone. Pass ``moment`` for reproducible reports."""

    moment: datetime = field(default_factory=utc_now)
    zone: str = "UTC"

    def now(self) -> Column:
        """Return the reference time in the local time zone."""
        return periods.convert_time_zone(self.moment, self.zone)

    def today(self) -> Column:
        """Return the local date of the reference time."""
        return periods.as_date(self.now())

    def first_day(self, unit: str, offset: Column | int = 0) -> Column:
        """Return the start date of the day, ISO week, month, quarter or year ``offset`` units away.

        ``("day", -1)`` is yesterday, ``("week", 1)`` next Monday, and ``("month", -6)`` the first
        of the month six months ago.
        """
        shifted_ts = periods.add_periods(self.today(), offset, unit)
        return periods.as_date(periods.truncate(shifted_ts, unit))

    def last_day(self, unit: str, offset: Column | int = 0) -> Column:
        """Return the last day of the period starting at ``first_day``."""
        return self.first_day(unit, offset + 1) - 1

    def periods_since(self, ts: periods.TimestampLike, unit: str = "day") -> Column:
        """Count ``unit`` boundaries between a local timestamp and now; negative for future times."""
        return periods.count_period_boundaries(ts, self.now(), unit)

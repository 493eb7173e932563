"""Calendar arithmetic on dates and timezone-naive timestamps (``TIMESTAMP_NTZ``).

Spark's ``date_trunc``, ``timestampdiff`` and ``unix_timestamp`` convert such timestamps through the
session time zone, which shifts them near DST transitions. These functions avoid that conversion.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    ceil,
    convert_timezone,
    date_add,
    date_format,
    date_sub,
    dayofyear,
    expr,
    lit,
    month,
    pmod,
    timestamp_add,
    to_date,
    trunc,
    unix_date,
    weekday,
    year,
)

from tallyhouse.functions.columns import Expression, as_column, quoted
from tallyhouse.functions.numbers import floor_div

TimestampLike = Expression | date

MONDAY, SUNDAY = 1, 7

MONTHS_PER_UNIT = {"year": 12, "quarter": 3, "month": 1}
MICROSECONDS_PER_UNIT = {
    "week": 604_800_000_000,
    "day": 86_400_000_000,
    "hour": 3_600_000_000,
    "minute": 60_000_000,
    "second": 1_000_000,
    "millisecond": 1_000,
    "microsecond": 1,
}
UNITS = (*MONTHS_PER_UNIT, *MICROSECONDS_PER_UNIT)

_EPOCH = date(1970, 1, 1)
_DAYS_FROM_SUNDAY_TO_EPOCH = 4


def as_timestamp(ts: TimestampLike) -> Column:
    """Convert a column, SQL expression, ``date`` or naive ``datetime`` to ``TIMESTAMP_NTZ``."""
    if isinstance(ts, date):
        return expr(f"TIMESTAMP_NTZ '{ts.isoformat()}'")
    return as_column(ts).cast("timestamp_ntz")


def as_date(ts: TimestampLike) -> Column:
    """Return the date part of a timestamp."""
    return to_date(as_timestamp(ts) if isinstance(ts, date) else as_column(ts))


def is_in_dates(column: str, days: Collection[date]) -> Column:
    """Check whether a date column is in ``days``. Unlike ``isin``, this takes a single JVM call."""
    date_literals = ", ".join(f"DATE '{day}'" for day in days)
    return expr(f"{quoted(column)} IN ({date_literals})" if days else "false")


def add_periods(ts: TimestampLike, amount: Column | int, unit: str) -> Column:
    """Add ``amount`` units to a timestamp, clamping to month end if the target month is too short."""
    return timestamp_add(_validate_unit(unit), lit(amount), as_timestamp(ts))


def truncate(ts: TimestampLike, unit: str) -> Column:
    """Truncate a timestamp to the start of ``unit``. Weeks start on Monday."""
    if _validate_unit(unit) in (*MONTHS_PER_UNIT, "week"):
        return as_timestamp(trunc(as_date(ts), unit))
    if unit == "day":
        return as_timestamp(as_date(ts))
    return from_epoch(to_epoch(ts, unit), unit)


def last_day(ts: TimestampLike, unit: str) -> Column:
    """Return the last day of a timestamp's year, quarter, month or Monday-to-Sunday week."""
    return date_sub(as_date(add_periods(truncate(ts, unit), 1, unit)), 1)


def nearest_day(ts: TimestampLike) -> Column:
    """Round a timestamp to the nearest date; noon rounds up."""
    return as_date(add_periods(ts, 12, "hour"))


def to_epoch(ts: TimestampLike, unit: str = "second") -> Column:
    """Return whole units since the Unix epoch, rounding toward negative infinity."""
    return period_index(_EPOCH, ts, unit)


def from_epoch(count: Expression, unit: str = "second") -> Column:
    """Return the UTC timestamp ``count`` units after the Unix epoch."""
    return add_periods(_EPOCH, as_column(count), unit)


def convert_time_zone(
    ts: TimestampLike, target_zone: str, source_zone: str = "UTC"
) -> Column:
    """Convert a timestamp from ``source_zone`` to ``target_zone``."""
    return convert_timezone(lit(source_zone), lit(target_zone), as_timestamp(ts))


def period_index(
    origin: TimestampLike, ts: TimestampLike, unit: str, length: int = 1
) -> Column:
    """Return a timestamp's 0-based period index, for periods of ``length`` units from ``origin``."""
    origin = as_timestamp(origin)
    ts = as_timestamp(ts)
    if _validate_unit(unit) in MICROSECONDS_PER_UNIT:
        elapsed_micros = call_function(
            "div", ts - origin, expr("INTERVAL 1 MICROSECOND")
        )
        return floor_div(elapsed_micros, MICROSECONDS_PER_UNIT[unit] * length)
    months = _month_number(ts) - _month_number(origin)
    partial_month = (add_periods(origin, months, "month") > ts).cast("int")
    return floor_div(months - partial_month, MONTHS_PER_UNIT[unit] * length)


def count_period_boundaries(
    start: TimestampLike, end: TimestampLike, unit: str
) -> Column:
    """Count the ``unit`` boundaries between ``start`` (exclusive) and ``end`` (inclusive).

    From 31 January to 1 February is one month. Weeks start on Sunday. The result is negative if
    ``end`` is before ``start``.
    """

    def to_unit_index(ts: TimestampLike) -> Column:
        if unit in MONTHS_PER_UNIT:
            return floor_div(_month_number(as_date(ts)), MONTHS_PER_UNIT[unit])
        if unit == "week":
            return floor_div(unix_date(as_date(ts)) + _DAYS_FROM_SUNDAY_TO_EPOCH, 7)
        return to_epoch(ts, unit)

    return to_unit_index(end) - to_unit_index(start)


def day_of_week(ts: TimestampLike, first_weekday: int = MONDAY) -> Column:
    """Return the day of the week, 1 to 7, counting from ``first_weekday`` (Monday=1, Sunday=7)."""
    return _days_into_week(as_date(ts), first_weekday) + 1


def week_start(ts: TimestampLike, first_weekday: int = SUNDAY) -> Column:
    """Return the latest ``first_weekday`` on or before a date. Use ``MONDAY`` for ISO weeks."""
    day = as_date(ts)
    return date_sub(day, _days_into_week(day, first_weekday))


def week_end(ts: TimestampLike, first_weekday: int = SUNDAY) -> Column:
    """Return the last day of the week starting at ``week_start``."""
    return date_add(week_start(ts, first_weekday), 6)


def week_of_year(ts: TimestampLike) -> Column:
    """Return the week number, where week 1 is 1 to 7 January, unlike Spark's ISO ``weekofyear``."""
    return ceil(dayofyear(as_date(ts)) / 7).cast("int")


def day_name(ts: TimestampLike, short: bool = False) -> Column:
    """Return the English weekday name, e.g. Sunday, or Sun if ``short``."""
    return date_format(as_date(ts), "EEE" if short else "EEEE")


def month_name(ts: TimestampLike, short: bool = False) -> Column:
    """Return the English month name, e.g. November, or Nov if ``short``."""
    return date_format(as_date(ts), "MMM" if short else "MMMM")


def _month_number(ts: Column) -> Column:
    return year(ts) * 12 + month(ts) - 1


def _days_into_week(day: Column, first_weekday: int) -> Column:
    if not MONDAY <= first_weekday <= SUNDAY:
        raise ValueError(f"a weekday is 1 (Monday) to 7 (Sunday), not {first_weekday}")
    return pmod(weekday(day) + (MONDAY - first_weekday), 7)


def _validate_unit(unit: str) -> str:
    if unit not in UNITS:
        raise ValueError(f"unit must be one of {', '.join(UNITS)}; got {unit!r}")
    return unit

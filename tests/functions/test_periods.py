from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import array, lit

from tallyhouse.functions import periods
from tallyhouse.functions.clock import Clock
from tallyhouse.functions.periods import MONDAY, SUNDAY
from tallyhouse.session import evaluate_constant
from tests.support import assert_rows, assert_values


def test_date_parts_match_python_over_nine_years(frame):
    days = [date(2015, 12, 20) + timedelta(days=n) for n in range(3300)]
    parts_df = frame("day date", days).select(
        "day",
        periods.day_of_week("day", MONDAY),
        periods.day_of_week("day", SUNDAY),
        periods.week_start("day", MONDAY),
        periods.week_end("day", SUNDAY),
        periods.week_of_year("day"),
    )
    assert_rows(
        parts_df,
        [
            (
                day,
                day.isoweekday(),
                day.isoweekday() % 7 + 1,
                day - timedelta(days=day.weekday()),
                day + timedelta(days=6 - day.isoweekday() % 7),
                (day.timetuple().tm_yday + 6) // 7,
            )
            for day in days
        ],
    )


def test_day_and_month_names_are_english(spark):
    day = date(2020, 11, 29)
    name_funcs = (periods.day_name, periods.month_name)
    names = [func(day, short) for func in name_funcs for short in (False, True)]
    assert evaluate_constant(spark, array(*names)) == [
        "Sunday",
        "Sun",
        "November",
        "Nov",
    ]


@pytest.mark.parametrize(
    ("first", "second", "unit", "expected"),
    [
        (date(2019, 12, 31), date(2020, 1, 1), "year", 1),
        (date(2020, 1, 1), date(2020, 12, 31), "year", 0),
        (date(2020, 3, 31), date(2020, 4, 1), "quarter", 1),
        (date(2020, 1, 31), date(2020, 2, 1), "month", 1),
        (date(2020, 1, 4), date(2020, 1, 5), "week", 1),
        (date(2020, 1, 5), date(2020, 1, 11), "week", 0),
        (date(1970, 1, 4), date(1969, 12, 27), "week", -2),
        (datetime(2020, 1, 1, 23, 59), date(2020, 1, 2), "day", 1),
        (datetime(2022, 3, 13, 1, 59), datetime(2022, 3, 13, 3), "hour", 2),
        (datetime(1969, 12, 31, 23, 59, 59, 999_999), date(1970, 1, 1), "second", 1),
        (date(2020, 1, 1), datetime(2020, 1, 1, 0, 0, 0, 1999), "millisecond", 1),
    ],
)
def test_counts_period_boundaries_not_elapsed_units(
    spark, first, second, unit, expected
):
    assert (
        evaluate_constant(spark, periods.count_period_boundaries(first, second, unit))
        == expected
    )


@pytest.mark.parametrize(
    ("unit", "start", "last"),
    [
        ("year", datetime(2020, 1, 1), date(2020, 12, 31)),
        ("quarter", datetime(2020, 1, 1), date(2020, 3, 31)),
        ("month", datetime(2020, 2, 1), date(2020, 2, 29)),
        ("week", datetime(2020, 2, 10), date(2020, 2, 16)),
        ("day", datetime(2020, 2, 16), date(2020, 2, 16)),
    ],
)
def test_truncate_and_last_day_return_period_bounds(spark, unit, start, last):
    timestamp = datetime(2020, 2, 16, 18)
    assert evaluate_constant(spark, periods.truncate(timestamp, unit)) == start
    assert evaluate_constant(spark, periods.last_day(timestamp, unit)) == last


def test_truncate_ignores_dst_gap_in_session_time_zone(spark):
    gap_time = datetime(2022, 3, 13, 2, 30)
    assert evaluate_constant(spark, periods.truncate(gap_time, "hour")) == datetime(
        2022, 3, 13, 2
    )


def test_month_arithmetic_clamps_to_month_end(spark):
    start = date(2021, 1, 31)
    assert evaluate_constant(spark, periods.add_periods(start, 1, "month")) == datetime(
        2021, 2, 28
    )
    assert (
        evaluate_constant(
            spark, periods.period_index(start, date(2021, 2, 27), "month")
        )
        == 0
    )
    assert (
        evaluate_constant(
            spark, periods.period_index(start, date(2021, 2, 28), "month")
        )
        == 1
    )


def test_epoch_and_time_zone_conversions(spark):
    utc_time = periods.from_epoch(lit(1_623_076_520))
    local_time = periods.convert_time_zone(utc_time, "America/Los_Angeles")
    assert evaluate_constant(spark, utc_time) == datetime(2021, 6, 7, 14, 35, 20)
    assert evaluate_constant(spark, local_time) == datetime(2021, 6, 7, 7, 35, 20)
    assert (
        evaluate_constant(spark, periods.to_epoch(utc_time, "millisecond"))
        == 1_623_076_520_000
    )
    assert evaluate_constant(spark, periods.nearest_day(utc_time)) == date(2021, 6, 8)
    assert evaluate_constant(spark, periods.nearest_day(local_time)) == date(2021, 6, 7)


def test_clock_computes_periods_from_local_date(spark):
    clock = Clock(datetime(2022, 9, 1, 3), "America/Los_Angeles")
    assert evaluate_constant(spark, clock.today()) == date(2022, 8, 31)
    assert evaluate_constant(spark, clock.first_day("week", -1)) == date(2022, 8, 22)
    assert evaluate_constant(spark, clock.last_day("month", 6)) == date(2023, 2, 28)
    assert (
        evaluate_constant(spark, clock.periods_since(date(2022, 9, 1), "month")) == -1
    )


def test_is_in_dates_matches_only_listed_dates(frame):
    df = frame("day date", [date(2022, 1, 1), date(2022, 1, 2), None])
    assert_values(
        df.where(periods.is_in_dates("day", [date(2022, 1, 2)])), [date(2022, 1, 2)]
    )
    assert df.where(periods.is_in_dates("day", [])).isEmpty()


def test_rejects_invalid_units_and_weekdays(spark):
    with pytest.raises(ValueError, match="fortnight"):
        periods.count_period_boundaries("a", "b", "fortnight")
    with pytest.raises(ValueError, match="weekday"):
        periods.week_start("day", 0)

import calendar as gregorian
from datetime import date, datetime, timedelta

import pytest

from tallyhouse.functions.clock import Clock
from tallyhouse.operators import calendar
from tallyhouse.operators.fiscal import FiscalCalendar
from tests.support import assert_rows, assert_values


def test_number_series(spark):
    assert_values(calendar.number_series(spark, 4), [1, 2, 3, 4])


def test_period_spine_excludes_end_date(spark):
    months = calendar.period_spine(spark, "month", date(2020, 1, 31), date(2020, 4, 1))
    assert months.columns == ["date_month"]
    assert_values(
        months, [datetime(2020, 1, 31), datetime(2020, 2, 29), datetime(2020, 3, 31)]
    )


def test_recent_spine_ends_on_current_date(spark):
    days = calendar.recent_spine(spark, "day", 2, Clock(datetime(2022, 3, 1, 15)))
    assert_values(
        days, [datetime(2022, 2, 27), datetime(2022, 2, 28), datetime(2022, 3, 1)]
    )


def test_rejects_empty_ranges(spark):
    day = date(2020, 1, 1)
    with pytest.raises(ValueError, match="positive"):
        calendar.number_series(spark, 0)
    with pytest.raises(ValueError, match="no month"):
        calendar.period_spine(spark, "month", day, date(2020, 1, 31))
    with pytest.raises(ValueError, match="no day"):
        calendar.date_dimension(spark, day, day)


def test_date_dimension_can_number_weekdays_from_sunday(spark):
    dates = calendar.date_dimension(
        spark, date(2020, 11, 29), date(2020, 12, 1), sunday_first=True
    )
    assert_rows(
        dates.select(
            "day_of_week_name", "day_of_week", "day_of_week_iso", "iso_week_of_year"
        ),
        [("Sunday", 1, 7, 48), ("Monday", 2, 1, 49)],
    )


def test_owner_with_overlapping_ranges_is_counted_once(frame):
    day = {n: date(2020, 1, n) for n in range(1, 10)}
    ranges = frame(
        "owner int, opens date, closes date",
        [
            (1, day[1], day[4]),
            (1, day[3], day[5]),
            (2, day[4], None),
            (3, day[4], day[4]),
            (4, None, day[9]),
        ],
    )
    assert_rows(
        calendar.open_ranges_by_day(
            ranges, ["owner"], "opens", "closes", day[2], day[6]
        ),
        [(day[2], 1, 1), (day[3], 2, 1), (day[4], 2, 2), (day[5], 1, 1)],
    )


@pytest.mark.parametrize(
    ("month", "first_weekday", "shift"), [(1, 1, 1), (2, 7, 0), (12, 4, 1)]
)
def test_fiscal_days_match_reference_4_5_4_calendar(spark, month, first_weekday, shift):
    def get_year_start(year):
        next_month_start = date(
            year, month, gregorian.monthrange(year, month)[1]
        ) + timedelta(days=1)
        candidate_days = (next_month_start + timedelta(days=n) for n in range(-3, 4))
        return next(day for day in candidate_days if day.isoweekday() == first_weekday)

    expected = []
    for year in range(2001, 2029):
        period_start = get_year_start(year - 1)
        weeks_in_year = (get_year_start(year) - period_start).days // 7
        for period, weeks in enumerate([4, 5, 4] * 3 + [4, 5, weeks_in_year - 48], 1):
            days = [period_start + timedelta(days=n) for n in range(7 * weeks)]
            expected += [
                (day, year - shift, period, n // 7 + 1, days[0], days[-1])
                for n, day in enumerate(days)
            ]
            period_start += timedelta(weeks=weeks)

    margin = timedelta(days=100)
    fiscal_calendar = FiscalCalendar(month, first_weekday, shift)
    days = fiscal_calendar.days(
        spark, get_year_start(2000) - margin, get_year_start(2028) + margin
    )
    fiscal_columns = (
        "fiscal_year_number",
        "fiscal_period_number",
        "fiscal_week_of_period",
    )
    assert_rows(
        days.select(
            "date_day", *fiscal_columns, "period_start_date", "period_end_date"
        ),
        expected,
    )

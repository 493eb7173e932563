"""Tests for ordering, continuity, anomaly and freshness checks."""

from datetime import date, datetime

import pytest

from tallyhouse.quality import anomalies, freshness, sequences
from tallyhouse.quality.anomalies import TrendRule
from tallyhouse.quality.bounds import at_least
from tallyhouse.quality.freshness import Age
from tests.support import assert_rows, assert_values

NOW = datetime(2022, 1, 10, 6)


def test_sequence_check_flags_gaps_and_duplicates(frame):
    df = frame("n int", [8, 2, 4, 4, None, 10])
    assert_rows(sequences.find_sequence_violations(df, "n", step=2), [(4, 4), (8, 4)])


def test_sequence_step_supports_calendar_units(frame):
    df = frame(
        "plan int, due date", [(1, date(2022, month, 1)) for month in (1, 2, 3, 5)]
    )
    assert_rows(
        sequences.find_sequence_violations(df, "due", unit="month", group_by=["plan"]),
        [(1, date(2022, 5, 1), date(2022, 3, 1))],
    )


@pytest.mark.parametrize(
    ("check", "strict", "steps"),
    [
        (sequences.not_increasing, True, [2, 3]),
        (sequences.not_increasing, False, [3]),
        (sequences.not_decreasing, True, [1, 2]),
        (sequences.not_decreasing, False, [1]),
    ],
)
def test_monotonicity_checks_skip_null_and_following_row(frame, check, strict, steps):
    rows = [(1, step, x) for step, x in enumerate([1, 5, 5, 4, None, 0])]
    violations_df = check(
        frame("id int, step int, x int", rows), "x", ["step"], ["id"], strict
    )
    assert_values(violations_df.select("step"), steps)


@pytest.mark.parametrize(
    ("gaps", "empty_allowed", "starts"),
    [
        ("allowed", False, [6, 7]),
        ("allowed", True, [6]),
        ("not_allowed", True, [2, 6]),
        ("required", True, [0, 6]),
    ],
)
def test_range_policies(frame, gaps, empty_allowed, starts):
    ranges_df = frame(
        "id int, low int, high int", [(1, 0, 2), (1, 2, 4), (1, 6, 9), (1, 7, 7)]
    )
    violations_df = sequences.find_overlapping_ranges(
        ranges_df, "low", "high", ["id"], gaps, empty_allowed
    )
    assert_values(violations_df.select("low"), starts)


def test_rejects_unknown_gap_policy():
    with pytest.raises(ValueError, match="gaps must be"):
        sequences.RangeRule("sometimes")


def test_finds_outlier_groups(frame):
    df = frame(
        "shop int, x int", [*((shop, 10) for shop in range(20)), (None, 900), (7, None)]
    )
    assert_values(
        anomalies.find_outlier_groups(df, "x", ["shop"]).select("shop"), [None]
    )
    assert anomalies.find_outlier_groups(df.where("x = 10"), "x", ["shop"]).isEmpty()


def test_trend_check_flags_spike_and_skips_incomplete_day(frame):
    volumes = [10, 11, 10, 11, 10, 11, 10, 11, 90, 9000]
    df = frame(
        "day date, x int", [(date(2022, 1, n), x) for n, x in enumerate(volumes, 1)]
    )

    def find_anomalies(**options):
        rule = TrendRule(trend_periods=4, test_periods=3, **options)
        return anomalies.find_trend_anomalies(
            df, "day", "sum(x)", rule, now=NOW
        ).select("metric_value")

    assert_values(find_anomalies(), [90])
    assert_values(find_anomalies(take_logs=False, take_diffs=False), [90])
    assert_values(find_anomalies(sigmas=at_least(-3)), [])


def test_finds_missing_periods_within_fixed_bounds_excluding_weekends(frame):
    days_df = frame("day date", [date(2022, 1, 4), date(2022, 1, 6), None])
    assert_values(
        anomalies.find_missing_periods(days_df, "day"), [datetime(2022, 1, 5)]
    )
    start = date(2022, 1, 1)
    end = date(2022, 1, 10)
    is_weekend = "weekday(period_start) > 4"
    missing_df = anomalies.find_missing_periods(
        days_df, "day", start=start, end=end, exclude=is_weekend
    )
    assert_values(missing_df, [datetime(2022, 1, n) for n in (3, 5, 7)])


def test_only_strict_recency_check_detects_staleness_with_future_dates_or_empty_table(
    frame,
):
    dates_df = frame("at date", [date(2022, 1, 1), date(2030, 1, 1)])
    max_age = Age(1, "day")
    for df in (dates_df, dates_df.limit(0)):
        assert freshness.no_recent_rows(df, "at", max_age, NOW).count() == 1
        assert freshness.latest_too_old(df, "at", max_age, NOW).count() == 0
    assert freshness.no_recent_rows(dates_df, "at", Age(2, "week"), NOW).count() == 0
    assert (
        freshness.latest_too_old(
            dates_df.where("year(at) = 2022"), "at", max_age, NOW
        ).count()
        == 1
    )


def test_finds_stale_groups(frame):
    stale_ts = datetime(2022, 1, 1)
    cutoff_ts = datetime(2022, 1, 9, 6)
    rows = [
        (1, stale_ts),
        (1, datetime(2030, 1, 1)),
        (2, stale_ts),
        (2, cutoff_ts),
        (None, stale_ts),
        (3, None),
    ]
    df = frame("shop int, at timestamp_ntz", rows)
    assert_rows(
        freshness.find_stale_groups(df, "at", ["shop"], Age(1, "day"), NOW),
        [(1, stale_ts)],
    )

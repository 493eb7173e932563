"""Data quality checks for ordering, continuity and freshness."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, trim

from tallyhouse.functions import periods
from tallyhouse.functions.text import lower_locale_independent
from tallyhouse.operators.reshape import union_tables
from tallyhouse.plans.settings import CUTOFF_TIME, LAST_DAY
from tallyhouse.quality import anomalies, freshness, sequences
from tallyhouse.quality.anomalies import TrendRule
from tallyhouse.quality.bounds import between
from tallyhouse.quality.freshness import Age
from tallyhouse.quality.keys import find_duplicate_keys
from tallyhouse.quality.measures import MeasureRule
from tallyhouse.quality.rows import ANY_MISSING
from tallyhouse.quality.sequences import RangeRule
from tallyhouse.sources import tables
from tallyhouse.sources.tables import read_daily_feeds, read_source
from tallyhouse.sources.workspace import materialize
from tallyhouse.warehouse.days import DateRange

FRESHNESS_CHECK_TIME = datetime(2022, 9, 13, 0, 30)
TIME_COLUMNS = {
    tables.CUSTOMER_CHANGES: "record_date",
    tables.RISK_DRIVERS: "record_date",
    tables.LOANS: "record_date",
    tables.DAY_FILES: "uploaded_at",
    tables.SQUAD_RESPONSES: "fetched_at",
    tables.PORTAL_EVENTS: "created_at",
    tables.BRANCH_METRICS: "measured_at",
}

# Sentinel end date for open-ended periods, and the expected weekly loan count per channel.
OPEN_END = date(2099, 1, 1)
WEEKLY_LOANS = between(10, 10_000)

HOURLY_TRAFFIC = TrendRule(
    "hour",
    trend_periods=48,
    test_periods=12,
    sigmas=between(-6, 6),
    take_logs=False,
    take_diffs=False,
)


def check_exclusive_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repayment periods that are malformed, overlap the plan's next period or leave a gap."""
    rules = {
        "gaps_allowed": RangeRule("allowed"),
        "gaps_not_allowed": RangeRule("not_allowed", empty_allowed=True),
    }
    repayments = read_source(spark, data_dir, tables.REPAYMENT_PERIODS)
    return sequences.find_range_violations(
        repayments, "valid_from", "valid_to", rules, ["plan_id"]
    )


def check_exclusive_ranges_ungrouped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find malformed, touching or overlapping reserved number blocks across all channels."""
    blocks = read_source(spark, data_dir, tables.NUMBER_BLOCKS)
    violations = sequences.find_overlapping_ranges(
        blocks, "first_number", "last_number", gaps="required", show=["block_id"]
    )
    return violations.withColumnRenamed("next_from", "next_first")


def check_computed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find open-ended period overlaps, duplicate normalized emails and abnormal weekly volumes."""

    def normalize_text(column: str) -> Column:
        return lower_locale_independent(trim(column))

    repayments = read_source(spark, data_dir, tables.REPAYMENT_PERIODS)
    end_expr = f"coalesce(valid_to, DATE '{OPEN_END}') AS period_end"
    overlaps = sequences.find_overlapping_ranges(
        repayments, "valid_from", end_expr, ["plan_id"]
    )
    changes = read_source(spark, data_dir, tables.CUSTOMER_CHANGES)
    loans = read_source(spark, data_dir, tables.LOANS)
    group_keys = [
        normalize_text("evaluation_channel"),
        periods.week_start("record_date", periods.MONDAY),
    ]
    violations = {
        "open_ranges": overlaps.groupBy(
            col("plan_id").cast("string"), "valid_from"
        ).count(),
        "email_once": find_duplicate_keys(
            changes, [normalize_text("email"), "record_date"], ANY_MISSING
        ),
        "weekly_volume": MeasureRule("count(*)", WEEKLY_LOANS)(loans, group_keys),
    }
    columns = ("subject", "on_date", "row_count")
    return union_tables(
        {rule: df.toDF(*columns) for rule, df in violations.items()}, "rule_name"
    )


def check_sequential_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find breaks in the collector's event ID sequence caused by lost or duplicate events."""
    return sequences.find_sequence_violations(
        read_source(spark, data_dir, tables.PORTAL_EVENTS), "event_id"
    )


def check_sequential_days(
    spark: SparkSession, data_dir: str, *, last_day: date = LAST_DAY
) -> DataFrame:
    """Find the record dates that follow a gap in each daily feed."""
    feeds = union_tables(
        read_daily_feeds(spark, data_dir), "table_name", include=["record_date"]
    )
    feed_dates = materialize(
        DateRange.up_to(last_day).rows_of(feeds).distinct(), "feed-days"
    )
    return sequences.find_sequence_violations(
        feed_dates, "record_date", unit="day", group_by=["table_name"]
    )


def check_increasing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events whose device timestamp is earlier than the previous event's, in ID order."""
    events = read_source(spark, data_dir, tables.PORTAL_EVENTS)
    return sequences.not_increasing(
        events, "created_at", order_by=["event_id"], strict=False
    )


def check_decreasing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repayment periods in which a plan's balance does not decrease."""
    repayments = read_source(spark, data_dir, tables.REPAYMENT_PERIODS)
    return sequences.not_decreasing(
        repayments, "balance", ["valid_from"], group_by=["plan_id"]
    )


def check_moving_stdevs_daily(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = CUTOFF_TIME,
    period: str = "day",
    lowest_sigma: float = -3.0,
    highest_sigma: float = 3.0,
    take_logs: bool = True,
    take_diffs: bool = True,
) -> DataFrame:
    """Find recent days, or longer periods, with an anomalous change in a channel's loan volume."""
    loans = read_source(spark, data_dir, tables.LOANS)
    sigma_bounds = between(lowest_sigma, highest_sigma)
    rule = TrendRule(
        period, sigmas=sigma_bounds, take_logs=take_logs, take_diffs=take_diffs
    )
    outliers = anomalies.find_trend_anomalies(
        loans, "record_date", "sum(loan_amount)", rule, ["evaluation_channel"], now
    )
    record_date = periods.as_date("period_start").alias("record_date")
    return outliers.select(
        "evaluation_channel", record_date, "metric_value", "test_value", "sigma"
    )


def check_moving_stdevs_hourly(
    spark: SparkSession, data_dir: str, *, now: datetime = CUTOFF_TIME
) -> DataFrame:
    """Compute z-scores for the last 12 hours of portal traffic over a trailing 48-hour window."""
    events = read_source(spark, data_dir, tables.PORTAL_EVENTS)
    scores = anomalies.compute_trend_scores(
        events, "created_at", "count(DISTINCT event_id)", HOURLY_TRAFFIC, now=now
    )
    column_renames = {"period_start": "hour_start", "metric_value": "events"}
    return scores.drop("test_value").withColumnsRenamed(column_renames)


def check_missing_periods(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = CUTOFF_TIME,
    start: date | None = None,
    end: date | None = None,
    exclude: str | None = None,
) -> DataFrame:
    """Find hours, days and two-day periods with no payouts, scanning the payouts only once.

    ``start`` and ``end`` (exclusive) default to the first and last dates with a payout.
    ``exclude`` is an SQL condition on ``period_start`` for periods that are allowed to be empty.
    """
    payouts = read_source(spark, data_dir, tables.BRANCH_METRICS)
    past_payouts = payouts.where(col("measured_at") < periods.as_timestamp(now))
    hours = past_payouts.select(
        periods.truncate("measured_at", "hour").alias("hour")
    ).distinct()
    hours = materialize(hours, "hours-with-payouts")
    min_date, max_date = anomalies.get_date_range(hours, "hour")
    range_options = {
        "start": start or min_date,
        "end": end or max_date,
        "exclude": exclude,
    }
    grains = {"hour": ("hour", 1), "day": ("day", 1), "two_days": ("day", 2)}
    missing_by_grain = {
        grain: anomalies.find_missing_periods(
            hours, "hour", unit, length, **range_options
        )
        for grain, (unit, length) in grains.items()
    }
    return union_tables(missing_by_grain, "grain")


def check_source_freshness(
    spark: SparkSession, data_dir: str, *, now: datetime = FRESHNESS_CHECK_TIME
) -> DataFrame:
    """Report each source's freshness status and a naive recency check that accepts future dates."""
    latest_timestamps = {
        name: freshness.get_latest_timestamps(
            read_source(spark, data_dir, name), time_column, now
        )
        for name, time_column in TIME_COLUMNS.items()
    }
    status = freshness.status(Age(1, "hour"), Age(24, "hour"), now)
    is_stale = Age(12, "hour").exceeded_by("latest_any", now)
    return union_tables(latest_timestamps, "table_name").withColumns(
        {"status": status, "plain_recency_ok": ~is_stale.eqNullSafe(True)}
    )


def check_grouped_recency(
    spark: SparkSession, data_dir: str, *, now: datetime = CUTOFF_TIME
) -> DataFrame:
    """Find branches that have not reported data for more than a week."""
    payouts = read_source(spark, data_dir, tables.BRANCH_METRICS)
    max_age = Age(7, "day")
    return freshness.find_stale_groups(
        payouts, "measured_at", ["branch_id"], max_age, now
    )

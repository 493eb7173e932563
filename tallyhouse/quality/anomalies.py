"""Anomaly detection checks for outliers, sudden changes and time series gaps."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, expr, lag, lit, log, stddev

from tallyhouse.functions import periods
from tallyhouse.functions.clock import utc_now
from tallyhouse.functions.columns import Expression, as_column
from tallyhouse.quality.bounds import Bounds, between
from tallyhouse.session import evaluate_constant


def find_outlier_groups(
    table: DataFrame, column: Expression, group_by: Sequence[str], sigmas: float = 3
) -> DataFrame:
    """Return groups whose ``total`` is over ``sigmas`` sample standard deviations from the mean.

    ``mean_total`` and ``stddev_total`` are computed once in a scalar subquery and passed to every
    task as a constant.
    """
    totals = table.groupBy(*group_by).agg(F.sum(as_column(column)).alias("total"))
    stats = totals.selectExpr(
        "struct(avg(total) AS mean_total, stddev(total) AS stddev_total)"
    )
    return (
        totals.withColumn("_spread", stats.scalar())
        .select(*group_by, "total", "_spread.*")
        .withColumn("sigma", expr("try_divide(total - mean_total, stddev_total)"))
        .where(F.abs("sigma") > sigmas)
    )


@dataclass(frozen=True)
class TrendRule:
    """Rule requiring each recent period's rolling z-score to stay within ``sigmas``.

    A period's level is its measure (log-transformed if ``take_logs``), with nulls replaced by 0.
    Its test value is the level, minus the level ``lookback_periods`` earlier if ``take_diffs``.
    The baseline is the preceding ``trend_periods`` test values. The last ``test_periods`` complete
    periods are tested. Periods without rows are skipped, not gap-filled.
    """

    period: str = "day"
    trend_periods: int = 7
    test_periods: int = 14
    sigmas: Bounds = between(-3, 3)
    take_logs: bool = True
    take_diffs: bool = True
    lookback_periods: int = 1


def compute_trend_scores(
    table: DataFrame,
    time_column: Expression,
    measure: Expression,
    rule: TrendRule,
    group_by: Sequence[str] = (),
    now: datetime | None = None,
) -> DataFrame:
    """Return the measure, baseline, z-score (``sigma``) and ``passed`` flag per tested period.

    Rows are aggregated first, so each window holds one row per period.
    """
    current_period = periods.truncate(now or utc_now(), rule.period)
    first_test_period = periods.add_periods(
        current_period, -rule.test_periods, rule.period
    )
    period_window = Window.partitionBy(*group_by).orderBy("period_start")
    trailing_window = period_window.rowsBetween(-rule.trend_periods, -1)

    level = coalesce(log("metric_value") if rule.take_logs else "metric_value", lit(0))
    lagged_level = lag(level, rule.lookback_periods, 0).over(period_window)
    return (
        table.where(as_column(time_column) < current_period)
        .groupBy(
            *group_by, periods.truncate(time_column, rule.period).alias("period_start")
        )
        .agg(as_column(measure).alias("metric_value"))
        .withColumn("test_value", level - lagged_level if rule.take_diffs else level)
        .withColumn("rolling_average", avg("test_value").over(trailing_window))
        .withColumn("rolling_stddev", stddev("test_value").over(trailing_window))
        .where(col("period_start") >= first_test_period)
        .withColumn(
            "sigma", expr("try_divide(test_value - rolling_average, rolling_stddev)")
        )
        .withColumn("passed", coalesce(rule.sigmas.hold(col("sigma")), lit(True)))
    )


def find_trend_anomalies(
    table: DataFrame,
    time_column: Expression,
    measure: Expression,
    rule: TrendRule,
    group_by: Sequence[str] = (),
    now: datetime | None = None,
) -> DataFrame:
    """Return the periods from ``compute_trend_scores`` that failed the rule."""
    return compute_trend_scores(table, time_column, measure, rule, group_by, now).where(
        "NOT passed"
    )


def get_date_range(
    table: DataFrame, time_column: Expression
) -> tuple[date | None, date | None]:
    """Return the min and max dates of ``time_column``, or ``(None, None)`` if it has no values."""
    day = periods.as_date(time_column)
    min_date, max_date = table.agg(F.min(day), F.max(day)).first()
    return min_date, max_date


def find_missing_periods(
    table: DataFrame,
    time_column: Expression,
    unit: str = "day",
    length: int = 1,
    *,
    start: date | None = None,
    end: date | None = None,
    exclude: Expression | None = None,
) -> DataFrame:
    """Return the ``period_start`` of each period of ``length`` units that has no rows.

    Periods run consecutively from ``start`` truncated to ``unit`` and must begin before ``end``.
    The bounds default to the first and last observed dates, so the last, possibly incomplete day
    is not tested. ``exclude`` is a predicate on ``period_start`` for periods that are allowed to
    be empty, such as weekends.
    """
    spark = table.sparkSession
    if start is None or end is None:
        min_date, max_date = get_date_range(table, time_column)
        start, end = start or min_date, end or max_date
    if start is None or end is None:
        return spark.range(0).selectExpr("cast(NULL AS timestamp_ntz) AS period_start")

    origin = evaluate_constant(spark, periods.truncate(start, unit))
    last_instant = periods.add_periods(end, -1, "microsecond")
    last_index = evaluate_constant(
        spark, periods.period_index(origin, last_instant, unit, length)
    )
    observed_ids = table.select(
        periods.period_index(origin, time_column, unit, length).alias("id")
    )
    missing_ids = spark.range(last_index + 1).join(
        observed_ids.distinct(), "id", "left_anti"
    )
    gaps = missing_ids.select(periods.add_periods(origin, col("id") * length, unit))
    gaps = gaps.toDF("period_start")
    return gaps if exclude is None else gaps.where(~as_column(exclude).eqNullSafe(True))

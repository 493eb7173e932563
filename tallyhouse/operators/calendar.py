"""Number series, date spines and the date dimension. Range ends are always exclusive."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    date_add,
    date_sub,
    dayofmonth,
    dayofyear,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    month,
    quarter,
    stack,
    trunc,
    weekofyear,
    year,
)

from tallyhouse.functions import periods
from tallyhouse.functions.clock import Clock
from tallyhouse.functions.columns import alias_columns
from tallyhouse.functions.periods import MONDAY, SUNDAY, TimestampLike
from tallyhouse.operators.reshape import union_all
from tallyhouse.session import evaluate_constant, create_small_df


def number_series(spark: SparkSession, upper_bound: int) -> DataFrame:
    """Generate the integers 1 through ``upper_bound`` in a ``generated_number`` column."""
    if upper_bound < 1:
        raise ValueError("the upper bound of a series must be positive")
    return spark.range(1, upper_bound + 1).toDF("generated_number")


def period_spine(
    spark: SparkSession, unit: str, start: TimestampLike, end: TimestampLike
) -> DataFrame:
    """Generate timestamps one unit apart from ``start``, one per period boundary up to ``end``.

    The output column is ``date_<unit>``. Raises ``ValueError`` if the spine would be empty.
    """
    num_periods = evaluate_constant(
        spark, periods.count_period_boundaries(start, end, unit)
    )
    if num_periods < 1:
        raise ValueError(f"the range holds no {unit}")
    period_start = periods.add_periods(start, col("generated_number") - 1, unit)
    return number_series(spark, num_periods).select(period_start.alias(f"date_{unit}"))


def recent_spine(
    spark: SparkSession, unit: str, lookback: int, clock: Clock
) -> DataFrame:
    """Generate a spine from ``lookback`` units before today's midnight to the start of tomorrow."""
    start = periods.add_periods(clock.today(), -lookback, unit)
    return period_spine(spark, unit, start, clock.first_day("day", 1))


def count_in_recent_periods(
    df: DataFrame,
    time_col: str,
    count_expr: Column,
    unit: str,
    lookback: int,
    clock: Clock,
) -> DataFrame:
    """Return ``period_start`` and ``count`` for each recent period, with 0 for empty periods."""
    start = periods.add_periods(clock.today(), -lookback, unit)
    period_start = periods.add_periods(
        start, periods.period_index(start, time_col, unit), unit
    )
    counts = (
        df.where(col(time_col) >= start)
        .groupBy(period_start.alias("period_start"))
        .agg(count_expr.alias("count"))
    )
    spine = recent_spine(df.sparkSession, unit, lookback, clock).toDF("period_start")
    return spine.join(counts, "period_start", "left").fillna({"count": 0})


def relative_date_ranges(
    spark: SparkSession, clock: Clock, offsets: Mapping[str, tuple[str, int]]
) -> DataFrame:
    """Return ``period_name``, ``start_date`` and ``end_date`` of full periods offset from today."""
    rows = [(name, unit, offset) for name, (unit, offset) in offsets.items()]
    offsets_df = create_small_df(
        spark, rows, "period_name string, unit string, offset int"
    )
    return union_all(
        offsets_df.where(col("unit") == unit).select(
            "period_name",
            clock.first_day(unit, col("offset")).alias("start_date"),
            clock.last_day(unit, col("offset")).alias("end_date"),
        )
        for unit in sorted({unit for unit, _ in offsets.values()})
    )


def day_spine(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Generate one row per day in a ``date_day`` date column."""
    if end <= start:
        raise ValueError(f"there is no day from {start} until {end}")
    numbers = number_series(spark, (end - start).days)
    return numbers.selectExpr(f"DATE '{start}' + int(generated_number - 1) AS date_day")


def date_dimension(
    spark: SparkSession, start: date, end: date, sunday_first: bool = False
) -> DataFrame:
    """Build a daily date dimension with week, month, quarter, year and prior-year attributes.

    Standard weeks start on Sunday and ``iso_`` weeks on Monday. Prior-year weeks are offset by 364
    days to keep weekdays aligned. ``day_of_week`` counts from Monday; with ``sunday_first`` it
    counts from Sunday and an additional ``day_of_week_iso`` counts from Monday.
    """
    day = col("date_day")
    prior_year_date = add_months(day, -12)
    prior_364_date = date_sub(day, 364)
    weekday_columns = {
        "day_of_week": periods.day_of_week(day, SUNDAY if sunday_first else MONDAY)
    }
    if sunday_first:
        weekday_columns["day_of_week_iso"] = periods.day_of_week(day, MONDAY)

    def get_week_bounds(
        prefix: str, date_expr: Column, first_weekday: int
    ) -> dict[str, Column]:
        first = periods.week_start(date_expr, first_weekday)
        last = periods.week_end(date_expr, first_weekday)
        return {f"{prefix}_start_date": first, f"{prefix}_end_date": last}

    def get_period_bounds(
        prefix: str, date_expr: Column, unit: str
    ) -> dict[str, Column]:
        first = trunc(date_expr, unit)
        last = periods.last_day(date_expr, unit)
        return {f"{prefix}_start_date": first, f"{prefix}_end_date": last}

    columns = {
        "date_day": day,
        "prior_date_day": date_sub(day, 1),
        "next_date_day": date_add(day, 1),
        "prior_year_date_day": prior_year_date,
        "prior_year_over_year_date_day": prior_364_date,
        **weekday_columns,
        "day_of_week_name": periods.day_name(day),
        "day_of_week_name_short": periods.day_name(day, short=True),
        "day_of_month": dayofmonth(day),
        "day_of_year": dayofyear(day),
        **get_week_bounds("week", day, SUNDAY),
        **get_week_bounds("prior_year_week", prior_364_date, SUNDAY),
        "week_of_year": periods.week_of_year(day),
        **get_week_bounds("iso_week", day, MONDAY),
        **get_week_bounds("prior_year_iso_week", prior_364_date, MONDAY),
        "iso_week_of_year": weekofyear(day),
        "prior_year_week_of_year": periods.week_of_year(prior_364_date),
        "prior_year_iso_week_of_year": weekofyear(prior_364_date),
        "month_of_year": month(day),
        "month_name": periods.month_name(day),
        "month_name_short": periods.month_name(day, short=True),
        **get_period_bounds("month", day, "month"),
        **get_period_bounds("prior_year_month", prior_year_date, "month"),
        "quarter_of_year": quarter(day),
        **get_period_bounds("quarter", day, "quarter"),
        "year_number": year(day),
        **get_period_bounds("year", day, "year"),
    }
    return day_spine(spark, start, end).select(*alias_columns(columns))


def with_daily_count(
    calendar: DataFrame, df: DataFrame, date_col: str, count_col: str
) -> DataFrame:
    """Add to a calendar the number of rows whose ``date_col`` equals each ``date_day``, or 0."""
    counts = df.groupBy(col(date_col).alias("date_day")).agg(
        count("*").alias(count_col)
    )
    return calendar.join(counts, "date_day", "left").fillna({count_col: 0})


def open_ranges_by_day(
    ranges: DataFrame,
    owner_key: Sequence[str],
    lower: str,
    upper: str,
    start: date,
    end: date,
) -> DataFrame:
    """Count the ``open_ranges`` covering each ``date_day`` and their distinct ``open_owners``.

    ``lower`` is inclusive and ``upper`` is exclusive; a null ``upper`` is open-ended. Instead of
    being exploded into days, each range emits +1 at its start and -1 at its end. Running sums of
    these deltas give the counts, so each window partition has at most one row per day.
    """
    spine = day_spine(ranges.sparkSession, start, end)
    owner_window = Window.partitionBy(*owner_key).orderBy("date_day")
    open_date = greatest(lower, periods.as_date(start))
    close_date = least(upper, periods.as_date(end))
    boundaries = stack(lit(2), open_date, lit(1), close_date, lit(-1)).alias(
        "date_day", "step"
    )
    deltas = (
        ranges.where(isnotnull(lower) & (open_date < close_date))
        .select(*owner_key, boundaries)
        .groupBy(*owner_key, "date_day")
        .agg(F.sum("step").alias("range_step"))
        .withColumn("open_after", F.sum("range_step").over(owner_window))
        .withColumn(
            "owner_step", expr("int(open_after > 0) - int(open_after - range_step > 0)")
        )
        .select("date_day", "range_step", "owner_step")
    )
    running_window = Window.orderBy("date_day")
    return (
        deltas.where(f"date_day < DATE '{end}'")
        .unionByName(spine.selectExpr("date_day", "0 AS range_step", "0 AS owner_step"))
        .groupBy("date_day")
        .agg(
            F.sum("range_step").alias("range_step"),
            F.sum("owner_step").alias("owner_step"),
        )
        .select(
            "date_day",
            F.sum("range_step").over(running_window).alias("open_ranges"),
            F.sum("owner_step").over(running_window).alias("open_owners"),
        )
    )

"""Calendar dimension tables and date-based reports."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, sequence, try_divide

from tallyhouse.functions import periods
from tallyhouse.functions.clock import Clock
from tallyhouse.functions.columns import all_not_null
from tallyhouse.operators import calendar
from tallyhouse.operators.fiscal import FiscalCalendar
from tallyhouse.operators.history import with_prior_year
from tallyhouse.plans.settings import CALENDAR_END, CALENDAR_START, LOCAL_TIMEZONE
from tallyhouse.sources.stored_table import StoredTable
from tallyhouse.sources.tables import BRANCH_METRICS, REPAYMENT_PERIODS, read_source
from tallyhouse.sources.workspace import new_work_path

BRANCH_YEAR = FiscalCalendar(year_end_month=12, first_weekday=periods.SUNDAY)

FISCAL_COLUMNS = (
    "fiscal_year_number",
    "fiscal_year_start_date",
    "fiscal_year_end_date",
    "week_start_date",
    "week_end_date",
    "fiscal_week_of_year",
    "fiscal_week_of_period",
    "fiscal_period_number",
    "fiscal_quarter_number",
    "fiscal_period_of_quarter",
)

DUE_REPORT_TIME = datetime(2022, 9, 1, 3)
DUE_REPORT_PERIODS = {
    "yesterday": ("day", -1),
    "today": ("day", 0),
    "tomorrow": ("day", 1),
    "7_days_ago": ("day", -7),
    "last_week": ("week", -1),
    "next_week": ("week", 1),
    "4_weeks_ago": ("week", -4),
    "4_weeks_away": ("week", 4),
    "last_month": ("month", -1),
    "next_month": ("month", 1),
    "6_months_ago": ("month", -6),
    "6_months_away": ("month", 6),
}


def date_dimension(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = CALENDAR_START,
    end: date = CALENDAR_END,
    root: str | None = None,
) -> DataFrame:
    """Write the date dimension and return it with daily counts of repayment period starts."""
    dates_df = _materialize(calendar.date_dimension(spark, start, end), root, "dates")
    repayments_df = read_source(spark, data_dir, REPAYMENT_PERIODS)
    return calendar.with_daily_count(
        dates_df, repayments_df, "valid_from", "periods_starting"
    )


def fiscal_calendar(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = CALENDAR_START,
    end: date = CALENDAR_END,
    year_end_month: int = 1,
    first_weekday: int = periods.MONDAY,
    shift_year: int = 1,
    root: str | None = None,
) -> DataFrame:
    """Write the fiscal calendar and enriched date dimension, and count repayments due per day."""
    days_df = FiscalCalendar(year_end_month, first_weekday, shift_year).days(
        spark, start, end
    )
    fiscal_df = _materialize(
        days_df.select("date_day", *FISCAL_COLUMNS), root, "fiscal_days"
    )
    dates_df = calendar.date_dimension(spark, start, end).withColumnsRenamed(
        {
            "week_start_date": "calendar_week_start_date",
            "week_end_date": "calendar_week_end_date",
        }
    )
    enriched_df = _materialize(
        dates_df.join(fiscal_df, "date_day", "left"), root, "fiscal_dates"
    )
    repayments_df = read_source(spark, data_dir, REPAYMENT_PERIODS)
    report_df = enriched_df.select("date_day", *FISCAL_COLUMNS)
    return calendar.with_daily_count(
        report_df, repayments_df, "valid_to", "periods_due"
    )


def metrics_by_fiscal_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payouts by branch and 4-5-4 period, deriving the period per day, not per payout."""
    daily_df = (
        read_source(spark, data_dir, BRANCH_METRICS)
        .where("measured_at IS NOT NULL")
        .groupBy("branch_id", periods.as_date("measured_at").alias("day"))
        .agg(count("*").alias("payouts"), F.sum("row_value").alias("amount"))
    )
    period_cols = (
        "fiscal_year_number",
        "fiscal_period_number",
        "period_start_date",
        "period_end_date",
    )
    return (
        BRANCH_YEAR.annotate(daily_df, "day")
        .groupBy("branch_id", *period_cols)
        .agg(F.sum("payouts").alias("row_count"), F.sum("amount").alias("total_value"))
    )


def year_over_year_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each branch's daily payouts with the same date and same weekday of the prior year."""
    daily_df = (
        read_source(spark, data_dir, BRANCH_METRICS)
        .where(all_not_null(["branch_id", "measured_at"]))
        .groupBy("branch_id", periods.as_date("measured_at").alias("date_day"))
        .agg(F.sum("row_value").alias("total_value"))
    )
    yoy_df = with_prior_year(daily_df, ["branch_id"], "date_day", "total_value")
    return yoy_df.withColumn("ratio_364", try_divide("total_value", "prior_364_value"))


def open_periods_by_day(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = CALENDAR_START,
    end: date = CALENDAR_END,
) -> DataFrame:
    """Count the open repayment periods and distinct open plans on each calendar day."""
    repayments_df = read_source(spark, data_dir, REPAYMENT_PERIODS)
    open_counts_df = calendar.open_ranges_by_day(
        repayments_df, ["plan_id"], "valid_from", "valid_to", start, end
    )
    return open_counts_df.toDF("date_day", "open_periods", "open_plans")


def relative_periods(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = DUE_REPORT_TIME,
    zone: str = LOCAL_TIMEZONE,
) -> DataFrame:
    """Summarize repayments due in periods relative to ``now``, such as yesterday or next week."""
    repayments_df = read_source(spark, data_dir, REPAYMENT_PERIODS)
    clock = Clock(now, zone)
    date_ranges_df = calendar.relative_date_ranges(spark, clock, DUE_REPORT_PERIODS)
    daily_df = repayments_df.groupBy("valid_to").agg(
        count("*").alias("periods"), F.sum("amount_due").alias("amount")
    )
    return (
        date_ranges_df.withColumn(
            "valid_to", explode(sequence("start_date", "end_date"))
        )
        .join(daily_df, "valid_to", "left")
        .groupBy(
            *date_ranges_df.columns,
            periods.month_name("start_date", short=True).alias("month_name"),
            clock.periods_since("start_date", "month")
            .cast("int")
            .alias("months_since"),
        )
        .agg(F.sum("periods").alias("periods_due"), F.sum("amount").alias("amount_due"))
        .fillna({"periods_due": 0})
    )


def _materialize(rows: DataFrame, root: str | None, name: str) -> DataFrame:
    spark = rows.sparkSession
    table = StoredTable(spark, f"{root or new_work_path(spark, 'calendar')}/{name}")
    table.overwrite(rows)
    return table.read()

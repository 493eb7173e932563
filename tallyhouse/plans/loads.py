"""Incremental load jobs for daily batches and time series."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyhouse.functions.columns import alias_columns
from tallyhouse.functions.periods import is_in_dates, to_epoch
from tallyhouse.operators.incremental import keep_latest_batch_per_key, upsert
from tallyhouse.operators.period_load import PERIOD_NUMBER, PeriodLoader
from tallyhouse.plans.settings import CUTOFF_TIME, LAST_DAY
from tallyhouse.sources.stored_table import StoredTable
from tallyhouse.sources.tables import BRANCH_METRICS, LOANS, PORTAL_EVENTS, read_source
from tallyhouse.sources.workspace import new_work_path
from tallyhouse.warehouse.days import DateRange
from tallyhouse.warehouse.late_loans import (
    IS_LATE,
    load_on_time_loans,
    reload_late_days,
)
from tallyhouse.warehouse.rules import LOAN_KEY

METRICS_START = datetime(2020, 8, 1)
EVENTS_START = datetime(2021, 8, 1)
FIRST_EVENT_LOAD = datetime(2022, 9, 1)


def upsert_resent_loans(
    spark: SparkSession, data_dir: str, *, last_day: date = LAST_DAY
) -> DataFrame:
    """Upsert loans in arrival order so corrections replace earlier rows, and return the table.

    The backlog is merged into a single batch, then the latest batch is upserted separately.
    """
    loans = read_source(spark, data_dir, LOANS)
    table = StoredTable(spark, new_work_path(spark, "delivered-loans"), "record_date")
    is_backlog = col("file_date") < last_day
    for batch in (loans.where(is_backlog), loans.where(~is_backlog)):
        upsert(table, keep_latest_batch_per_key(batch, LOAN_KEY, "file_date"), LOAN_KEY)
    return table.read()


def rerun_late_days(
    spark: SparkSession,
    data_dir: str,
    *,
    last_day: date = LAST_DAY,
    root: str | None = None,
) -> DataFrame:
    """Load on-time loans, reload only the partitions with late arrivals, and return daily stats."""
    loans = DateRange.up_to(last_day).rows_of(read_source(spark, data_dir, LOANS))
    table = StoredTable(
        spark, root or new_work_path(spark, "repaired-loans"), "record_date"
    )
    load_on_time_loans(table, loans)
    reloaded_days = reload_late_days(table, loans)

    def aggregate_by_day(df: DataFrame, **aggregates: str) -> DataFrame:
        return df.groupBy("record_date").agg(*alias_columns(aggregates))

    arrival_stats = aggregate_by_day(
        loans,
        rows_before=f"count_if(NOT ({IS_LATE}))",
        late_rows=f"count_if({IS_LATE})",
        max_days_late=f"max(if({IS_LATE}, datediff(file_date, record_date), NULL))",
    )
    table_stats = aggregate_by_day(
        table.read(), rows_after="count(*)", amount_after="sum(loan_amount)"
    )
    flagged = arrival_stats.withColumn(
        "rerun", is_in_dates("record_date", reloaded_days)
    )
    return flagged.join(table_stats, "record_date")


def insert_by_period_load(
    spark: SparkSession,
    data_dir: str,
    *,
    stop: datetime = CUTOFF_TIME,
    root: str | None = None,
    full_refresh: bool = False,
) -> DataFrame:
    """Load branch payouts into weekly partitions and summarize the rows inserted for each week."""
    table = StoredTable(
        spark, root or new_work_path(spark, "payouts-by-week"), PERIOD_NUMBER
    )
    loader = PeriodLoader(table, "measured_at", METRICS_START, "week")
    loader.load(
        read_source(spark, data_dir, BRANCH_METRICS), stop, full_refresh=full_refresh
    )
    period_start = loader.period_start(col(PERIOD_NUMBER)).alias("period_start")
    return (
        table.read()
        .groupBy(PERIOD_NUMBER, period_start)
        .agg(
            count("*").alias("rows_inserted"),
            F.sum("row_value").alias("total_value"),
            F.max("measured_at").alias("latest_at"),
        )
    )


def insert_by_period_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append portal events by month in two loads, resuming the second from the high-water mark.

    The first load includes only events received before its cutoff.
    """
    events = read_source(spark, data_dir, PORTAL_EVENTS)
    table = StoredTable(spark, new_work_path(spark, "events-by-month"), PERIOD_NUMBER)
    loader = PeriodLoader(table, "created_at", EVENTS_START, "month")
    initial_events = events.where(col("received_epoch") < to_epoch(FIRST_EVENT_LOAD))
    for load_number, (source, stop) in enumerate(
        [(initial_events, FIRST_EVENT_LOAD), (events, CUTOFF_TIME)], 1
    ):
        batch = source.selectExpr(
            "event_id", "customer_id", "created_at", f"{load_number} AS load_number"
        )
        loader.load(batch, stop)
    return table.read().drop(PERIOD_NUMBER)

"""Jobs that build, run and test the warehouse from the landed daily feeds.

The five table jobs upsert the days from ``first_day`` to ``day``, even if already loaded.
If ``first_day`` is omitted, they backfill the days the table is missing and then load ``day``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyhouse.functions.columns import alias_columns
from tallyhouse.operators.reshape import union_tables
from tallyhouse.plans.settings import DEFAULT_TARGET_DAY, LAST_DAY
from tallyhouse.sources.workspace import new_work_path
from tallyhouse.warehouse import models, runs
from tallyhouse.warehouse.days import DateRange
from tallyhouse.warehouse.models import Model
from tallyhouse.warehouse.store import Warehouse


def silver_customer_information(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date = LAST_DAY,
    first_day: date | None = None,
    root: str | None = None,
) -> DataFrame:
    """Load each customer's records from the latest day they were created or updated."""
    return _load_incrementally(spark, data_dir, models.CUSTOMERS, first_day, day, root)


def silver_customer_drivers(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date = LAST_DAY,
    first_day: date | None = None,
    root: str | None = None,
) -> DataFrame:
    """Load daily risk snapshots, filling missing values and flagging risky customers."""
    return _load_incrementally(
        spark, data_dir, models.RISK_DRIVERS, first_day, day, root
    )


def silver_loan_transactions(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date = LAST_DAY,
    first_day: date | None = None,
    root: str | None = None,
) -> DataFrame:
    """Load all loans, clamping amounts to the bank's minimum."""
    return _load_incrementally(spark, data_dir, models.LOANS, first_day, day, root)


def gold_loans_with_drivers(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date = LAST_DAY,
    first_day: date | None = None,
    root: str | None = None,
) -> DataFrame:
    """Load loans enriched with the customer's risk drivers and gender as of the loan date."""
    return _load_incrementally(
        spark, data_dir, models.LOANS_WITH_DRIVERS, first_day, day, root
    )


def gold_loan_aggregates(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date = LAST_DAY,
    first_day: date | None = None,
    root: str | None = None,
) -> DataFrame:
    """Load daily loan totals and averages by term, channel, segment, currency and gender."""
    return _load_incrementally(
        spark, data_dir, models.LOAN_AGGREGATES, first_day, day, root
    )


def warehouse_daily_run(
    spark: SparkSession, data_dir: str, *, day: date = DEFAULT_TARGET_DAY
) -> DataFrame:
    """Backfill all earlier days, then load ``day`` and report inserted and deleted row counts."""
    warehouse = build_warehouse(spark, data_dir, DateRange.before(day))
    return runs.run_day(warehouse, day)


def warehouse_rerun_day(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date = DEFAULT_TARGET_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Rerun a past day and return the loan aggregates.

    Groups with a null in their key never match in the upsert, so reruns duplicate them.
    """
    warehouse = build_warehouse(spark, data_dir, DateRange.up_to(last_day))
    warehouse.load(DateRange.only(day))
    return warehouse.table(models.LOAN_AGGREGATES).read()


def warehouse_rerun_day_null_safe(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date = DEFAULT_TARGET_DAY,
    last_day: date = LAST_DAY,
    nulls_equal: bool = True,
    root: str | None = None,
) -> DataFrame:
    """Rerun a past day with null-safe key matching.

    Return row counts per table and day, before and after the rerun. If ``root`` has no warehouse
    yet, the days up to ``last_day`` are loaded first.
    """
    root = root or new_work_path(spark, "warehouse")
    warehouse = Warehouse.over_feeds(spark, root, data_dir)
    if not all(warehouse.table(model).exists() for model in models.MODELS):
        warehouse.load(DateRange.up_to(last_day), run_id="first-load")
    before = runs.count_rows_per_day(warehouse)
    Warehouse.over_feeds(spark, root, data_dir, nulls_equal=nulls_equal).load(
        DateRange.only(day)
    )
    counts = union_tables(
        {"before": before, "after": runs.count_rows_per_day(warehouse)}, "state"
    )
    count_aggs = {
        f"{name}_{state}": f"sum(if(state = '{state}', {column}, 0))"
        for name, column in [("rows", "row_count"), ("null_key_rows", "null_key_rows")]
        for state in ("before", "after")
    }
    amount_agg = expr("sum(if(state = 'after', amount, NULL)) AS amount_after")
    return counts.groupBy("table_name", "record_date").agg(
        *alias_columns(count_aggs), amount_agg
    )


def warehouse_quality_gate(
    spark: SparkSession, data_dir: str, *, last_day: date = LAST_DAY
) -> DataFrame:
    """Return the failure count and status of each declared test on the fully loaded warehouse."""
    tested_models = [model for model in models.MODELS if model.tests()]
    warehouse = build_warehouse(
        spark, data_dir, DateRange.up_to(last_day), tested_models
    )
    return runs.run_quality_gate(warehouse).outcomes.drop("message")


def warehouse_gated_build(
    spark: SparkSession, data_dir: str, *, day: date = LAST_DAY
) -> DataFrame:
    """Build each table for ``day``, skipping tables downstream of a failed one."""
    return runs.run_gated_build(
        build_warehouse(spark, data_dir, DateRange.before(day)), day
    )


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    days: DateRange,
    stored: Sequence[Model] = models.MODELS,
) -> Warehouse:
    """Create a warehouse and load the given date range into it."""
    warehouse = Warehouse.over_feeds(
        spark, new_work_path(spark, "warehouse"), data_dir, stored
    )
    warehouse.load(days)
    return warehouse


def _load_incrementally(
    spark: SparkSession,
    data_dir: str,
    model: Model,
    first_day: date | None,
    day: date,
    root: str | None,
) -> DataFrame:
    """Backfill the days before ``day`` in one batch, then load ``day`` and return the table."""
    warehouse = Warehouse.over_feeds(
        spark, root or new_work_path(spark, "table"), data_dir, [model]
    )
    days = DateRange(first_day or min(warehouse.next_day(model), day), day)
    if not days.is_single:
        warehouse.load(DateRange(days.first, day - timedelta(days=1)))
    warehouse.load(DateRange.only(day))
    return warehouse.table(model).read()

"""Tests for shuffle behavior when feeds are treated as large. All customer data is synthetic."""

from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from tallyhouse import session
from tallyhouse.operators import skew
from tallyhouse.sources import tables
from tallyhouse.sources.stored_table import can_write_without_shuffle
from tallyhouse.warehouse import models
from tallyhouse.warehouse.days import DateRange
from tallyhouse.warehouse.store import Warehouse
from tests.small_feeds import (
    SEP_10,
    SEP_11,
    SEP_12,
    make_customer_change,
    make_loan,
    risk,
)
from tests.support import assert_rows, get_executed_plan, rows_of

DAYS = DateRange(SEP_10, SEP_12)
STORED = [model for model in models.MODELS if model is not models.LOAN_AGGREGATES]


@pytest.fixture(scope="module")
def feeds(frame):
    keys = [(day, f"C{number}") for day in DAYS.each() for number in range(50)]
    rows = {
        tables.CUSTOMER_CHANGES: [make_customer_change(*key) for key in keys],
        tables.RISK_DRIVERS: [risk(*key) for key in keys],
        tables.LOANS: [make_loan(*key, 2000.0) for key in keys],
    }
    return {name: frame(tables.SCHEMAS[name], rows[name]).coalesce(2) for name in rows}


@pytest.fixture
def written_plans(monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def test_large_batches_are_written_without_rebalance(
    spark, feeds, tmp_path, monkeypatch, written_plans
):
    monkeypatch.setattr(session, "LARGE_INPUT_BYTES", 0)
    warehouse = Warehouse(spark, tmp_path, feeds, STORED)
    warehouse.load(DAYS)
    assert len(written_plans) == len(STORED)
    assert not [plan for plan in written_plans if "REBALANCE" in plan]
    gold_df = warehouse.table(models.LOANS_WITH_DRIVERS).read()
    assert gold_df.count() == 150
    assert len(gold_df.inputFiles()) < session.estimate_num_tasks(spark, 300) + len(
        DAYS.each()
    )


def test_large_input_loads_and_reruns_match_small_input_results(
    spark, odd_dir, tmp_path, monkeypatch
):
    def build_gold(root_name):
        warehouse = Warehouse.over_feeds(spark, tmp_path / root_name, odd_dir, STORED)
        warehouse.load(DateRange.up_to(SEP_12))
        warehouse.load_table(
            models.LOANS_WITH_DRIVERS, DateRange(date(2022, 9, 1), SEP_11), alone=True
        )
        return warehouse.table(models.LOANS_WITH_DRIVERS).read()

    expected = rows_of(build_gold("small"))
    monkeypatch.setattr(session, "LARGE_INPUT_BYTES", 0)
    assert expected
    assert_rows(build_gold("large"), expected)


def test_daily_loads_do_not_broadcast_loans_or_customers(
    spark, feeds, tmp_path, monkeypatch, written_plans
):
    monkeypatch.setattr(skew, "RECURRING_BROADCAST_BYTES", 0)
    warehouse = Warehouse(spark, tmp_path, feeds, STORED)
    for day in (SEP_10, SEP_11):
        warehouse.load(DateRange.only(day))
    customers_df = warehouse.table(models.CUSTOMERS).read()
    assert not [
        plan
        for plan in (*written_plans, get_executed_plan(customers_df))
        if "Broadcast" in plan
    ]
    assert_rows(customers_df.groupBy("record_date").count(), [(SEP_11, 50)])
    gold_df = warehouse.table(models.LOANS_WITH_DRIVERS).read()
    expected = [(SEP_10, "Female", 50), (SEP_11, "Female", 50)]
    assert_rows(gold_df.groupBy("record_date", "gender").count(), expected)


def test_write_requires_shuffle_when_days_span_all_partitions(spark):
    df = spark.range(0, 1_600, numPartitions=16)
    assert can_write_without_shuffle(df.selectExpr("id DIV 80 AS day"), "day")
    assert not can_write_without_shuffle(df.selectExpr("id % 20 AS day"), "day")


def test_detects_skew_caused_by_join_fanout(spark):
    skewed_df = spark.range(1_000).selectExpr("0 AS id")
    uniform_df = spark.range(1_000)
    assert skew.may_skew_after_join(skewed_df, ["id"], skewed_df, ["id"])
    assert not skew.may_skew_after_join(skewed_df, ["id"], uniform_df, ["id"])


def test_partitioned_join_distributes_hot_key_and_keeps_days_without_row_counts(spark):
    left_df = spark.range(90_000).selectExpr("id DIV 80000 AS day", "0 AS key", "id")
    right_df = spark.range(2).selectExpr("id AS day", "0 AS key")
    joined_df = skew.partitioned_join(left_df, right_df, ["day", "key"], {0: 80_000})
    assert joined_df.columns == left_df.columns
    partition_counts = rows_of(
        joined_df.selectExpr("spark_partition_id()").groupBy(1).count()
    )
    assert sum(count for _, count in partition_counts) == 90_000
    assert len(partition_counts) > session.estimate_num_tasks(spark, 80_000) / 2

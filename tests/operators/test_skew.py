"""Test operators on skewed tables where one key accounts for a third of all rows."""

from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    asc_nulls_last,
    desc_nulls_last,
    lag,
    spark_partition_id,
    struct,
)

from tallyhouse.operators import skew
from tallyhouse.operators.history import with_running_totals
from tallyhouse.operators.neighbours import with_next, with_previous
from tallyhouse.quality.comparison import diff_tables
from tallyhouse.quality.keys import find_orphan_rows
from tallyhouse.sources.tables import LOANS, read_daily_feeds
from tallyhouse.warehouse import models
from tallyhouse.warehouse.batches import BatchBuilder
from tallyhouse.warehouse.days import DateRange
from tests.support import (
    assert_rows,
    assert_values,
    get_executed_plan,
    rows_of,
    settings,
)

# Plan small tables as if they were large, and disable AQE so Spark does not mitigate skew itself.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.enabled": "false",
}


def largest_partition_share(df):
    sizes = [
        size for _, size in df.select(spark_partition_id()).groupBy(1).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with a hot null key that has both duplicate and distinct rows."""
    return spark.range(0, 120_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, NULL, id % 5000) AS key",
        "DATE '2022-01-01' + int(nullif(id % 7, 0)) AS day",
        "if(id % 4 = 0, 1, nullif(xxhash64(id) % 9000, 5)) AS amount",
    )


@pytest.mark.parametrize("group_by", [[], ["key"]])
@pytest.mark.parametrize(("operator", "offset"), [(with_previous, 1), (with_next, -1)])
def test_previous_and_next_match_window_lag_and_lead(
    skewed, operator, offset, group_by
):
    order_by = [asc_nulls_last("day"), desc_nulls_last("amount"), asc_nulls_last("key")]
    result_df = operator(skewed, ["day", desc_nulls_last("amount")], group_by)
    assert len(result_df.inputFiles()) > 1, "the rows were not cut into slices"
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    expected_df = skewed.withColumn(
        result_df.columns[-1], lag(struct("*"), offset).over(window)
    )
    assert diff_tables(result_df, expected_df, count_copies=True).isEmpty()


def test_with_previous_handles_single_row_partitions(spark, frame):
    with settings(spark, LARGE_TABLE_SETTINGS):
        result_df = with_previous(frame("n int", [None, 2, 1, 2]), ["n"])
        assert_rows(
            result_df.select("n", "previous.n"), [(1, None), (2, 1), (2, 2), (None, 2)]
        )


def test_detects_only_hot_keys(skewed):
    is_hot = skew.detect_hot_keys(skewed, ["key"])
    assert_rows(skewed.where(is_hot).groupBy("key").count(), [(None, 40_000)])
    assert skew.detect_hot_keys(skewed.where(~is_hot), ["key"]) is None


@pytest.mark.parametrize("nulls_equal", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_with_left_hot_key_matches_unsalted(
    spark, frame, skewed, how, nulls_equal
):
    right_df = frame("key bigint, note int", [(None, 1), (None, 2), (7, 3), (-1, 4)])
    join_condition = (
        skewed.key.eqNullSafe(right_df.key)
        if nulls_equal
        else skewed.key == right_df.key
    )
    expected_df = skewed.join(right_df, join_condition, how).drop(right_df.key)
    with settings(spark, LARGE_TABLE_SETTINGS):
        salted_df = skew.salted_join(
            skewed, right_df, ["key"], how, nulls_equal=nulls_equal
        )
        assert salted_df.columns == expected_df.columns
        assert diff_tables(salted_df, expected_df, count_copies=True).isEmpty()


def test_hot_key_with_duplicate_rows_is_spread_across_partitions(spark, skewed):
    df = skewed.selectExpr(
        "coalesce(key, -1) AS key",
        "nvl2(key, day, NULL) AS day",
        "nvl2(key, amount, 1) AS amount",
    )
    with settings(spark, LARGE_TABLE_SETTINGS):
        totals_df = with_running_totals(
            df, ["key"], "day", "amount", "so_far", "to_come"
        )
        assert largest_partition_share(totals_df.where("so_far IS NOT NULL")) < 0.2
        assert (
            largest_partition_share(find_orphan_rows(df, "key", df.where("key = 10")))
            < 0.2
        )


def test_hot_key_in_one_input_partition_is_spread_across_partitions(spark):
    clustered_df = spark.range(0, 120_000, numPartitions=3).selectExpr(
        "if(id < 40000, 0, id) AS key", "id AS amount"
    )
    lookup_df = spark.range(120_000).selectExpr("id AS key", "-id AS note")
    with settings(spark, LARGE_TABLE_SETTINGS):
        assert (
            largest_partition_share(skew.salted_join(clustered_df, lookup_df, ["key"]))
            < 0.2
        )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_right_hot_key_is_spread_across_partitions(spark, skewed, how):
    left_df = spark.range(-1, 6000).selectExpr("id AS key")
    right_df = skewed.fillna({"key": -1})
    with settings(spark, LARGE_TABLE_SETTINGS):
        assert (
            largest_partition_share(skew.salted_join(left_df, right_df, ["key"], how))
            < 0.2
        )


@pytest.mark.parametrize("nulls_equal", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_with_right_hot_key_matches_unsalted(
    spark, frame, skewed, how, nulls_equal
):
    left_df = frame("key bigint, _salt int", [(None, 1), (7, 3), (7, 3), (-1, 4)])
    join_condition = (
        left_df.key.eqNullSafe(skewed.key) if nulls_equal else left_df.key == skewed.key
    )
    expected_df = left_df.join(skewed, join_condition, how).drop(skewed.key)
    with settings(spark, LARGE_TABLE_SETTINGS):
        salted_df = skew.salted_join(
            left_df, skewed, ["key"], how, nulls_equal=nulls_equal
        )
        assert salted_df.columns == expected_df.columns
        assert diff_tables(salted_df, expected_df, count_copies=True).isEmpty()


def test_gold_loan_models_salt_hot_customer_key(spark, odd_dir):
    day = date(2022, 9, 12)
    loans_df = spark.range(0, 120_000, numPartitions=16).selectExpr(
        f"DATE '{day}' AS record_date",
        "if(id % 3 = 0, 'CUS00000000001', string(id)) AS customer_id",
        "12 AS payment_period",
        "double(id % 2000) AS loan_amount",
        "'USD' AS currency_type",
        "'Web' AS evaluation_channel",
        "0.1D AS interest_rate",
    )
    feeds = read_daily_feeds(spark, odd_dir) | {LOANS: loans_df}
    batch_builder = BatchBuilder(DateRange.only(day), feeds, tables={})
    for model in (models.LOANS_WITH_DRIVERS, models.LOAN_AGGREGATES):
        unsalted_rows = rows_of(batch_builder.of(model))
        with settings(spark, LARGE_TABLE_SETTINGS):
            salted_df = batch_builder.of(model)
            assert "_salt" in get_executed_plan(salted_df)
            assert_rows(salted_df, unsalted_rows)


def test_repeat_rows_numbers_copies_consecutively_across_blocks(frame):
    num_copies = 2 * skew.SMALL_GROUP_ROWS + 1
    counts_df = frame("id int, copies bigint", [(1, 0), (2, 1), (3, num_copies)])
    repeated_df = skew.repeat_rows(counts_df, "copies", "number")
    assert_values(
        repeated_df.where("id = 3").select("number"), range(1, num_copies + 1)
    )
    assert_rows(repeated_df.where("id < 3"), [(2, 1)])

"""Tests for key, value set and measure checks on a single table."""

import pytest

from tallyhouse.quality import keys, measures, rows, values
from tallyhouse.quality.bounds import above, at_least, at_most, between, exactly
from tallyhouse.quality.measures import MeasureRule
from tests.support import assert_rows, assert_values, settings


@pytest.fixture(scope="module")
def sales(frame):
    return frame(
        "shop int, item string, price int",
        [
            *[(1, "tea", 2)] * 2,
            (1, "Tea", 8),
            *[(2, None, 5)] * 2,
            *[(None, None, None)] * 2,
        ],
    )


def test_finds_duplicate_keys_under_each_null_policy(sales):
    key_columns = ["shop", "item"]
    assert_rows(
        keys.find_duplicate_keys(sales, key_columns),
        [(1, "tea", 2), (2, None, 2), (None, None, 2)],
    )
    assert_rows(
        keys.find_duplicate_keys(sales, key_columns, rows.ALL_MISSING),
        [(1, "tea", 2), (2, None, 2)],
    )
    assert_rows(
        keys.find_duplicate_keys(sales, key_columns, rows.ANY_MISSING), [(1, "tea", 2)]
    )
    with pytest.raises(ValueError, match="at least one column"):
        keys.find_duplicate_keys(sales, [])


def test_high_cardinality_keys_are_distributed_when_shuffle_partitions_is_one(spark):
    df = spark.range(2_000_000).selectExpr(
        "if(id < 1300000, id % 1299000, NULL) AS `the.key`"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        duplicates_df = keys.find_duplicate_keys(df, ["the.key"])
        duplicate_rows = duplicates_df.selectExpr(
            "*", "spark_partition_id() AS task"
        ).collect()
    assert duplicates_df.columns == ["the.key", "row_count"]
    assert len(duplicate_rows) == 1_001
    assert {row[:2] for row in duplicate_rows} == {
        (None, 700_000),
        *((key, 2) for key in range(1_000)),
    }
    assert len({row.task for row in duplicate_rows}) >= 4


def test_orphans_are_rows_with_unmatched_non_null_key(frame, sales):
    shops_df = frame("id int", [1, 1, None])
    assert_rows(
        keys.find_orphan_rows(sales, "shop", shops_df, "id"), [(2, None, 5)] * 2
    )


def test_value_sets(sales):
    assert_values(values.unexpected_values(sales, "item", ["tea"]), ["Tea", None])
    assert_values(
        values.unexpected_values(sales, "item", ["tea"], null_passes=True), ["Tea"]
    )
    assert_values(values.forbidden_values(sales, "item", ["tea", "gin"]), ["tea"])
    assert_values(values.missing_values(sales.limit(0), "item", ["tea"]), ["tea"])
    assert_rows(
        values.find_value_set_mismatches(sales, "price", [2, 5, 7]),
        [(8, "unexpected"), (None, "unexpected"), (7, "missing")],
    )


def test_common_value_check_applies_only_to_given_rank(sales):
    assert_rows(values.common_value_outside(sales, "shop", [1]), [])
    assert_rows(
        values.common_value_outside(sales, "shop", [1], rank=2), [(2, 2, 2, False)]
    )


def test_finds_inconsistent_casing(sales):
    assert_rows(values.find_inconsistent_casing(sales, "item"), [("tea", 2)])


def test_report_includes_multiple_measures(sales):
    rules = {
        "rows": MeasureRule(measures.row_count(), exactly(7)),
        "items": MeasureRule(measures.distinct_count("item"), above(2)),
        "about": MeasureRule(
            measures.distinct_count("item", approximate=True), exactly(2)
        ),
        "unique": MeasureRule(measures.unique_share("price"), between(0.5, 1)),
        "filled": MeasureRule(measures.filled_share("price"), at_least(0.9)),
        "total": MeasureRule(measures.sum_columns("shop", "price"), exactly(29)),
    }
    assert_rows(
        measures.build_measure_report(sales, rules),
        [
            ("rows", 7.0, True),
            ("items", 2.0, False),
            ("about", 2.0, True),
            ("unique", 0.6, True),
            ("filled", 5 / 7, False),
            ("total", 29.0, True),
        ],
    )


def test_group_with_null_measure_passes(sales):
    assert_rows(MeasureRule("avg(price)", above(4))(sales, ["shop"]), [(1, 4.0)])
    assert_rows(
        MeasureRule(measures.filled_share("price"), exactly(1))(sales.limit(0)), []
    )


def test_finds_constant_and_all_null_columns(sales):
    assert_rows(measures.not_constant("price")(sales, ["shop"]), [(2, False)])
    assert_rows(measures.has_values("price")(sales, ["shop"]), [(None, 0)])


def test_median_out_of_range(sales):
    violations_df = measures.quantile_outside(
        sales, "price", at_most(4), group_by=["shop"]
    )
    assert_rows(violations_df, [(2, 50, 5.0, False)])

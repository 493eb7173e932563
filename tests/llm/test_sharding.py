from collections import defaultdict
from datetime import date
from itertools import pairwise, product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number

from tallyhouse.llm.ordering import with_row_index, with_running_total
from tallyhouse.llm.sharding import assign_shards, hilbert_index, write_shards
from tallyhouse.sources.workspace import scratch
from tests.support import assert_rows, get_executed_plan, rows_of, settings

NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def assert_balanced_ordered_shards(sharded_df, num_shards):
    assignments = sorted(rows_of(sharded_df.select("shard", "slot", "curve_index")))
    slots_by_shard = defaultdict(list)
    for shard, slot, _ in assignments:
        slots_by_shard[shard].append(slot)
    sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert sum(sizes) == len(assignments) and max(sizes) - min(sizes) <= 1
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert all(previous[2] <= current[2] for previous, current in pairwise(assignments))


@pytest.mark.parametrize(("width", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(frame, width, bits):
    axes = list("abcde"[:width])
    grid = frame(
        ", ".join(f"{axis} int" for axis in axes), product(range(2**bits), repeat=width)
    )
    ordered_cells = sorted(
        rows_of(grid.select(hilbert_index([col(axis) for axis in axes], bits), *axes))
    )
    assert [index for index, *_ in ordered_cells] == list(range(2 ** (width * bits)))
    for (_, *cell), (_, *next_cell) in pairwise(ordered_cells):
        assert sum(abs(a - b) for a, b in zip(cell, next_cell)) == 1


def test_shards_support_data_skipping_on_every_dimension(spark, tmp_path):
    df = spark.range(8_003).selectExpr(
        "id",
        "md5(string(id)) AS a",
        "exp(pmod(hash(id), 999) / 50) AS b",
        "xxhash64(id) AS c",
    )
    sharded_df = assign_shards(df, ["a", "b", "c"], 8, ["id"])
    assert_balanced_ordered_shards(sharded_df, 8)
    assert not any(
        node in get_executed_plan(sharded_df) for node in ("Python", "Arrow", "Pandas")
    )

    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=125)
    files = [
        pq.read_table(path).to_pydict()
        for path in tmp_path.glob("shards/shard=*/*.parquet")
    ]
    assert sorted(id_ for file in files for id_ in file["id"]) == list(range(8_003))
    for column, filter_value in {"a": "3", "b": 100, "c": 2**61}.items():
        files_to_scan = [
            file
            for file in files
            if min(file[column]) <= filter_value <= max(file[column])
        ]
        assert len(files_to_scan) < 0.5 * len(files)


def test_shards_stay_balanced_when_a_third_of_rows_are_identical(spark):
    df = spark.range(3_001).selectExpr(
        "nullif(id % 3, 0) AS a", "if(id % 3 = 0, 0, id) AS b"
    )
    with settings(spark, NO_PARTITION_COALESCING):
        assert_balanced_ordered_shards(assign_shards(df, ["a", "b"], 7), 7)


def test_handles_nulls_duplicates_column_name_collisions_and_small_inputs(frame):
    schema = "`a.b` double, value date, text string, shard string, _curve int"
    rows = [(None,) * 5, (float("nan"), date(2020, 1, 1), "x" * 900_000, "mine", 7)] * 2
    rows.append((-0.0, date(2021, 1, 1), "", None, 1))
    sharded_df = assign_shards(frame(schema, rows), ["a.b", "value"], 8)
    assert sharded_df.columns == [
        "a.b",
        "value",
        "text",
        "shard",
        "_curve",
        "curve_index",
        "slot",
    ]
    assert_rows(
        sharded_df.select("value", "text", "_curve"), [(r[1], r[2], r[4]) for r in rows]
    )
    assert_balanced_ordered_shards(sharded_df, 8)
    assert assign_shards(frame(schema, []), ["value"], 8).isEmpty()


def test_row_indices_and_running_totals_match_window_functions(spark):
    df = spark.range(5_000).selectExpr(
        "id",
        "if(id % 2 = 0, NULL, id % 41) AS key",
        "id % 7 AS amount",
        "hash(id) AS draw",
    )
    order_by = ["draw", "id"]
    with settings(spark, NO_PARTITION_COALESCING), scratch(spark, "test") as store:
        expected_indices = df.withColumn(
            "n", row_number().over(Window.orderBy(*order_by)) - 1
        )
        assert_rows(with_row_index(df, order_by, "n", store), rows_of(expected_indices))
        expected_totals = df.withColumn(
            "n", F.sum("amount").over(Window.partitionBy("key").orderBy(*order_by))
        )
        assert_rows(
            with_running_total(df, order_by, "amount", "n", store, "key"),
            rows_of(expected_totals),
        )


@pytest.mark.parametrize("slices", [1, 8])
def test_running_totals_join_each_row_to_a_single_partition_offset(spark, slices):
    df = spark.range(600).selectExpr("id", "id % 2 AS key", "1L AS amount")
    spark_conf = NO_PARTITION_COALESCING | {"spark.sql.shuffle.partitions": str(slices)}
    with settings(spark, spark_conf), scratch(spark, "test") as store:
        totals = with_running_total(df, ["id"], "amount", "n", store, "key")
        assert get_executed_plan(totals).count("BroadcastHashJoin [_slice") == 1
        assert_rows(totals, [(n, n % 2, 1, n // 2 + 1) for n in range(600)])


def test_preserves_columns_with_duplicate_names(frame):
    df = frame("length int", [9, 5]).selectExpr("*", "1 AS x", "'two' AS x")
    sharded_df = assign_shards(df, ["length"], 2).drop("curve_index")
    assert sharded_df.columns == ["length", "x", "x", "shard", "slot"]
    assert sorted(map(tuple, sharded_df.collect())) == [
        (5, 1, "two", 0, 0),
        (9, 1, "two", 1, 0),
    ]

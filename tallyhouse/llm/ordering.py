"""Ranks and running totals over a whole table or large group, without a single-partition window.

Rows are range-partitioned and sorted. Each partition is indexed or summed independently, then
offset by the total of the preceding partitions, taken from a table with one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    when,
)

from tallyhouse.functions.columns import unique_column_name
from tallyhouse.sources.workspace import Materializer

SortKeys = Sequence[Column | str]

# monotonically_increasing_id() uses this many low bits for the row offset; the partition id is above.
ROW_OFFSET_BITS = 33


def extract_partition_id(row_id_col: str) -> Column:
    """Extract the partition id from a ``monotonically_increasing_id()`` column."""
    return shiftright(row_id_col, ROW_OFFSET_BITS).cast("int")


def with_row_index(
    df: DataFrame, sort_keys: SortKeys, output_col: str, store: Materializer
) -> DataFrame:
    """Add a consecutive, zero-based row index ordered by ``sort_keys``."""
    row_id_col = unique_column_name("_number", df)
    partitioned = _range_partition_and_sort(df, sort_keys, row_id_col, store)
    partition_sizes = partitioned.groupBy(
        extract_partition_id(row_id_col).alias("slice")
    ).count()
    preceding_window = Window.orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = partition_sizes.select("slice", F.sum("count").over(preceding_window))

    partition_col = unique_column_name("_slice", df)
    offset_col = unique_column_name("_before", df)
    return (
        partitioned.join(
            broadcast(offsets.toDF(partition_col, offset_col)),
            extract_partition_id(row_id_col) == col(partition_col),
        )
        .withColumn(
            output_col, coalesce(offset_col, lit(0)) + _extract_row_offset(row_id_col)
        )
        .drop(row_id_col, partition_col, offset_col)
    )


def with_running_total(
    df: DataFrame,
    sort_keys: SortKeys,
    value_col: str,
    output_col: str,
    store: Materializer,
    group: str | None = None,
) -> DataFrame:
    """Add the cumulative sum of ``value_col`` within each ``group``, including the current row.

    Null is treated as a regular group. Only a partition's first group can start in an earlier
    partition, so each partition needs exactly one carry-over value, regardless of the group count.
    """
    group_cols = [group] if group else []
    row_id_col, partition_col, carry_col = (
        unique_column_name(name, df) for name in ("_number", "_slice", "_carry")
    )
    materialized = _range_partition_and_sort(
        df, [*group_cols, *sort_keys], row_id_col, store
    )
    partitioned = materialized.withColumn(
        partition_col, extract_partition_id(row_id_col)
    )

    subtotals = partitioned.groupBy(partition_col, *group_cols).agg(
        F.sum(value_col).alias(value_col), F.min(row_id_col).alias(row_id_col)
    )
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(partition_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_partition_start = _extract_row_offset(row_id_col) == 0
    preceding_total = coalesce(F.sum(value_col).over(preceding_window), lit(0))
    carries = (
        subtotals.withColumn(carry_col, preceding_total)
        .where(is_partition_start)
        .select(partition_col, carry_col)
    )

    running_window = Window.partitionBy(partition_col, *group_cols).orderBy(row_id_col)
    carry_in = when(is_partition_start, col(carry_col)).otherwise(0)
    return (
        partitioned.join(broadcast(carries), partition_col)
        .repartitionById(max(len(materialized.inputFiles()), 1), partition_col)
        .withColumn(output_col, F.sum(col(value_col) + carry_in).over(running_window))
        .drop(row_id_col, partition_col, carry_col)
    )


def _extract_row_offset(row_id_col: str) -> Column:
    return col(row_id_col) % (1 << ROW_OFFSET_BITS)


def _range_partition_and_sort(
    df: DataFrame, sort_keys: SortKeys, row_id_col: str, store: Materializer
) -> DataFrame:
    """Range-partition and sort ``df``, then assign monotonically increasing row ids.

    Range boundaries are sampled, so the result is materialized to give all readers the same
    partitions. Ties are broken by input partition id, which lets equal keys span partitions.
    """
    keys = [*sort_keys, row_id_col]
    partitioned = df.withColumn(row_id_col, spark_partition_id()).repartitionByRange(
        *keys
    )
    sorted_df = partitioned.sortWithinPartitions(*keys)
    return store(
        sorted_df.withColumn(row_id_col, monotonically_increasing_id()), keep_order=True
    )

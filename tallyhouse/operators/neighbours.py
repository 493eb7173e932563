"""Parallel ``lag`` and ``lead`` for ungrouped tables and skewed groups.

A window processes each group in a single task, which works for normal-sized groups. Hot groups and
ungrouped tables are range-partitioned and sorted instead, and each partition receives a copy of
the boundary row from the adjacent partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    expr,
    lag,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from tallyhouse.operators.skew import detect_hot_keys, repeat_rows
from tallyhouse.sources.workspace import materialize

SortKey = str | Column


def with_previous(
    rows: DataFrame, order_by: Sequence[SortKey], group_by: Sequence[str] = ()
) -> DataFrame:
    """Add a ``previous`` struct with the preceding row in the group, or null for the first row.

    Column names in ``order_by`` sort ascending with nulls last. Ties are broken by the remaining
    columns, so the result does not depend on input order. All columns are shuffled, so select only
    the ones you need beforehand.
    """
    return _with_neighbour(rows, order_by, group_by, "previous", steps_back=1)


def with_next(
    rows: DataFrame, order_by: Sequence[SortKey], group_by: Sequence[str] = ()
) -> DataFrame:
    """Add a ``next`` struct with the following row in the group, or null for the last row."""
    return _with_neighbour(rows, order_by, group_by, "next", steps_back=-1)


def _with_neighbour(
    rows: DataFrame,
    order_by: Sequence[SortKey],
    group_by: Sequence[str],
    output_col: str,
    steps_back: int,
) -> DataFrame:
    used_cols = {*group_by, *(key for key in order_by if isinstance(key, str))}
    sort_keys = [
        *order_by,
        *(column for column in rows.columns if column not in used_cols),
    ]
    order = [asc_nulls_last(key) if isinstance(key, str) else key for key in sort_keys]
    if not group_by:
        return _with_neighbour_across_partitions(
            rows, order, group_by, output_col, steps_back
        )

    window = Window.partitionBy(*group_by).orderBy(*order)
    neighbour = lag(struct(*rows.columns), steps_back).over(window)
    is_hot = detect_hot_keys(rows, group_by)
    if is_hot is None:
        return rows.withColumn(output_col, neighbour)
    hot_df = _with_neighbour_across_partitions(
        rows.where(is_hot), order, group_by, output_col, steps_back
    )
    return rows.where(~is_hot).withColumn(output_col, neighbour).unionByName(hot_df)


def _with_neighbour_across_partitions(
    rows: DataFrame,
    order: list[Column],
    group_by: Sequence[str],
    output_col: str,
    steps_back: int,
) -> DataFrame:
    columns = rows.columns
    row_struct = struct(*columns)

    # Range partitioning cannot split duplicates, so collapse them into one row with a count.
    # Range bounds are sampled, so materialize to give both consumers the same partitions.
    partitioned_df = materialize(
        rows.groupBy(*columns)
        .agg(expr("count(*) AS _copies"))
        .repartitionByRange(*group_by, *order)
        .sortWithinPartitions(*group_by, *order)
        .withColumns(
            {"_slice": spark_partition_id(), "_place": monotonically_increasing_id()}
        ),
        "sorted-slices",
    )

    # Copy each boundary row to the adjacent partition. _copies = 0 excludes it from the output.
    boundary_rows = (
        partitioned_df.groupBy("_slice")
        .agg(
            max_by(struct(*columns, "_place"), col("_place") * steps_back).alias("edge")
        )
        .select(
            "edge.*",
            lead("_slice", steps_back).over(Window.orderBy("_slice")).alias("_to"),
        )
        .where("_to IS NOT NULL")
        .withColumnRenamed("_to", "_slice")
        .withColumn("_copies", lit(0))
    )

    # Repartition by ID to give each range its own task; hashing could send several to one task.
    # Among duplicates, one gets the adjacent distinct row and the rest get another duplicate.
    window = Window.partitionBy("_slice", *group_by).orderBy("_place")
    pairs = (
        partitioned_df.unionByName(boundary_rows)
        .repartitionById(max(len(partitioned_df.inputFiles()), 1), "_slice")
        .withColumns(
            {"_itself": row_struct, "_other": lag(row_struct, steps_back).over(window)}
        )
        .where("_copies > 0")
        .select(
            *columns,
            expr(
                f"stack(2, _other, 1L, _itself, _copies - 1) AS ({output_col}, _times)"
            ),
        )
    )
    return repeat_rows(pairs, "_times")

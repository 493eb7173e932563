"""Count row occurrences in high-cardinality data.

When most rows are distinct, a plain aggregation holds all of a task's rows in memory on both sides
of the shuffle, and the number of tasks does not scale with the table size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, DataType, StringType

from tallyhouse.operators.reshape import union_all
from tallyhouse.operators.skew import PROBE_SHARE
from tallyhouse.session import ROWS_PER_TASK, is_large, estimate_num_tasks


def count_row_occurrences(df: DataFrame, count_col: str) -> DataFrame:
    """Return each distinct row with its occurrence count in ``count_col``. Nulls compare equal."""
    key = [f"_{index}" for index in range(len(df.columns))]
    counts = [
        part.groupBy(*key).count() for part in _partition_for_counting(df.toDF(*key))
    ]
    return union_all(counts).toDF(*df.columns, count_col)


def _partition_for_counting(df: DataFrame) -> list[DataFrame]:
    """Split the input to limit distinct rows per task, keeping duplicates in the same DataFrame.

    Rows are repartitioned based on the estimated row count. Hot keys are not repartitioned, so each
    task can pre-aggregate them locally. Sampling errors do not affect the resulting counts.
    """
    if df.isStreaming or not is_large(df):
        return [df]
    hash_cols = [
        column.name for column in df.schema if _is_hash_consistent(column.dataType)
    ]
    row_hash = xxhash64(lit(0), *hash_cols)
    sample_counts = (
        df.sample(PROBE_SHARE, seed=1).groupBy(row_hash.alias("key")).count()
    )
    estimated_rows, estimated_distinct, hot_hashes = sample_counts.agg(
        F.sum("count") / PROBE_SHARE,
        count("*") + count_if(col("count") == 1) / PROBE_SHARE,
        collect_list(when(col("count") > ROWS_PER_TASK * PROBE_SHARE, col("key"))),
    ).first()
    if estimated_distinct <= ROWS_PER_TASK:
        return [df]
    is_hot = row_hash.isin(hot_hashes) if hot_hashes else lit(False)
    repartitioned_df = df.where(~is_hot).repartition(
        estimate_num_tasks(df.sparkSession, int(estimated_rows)), *df.columns
    )
    return [repartitioned_df, df.where(is_hot)]


def _is_hash_consistent(data_type: DataType) -> bool:
    """Return whether equal values of this type are guaranteed to have equal hashes.

    This does not hold for collated strings or for complex types that may contain them.
    """
    return (
        data_type == StringType()
        if isinstance(data_type, StringType)
        else isinstance(data_type, AtomicType)
    )

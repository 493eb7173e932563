"""Descriptive statistics: column profiles, histograms, quantiles, distinct counts and sampling."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    get,
    hll_sketch_agg,
    lit,
    percentile_approx,
    posexplode,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType, StringType, StructField

from tallyhouse.functions.columns import Expression, as_column, quoted
from tallyhouse.functions.numbers import equal_width_bucket
from tallyhouse.operators.reshape import union_all, union_tables
from tallyhouse.operators.skew import lookup_join, repeat_rows
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.workspace import materialize

# 2**15 HyperLogLog registers give distinct counts a standard error of about 0.6%.
SKETCH_BITS = 15

_VALUE_RANGES_PER_TASK = 8


def profile(df: DataFrame) -> DataFrame:
    """Return one row per column with exact counts, numeric statistics and string lengths."""
    metrics_df = df.selectExpr(
        f"array({', '.join(map(_column_metrics_sql, df.schema))}) AS measures"
    )
    return metrics_df.selectExpr("posexplode(measures)").select(
        get(lit(df.columns), "pos").alias("column_name"),
        "col.counts.*",
        get(_distinct_counts(df), "pos").alias("distinct_count"),
        "col.by_type.*",
    )


def _distinct_counts(df: DataFrame) -> Column:
    """Return an array with each column's count of distinct non-null values.

    Each column is scanned and deduplicated separately. Multiple ``count(DISTINCT)`` expressions in
    one aggregation would instead replicate every full-width row once per column.
    """
    distinct_df = union_all(
        df.select(name)
        .where(f"{name} IS NOT NULL")
        .distinct()
        .selectExpr(f"{index} AS place")
        for index, name in enumerate(map(quoted, df.columns))
    )
    counts_sql = ", ".join(
        f"count_if(place = {index})" for index in range(len(df.columns))
    )
    return distinct_df.selectExpr(f"array({counts_sql})").scalar()


def _column_metrics_sql(column: StructField) -> str:
    name = quoted(column.name)
    numeric_sql = (
        f"double({name if isinstance(column.dataType, NumericType) else 'NULL'})"
    )
    is_string = isinstance(column.dataType, StringType)
    length_sql = f"length({name})" if is_string else "int(NULL)"
    empty_count_sql = f"count_if({name} = '')" if is_string else "bigint(NULL)"
    return f"""struct(
        struct(count(*) AS row_count, count(*) - count({name}) AS null_count) AS counts,
        struct(min({numeric_sql}) AS min_value, max({numeric_sql}) AS max_value,
               avg({numeric_sql}) AS mean_value, stddev({numeric_sql}) AS stddev_value,
               {empty_count_sql} AS empty_count,
               min({length_sql}) AS min_length, max({length_sql}) AS max_length) AS by_type)"""


def histogram(
    df: DataFrame,
    value: Expression,
    low: float,
    high: float,
    num_buckets: int,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return the ``row_count`` and within-group ``share`` per group and equal-width ``bucket``."""
    bucket = equal_width_bucket(value, low, high, num_buckets).alias("bucket")
    counts_df = df.groupBy(*group_by, bucket).agg(count("*").alias("row_count"))
    group_size = F.sum("row_count").over(Window.partitionBy(*group_by))
    return counts_df.withColumn("share", col("row_count") / group_size)


def exact_quantiles(
    df: DataFrame,
    value: Expression,
    percentiles: Sequence[float],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Compute the exact, linearly interpolated ``quantile`` for each group and ``percent``.

    The quantile is null for groups with no non-null values.

    Spark's ``percentile`` buffers all of a group's values in one task's memory. This function
    instead splits the values into range buckets of similar size, uses the bucket counts to locate
    the target ranks, and sorts only the distinct values in the buckets that contain them.
    """
    values_df = _with_range_bucket(
        df.select(*group_by, as_column(value).cast("double").alias("_value"))
    )
    range_key = [*group_by, "_range"]
    targets_df = materialize(
        _locate_quantiles(values_df, percentiles, group_by), "quantile-ranges"
    )
    ranked_df = (
        lookup_join(values_df, targets_df, range_key, "left_semi", nulls_equal=True)
        .groupBy(*range_key, "_value")
        .agg(count("*").alias("_copies"))
        .withColumn(
            "_end",
            F.sum("_copies").over(Window.partitionBy(*range_key).orderBy("_value")),
        )
    )
    contains_rank = expr("_skip BETWEEN _end - _copies AND _end - 1")
    interpolated = expr(
        "if(_low = _high, _low, _low + (_high - _low) * _weight) AS quantile"
    )
    return (
        lookup_join(
            ranked_df, targets_df, range_key, nulls_equal=True, condition=contains_rank
        )
        .groupBy(*group_by, "percent", "_weight")
        .agg(
            expr("min_by(_value, _upper) AS _low"),
            expr("max_by(_value, _upper) AS _high"),
        )
        .select(*group_by, "percent", interpolated)
    )


def _locate_quantiles(
    values: DataFrame, percentiles: Sequence[float], group_by: Sequence[str]
) -> DataFrame:
    """Locate the lower and upper interpolation bounds for each group and percentile.

    Each bound is identified by its bucket (``_range``) and its offset within it (``_skip``).
    ``_weight`` is the interpolation weight of the ``_upper`` bound.
    """
    window = Window.partitionBy(*group_by)
    return (
        values.groupBy(*group_by, "_range")
        .agg(count("_value").alias("_size"))
        .withColumn("_total", F.sum("_size").over(window))
        .withColumn(
            "_before", F.sum("_size").over(window.orderBy("_range")) - col("_size")
        )
        .withColumn("percent", explode(lit(list(dict.fromkeys(percentiles)))))
        .withColumn("_spot", expr("greatest(_total - 1, 0) * double(percent) / 100"))
        .selectExpr(
            "*", "stack(2, false, floor(_spot), true, ceil(_spot)) AS (_upper, _place)"
        )
        .selectExpr("*", "_spot % 1 AS _weight", "_place - _before AS _skip")
        .where("_total = 0 OR _skip BETWEEN 0 AND _size - 1")
        .select(*group_by, "_range", "percent", "_upper", "_weight", "_skip")
    )


def _with_range_bucket(values: DataFrame) -> DataFrame:
    """Add ``_range``, a bucket index ordered by ``_value``. Inexact splits only affect balance."""
    num_buckets = _VALUE_RANGES_PER_TASK * get_shuffle_partitions(values.sparkSession)
    bounds = values.approxQuantile(
        "_value", [i / num_buckets for i in range(1, num_buckets)], 0.25 / num_buckets
    )
    splits = sorted({-math.inf, 0.0, *bounds, math.inf})
    bucketizer = Bucketizer(
        splits=splits, inputCol="_value", outputCol="_range", handleInvalid="keep"
    )
    return bucketizer.transform(values).withColumn("_range", col("_range").cast("int"))


def estimate_quantiles(
    df: DataFrame,
    value: Expression,
    percentiles: Sequence[float],
    group_by: Sequence[str] = (),
    accuracy: int = 10_000,
) -> DataFrame:
    """Return a quantile ``estimate`` and the exact ``value_count`` per group and ``percent``.

    Both are computed in a single scan. The estimate is a value from the group with a rank error of
    at most ``value_count / accuracy``.
    """
    column = as_column(value)
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates_df = df.groupBy(*group_by).agg(
        count(column).alias("value_count"),
        percentile_approx(column, probabilities, accuracy).alias("_estimates"),
    )
    exploded_df = estimates_df.select(
        "*", posexplode(lit(list(percentiles))).alias("_at", "percent")
    )
    estimate = get("_estimates", "_at").alias("estimate")
    return exploded_df.select(*group_by, "percent", "value_count", estimate)


def estimate_distinct(
    df: DataFrame, value: Expression, levels: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the exact ``row_count`` and a non-null distinct count ``estimate`` at each level.

    ``levels`` maps a name, returned as ``level``, to its grouping columns. HyperLogLog sketches are
    built once at the finest grain and merged for coarser levels.
    """
    column = as_column(value)
    group_cols = list(
        dict.fromkeys(name for level_cols in levels.values() for name in level_cols)
    )
    # Hash first to support any data type and to count empty strings, which the sketch would skip.
    value_hash = when(column.isNotNull(), xxhash64(column))
    sketches_df = df.groupBy(*group_cols).agg(
        count("*").alias("_rows"),
        hll_sketch_agg(value_hash, SKETCH_BITS).alias("_sketch"),
    )
    level_dfs = {
        level: sketches_df.groupBy(*level_cols).agg(
            expr("coalesce(sum(_rows), 0) AS row_count"),
            expr("hll_sketch_estimate(hll_union_agg(_sketch)) AS estimate"),
        )
        for level, level_cols in levels.items()
    }
    return union_tables(level_dfs, "level").select(
        "level", *group_cols, "row_count", "estimate"
    )


def deterministic_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample each row with probability ``fraction``, treating duplicate rows independently.

    ``DataFrame.sample`` returns different rows when the file layout or cluster size changes. This
    function hashes the seed, the row's values and its index among its duplicates, so the result
    does not depend on partitioning.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("the fraction must be from 0 to 1")
    # The hash skips nulls, so prefix each value with a null indicator.
    hash_inputs = ", ".join(
        f"isnull({name}), {name}" for name in map(quoted, df.columns)
    )

    def build_predicate(copy_index: str) -> str:
        top_bits = (
            f"shiftrightunsigned(xxhash64({seed}L, {hash_inputs}, {copy_index}), 11)"
        )
        return f"{top_bits} < {int(fraction * 2**53)}"

    counts_df = df.groupBy(*df.columns).agg(expr("count(*) AS _copies"))
    candidates_df = counts_df.where(f"_copies > 1 OR {build_predicate('1L')}")
    return (
        repeat_rows(candidates_df, "_copies", "_number")
        .where(build_predicate("_number"))
        .drop("_number")
    )

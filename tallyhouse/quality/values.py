"""Checks on a column's distinct values."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    collect_set,
    count,
    explode,
    flatten,
    isnotnull,
    lit,
    when,
)
from pyspark.sql.types import ArrayType

from tallyhouse.functions.text import lower_locale_independent
from tallyhouse.operators.reshape import top_values
from tallyhouse.quality.rows import in_set, null_safe_isin, not_in_set


def unexpected_values(
    table: DataFrame,
    column: str,
    values: Sequence[Any],
    group_by: Sequence[str] = (),
    null_passes: bool = False,
) -> DataFrame:
    """Return distinct values not in ``values`` per group, including null unless ``null_passes``."""
    return (
        in_set(column, values, null_passes)(table).select(*group_by, column).distinct()
    )


def forbidden_values(table: DataFrame, column: str, values: Sequence[Any]) -> DataFrame:
    """Return the forbidden ``values`` that occur in the column."""
    return not_in_set(column, values)(table).select(column).distinct()


def missing_values(
    table: DataFrame, column: str, values: Sequence[Any], group_by: Sequence[str] = ()
) -> DataFrame:
    """Return the expected ``values`` that are missing from each group."""
    expected = lit(list(values)).cast(
        ArrayType(table.select(column).schema[0].dataType)
    )
    # Collect only expected values, so each group's array is bounded by the size of the set.
    # Wrap each value in an array because collect_set drops nulls.
    wrapped = when(null_safe_isin(col(column), values), array(column))
    observed = flatten(collect_set(wrapped))
    missing_df = table.groupBy(*group_by).agg(
        array_except(expected, observed).alias("_absent")
    )
    return missing_df.select(*group_by, explode("_absent").alias(column))


def find_value_set_mismatches(
    table: DataFrame, column: str, values: Sequence[Any], group_by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``unexpected`` and ``missing`` values per group, labelled in ``problem``."""
    unexpected_df = unexpected_values(table, column, values, group_by)
    missing_df = missing_values(table, column, values, group_by)
    return unexpected_df.withColumn("problem", lit("unexpected")).unionByName(
        missing_df.withColumn("problem", lit("missing"))
    )


def build_common_value_report(
    table: DataFrame, column: str, values: Sequence[Any], top_n: int
) -> DataFrame:
    """Return the ``top_n`` most frequent values, flagged as ``passed`` if null or in ``values``."""
    passed = null_safe_isin(col(column), [*values, None])
    return top_values(table, column, top_n).withColumn("passed", passed)


def common_value_outside(
    table: DataFrame, column: str, values: Sequence[Any], rank: int = 1
) -> DataFrame:
    """Return the value at the given frequency ``rank`` if it is not in ``values``."""
    report_df = build_common_value_report(table, column, values, rank)
    return report_df.where(f"value_rank = {rank} AND NOT passed")


def find_inconsistent_casing(
    table: DataFrame, column: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return each ``lower_value`` that has multiple case variants, counted in ``spellings``."""
    return (
        table.where(isnotnull(column))
        .select(*group_by, column)
        .distinct()
        .groupBy(*group_by, lower_locale_independent(col(column)).alias("lower_value"))
        .agg(count("*").alias("spellings"))
        .where("spellings > 1")
    )

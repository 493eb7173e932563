"""Rules on aggregates: counts, min/max, sums, means, dispersion, ratios and quantiles.

A measure is any aggregate column. Spark's ``min``, ``max``, ``sum``, ``avg`` and ``stddev`` can be
used directly; this module adds the rest. A null measure passes. Grouping keys may be columns or
expressions.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lit,
    try_divide,
    when,
)

from tallyhouse.functions.columns import (
    Expression,
    as_column,
    alias_columns,
    quoted,
    resolve_columns,
    sql_string_literal,
    with_computed_columns,
)
from tallyhouse.operators.statistics import exact_quantiles
from tallyhouse.quality.bounds import Bounds, at_least, exactly


@dataclass(frozen=True, eq=False)
class MeasureRule:
    """A rule requiring an aggregate ``measure`` to be within ``bounds``."""

    measure: Expression
    bounds: Bounds

    def __call__(
        self,
        table: DataFrame,
        group_by: Sequence[Expression] = (),
        show: Mapping[str, Expression] | None = None,
    ) -> DataFrame:
        """Return groups whose ``observed`` measure is out of bounds.

        Without ``group_by`` the whole table is one group. ``show`` adds named aggregates that help
        diagnose a failure.
        """
        grouped = table.groupBy(*resolve_columns(table, group_by))
        agg_df = grouped.agg(*alias_columns({**(show or {}), "observed": self.measure}))
        return agg_df.where(~self.passes(col("observed")))

    def passes(self, observed: Column) -> Column:
        return coalesce(self.bounds.hold(observed), lit(True))


def row_count() -> Column:
    return count("*")


def distinct_count(column: Expression, approximate: bool = False) -> Column:
    """Count distinct non-null values. An approximate count avoids shuffling the values."""
    value = as_column(column)
    return (
        approx_count_distinct(value, rsd=0.02) if approximate else count_distinct(value)
    )


def unique_share(column: Expression) -> Column:
    """Return the ratio of distinct to non-null values: 1 if all unique, null if there are none."""
    return try_divide(distinct_count(column), count(as_column(column)))


def filled_share(column: Expression) -> Column:
    """Return the fraction of rows with a non-null value, or null if there are no rows."""
    return try_divide(count(as_column(column)), row_count())


def sum_columns(*columns: Expression) -> Column:
    """Return the total of the column sums, or null if any column has no non-null values."""
    return reduce(operator.add, (F.sum(as_column(column)) for column in columns))


def has_values(column: Expression) -> MeasureRule:
    """Require at least one non-null value."""
    return MeasureRule(count(as_column(column)), at_least(1))


def not_constant(column: Expression) -> MeasureRule:
    """Require a non-constant column. Comparing min and max avoids a distinct count."""
    return MeasureRule(
        F.min(as_column(column)) < F.max(as_column(column)), exactly(True)
    )


def evaluate_measures(
    table: DataFrame,
    rules: Mapping[str, MeasureRule],
    group_by: Sequence[Expression] = (),
) -> DataFrame:
    """Compute each rule's ``<name>`` and ``<name>_ok`` columns per group in one aggregation."""
    measures = [as_column(rule.measure).alias(name) for name, rule in rules.items()]
    pass_flags = {
        f"{name}_ok": rule.passes(col(quoted(name))) for name, rule in rules.items()
    }
    return (
        table.groupBy(*resolve_columns(table, group_by))
        .agg(*measures)
        .withColumns(pass_flags)
    )


def build_measure_report(
    table: DataFrame,
    rules: Mapping[str, MeasureRule],
    group_by: Sequence[Expression] = (),
) -> DataFrame:
    """Return one row per group and rule, with ``measure``, ``observed`` and ``passed``."""
    stack_args = ", ".join(
        f"{sql_string_literal(name)}, double({quoted(name)}), {quoted(f'{name}_ok')}"
        for name in rules
    )
    stacked = expr(f"stack({len(rules)}, {stack_args}) AS (measure, observed, passed)")
    results_df = evaluate_measures(table, rules, group_by)
    return results_df.select(*map(quoted, results_df.columns[: len(group_by)]), stacked)


def completeness(
    table: DataFrame,
    columns: Sequence[str],
    share_bounds: Bounds,
    group_by: Sequence[Expression] = (),
) -> DataFrame:
    """Report each column's non-null fraction per group, and whether it has values and varies."""
    rules: dict[str, MeasureRule] = {}
    for index, name in enumerate(map(quoted, columns)):
        rules[f"share_{index}"] = MeasureRule(filled_share(name), share_bounds)
        rules[f"values_{index}"] = has_values(name)
        rules[f"varies_{index}"] = not_constant(name)
    stack_args = ", ".join(
        f"{sql_string_literal(name)}, share_{index}, values_{index}_ok, varies_{index}_ok, share_{index}_ok"
        for index, name in enumerate(columns)
    )
    output_columns = "column_name, filled_share, at_least_one, not_constant, share_ok"
    stacked = expr(f"stack({len(columns)}, {stack_args}) AS ({output_columns})")
    results_df = evaluate_measures(table, rules, group_by)
    return results_df.select(*map(quoted, results_df.columns[: len(group_by)]), stacked)


def build_quantile_report(
    table: DataFrame,
    column: Expression,
    bounds: Mapping[float, Bounds],
    group_by: Sequence[Expression] = (),
) -> DataFrame:
    """Return the exact quantile (``observed``) and a ``passed`` flag per group and ``percent``."""
    table, group_columns = with_computed_columns(table, group_by)
    quantiles_df = exact_quantiles(table, column, list(bounds), group_columns)
    pass_flags = [
        when(col("percent") == percent, quantile_bounds.hold(col("observed")))
        for percent, quantile_bounds in bounds.items()
    ]
    observed_df = quantiles_df.withColumnRenamed("quantile", "observed")
    return observed_df.withColumn("passed", coalesce(*pass_flags, lit(True)))


def quantile_outside(
    table: DataFrame,
    column: Expression,
    bounds: Bounds,
    percent: float = 50,
    group_by: Sequence[Expression] = (),
) -> DataFrame:
    """Return groups whose exact quantile (the median by default) is out of bounds."""
    return build_quantile_report(table, column, {percent: bounds}, group_by).where(
        "NOT passed"
    )

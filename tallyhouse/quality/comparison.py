"""Checks that compare two tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, lit, stack, when

from tallyhouse.functions.columns import Expression, named


def rows_on_each_side(
    left: DataFrame, right: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Each combination of the columns with its ``left_rows`` and ``right_rows``; null equals null.

    This one aggregation answers ``intersect`` and ``except`` in both directions, which would be
    three joins, and a hot combination is reduced before the shuffle.
    """
    sides = left.select(*columns, expr("true AS _is_left")).unionByName(
        right.select(*columns, expr("false AS _is_left"))
    )
    return sides.groupBy(*columns).agg(
        expr("count_if(_is_left) AS left_rows"),
        expr("count_if(NOT _is_left) AS right_rows"),
    )


def table_difference(
    table: DataFrame,
    other: DataFrame,
    columns: Sequence[str] | None = None,
    count_copies: bool = False,
) -> DataFrame:
    """The distinct rows that only one table has; ``which_diff`` is a_minus_b or b_minus_a.

    With ``count_copies`` it is enough that one table has a row more often.
    """
    columns = columns or table.columns
    differs = (
        "left_rows != right_rows"
        if count_copies
        else "least(left_rows, right_rows) = 0"
    )
    side = expr("if(left_rows > right_rows, 'a_minus_b', 'b_minus_a') AS which_diff")
    return (
        rows_on_each_side(table, other, columns).where(differs).select(side, *columns)
    )


def difference_failures() -> Column:
    """A failure count for ``table_difference``: its rows, plus the imbalance between the sides."""
    return expr("count(*) + abs(2 * count_if(which_diff = 'a_minus_b') - count(*))")


def cardinality_differences(
    table: DataFrame,
    column: str,
    other: DataFrame,
    other_column: str | None = None,
    sides: tuple[str, str] = ("left", "right"),
) -> DataFrame:
    """The pairs of a value and its ``row_count`` that only one ``side`` has."""
    other = other.select(col(other_column or column).alias(column))
    per_side = stack(lit(2), lit(sides[0]), "left_rows", lit(sides[1]), "right_rows")
    return (
        rows_on_each_side(table, other, [column])
        .where("left_rows != right_rows")
        .select(column, per_side.alias("side", "row_count"))
        .where("row_count > 0")
        .select("side", column, "row_count")
    )


def side_by_side(
    left: DataFrame,
    right: DataFrame,
    measures: Mapping[str, Expression],
    group_by: Sequence[str] = (),
    *,
    right_measures: Mapping[str, Expression] | None = None,
    right_group_by: Sequence[str] | None = None,
) -> DataFrame:
    """Aggregate two tables and line them up per group, as ``left_<name>`` and ``right_<name>``.

    A side is null for a group that it lacks. A group with a null in its key has no counterpart.
    """
    right_measures = right_measures or measures
    left_totals = left.groupBy(*group_by).agg(*named(_prefixed("left", measures)))
    right_keys = named(dict(zip(group_by, right_group_by or group_by, strict=True)))
    right_totals = right.groupBy(*right_keys).agg(
        *named(_prefixed("right", right_measures))
    )
    if group_by:
        return left_totals.join(right_totals, list(group_by), "full")
    two_rows = left_totals.unionByName(right_totals, allowMissingColumns=True)
    return two_rows.agg(*(F.max(name).alias(name) for name in two_rows.columns))


def aggregate_mismatches(
    table: DataFrame,
    other: DataFrame,
    measure: Expression,
    group_by: Sequence[str] = (),
    *,
    other_measure: Expression | None = None,
    other_group_by: Sequence[str] | None = None,
    tolerance: float | None = None,
    relative_tolerance: float | None = None,
) -> DataFrame:
    """The groups whose ``left_value`` and ``right_value`` are further apart than tolerated.

    Null counts as 0 in ``difference``. ``difference_share`` is relative to the left value, so under
    a relative tolerance a group passes if that is missing, 0 or negative. With a distinct count as
    the measure, this compares the cardinality of two columns.
    """
    if tolerance is not None and relative_tolerance is not None:
        raise ValueError("give an absolute or a relative tolerance, not both")
    compared = side_by_side(
        table,
        other,
        {"value": measure},
        group_by,
        right_measures={"value": measure if other_measure is None else other_measure},
        right_group_by=other_group_by,
    ).selectExpr(
        "*",
        "abs(coalesce(left_value, 0) - coalesce(right_value, 0)) AS difference",
        "try_divide(difference, left_value) AS difference_share",
    )
    if relative_tolerance is not None:
        return compared.where(col("difference_share") > relative_tolerance)
    return compared.where(col("difference") > (tolerance or 0))


def row_count_mismatches(
    table: DataFrame,
    other: DataFrame,
    factor: float = 1,
    group_by: Sequence[str] = (),
    other_group_by: Sequence[str] | None = None,
) -> DataFrame:
    """The groups in which a table does not have ``factor`` times the rows of the other."""
    rows = count("*")
    return aggregate_mismatches(
        table,
        other,
        rows,
        group_by,
        other_measure=rows * factor,
        other_group_by=other_group_by,
    )


def excess_rows(rows: Column, limit: Column) -> Column:
    """How badly ``rows`` fails to be below ``limit``: 0 if it is, 1 if equal, else the excess."""
    return when(rows < limit, 0).otherwise(greatest(rows - limit, lit(1)))


def not_fewer_rows(table: DataFrame, other: DataFrame) -> DataFrame:
    """One row with the ``excess``, unless the table has fewer rows than the other."""
    counts = side_by_side(table, other, {"rows": "count(*)"})
    excess = excess_rows(col("left_rows"), col("right_rows"))
    return counts.withColumn("excess", excess).where("excess > 0")


def _prefixed(side: str, measures: Mapping[str, Expression]) -> dict[str, Expression]:
    return {f"{side}_{name}": measure for name, measure in measures.items()}

"""Helpers for building column expressions."""

from __future__ import annotations

import operator
import re
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

Expression = Column | str


def as_column(expression: Expression) -> Column:
    """Coerce a column, column name or Spark SQL expression to a ``Column``."""
    return F.expr(expression) if isinstance(expression, str) else expression


def resolve_columns(df: DataFrame, expressions: Iterable[Expression]) -> list[Column]:
    """Convert expressions like ``as_column``, but never parse a column name of ``df`` as SQL."""
    names = {name.lower() for name in df.columns}
    return [
        (
            col(quoted(expr))
            if isinstance(expr, str) and expr.lower() in names
            else as_column(expr)
        )
        for expr in expressions
    ]


def with_computed_columns(
    df: DataFrame, expressions: Iterable[Expression]
) -> tuple[DataFrame, list[str]]:
    """Add a column per expression; return the DataFrame and the aliased or Spark-generated names."""
    columns = resolve_columns(df, expressions)
    names = [re.sub("[.`]", "_", name) for name in df.select(*columns).columns]
    return df.withColumns(dict(zip(names, columns))), names


def quoted(name: str) -> str:
    """Backtick-quote a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(candidate: str, *dfs: DataFrame) -> str:
    """Return a temporary column name not used by any of the DataFrames, ignoring case."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate


def sql_string_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def alias_columns(columns: Mapping[str, Expression]) -> list[Column]:
    """Alias each expression in the mapping with its key."""
    return [as_column(expression).alias(name) for name, expression in columns.items()]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with three-valued AND; true if there are none."""
    conditions = list(conditions)
    return reduce(operator.and_, conditions) if conditions else lit(True)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with three-valued OR; false if there are none."""
    conditions = list(conditions)
    return reduce(operator.or_, conditions) if conditions else lit(False)


def all_not_null(columns: Iterable[Column | str]) -> Column:
    """Return true where all columns are non-null. Unlike in ``dropna``, NaN is not missing."""
    return all_of(isnotnull(column) for column in columns)

"""DataFrame reshaping utilities: column selection, unions, pivots and unpivots.

Lists of column names are matched case-insensitively.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    lit,
    row_number,
    when,
)

from tallyhouse.functions.columns import Expression, as_column, quoted
from tallyhouse.functions.text import empty_to_null, slugify


def select_except(
    df: DataFrame, exclude: Iterable[str] = (), prefix: str = "", suffix: str = ""
) -> DataFrame:
    """Select all columns except ``exclude``, in order, adding a prefix and suffix to each name."""
    names = _exclude_names(df.columns, exclude)
    return df.select(*map(quoted, names)).toDF(
        *(f"{prefix}{name}{suffix}" for name in names)
    )


def empty_text_to_null(
    df: DataFrame, columns: Iterable[str] | None = None
) -> DataFrame:
    """Replace empty strings with null in ``columns`` (default: all), skipping non-string types."""
    skipped = [] if columns is None else _exclude_names(df.columns, columns)
    string_cols = [
        name for name, dtype in df.dtypes if dtype == "string" and name not in skipped
    ]
    return df.withColumns({name: empty_to_null(quoted(name)) for name in string_cols})


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching by name."""
    return reduce(DataFrame.unionByName, dfs)


def union_tables(
    tables: Mapping[str, DataFrame],
    source_column: str = "source_relation",
    *,
    include: Sequence[str] = (),
    exclude: Sequence[str] = (),
    types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Union tables by column name, prepending a column with each row's source table name.

    Columns are ordered by first occurrence, and missing columns are filled with null. Each column
    is cast to the type of its first occurrence unless overridden in ``types``.
    """
    if include and exclude:
        raise ValueError("give columns to include or columns to exclude, not both")
    if not tables:
        raise ValueError("there are no tables to stack")
    included = _lowercase_names(include)
    excluded = _lowercase_names(exclude)
    overrides = {name.lower(): dtype for name, dtype in (types or {}).items()}
    schema: dict[str, tuple[str, str]] = {}
    for df in tables.values():
        for name, dtype in df.dtypes:
            if name.lower() in included or not (included or name.lower() in excluded):
                schema.setdefault(
                    name.lower(), (quoted(name), overrides.get(name.lower(), dtype))
                )

    def align_schema(source: str, df: DataFrame) -> DataFrame:
        existing_cols = _lowercase_names(df.columns)
        cast_exprs = [
            F.expr(
                f"cast({name if lower_name in existing_cols else 'NULL'} AS {dtype}) AS {name}"
            )
            for lower_name, (name, dtype) in schema.items()
        ]
        return df.select(lit(source).alias(source_column), *cast_exprs)

    return union_all(align_schema(source, df) for source, df in tables.items())


def unpivot(
    df: DataFrame,
    keep: Sequence[str] = (),
    remove: Sequence[str] = (),
    *,
    cast_to: str = "string",
    field_name: str = "field_name",
    value_name: str = "value",
) -> DataFrame:
    """Unpivot all columns not in ``keep`` or ``remove`` in a single scan, preserving nulls."""
    value_cols = _exclude_names(df.columns, [*keep, *remove])
    cast_df = df.withColumns(
        {name: col(quoted(name)).cast(cast_to) for name in value_cols}
    )
    return cast_df.unpivot(
        list(keep), [quoted(name) for name in value_cols], field_name, value_name
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return the ``row_count`` for each distinct value of a column, including null."""
    return df.groupBy(column).agg(count("*").alias("row_count"))


def top_values(df: DataFrame, column: str, limit: int) -> DataFrame:
    """Return the most frequent values with a 1-based ``value_rank``.

    Ties are broken by ascending value, with nulls last.
    """
    sort_order = [desc("row_count"), asc_nulls_last(column)]
    # Each task computes its own top N, so the window processes at most ``limit`` rows.
    top_df = value_counts(df, column).orderBy(*sort_order).limit(limit)
    return top_df.select(
        row_number().over(Window.orderBy(*sort_order)).alias("value_rank"), "*"
    )


def collect_distinct_values(
    df: DataFrame, column: str, order_by: Column | None = None, limit: int | None = None
) -> list[Any]:
    """Collect a column's distinct values for use in a pivot, most frequent first by default.

    ``order_by`` is an aggregate sort expression, such as ``F.max("created_at").desc()``. Without
    a ``limit``, exceeding ``spark.sql.pivotMaxValues`` raises an error, as in Spark's pivot.
    """
    max_values = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    sort_expr = desc("row_count") if order_by is None else order_by
    sorted_df = value_counts(df, column).orderBy(sort_expr, asc_nulls_last(column))
    values = [
        row[0] for row in sorted_df.take(max_values + 1 if limit is None else limit)
    ]
    if limit is None and len(values) > max_values:
        raise ValueError(
            f"{column} has more than spark.sql.pivotMaxValues = {max_values} values"
        )
    return values


def pivot_column_names(values: Iterable[Any], taken: Iterable[str] = ()) -> list[str]:
    """Slugify each value into a column name, appending ``_2``, ``_3``, etc. on collisions."""
    used_names, names = _lowercase_names(taken), []
    for value in values:
        base_name = name = slugify(str(value)) or "blank"
        suffix = 1
        while name in used_names:
            suffix += 1
            name = f"{base_name}_{suffix}"
        used_names.add(name)
        names.append(name)
    return names


def pivot_aggregates(
    column: Expression,
    values: Sequence[Any],
    *,
    aggregate: Callable[[Column], Column] = F.sum,
    then: Any = 1,
    otherwise: Any = 0,
    compare: Callable[[Column, Any], Column] = operator.eq,
    prefix: str = "",
    suffix: str = "",
) -> list[Column]:
    """Build a conditional aggregate per value, using ``then`` on a match and ``otherwise`` if not.

    Unlike Spark's pivot, cells with no matching rows aggregate ``otherwise`` instead of returning
    null, custom comparisons are supported, and multiple pivots can share one ``groupBy``.
    """
    pivot_col = as_column(column)
    case_exprs = [
        when(compare(pivot_col, value), then).otherwise(otherwise) for value in values
    ]
    names = [f"{prefix}{name}{suffix}" for name in pivot_column_names(values)]
    return [aggregate(expr).alias(name) for expr, name in zip(case_exprs, names)]


def _lowercase_names(names: Iterable[str]) -> set[str]:
    return {name.lower() for name in names}


def _exclude_names(names: Sequence[str], exclude: Iterable[str]) -> list[str]:
    excluded = _lowercase_names(exclude)
    return [name for name in names if name.lower() not in excluded]

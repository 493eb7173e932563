"""Key uniqueness and referential integrity checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from tallyhouse.functions.columns import Expression, resolve_columns
from tallyhouse.operators.counting import count_row_occurrences
from tallyhouse.operators.skew import lookup_join
from tallyhouse.quality.rows import ANY_MISSING, should_check_row


def find_duplicate_keys(
    table: DataFrame, columns: Sequence[Expression], ignore_row_if: str | None = None
) -> DataFrame:
    """Return duplicate keys with their ``row_count``. Nulls compare equal.

    Key columns may be expressions. ``ignore_row_if`` skips rows where all or any of them are null.
    """
    if not columns:
        raise ValueError("a key needs at least one column")
    columns = resolve_columns(table, columns)
    if ignore_row_if is not None:
        table = table.where(should_check_row(columns, ignore_row_if))
    return count_row_occurrences(table.select(*columns), "row_count").where(
        "row_count > 1"
    )


def duplicate_values(table: DataFrame, column: Expression) -> DataFrame:
    """Return the non-null values that occur more than once."""
    return find_duplicate_keys(table, [column], ANY_MISSING)


def find_orphan_rows(
    table: DataFrame, column: str, parent: DataFrame, parent_column: str | None = None
) -> DataFrame:
    """Return rows whose non-null foreign key has no match in ``parent``.

    Filter either table beforehand to check a subset.
    """
    parent_keys_df = parent.select(
        col(parent_column or column).alias(column)
    ).distinct()
    return lookup_join(
        table.where(isnotnull(column)), parent_keys_df, [column], "left_anti"
    )

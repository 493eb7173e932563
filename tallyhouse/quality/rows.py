"""Row-level validation rules. None of them requires a shuffle.

A rule is violated only when its condition is false, so nulls pass unless stated otherwise.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, isnotnull, isnull, length, lit, struct

from tallyhouse.functions.columns import (
    Expression,
    all_of,
    any_of,
    as_column,
    all_not_null,
    quoted,
)
from tallyhouse.functions.text import matches_regex
from tallyhouse.quality.bounds import Bounds

ALL_MISSING = "all_values_are_missing"
ANY_MISSING = "any_value_is_missing"


@dataclass(frozen=True, eq=False)
class RowRule:
    """A row-level rule: ``broken`` flags invalid rows and ``observed`` is the value to report."""

    broken: Column
    observed: Column

    def __call__(self, table: DataFrame) -> DataFrame:
        """Return the rows that violate this rule."""
        return table.where(self.broken)

    def where(self, condition: Expression) -> RowRule:
        """Return a copy of this rule that applies only to rows matching ``condition``."""
        return RowRule(as_column(condition) & self.broken, self.observed)


def find_rule_violations(
    table: DataFrame, rules: Mapping[str, RowRule], output_columns: Sequence[str]
) -> DataFrame:
    """Return ``rule_name``, the output columns and ``observed`` for each row and violated rule.

    All rules share one scan, and their combined violation predicate is pushed down to it. Observed
    values are cast to string unless they have a common type.
    """
    observed = [rule.observed for rule in rules.values()]
    dtypes = {dtype for _, dtype in table.select(*observed).dtypes}
    if len(dtypes) > 1 and not dtypes <= {"int", "bigint", "double"}:
        observed = [value.cast("string") for value in observed]
    rule_results = [
        struct(
            lit(name).alias("rule_name"),
            rule.broken.alias("_hit"),
            value.alias("observed"),
        )
        for (name, rule), value in zip(rules.items(), observed)
    ]
    return (
        table.where(any_of(rule.broken for rule in rules.values()))
        .select(*output_columns, inline(array(*rule_results)))
        .where("_hit")
        .select("rule_name", *output_columns, "observed")
    )


def satisfies(condition: Expression) -> RowRule:
    """Require each row to satisfy an arbitrary condition."""
    return _expect(as_column(condition), condition)


def not_null(column: Expression) -> RowRule:
    """Require a non-null value. Empty strings pass."""
    return RowRule(isnull(as_column(column)), as_column(column))


def is_null(column: Expression) -> RowRule:
    """Require a null value."""
    return RowRule(isnotnull(as_column(column)), as_column(column))


def not_empty(column: Expression) -> RowRule:
    """Reject empty strings."""
    return RowRule(as_column(column) == "", as_column(column))


def within(column: Expression, bounds: Bounds) -> RowRule:
    """Require the value to be within ``bounds``."""
    return _expect(bounds.hold(as_column(column)), column)


def length_within(column: Expression, bounds: Bounds) -> RowRule:
    """Require the string length, in code points, to be within ``bounds``."""
    return within(length(as_column(column)), bounds)


def in_set(
    column: Expression, values: Iterable[Any], null_passes: bool = False
) -> RowRule:
    """Require one of ``values``. Nulls fail unless ``None`` is listed or ``null_passes`` is set."""
    return _expect(
        null_safe_isin(column, [*values, None] if null_passes else values), column
    )


def not_in_set(column: Expression, values: Iterable[Any]) -> RowRule:
    """Reject any of ``values``. Nulls pass unless ``None`` is listed."""
    return RowRule(null_safe_isin(column, values), as_column(column))


def null_safe_isin(column: Expression, values: Iterable[Any]) -> Column:
    """Test membership like ``isin``, but treat ``None`` as a value and never return null."""
    value, values = as_column(column), list(values)
    non_null_values = [member for member in values if member is not None]
    if len(non_null_values) < len(values):
        return isnull(value) | value.isin(non_null_values)
    return isnotnull(value) & value.isin(non_null_values)


def like(column: Expression, *patterns: str, match_on: str = "any") -> RowRule:
    """Require a full match of ``any`` or ``all`` of the LIKE patterns (wildcards % and _)."""
    return _expect(
        _combine_conditions(match_on, (as_column(column).like(p) for p in patterns)),
        column,
    )


def not_like(column: Expression, *patterns: str, match_on: str = "all") -> RowRule:
    """Require NOT LIKE to hold for ``all`` of the patterns, or for at least one (``any``)."""
    return _expect(
        _combine_conditions(match_on, (~as_column(column).like(p) for p in patterns)),
        column,
    )


def matches(
    column: Expression, *patterns: str, match_on: str = "any", flags: str = ""
) -> RowRule:
    """Require the string to contain a match for ``any`` or ``all`` of the regexes. Nulls fail."""
    return _expect(
        _combine_conditions(
            match_on, (matches_regex(column, p, flags) for p in patterns)
        ),
        column,
    )


def not_matches(
    column: Expression, *patterns: str, match_on: str = "all", flags: str = ""
) -> RowRule:
    """Require ``all`` of the regexes, or at least one (``any``), to have no match."""
    return _expect(
        _combine_conditions(
            match_on, (~matches_regex(column, p, flags) for p in patterns)
        ),
        column,
    )


def greater_than(
    column: Expression, other: Expression, or_equal: bool = False
) -> RowRule:
    """Require ``column > other``, or ``column >= other`` with ``or_equal``."""
    return within(column, Bounds(low=as_column(other), strict=not or_equal))


def equal_to(column: Expression, other: Expression, null_safe: bool = False) -> RowRule:
    """Require two columns to be equal. With ``null_safe``, a null on only one side fails."""
    left, right = as_column(column), as_column(other)
    return _expect(left.eqNullSafe(right) if null_safe else left == right, left)


def pair_in_set(
    column: Expression, other: Expression, pairs: Sequence[Sequence[Any]]
) -> RowRule:
    """Require the two columns to match one of ``pairs``, treating nulls as wildcards."""
    if any(len(pair) != 2 for pair in pairs):
        raise ValueError("every pair needs exactly two values")
    left, right = as_column(column), as_column(other)
    is_allowed = any_of((left == first) & (right == second) for first, second in pairs)
    return _expect(is_allowed, struct(left, right))


def distinct_within_row(
    columns: Sequence[str], ignore_row_if: str = ALL_MISSING
) -> RowRule:
    """Require distinct values across ``columns`` in each row. A null counts as a duplicate."""
    names = [quoted(name) for name in columns]
    first_occurrence_flags = [
        " AND ".join(
            [
                f"{name} IS NOT NULL",
                *(f"NOT {name} <=> {prev}" for prev in names[:index]),
            ]
        )
        for index, name in enumerate(names)
    ]
    distinct_count = " + ".join(
        f"int({is_first})" for is_first in first_occurrence_flags
    )
    rule = within(distinct_count, Bounds(low=len(columns)))
    return rule.where(should_check_row(columns, ignore_row_if))


def should_check_row(columns: Sequence[Column | str], ignore_row_if: str) -> Column:
    """Return a predicate that excludes rows under the ``ALL_MISSING`` or ``ANY_MISSING`` policy."""
    if ignore_row_if == ALL_MISSING:
        return any_of(isnotnull(name) for name in columns)
    if ignore_row_if == ANY_MISSING:
        return all_not_null(columns)
    raise ValueError(
        f"ignore_row_if must be {ALL_MISSING} or {ANY_MISSING}, not {ignore_row_if!r}"
    )


def _expect(condition: Column, observed: Expression) -> RowRule:
    return RowRule(~condition, as_column(observed))


def _combine_conditions(match_on: str, conditions: Iterable[Column]) -> Column:
    if match_on not in ("any", "all"):
        raise ValueError(f"match_on must be any or all, not {match_on!r}")
    return any_of(conditions) if match_on == "any" else all_of(conditions)

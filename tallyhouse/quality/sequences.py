"""Checks that compare each row with the adjacent row in a given sort order.

They run in parallel even with no grouping or very large groups; see ``operators.neighbours``.
Values, bounds, sort keys and grouping keys may be expressions, output under their aliases.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    desc_nulls_last,
    inline,
    isnull,
    lit,
    struct,
)

from tallyhouse.functions.columns import Expression, all_of, with_computed_columns
from tallyhouse.functions.periods import add_periods, as_timestamp
from tallyhouse.operators.neighbours import with_next, with_previous

# For each gap policy, how a range's upper bound must compare with the next range's lower bound.
_GAP_POLICIES = {
    "allowed": operator.le,
    "not_allowed": operator.eq,
    "required": operator.lt,
}


def find_sequence_violations(
    table: DataFrame,
    column: Expression,
    step: int = 1,
    unit: str | None = None,
    group_by: Sequence[Expression] = (),
) -> DataFrame:
    """Find gaps and duplicates: values that do not equal ``previous_<column>`` plus ``step``.

    With a calendar ``unit``, the step is measured in that unit (hours, days, months and so on).
    """
    table, (column, *group_by) = with_computed_columns(table, [column, *group_by])
    value = col(column)
    previous = col("previous")[column]
    if unit is None:
        is_violation = value != previous + step
    else:
        is_violation = as_timestamp(value) != add_periods(previous, step, unit)
    lagged_df = with_previous(table.select(*group_by, column), [column], group_by)
    return lagged_df.where(is_violation).select(
        *group_by, column, previous.alias(f"previous_{column}")
    )


def not_increasing(
    table: DataFrame,
    column: Expression,
    order_by: Sequence[Expression] = (),
    group_by: Sequence[Expression] = (),
    strict: bool = True,
) -> DataFrame:
    """Return rows whose value is less than ``previous_<column>`` or, if ``strict``, equal to it.

    Ties in ``order_by`` are sorted by ascending value to avoid false positives. A null passes, as
    does the row after it.
    """
    return _find_monotonicity_violations(
        table, column, order_by, group_by, rising=True, strict=strict
    )


def not_decreasing(
    table: DataFrame,
    column: Expression,
    order_by: Sequence[Expression] = (),
    group_by: Sequence[Expression] = (),
    strict: bool = True,
) -> DataFrame:
    """Return rows that violate descending order; the counterpart of ``not_increasing``."""
    return _find_monotonicity_violations(
        table, column, order_by, group_by, rising=False, strict=strict
    )


def _find_monotonicity_violations(
    table: DataFrame,
    column: Expression,
    order_by: Sequence[Expression],
    group_by: Sequence[Expression],
    rising: bool,
    strict: bool,
) -> DataFrame:
    table, (column, *keys) = with_computed_columns(
        table, [column, *group_by, *order_by]
    )
    group_by, order_by = keys[: len(group_by)], keys[len(group_by) :]
    output_columns = list(dict.fromkeys([*group_by, *order_by, column]))
    tiebreaker = asc_nulls_last(column) if rising else desc_nulls_last(column)
    value = col(column)
    previous = col("previous")[column]
    lower, higher = (previous, value) if rising else (value, previous)
    return (
        with_previous(table.select(*output_columns), [*order_by, tiebreaker], group_by)
        .where(lower >= higher if strict else lower > higher)
        .select(*output_columns, previous.alias(f"previous_{column}"))
    )


@dataclass(frozen=True)
class RangeRule:
    """A rule for consecutive ranges. ``gaps`` is one of allowed, not_allowed or required."""

    gaps: str = "allowed"
    empty_allowed: bool = False

    def __post_init__(self) -> None:
        if self.gaps not in _GAP_POLICIES:
            raise ValueError(
                f"gaps must be one of {', '.join(_GAP_POLICIES)}; got {self.gaps!r}"
            )

    def bounds_ok(self, lower: str, upper: str) -> Column:
        """Return whether a range's lower and upper bounds are in order."""
        compare = operator.le if self.empty_allowed else operator.lt
        return compare(col(lower), col(upper)).eqNullSafe(True)

    def next_ok(self, lower: str, upper: str) -> Column:
        """Return whether a range is the last or satisfies the gap policy with the ``next`` one."""
        meets_policy = _GAP_POLICIES[self.gaps](col(upper), col("next")[lower])
        return isnull("next") | meets_policy.eqNullSafe(True)


def find_range_violations(
    table: DataFrame,
    lower: Expression,
    upper: Expression,
    rules: Mapping[str, RangeRule],
    group_by: Sequence[Expression] = (),
    show: Sequence[str] = (),
) -> DataFrame:
    """Return one row per range and rule for which ``bounds_ok`` or ``next_ok`` is false.

    A null bound fails. The last range in a group has no ``next_from`` to compare with. All rules
    share one sort. The ``show`` columns are passed through and break ties between equal ranges.
    """
    table, (lower, upper, *group_by) = with_computed_columns(
        table, [lower, upper, *group_by]
    )
    output_columns = [*group_by, *show, lower, upper]
    pass_flags = {
        name: (rule.bounds_ok(lower, upper), rule.next_ok(lower, upper))
        for name, rule in rules.items()
    }
    rule_results = [
        struct(
            lit(name).alias("rule_name"),
            bounds_ok.alias("bounds_ok"),
            next_ok.alias("next_ok"),
        )
        for name, (bounds_ok, next_ok) in pass_flags.items()
    ]
    return (
        with_next(table.select(*output_columns), [lower, upper], group_by)
        .where(
            ~all_of(bounds_ok & next_ok for bounds_ok, next_ok in pass_flags.values())
        )
        .select(
            *output_columns,
            col("next")[lower].alias("next_from"),
            inline(array(*rule_results)),
        )
        .where("NOT (bounds_ok AND next_ok)")
        .select("rule_name", *output_columns, "next_from", "bounds_ok", "next_ok")
    )


def find_overlapping_ranges(
    table: DataFrame,
    lower: Expression,
    upper: Expression,
    group_by: Sequence[Expression] = (),
    gaps: str = "allowed",
    empty_allowed: bool = False,
    show: Sequence[str] = (),
) -> DataFrame:
    """Return the ranges that violate a single ``RangeRule``."""
    rule = RangeRule(gaps, empty_allowed)
    return find_range_violations(
        table, lower, upper, {gaps: rule}, group_by, show
    ).drop("rule_name")

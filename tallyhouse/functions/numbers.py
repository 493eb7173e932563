"""Arithmetic with explicit handling of nulls and edge cases."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, lit, pmod, width_bucket

from tallyhouse.functions.columns import Expression, as_column


def safe_add(*terms: Expression) -> Column:
    """Sum the terms, treating nulls as 0. The result is never null."""
    return reduce(operator.add, (coalesce(as_column(term), lit(0)) for term in terms))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. Exact over the full 64-bit range."""
    if divisor == 1:
        return dividend.cast("bigint")
    return call_function("div", dividend - pmod(dividend, divisor), lit(divisor))


def equal_width_bucket(
    value: Expression, low: float, high: float, num_buckets: int
) -> Column:
    """Return the 1-based bucket number of a value. Each bucket includes its lower bound.

    Values below ``low`` get 0, values at or above ``high`` get ``num_buckets + 1``; null stays null.
    """
    if num_buckets < 1 or not low < high:
        raise ValueError(
            "buckets need a positive count and a low edge below the high one"
        )
    return width_bucket(as_column(value), lit(low), lit(high), lit(num_buckets)).cast(
        "int"
    )

"""Allowed ranges for values, lengths, aggregates and failure counts."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import Column

from tallyhouse.functions.periods import as_timestamp


@dataclass(frozen=True, eq=False)
class Bounds:
    """A range from ``low`` to ``high``, inclusive unless ``strict``. ``None`` means unbounded."""

    low: Any = None
    high: Any = None
    strict: bool = False

    def __post_init__(self) -> None:
        if self.low is None and self.high is None:
            raise ValueError("a range needs a low bound, a high bound or both")

    def hold(self, value: Any) -> Any:
        """Return whether a Python number or Column is within bounds; a SQL null yields null."""
        low, high = (
            (
                as_timestamp(bound)
                if isinstance(value, Column) and isinstance(bound, datetime)
                else bound
            )
            for bound in (self.low, self.high)
        )
        if low is None:
            return value < high if self.strict else value <= high
        if high is None:
            return value > low if self.strict else value >= low
        return (
            (value > low) & (value < high)
            if self.strict
            else (value >= low) & (value <= high)
        )


def between(low: Any, high: Any) -> Bounds:
    """Return bounds for ``low <= x <= high``."""
    return Bounds(low, high)


def strictly_between(low: Any, high: Any) -> Bounds:
    """Return bounds for ``low < x < high``."""
    return Bounds(low, high, strict=True)


def at_least(low: Any) -> Bounds:
    """Return bounds for ``x >= low``."""
    return Bounds(low=low)


def at_most(high: Any) -> Bounds:
    """Return bounds for ``x <= high``."""
    return Bounds(high=high)


def above(low: Any) -> Bounds:
    """Return bounds for ``x > low``."""
    return Bounds(low=low, strict=True)


def below(high: Any) -> Bounds:
    """Return bounds for ``x < high``."""
    return Bounds(high=high, strict=True)


def exactly(value: Any) -> Bounds:
    """Return bounds for ``x == value``."""
    return Bounds(value, value)

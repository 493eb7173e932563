"""The date range covered by a pipeline run."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"the first day, {self.first}, is after the last, {self.last}"
            )

    @classmethod
    def only(cls, day: date) -> DateRange:
        return cls(day, day)

    @classmethod
    def up_to(cls, day: date) -> DateRange:
        return cls(date.min, day)

    @classmethod
    def before(cls, day: date) -> DateRange:
        return cls(date.min, day - timedelta(days=1))

    @property
    def is_single(self) -> bool:
        return self.first == self.last

    def each(self) -> list[date]:
        """Return every date in the range in ascending order."""
        return [
            self.first + timedelta(days=n)
            for n in range((self.last - self.first).days + 1)
        ]

    def rows_of(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose ``record_date`` is within the range."""
        return df.where(
            f"record_date BETWEEN DATE '{self.first}' AND DATE '{self.last}'"
        )

    def has_partition(self, value: str | None) -> bool:
        """Return whether a date partition value is within the range."""
        return (
            value is not None and self.first <= date.fromisoformat(value) <= self.last
        )

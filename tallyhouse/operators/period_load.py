"""Load a large time-series table incrementally by period."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from tallyhouse.functions.clock import utc_now
from tallyhouse.functions.periods import (
    TimestampLike,
    add_periods,
    as_timestamp,
    period_index,
)
from tallyhouse.operators.incremental import append
from tallyhouse.session import evaluate_constant
from tallyhouse.sources.stored_table import StoredTable

PERIOD_NUMBER = "period_number"


@dataclass(frozen=True)
class PeriodLoader:
    """Appends rows by ``time_column`` to a table partitioned by ``PERIOD_NUMBER``.

    Period n (1-based) runs from ``start`` plus n-1 periods (exclusive) to ``start`` plus n periods
    (inclusive). The high-water mark is the only state. Each load resumes after it, so rows are
    never rewritten and late-arriving rows with earlier timestamps are never loaded.
    """

    table: StoredTable
    time_column: str
    start: datetime
    period: str = "week"

    def __post_init__(self) -> None:
        if self.table.partition_by != PERIOD_NUMBER:
            raise ValueError(f"the table must be partitioned by {PERIOD_NUMBER}")

    def load(
        self,
        source: DataFrame,
        stop: datetime | None = None,
        *,
        periods_per_write: int | None = None,
        full_refresh: bool = False,
    ) -> None:
        """Append new rows up to one millisecond before ``stop``, or up to now if it is omitted.

        All periods are written in one job unless ``periods_per_write`` is set to limit the work
        lost on failure. Either way, an interrupted load leaves only complete, contiguous periods.
        ``full_refresh`` truncates the table first.
        """
        numbered_df = source.withColumn(
            PERIOD_NUMBER, self.period_number(self.time_column)
        )
        if full_refresh or not self.table.exists():
            self.table.publish(self.table.version(), numbered_df.schema, chunks=[])
        watermark = self.high_water_mark()
        cutoff = stop - timedelta(milliseconds=1) if stop else utc_now()
        if watermark >= cutoff:
            return
        event_time = col(self.time_column)
        pending_df = numbered_df.where(
            (event_time > as_timestamp(watermark)) & (event_time < as_timestamp(cutoff))
        )
        if periods_per_write is None:
            append(self.table, pending_df)
            return
        period_range = array(self.period_number(watermark), self.period_number(cutoff))
        first_period, last_period = evaluate_constant(self.table.spark, period_range)
        for number in range(max(first_period, 1), last_period + 1, periods_per_write):
            lower = self.period_start(number)
            upper = self.period_start(number + periods_per_write)
            append(
                self.table,
                pending_df.where((event_time > lower) & (event_time <= upper)),
            )

    def high_water_mark(self) -> datetime:
        """Return the latest stored timestamp, or ``start`` if empty. Reads only the last period."""
        period_numbers = [int(chunk.partition) for chunk in self.table.version().chunks]
        if not period_numbers:
            return self.start
        last_period = max(period_numbers)
        last_period_df = self.table.read(
            lambda partition: int(partition) == last_period
        )
        return last_period_df.agg(F.max(as_timestamp(self.time_column))).first()[0]

    def period_number(self, timestamp: TimestampLike) -> Column:
        """Return a timestamp's period number. Boundary timestamps belong to the earlier period."""
        previous_microsecond = add_periods(timestamp, -1, "microsecond")
        return (period_index(self.start, previous_microsecond, self.period) + 1).cast(
            "int"
        )

    def period_start(self, number: Column | int) -> Column:
        """Return the exclusive lower bound of a period."""
        return add_periods(self.start, number - 1, self.period)

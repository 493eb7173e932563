"""4-5-4 fiscal calendars.

A fiscal year ends with the week whose last day is nearest to the end of a given month.
Equivalently, each week belongs to the year containing its fourth day, so every fiscal column can
be derived from the date alone, without a calendar table join or a window function.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions import periods
from tallyhouse.operators.calendar import day_spine


@dataclass(frozen=True)
class FiscalCalendar:
    """A fiscal calendar with four 13-week quarters, each split into periods of 4, 5 and 4 weeks.

    Weeks start on ``first_weekday`` (Monday = 1, Sunday = 7). A 53rd week belongs to period 12. The
    fiscal year number is the calendar year of its ``year_end_month`` minus ``shift_year``.
    """

    year_end_month: int = 12
    first_weekday: int = periods.MONDAY
    shift_year: int = 1

    def __post_init__(self) -> None:
        if not 1 <= self.year_end_month <= 12:
            raise ValueError(f"a month is 1 to 12, not {self.year_end_month}")

    def annotate(self, df: DataFrame, day: periods.TimestampLike) -> DataFrame:
        """Add the fiscal year, quarter, period and week of each row's ``day``."""
        months_to_december = 12 - self.year_end_month
        fourth_day = "(week_start_date + 3)"
        return (
            df.withColumn(
                "week_start_date", periods.week_start(day, self.first_weekday)
            )
            .selectExpr(
                "*",
                "week_start_date + 6 AS week_end_date",
                f"year(add_months({fourth_day}, {months_to_december})) AS _year",
                f"last_day(make_date(_year, {self.year_end_month}, 1)) AS _month_end",
                "last_day(add_months(_month_end, -12)) + 1 AS _month_start",
                f"int(datediff({fourth_day}, _month_start) DIV 7) AS _weeks_before",
                f"int(datediff(_month_end, {fourth_day}) DIV 7) AS _weeks_after",
                f"_year - {self.shift_year} AS fiscal_year_number",
                "week_start_date - 7 * _weeks_before AS fiscal_year_start_date",
                "week_end_date + 7 * _weeks_after AS fiscal_year_end_date",
                "_weeks_before + 1 AS fiscal_week_of_year",
                "least(int(_weeks_before DIV 13) + 1, 4) AS fiscal_quarter_number",
                "fiscal_week_of_year - 13 * (fiscal_quarter_number - 1) AS _week_of_quarter",
                """1 + int(_week_of_quarter > 4) + int(_week_of_quarter > 9)
                   AS fiscal_period_of_quarter""",
                "3 * fiscal_quarter_number - 3 + fiscal_period_of_quarter AS fiscal_period_number",
                """_week_of_quarter - element_at(array(0, 4, 9), fiscal_period_of_quarter)
                   AS fiscal_week_of_period""",
                "week_start_date - 7 * (fiscal_week_of_period - 1) AS period_start_date",
                """if(fiscal_period_number = 12, fiscal_year_end_date,
                      period_start_date + (7 * if(fiscal_period_of_quarter = 2, 5, 4) - 1))
                   AS period_end_date""",
            )
            .drop("_year", "_month_start", "_month_end")
            .drop("_weeks_before", "_weeks_after", "_week_of_quarter")
        )

    def days(self, spark: SparkSession, start: date, end: date) -> DataFrame:
        """Return one row per ``date_day`` for the fiscal years fully contained in the range."""
        return self.annotate(day_spine(spark, start, end), "date_day").where(
            f"fiscal_year_start_date >= DATE '{start}' AND fiscal_year_end_date < DATE '{end}'"
        )

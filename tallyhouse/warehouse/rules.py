"""The bank's business rules as DataFrame transformations. Nothing is persisted here."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from tallyhouse.functions.columns import alias_columns
from tallyhouse.operators.skew import partitioned_join, salted_join

# The minimum loan amount, the default for a missing salary, the minimum health score (a raw score
# below it flags a risky customer), and the default customer segment.
MINIMUM_LOAN = 1000
DEFAULT_SALARY = 1500
MINIMUM_SCORE = 100
UNCLASSIFIED = "NOT-CLASSIFIED"

CUSTOMER_DETAILS = (
    "first_name",
    "last_name",
    "phone",
    "email",
    "gender",
    "address",
    "is_active",
)
RISK_MEASURES = ("monthly_salary", "health_score", "current_debt", "category")
LOAN_TERMS = (
    "payment_period",
    "loan_amount",
    "currency_type",
    "evaluation_channel",
    "interest_rate",
)

CUSTOMER_DAY_KEY = ("record_date", "customer_id")
LOAN_KEY = (*CUSTOMER_DAY_KEY, "payment_period")
AGGREGATE_KEY = (
    "record_date",
    "payment_period",
    "evaluation_channel",
    "category",
    "currency_type",
    "gender",
)


def is_risky() -> Column:
    """Return whether the raw ``health_score`` is below the minimum, or null if it is missing."""
    return expr(f"health_score < {MINIMUM_SCORE}")


def clean_risk_drivers(raw_df: DataFrame) -> DataFrame:
    """Fill missing values and flag risky customers before clamping the score to the minimum."""
    return raw_df.withColumns(
        {
            "monthly_salary": expr(f"coalesce(monthly_salary, {DEFAULT_SALARY})"),
            "health_score": expr(f"greatest(health_score, {MINIMUM_SCORE})"),
            "current_debt": expr("coalesce(current_debt, 0)"),
            "category": expr(f"if(category != '', category, '{UNCLASSIFIED}')"),
            "is_risky_customer": coalesce(is_risky(), lit(False)),
        }
    )


def clean_loans(raw_df: DataFrame) -> DataFrame:
    """Clamp loan amounts to the bank's minimum, preserving nulls."""
    clamped_amount = expr(
        f"if(loan_amount < {MINIMUM_LOAN}, {MINIMUM_LOAN}, loan_amount)"
    )
    return raw_df.withColumn("loan_amount", clamped_amount)


def join_loans_with_profiles(
    loans: DataFrame,
    profiles: DataFrame,
    row_counts_by_date: Mapping[date, int] | None = None,
    recurring: bool = False,
) -> DataFrame:
    """Inner join loans to profiles on customer and date, dropping loans without a profile.

    A profile is a cleaned risk driver row with the customer's ``gender``. Joining gender to the
    smaller table first means loans are shuffled only once. With ``row_counts_by_date``, that
    shuffle also partitions the output by date; omit it if the profiles may have a hot key.
    A ``recurring`` join, such as a daily load, broadcasts a side only if it is very small.
    """
    if row_counts_by_date:
        joined_df = partitioned_join(
            loans, profiles, CUSTOMER_DAY_KEY, row_counts_by_date
        )
    else:
        joined_df = salted_join(loans, profiles, CUSTOMER_DAY_KEY, recurring=recurring)
    return joined_df.select(
        *CUSTOMER_DAY_KEY, *LOAN_TERMS, "gender", *RISK_MEASURES, "is_risky_customer"
    )


def aggregate_loans(joined_df: DataFrame, weight: str = "1") -> DataFrame:
    """Compute daily totals and averages by term, channel, segment, currency and gender.

    ``weight`` is a SQL expression for the number of loan-profile pairs each row represents.
    """

    def weighted_sum(column: str) -> str:
        return f"sum(double({column}) * {weight})"

    def weighted_avg(column: str) -> str:
        return f"{weighted_sum(column)} / sum(if({column} IS NULL, NULL, {weight}))"

    measures = {
        "sum_loan_amount": weighted_sum("loan_amount"),
        "avg_loan_amount": weighted_avg("loan_amount"),
        "sum_current_debt": weighted_sum("current_debt"),
        "avg_current_debt": weighted_avg("current_debt"),
        "max_interest_rate": "max(interest_rate)",
        "min_interest_rate": "min(interest_rate)",
        "avg_interest_rate": weighted_avg("interest_rate"),
        "health_score": weighted_avg("health_score"),
        "monthly_salary": weighted_avg("monthly_salary"),
    }
    return joined_df.groupBy(*AGGREGATE_KEY).agg(*alias_columns(measures))

"""Loan reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, expr, trunc

from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.text import surrogate_key
from tallyhouse.operators import reshape, statistics
from tallyhouse.operators.history import with_running_totals
from tallyhouse.plans.settings import CHANNELS
from tallyhouse.sources.tables import LOANS, read_source
from tallyhouse.warehouse.rules import LOAN_KEY, clean_loans

LONGEST_TERM = 360


def loan_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and distinct natural keys for each loan surrogate key."""
    key_counts = read_source(spark, data_dir, LOANS).groupBy(*LOAN_KEY).count()
    return key_counts.groupBy(surrogate_key(*LOAN_KEY).alias("loan_key")).agg(
        F.sum("count").alias("row_count"), count("*").alias("natural_keys")
    )


def pivot_loans_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loan counts and amounts per day and currency, pivoted by sales channel."""
    counts = reshape.pivot_aggregates("evaluation_channel", CHANNELS, prefix="loans_")
    amounts = reshape.pivot_aggregates(
        "evaluation_channel", CHANNELS, then=col("loan_amount"), prefix="amount_"
    )
    loans = read_source(spark, data_dir, LOANS)
    return loans.groupBy("record_date", "currency_type").agg(*counts, *amounts)


def top_column_values(
    spark: SparkSession, data_dir: str, *, column: str = "customer_id", limit: int = 100
) -> DataFrame:
    """Return the most frequent values of a loan column (``customer_id`` by default)."""
    return reshape.top_values(read_source(spark, data_dir, LOANS), column, limit)


def loan_amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin loan amounts per currency into 20 buckets up to 50,000, plus underflow and overflow."""
    loans = read_source(spark, data_dir, LOANS)
    return statistics.histogram(loans, "loan_amount", 0, 50_000, 20, ["currency_type"])


def loan_due_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of monthly instalments and the principal due per date and currency.

    Loans with the same date, term and currency share due dates, so they are aggregated before the
    explode. The exploded row count then scales with the date range, not the number of loans.
    """
    loans = clean_loans(read_source(spark, data_dir, LOANS))
    return (
        loans.where(all_not_null(["record_date", "loan_amount"]))
        .where(col("payment_period").between(1, LONGEST_TERM))
        .groupBy("record_date", "payment_period", "currency_type")
        .agg(
            count("*").alias("loans"),
            expr("sum(loan_amount) / payment_period AS principal"),
        )
        .withColumn("month", expr("explode(sequence(1, payment_period))"))
        .groupBy(add_months("record_date", "month").alias("due_date"), "currency_type")
        .agg(
            F.sum("loans").alias("instalments"),
            F.sum("principal").alias("principal_due"),
        )
    )


def running_loan_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan with its customer's forward and reverse running totals by date."""
    loans = read_source(spark, data_dir, LOANS).select(
        "customer_id", "record_date", "loan_amount"
    )
    return with_running_totals(
        loans,
        ["customer_id"],
        "record_date",
        "loan_amount",
        "amount_to_date",
        "amount_from_date",
    )


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct borrower counts per month and channel, per month, and overall."""
    loans = read_source(spark, data_dir, LOANS)
    loans_with_month = loans.withColumn("month_start", trunc("record_date", "month"))
    grouping_sets = {
        "month_channel": ["month_start", "evaluation_channel"],
        "month": ["month_start"],
        "all": [],
    }
    estimates = statistics.estimate_distinct(
        loans_with_month, "customer_id", grouping_sets
    )
    return estimates.withColumnRenamed("estimate", "customers")


def approx_loan_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and tail quantiles of loan amounts per channel."""
    loans = read_source(spark, data_dir, LOANS)
    percentiles = [5, 25, 50, 75, 95, 99]
    return statistics.estimate_quantiles(
        loans, "loan_amount", percentiles, ["evaluation_channel"]
    )


def seeded_loan_sample(
    spark: SparkSession, data_dir: str, *, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """Return a reproducible random sample of loan rows for profiling and spot checks."""
    return statistics.deterministic_sample(
        read_source(spark, data_dir, LOANS), fraction, seed
    )

"""Table-level and group-level data quality checks, and cross-table comparisons."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tallyhouse.functions.columns import alias_columns
from tallyhouse.operators.reshape import union_tables, unpivot
from tallyhouse.plans.settings import CHANNELS, CURRENCIES
from tallyhouse.quality import comparison, keys, measures, rows, values
from tallyhouse.quality.anomalies import find_outlier_groups
from tallyhouse.quality.bounds import above, at_least, at_most, below, between, exactly
from tallyhouse.quality.measures import MeasureRule
from tallyhouse.session import create_small_df
from tallyhouse.sources.tables import (
    CUSTOMER_CHANGES,
    LOANS,
    REPAYMENT_PERIODS,
    RISK_DRIVERS,
    read_source,
)
from tallyhouse.warehouse.rules import (
    CUSTOMER_DAY_KEY,
    LOAN_KEY,
    MINIMUM_LOAN,
    clean_loans,
)

LATER_DELIVERIES_FROM = date(2022, 8, 1)


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate keys in the daily feeds, covering each null-handling policy."""
    loans = read_source(spark, data_dir, LOANS)
    risk = read_source(spark, data_dir, RISK_DRIVERS)
    changes = read_source(spark, data_dir, CUSTOMER_CHANGES)
    duplicates = {
        "loan_key": keys.find_duplicate_keys(loans, LOAN_KEY),
        "driver_key": keys.find_duplicate_keys(
            risk, CUSTOMER_DAY_KEY, rows.ALL_MISSING
        ),
        "customer_day": keys.find_duplicate_keys(
            changes, CUSTOMER_DAY_KEY, rows.ANY_MISSING
        ),
        "inactive_customer": keys.duplicate_values(
            changes.where("NOT is_active"), "customer_id"
        ),
    }
    return union_tables(duplicates, "rule_name")


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loans with a positive amount whose customer was never recorded as active."""
    loans = read_source(spark, data_dir, LOANS).select(*LOAN_KEY, "loan_amount")
    active_customers = read_source(spark, data_dir, CUSTOMER_CHANGES).where("is_active")
    return keys.find_orphan_rows(
        loans.where("loan_amount > 0"), "customer_id", active_customers
    )


def check_column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check per risk delivery that each column has values, varies and is at least 95% non-null."""
    risk = read_source(spark, data_dir, RISK_DRIVERS)
    columns = risk.drop("file_date").columns
    return measures.completeness(risk, columns, at_least(0.95), ["file_date"])


def check_distinct_value_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unexpected and missing sales channels for each day."""
    loans = read_source(spark, data_dir, LOANS)
    return values.find_value_set_mismatches(
        loans, "evaluation_channel", CHANNELS, ["record_date"]
    )


def check_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check daily distinct counts of currencies, channels, terms and customers against bounds."""
    rules = {
        "currencies": MeasureRule(measures.distinct_count("currency_type"), exactly(2)),
        "channels": MeasureRule(
            measures.distinct_count("evaluation_channel"), below(7)
        ),
        "terms": MeasureRule(measures.distinct_count("payment_period"), between(5, 10)),
        "customers": MeasureRule(measures.distinct_count("customer_id"), above(20)),
        "unique_share": MeasureRule(
            measures.unique_share("customer_id"), between(0.5, 1)
        ),
    }
    loans = read_source(spark, data_dir, LOANS)
    results = measures.evaluate_measures(loans, rules, ["record_date"])
    return results.withColumnRenamed("unique_share_ok", "share_ok")


def check_aggregate_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check row count and amount min, max, sum, mean and stddev bounds per day and currency."""
    rules = {
        "row_count": MeasureRule(measures.row_count(), between(10, 1_000_000)),
        "min": MeasureRule("min(loan_amount)", at_least(MINIMUM_LOAN)),
        "max": MeasureRule("max(loan_amount)", at_most(150_000)),
        "sum": MeasureRule("sum(loan_amount)", above(0)),
        "mean": MeasureRule("avg(loan_amount)", between(5_000, 12_000)),
        "stddev": MeasureRule("stddev(loan_amount)", at_most(20_000)),
    }
    loans = read_source(spark, data_dir, LOANS)
    return measures.build_measure_report(loans, rules, ["record_date", "currency_type"])


def check_quantile_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the exact median and tail quantiles of loan amounts against bounds per currency."""
    bounds = {
        5: at_least(MINIMUM_LOAN),
        50: between(4_000, 8_000),
        95: at_most(30_000),
        99: at_most(50_000),
    }
    loans = read_source(spark, data_dir, LOANS)
    return measures.build_quantile_report(
        loans, "loan_amount", bounds, ["currency_type"]
    )


def check_most_common_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the three most common currencies, channels and terms are expected values."""
    loans = read_source(spark, data_dir, LOANS)
    expected_values = {
        "currency_type": CURRENCIES,
        "evaluation_channel": ("Branch", "Web"),
        "payment_period": (12, 24, 36),
    }
    reports = {
        column: values.build_common_value_report(
            loans, column, expected, top_n=3
        ).selectExpr(
            "value_rank AS top_n",
            f"string({column}) AS observed",
            "row_count",
            "passed",
        )
        for column, expected in expected_values.items()
    }
    return union_tables(reports, "column_name")


def check_consistent_casing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return last names, emails and genders with inconsistent casing."""
    text_df = read_source(spark, data_dir, CUSTOMER_CHANGES).select(
        "last_name", "email", "gender"
    )
    unpivoted = unpivot(text_df, field_name="column_name")
    return values.find_inconsistent_casing(unpivoted, "value", ["column_name"])


def check_multicolumn_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repayment plans whose principal and interest do not sum to 10,000 basis points."""
    rule = MeasureRule(
        measures.sum_columns("principal_bp", "interest_bp"), exactly(10_000)
    )
    subtotals = {
        "principal_total": "sum(principal_bp)",
        "interest_total": "sum(interest_bp)",
    }
    violations = rule(
        read_source(spark, data_dir, REPAYMENT_PERIODS), ["plan_id"], show=subtotals
    )
    return violations.withColumnRenamed("observed", "total_bp")


def check_group_stdevs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days and customers whose loan total has an absolute z-score above 3."""
    loans = read_source(spark, data_dir, LOANS)
    outliers = {
        rule: find_outlier_groups(loans, "loan_amount", [key]).withColumnRenamed(
            key, "group_value"
        )
        for rule, key in {"day": "record_date", "customer": "customer_id"}.items()
    }
    return union_tables(outliers, "rule_name", types={"group_value": "string"})


def check_cardinality_equality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose row count differs between the loan and risk feeds."""
    loans = read_source(spark, data_dir, LOANS)
    risk = read_source(spark, data_dir, RISK_DRIVERS)
    sides = ("loans", "drivers")
    return comparison.find_cardinality_mismatches(
        loans, "customer_id", risk, sides=sides
    )


def check_table_equality(
    spark: SparkSession, data_dir: str, *, cutoff_date: date = LATER_DELIVERIES_FROM
) -> DataFrame:
    """Return customer, salary and segment combinations delivered on only one side of the cutoff."""
    risk = read_source(spark, data_dir, RISK_DRIVERS)
    is_earlier = col("file_date") < cutoff_date
    earlier_df = risk.where(is_earlier)
    later_df = risk.where(~is_earlier)
    compare_columns = ["customer_id", "monthly_salary", "category"]
    diff_df = comparison.diff_tables(earlier_df, later_df, compare_columns)
    failure_count = diff_df.agg(comparison.diff_failure_count())
    return diff_df.withColumn("failures", failure_count.scalar())


def check_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row and customer counts between the loan and risk feeds per file date.

    The row with a null ``file_date`` holds the grand totals.
    """
    loans = read_source(spark, data_dir, LOANS)
    risk = read_source(spark, data_dir, RISK_DRIVERS)
    counts_per_customer = comparison.count_rows_per_side(
        loans, risk, ["file_date", "customer_id"]
    )
    # Add a zero-count row so the grand total is present even if both feeds are empty.
    zero_row = create_small_df(
        spark, [(None, None, 0, 0)], counts_per_customer.schema.toDDL()
    )
    row_aggs = {f"{side}_rows": f"sum({side}_rows)" for side in ("left", "right")}
    customer_aggs = {
        f"{side}_customers": f"count(if({side}_rows > 0, customer_id, NULL))"
        for side in ("left", "right")
    }
    excess_failures = comparison.excess_row_failures(
        col("right_rows"), col("left_rows")
    )
    return (
        counts_per_customer.union(zero_row)
        .withColumn("file_date", expr("explode(array(file_date, NULL))"))
        .groupBy("file_date", "customer_id")
        .agg(*alias_columns(row_aggs))
        .groupBy("file_date")
        .agg(*alias_columns(customer_aggs | row_aggs))
        .withColumn("fewer_failures", excess_failures)
        .selectExpr(
            "file_date",
            "left_rows AS loan_rows",
            "right_rows AS driver_rows",
            "left_customers AS loan_customers",
            "right_customers AS driver_customers",
            "abs(left_rows - right_rows) AS equal_failures",
            "fewer_failures",
            "abs(left_rows - 2 * right_rows) AS factor_failures",
            "abs(left_customers - right_customers) AS customer_failures",
        )
    )


def reconcile_loan_amounts(
    spark: SparkSession,
    data_dir: str,
    *,
    tolerance: float = 0.05,
    relative: bool = True,
) -> DataFrame:
    """Reconcile raw loan totals with the totals after cleaning and joining to risk drivers.

    Return the days and currencies whose difference exceeds ``tolerance``, which is a fraction of
    the raw total if ``relative`` and an absolute amount otherwise. Both sides are pre-aggregated
    per customer and day, so amounts are multiplied by match counts instead of fanning out rows.
    """
    loans = read_source(spark, data_dir, LOANS)
    risk_counts = (
        read_source(spark, data_dir, RISK_DRIVERS).groupBy(*CUSTOMER_DAY_KEY).count()
    )
    joined = (
        clean_loans(loans)
        .groupBy(*CUSTOMER_DAY_KEY, "currency_type")
        .agg(F.sum("loan_amount").alias("amount"))
        .join(risk_counts, list(CUSTOMER_DAY_KEY))
    )
    return comparison.find_aggregate_mismatches(
        loans,
        joined,
        "sum(loan_amount)",
        ["record_date", "currency_type"],
        other_measure="sum(amount * count)",
        tolerance=None if relative else tolerance,
        relative_tolerance=tolerance if relative else None,
    ).withColumnsRenamed({"left_value": "raw_total", "right_value": "compare_total"})

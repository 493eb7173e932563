"""Row-level data quality checks. Each returns one row per input row and violated rule."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tallyhouse.plans.settings import CHANNELS, CURRENCIES, LAST_DAY
from tallyhouse.quality import rows
from tallyhouse.quality.bounds import at_least, between, exactly, strictly_between
from tallyhouse.quality.rows import RowRule, find_rule_violations
from tallyhouse.sources import tables
from tallyhouse.sources.tables import read_source
from tallyhouse.warehouse.rules import CUSTOMER_DAY_KEY, LOAN_KEY

ATM_OFFERS = (("USD", 12), ("USD", 24), ("EUR", 12))


def check_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw salaries, scores and debts outside their allowed ranges."""
    private_debt_rule = rows.within("current_debt", strictly_between(0, 100_000))
    rules = {
        "salary": rows.within("monthly_salary", between(600, 150_000)),
        "score": rows.within("health_score", between(100, 900)),
        "debt": rows.within("current_debt", at_least(0)),
        "private_debt": private_debt_rule.where("category = 'PRIVATE'"),
    }
    return find_rule_violations(
        read_source(spark, data_dir, tables.RISK_DRIVERS), rules, CUSTOMER_DAY_KEY
    )


def check_row_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loans too large for their term, and ATM loans with an unsupported currency/term pair."""
    instalment_rule = rows.satisfies("loan_amount <= 2500 * bigint(payment_period)")
    atm_offer_rule = rows.pair_in_set("currency_type", "payment_period", ATM_OFFERS)
    rules = {
        "instalment": instalment_rule.where("currency_type = 'USD'"),
        "long_or_small": rows.satisfies("payment_period >= 24 OR loan_amount <= 50000"),
        "atm_offer": atm_offer_rule.where("evaluation_channel = 'ATM'"),
    }
    loans = read_source(spark, data_dir, tables.LOANS)
    return find_rule_violations(
        loans, rules, [*LOAN_KEY, "loan_amount", "currency_type"]
    ).drop("observed")


def check_value_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery day, the loan values outside an allowed or inside a forbidden set, counted."""
    rules = {
        "currency_in_set": rows.in_set("currency_type", CURRENCIES),
        "channel_accepted": rows.in_set(
            "evaluation_channel", CHANNELS, null_passes=True
        ),
        "currency_not_in_set": rows.not_in_set("currency_type", ["XXX", ""]),
        "term_not_accepted": rows.not_in_set("payment_period", [0, 6]),
    }
    violations = find_rule_violations(
        read_source(spark, data_dir, tables.LOANS), rules, ["file_date"]
    )
    return violations.groupBy(*violations.columns).agg(count("*").alias("failing_rows"))


def check_column_pairs(
    spark: SparkSession, data_dir: str, *, last_day: date = LAST_DAY
) -> DataFrame:
    """Find repayment periods with invalid date ranges or mismatched paid and due amounts."""
    paid_in_full_rule = rows.equal_to("amount_paid", "amount_due", null_safe=True)
    rules = {
        "ends_after_start": rows.greater_than("valid_to", "valid_from"),
        "not_overpaid": rows.greater_than("amount_due", "amount_paid", or_equal=True),
        "paid_in_full": rows.equal_to("amount_paid", "amount_due"),
        "paid_null_safe": paid_in_full_rule.where(col("valid_to") <= last_day),
    }
    repayments = read_source(spark, data_dir, tables.REPAYMENT_PERIODS)
    output_columns = ["plan_id", "valid_from", "valid_to", "amount_due", "amount_paid"]
    return find_rule_violations(repayments, rules, output_columns).drop("observed")


def check_null_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer rows that lack a required value or have a value where null is expected."""
    return _check_customers(
        spark,
        data_dir,
        id_not_null=rows.not_null("customer_id"),
        active_has_email=rows.not_null("email").where("is_active"),
        inactive_has_no_phone=rows.is_null("phone").where("NOT is_active"),
        name_not_empty=rows.not_empty("last_name"),
    )


def check_unique_within_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer rows with duplicate or null values across their name and contact fields."""
    fields = ["first_name", "last_name", "phone", "email"]
    ignore_modes = (rows.ALL_MISSING, rows.ANY_MISSING)
    rules = {
        mode: rows.distinct_within_row(fields, ignore_row_if=mode)
        for mode in ignore_modes
    }
    violations = _check_customers(spark, data_dir, **rules)
    return violations.withColumnRenamed("observed", "distinct_values")


def check_string_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer rows with string lengths outside the allowed bounds."""
    return _check_customers(
        spark,
        data_dir,
        id=rows.length_within("customer_id", exactly(14)),
        phone=rows.length_within("phone", exactly(14)),
        first_name=rows.length_within("first_name", between(2, 100)),
        address=rows.length_within("address", strictly_between(7, 200)).where(
            "is_active"
        ),
    ).withColumnRenamed("observed", "observed_length")


def check_like_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer rows that fail a required LIKE pattern or match a forbidden one."""
    return _check_customers(
        spark,
        data_dir,
        email_like=rows.like("email", "%@%"),
        phone_any=rows.like("phone", "(___) ___-____", "__________"),
        email_all=rows.like("email", "_%@%", "%.%", match_on="all"),
        email_not_like=rows.not_like("email", "%&%"),
        address_none=rows.not_like("address", "PO Box%", "unknown"),
        address_not_both=rows.not_like("address", "%,%", "%Flat%", match_on="any"),
    )


def check_regex_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer rows that fail a required regular expression or match a forbidden one."""
    return _check_customers(
        spark,
        data_dir,
        email_form=rows.matches("email", "^[a-z0-9.]+@[a-z.]+$", flags="i"),
        phone_any=rows.matches(
            "phone", "^[(][0-9]{3}[)] [0-9]{3}-[0-9]{4}$", "^[0-9]{10}$"
        ),
        address_all=rows.matches("address", "^[0-9]", "[A-Z]", match_on="all"),
        email_not=rows.not_matches("email", "&[^.]*"),
        name_none=rows.not_matches("last_name", "^[a-z]", " $"),
        email_not_both=rows.not_matches("email", "[A-Z]", "[0-9]", match_on="any"),
    )


def _check_customers(spark: SparkSession, data_dir: str, **rules: RowRule) -> DataFrame:
    return find_rule_violations(
        read_source(spark, data_dir, tables.CUSTOMER_CHANGES), rules, CUSTOMER_DAY_KEY
    )

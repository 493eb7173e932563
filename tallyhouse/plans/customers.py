"""Customer reports and extracts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    lit,
    regexp_replace,
    trim,
    when,
)

from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.numbers import safe_add
from tallyhouse.functions.text import (
    empty_to_null,
    lower_locale_independent,
    surrogate_key,
)
from tallyhouse.operators import reshape
from tallyhouse.operators.clusters import cluster_by_shared_values
from tallyhouse.operators.history import latest_per_key, build_scd2_versions
from tallyhouse.plans.settings import LAST_DAY, PII_COLUMNS
from tallyhouse.sources.tables import CUSTOMER_CHANGES, LOANS, RISK_DRIVERS, read_source
from tallyhouse.warehouse.days import DateRange
from tallyhouse.warehouse.rules import CUSTOMER_DAY_KEY, CUSTOMER_DETAILS, is_risky


def customer_history_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD Type 2 customer history from the last delivered record per customer and day."""
    changes_df = read_source(spark, data_dir, CUSTOMER_CHANGES).where(
        all_not_null(CUSTOMER_DAY_KEY)
    )
    content_key = surrogate_key(*CUSTOMER_DETAILS).alias("content_key")
    keyed_df = changes_df.select(*CUSTOMER_DAY_KEY, "file_date", content_key)
    daily_df = latest_per_key(keyed_df, CUSTOMER_DAY_KEY, ["file_date"])
    return build_scd2_versions(daily_df, ["customer_id"], "record_date", "content_key")


def marketing_contact_list(
    spark: SparkSession, data_dir: str, *, last_day: date = LAST_DAY
) -> DataFrame:
    """List each active customer with a phone or email, with the latest risk flag and loan date."""

    def read_as_of_last_day(source: str) -> DataFrame:
        df = DateRange.up_to(last_day).rows_of(read_source(spark, data_dir, source))
        return df.where("customer_id IS NOT NULL")

    order_cols = [
        "record_date",
        "file_date",
        "is_active",
        "email",
        "phone",
        "last_name",
        "first_name",
    ]
    changes_df = read_as_of_last_day(CUSTOMER_CHANGES).select(
        "customer_id", *order_cols
    )
    latest_df = latest_per_key(changes_df, ["customer_id"], order_cols)
    contact_cols = ("first_name", "last_name", "phone", "email")
    contacts_df = (
        reshape.empty_text_to_null(latest_df, contact_cols)
        .where("is_active AND coalesce(phone, email) IS NOT NULL")
        .select("customer_id", *contact_cols)
    )

    last_risky_date = F.max(when(is_risky(), col("record_date")))
    is_currently_risky = last_risky_date.eqNullSafe(F.max("record_date")).alias(
        "is_risky_customer"
    )
    risk_df = (
        read_as_of_last_day(RISK_DRIVERS).groupBy("customer_id").agg(is_currently_risky)
    )
    last_loan_date = F.max("record_date").alias("last_loan_date")
    last_loan_df = read_as_of_last_day(LOANS).groupBy("customer_id").agg(last_loan_date)
    return contacts_df.join(risk_df, "customer_id", "left").join(
        last_loan_df, "customer_id", "left"
    )


def customer_extract_without_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a shareable extract of the customer feed.

    PII columns are dropped, empty strings become null, and column names are versioned.
    """
    changes_df = read_source(spark, data_dir, CUSTOMER_CHANGES)
    non_pii_df = reshape.select_except(
        changes_df, PII_COLUMNS, prefix="cdc_", suffix="_v1"
    )
    return reshape.empty_text_to_null(non_pii_df)


def unpivot_customer_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the customer feed to one row per field and value."""
    changes_df = read_source(spark, data_dir, CUSTOMER_CHANGES)
    return reshape.unpivot(changes_df, keep=CUSTOMER_DAY_KEY, remove=["file_date"])


def customer_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum current debt and requested USD loan amounts per customer and day, treating nulls as 0."""
    debts_df = read_source(spark, data_dir, RISK_DRIVERS).select(
        *CUSTOMER_DAY_KEY, "current_debt"
    )
    requests_df = read_source(spark, data_dir, LOANS).selectExpr(
        *CUSTOMER_DAY_KEY,
        "if(currency_type = 'USD', loan_amount, NULL) AS requested_usd",
    )
    return (
        debts_df.unionByName(requests_df, allowMissingColumns=True)
        .where(all_not_null(CUSTOMER_DAY_KEY))
        .groupBy(*CUSTOMER_DAY_KEY)
        .agg(
            F.max("current_debt").alias("current_debt"),
            F.sum("requested_usd").alias("requested_usd"),
        )
        .withColumn("exposure", safe_add("current_debt", "requested_usd"))
    )


def customer_contact_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers linked directly or transitively by a shared phone number or email.

    Phone numbers are normalized to digits, and emails are trimmed and lowercased. Blank values and
    all-zero placeholder phone numbers are excluded from matching.
    """
    digits = regexp_replace("phone", "[^0-9]", "")
    phone = when(col("phone").rlike("[1-9]"), digits)
    email = empty_to_null(lower_locale_independent(trim("email")))
    contacts = array(concat(lit("phone:"), phone), concat(lit("email:"), email))
    changes_df = read_source(spark, data_dir, CUSTOMER_CHANGES)
    contacts_df = changes_df.select("customer_id", explode(contacts).alias("contact"))
    return cluster_by_shared_values(contacts_df, "customer_id", "contact")

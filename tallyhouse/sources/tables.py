"""The registry of source tables: their names and declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CUSTOMER_CHANGES = "daily_customer_cdc"
RISK_DRIVERS = "daily_customer_drivers"
LOANS = "daily_loan_transactions"
DAY_FILES = "day_files"
SQUAD_RESPONSES = "squad_responses"
PORTAL_EVENTS = "portal_events"
BRANCHES = "branches"
BRANCH_METRICS = "branch_metrics"
REPAYMENT_PERIODS = "repayment_periods"
NUMBER_BLOCKS = "number_blocks"

DAILY_FEEDS = (CUSTOMER_CHANGES, RISK_DRIVERS, LOANS)

# Timestamps are stored in UTC as timestamp_ntz, so results do not depend on the session time zone.
SCHEMAS = {
    CUSTOMER_CHANGES: """
        record_date date, customer_id string, first_name string, last_name string, phone string,
        email string, gender string, address string, is_active boolean, file_date date""",
    RISK_DRIVERS: """
        record_date date, customer_id string, monthly_salary double, health_score int,
        current_debt double, category string, file_date date""",
    LOANS: """
        record_date date, customer_id string, payment_period int, loan_amount double,
        currency_type string, evaluation_channel string, interest_rate double, file_date date""",
    DAY_FILES: "upload_id bigint, object_key string, uploaded_at timestamp_ntz, file_text string",
    SQUAD_RESPONSES: "response_id bigint, team_id bigint, fetched_at timestamp_ntz, payload string",
    PORTAL_EVENTS: """
        event_id bigint, customer_id string, event_name string, created_at timestamp_ntz,
        received_epoch bigint, url string, latitude double, longitude double""",
    BRANCHES: "branch_id bigint, branch_name string, latitude double, longitude double",
    BRANCH_METRICS: "branch_id bigint, measured_at timestamp_ntz, row_value double",
    REPAYMENT_PERIODS: """
        plan_id bigint, valid_from date, valid_to date, principal_bp int, interest_bp int,
        amount_due double, amount_paid double, balance double""",
    NUMBER_BLOCKS: """
        block_id bigint, evaluation_channel string, first_number bigint, last_number bigint""",
}


def source_path(data_dir: str, name: str) -> str:
    """Return the path to a source table's Parquet file or directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(source_path(data_dir, name))


def read_daily_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the three daily feeds that the warehouse is built from, keyed by name."""
    return {name: read_source(spark, data_dir, name) for name in DAILY_FEEDS}


def read_seed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a seed CSV with an explicit schema, failing on a header mismatch or malformed value."""
    return spark.read.csv(
        path, schema, header=True, enforceSchema=False, escape='"', mode="FAILFAST"
    )

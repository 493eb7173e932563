"""Ingestion jobs for the daily files uploaded by the offices."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from tallyhouse.plans.settings import FIRST_BACKFILL_DAY, LAST_DAY
from tallyhouse.quality import layout
from tallyhouse.sources import day_files
from tallyhouse.sources.day_files import Feed, lookup_by_feed
from tallyhouse.sources.raw_zone import publish_files, read_raw_files
from tallyhouse.sources.tables import DAY_FILES, read_source
from tallyhouse.sources.workspace import new_work_path
from tallyhouse.warehouse.days import DateRange
from tallyhouse.warehouse.landing import LandingTable, LandingZone
from tallyhouse.warehouse.models import LOAN_AGGREGATES
from tallyhouse.warehouse.runs import run_from_files
from tallyhouse.warehouse.store import create_bronze_view

FORBIDDEN_COLUMNS = ("nationalId",)


def raw_zone_publish(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Write the latest upload of each feed file to the raw zone and return a manifest."""
    files = day_files.get_latest_feed_files(read_source(spark, data_dir, DAY_FILES))
    published = publish_files(files, root or new_work_path(spark, "raw"))
    return published.select(
        "object_key", "upload_id", "uploads", "size_bytes", "content_md5"
    )


def land_customer_files(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Fully refresh the customer landing table and return its bronze view."""
    return _land_feed(
        read_source(spark, data_dir, DAY_FILES), day_files.CUSTOMER_FILES, root
    )


def land_driver_files(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Fully refresh the risk-driver landing table and return its bronze view."""
    return _land_feed(
        read_source(spark, data_dir, DAY_FILES), day_files.RISK_DRIVER_FILES, root
    )


def land_loan_files(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Fully refresh the loan landing table and return its bronze view."""
    return _land_feed(
        read_source(spark, data_dir, DAY_FILES), day_files.LOAN_FILES, root
    )


def land_loans_from_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the loan files to the raw zone, then load the landing table from those CSV files."""
    feed = day_files.LOAN_FILES
    raw_path = new_work_path(spark, "raw")
    uploads = read_source(spark, data_dir, DAY_FILES)
    publish_files(day_files.get_latest_feed_files(uploads, [feed]), raw_path)
    return _land_feed(read_raw_files(spark, raw_path, [feed.folder]), feed)


def landing_sync_report(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Load all three feeds into the landing zone and report each file's status and row counts."""
    uploads = read_source(spark, data_dir, DAY_FILES)
    landing = LandingZone(spark, root or new_work_path(spark, "landing"))
    landing.refresh(uploads)
    landing.register_sources()
    return landing.report(uploads)


def files_to_gold(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = FIRST_BACKFILL_DAY,
    last_day: date = LAST_DAY,
    root: str | None = None,
    run_id: str | None = None,
    full_refresh: bool = False,
) -> DataFrame:
    """Build and test the gold tables from the daily files and return the daily aggregate.

    Processes ``first_day`` through ``last_day``. With an existing ``root``, those dates are
    upserted again; ``full_refresh`` rebuilds everything instead.
    """
    uploads = read_source(spark, data_dir, DAY_FILES)
    date_range = DateRange(first_day, last_day)
    root = root or new_work_path(spark, "warehouse")
    warehouse = run_from_files(
        uploads, root, date_range, run_id, full_refresh=full_refresh
    )
    return warehouse.table(LOAN_AGGREGATES).read()


def schema_contract_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, reordered, unexpected or forbidden columns and wrong column counts per file.

    Headers are extracted before deduplicating the uploads to avoid shuffling file contents.
    """
    uploads = day_files.with_header(read_source(spark, data_dir, DAY_FILES)).drop(
        "file_text"
    )
    headers = day_files.get_latest_feed_files(uploads)
    expected = lookup_by_feed(lambda feed: feed.headings)
    violations = layout.find_layout_violations(
        headers.select(
            "object_key", col("header").alias("columns"), expected.alias("agreed")
        ),
        layout.has_exact_columns(col("agreed"), ordered=True),
        layout.lacks_columns(FORBIDDEN_COLUMNS),
        layout.has_column_count(size("agreed")),
    )
    int_columns = [col(name).cast("int") for name in ("expected", "observed")]
    return violations.select("object_key", "rule_name", "column_name", *int_columns)


def schema_contract_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each daily file's column types and report those incompatible with the feed schema."""
    files = day_files.get_latest_feed_files(read_source(spark, data_dir, DAY_FILES))
    return layout.find_inferred_type_mismatches(
        day_files.extract_feed_values(files), ["object_key", "column_name"]
    )


def _land_feed(uploads: DataFrame, feed: Feed, root: str | None = None) -> DataFrame:
    spark = uploads.sparkSession
    landing = LandingTable(spark, root or new_work_path(spark, "landing"), feed)
    landing.refresh(uploads)
    return create_bronze_view(feed, landing.rows(), lineage=["object_key"])

"""Streaming jobs that run until all available source files are processed.

Each job reads from its source table, or an ``inbox`` directory of files in the same format, taking
``files_per_batch`` files per micro-batch. Rerunning with the same ``root`` reads only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.tables import RISK_DRIVERS, read_source, source_path
from tallyhouse.sources.workspace import new_work_path
from tallyhouse.streaming.jobs import (
    CustomerUpsertJob,
    EventMonitorJob,
    FileLandingJob,
    LoanAggregationJob,
)
from tallyhouse.streaming.runner import FILES_PER_BATCH, StreamJob


def stream_land_loan_files(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    inbox: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest loan files as they arrive, producing the same loans as a full refresh."""
    job = FileLandingJob(spark, root or new_work_path(spark, "loan-file-stream"))
    return _process_available_files(job, data_dir, inbox, files_per_batch)


def stream_customer_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    inbox: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert the latest record for each customer from the CDC stream."""
    job = CustomerUpsertJob(spark, root or new_work_path(spark, "customer-stream"))
    return _process_available_files(job, data_dir, inbox, files_per_batch)


def stream_loan_aggregates(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    inbox: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update daily loan aggregates by segment and currency as loans arrive."""
    risk_drivers = read_source(spark, data_dir, RISK_DRIVERS)
    job = LoanAggregationJob(
        spark, root or new_work_path(spark, "loan-stream"), risk_drivers
    )
    return _process_available_files(job, data_dir, inbox, files_per_batch)


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    inbox: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Compute hourly data quality metrics for portal events.

    Counts duplicates, missing timestamps, late or future-dated events and invalid coordinates.
    """
    job = EventMonitorJob(spark, root or new_work_path(spark, "event-stream"))
    return _process_available_files(job, data_dir, inbox, files_per_batch)


def _process_available_files(
    job: StreamJob, data_dir: str, inbox: str | None, files_per_batch: int
) -> DataFrame:
    return job.catch_up(
        job.watch(inbox or source_path(data_dir, job.source), files_per_batch)
    )

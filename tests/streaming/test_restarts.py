"""Tests that a stream restarted after a mid-batch failure produces the same table as a batch job."""

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.plans import streams_sql
from tallyhouse.sources.tables import PORTAL_EVENTS, RISK_DRIVERS, read_source
from tallyhouse.streaming.jobs import (
    CustomerUpsertJob,
    EventMonitorJob,
    FileLandingJob,
    LoanAggregationJob,
)
from tests.odd_rows import generate_edge_case_sources, write_rows
from tests.support import assert_matches_sql

FINAL_TABLES = {
    FileLandingJob: streams_sql.STREAM_LAND_LOAN_FILES,
    CustomerUpsertJob: streams_sql.STREAM_CUSTOMER_UPSERT,
    LoanAggregationJob: streams_sql.STREAM_LOAN_AGGREGATES,
    EventMonitorJob: streams_sql.STREAM_QUALITY_MONITOR,
}


@pytest.mark.parametrize("kind", FINAL_TABLES)
def test_replayed_batch_is_applied_exactly_once(spark, odd_dir, tmp_path, kind):
    def create_job():
        extra_args = (
            [read_source(spark, odd_dir, RISK_DRIVERS)]
            if kind is LoanAggregationJob
            else []
        )
        return kind(spark, tmp_path / "job", *extra_args)

    input_dir = tmp_path / "inbox"
    rows = generate_edge_case_sources()[kind.source]
    write_rows(input_dir / "first.parquet", kind.source, rows[::2])

    failing_job = create_job()

    def apply_then_fail(batch_df, progress):
        assert batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
        kind.apply(failing_job, batch_df, progress)
        raise OSError("power cut")

    failing_job.apply = apply_then_fail
    with pytest.raises(StreamingQueryException, match="OSError: power cut"):
        failing_job.catch_up(failing_job.watch(input_dir))

    write_rows(input_dir / "second.parquet", kind.source, rows[1::2])
    restarted_job = create_job()
    assert_matches_sql(
        restarted_job.catch_up(restarted_job.watch(input_dir)),
        FINAL_TABLES[kind],
        odd_dir,
    )


def test_monitor_recovers_from_failure_between_table_commits(spark, odd_dir, tmp_path):
    def fail_publish(*args):
        raise OSError("power cut")

    events_dir = tmp_path / "events"
    rows = generate_edge_case_sources()[PORTAL_EVENTS]
    for n in range(2):
        write_rows(events_dir / f"{n}.parquet", PORTAL_EVENTS, rows[n::2])
    failing_job = EventMonitorJob(spark, tmp_path)
    failing_job.seen.publish = fail_publish
    with pytest.raises(StreamingQueryException, match="OSError: power cut"):
        failing_job.catch_up(failing_job.watch(events_dir, files_per_batch=1))
    assert failing_job.table.exists()

    restarted_job = EventMonitorJob(spark, tmp_path)
    result_df = restarted_job.catch_up(
        restarted_job.watch(events_dir, files_per_batch=1)
    )
    assert_matches_sql(result_df, FINAL_TABLES[EventMonitorJob], odd_dir)
    assert restarted_job.table.version().number == 2


def test_customer_upsert_is_append_only_until_compaction(spark, odd_dir, tmp_path):
    job = CustomerUpsertJob(spark, tmp_path / "job")
    rows = generate_edge_case_sources()[job.source]
    for n in range(4):
        write_rows(tmp_path / "feed" / f"{n}.parquet", job.source, rows[n::4])
    result_df = job.catch_up(job.watch(tmp_path / "feed", files_per_batch=2))
    assert_matches_sql(result_df, FINAL_TABLES[CustomerUpsertJob], odd_dir)
    assert (job.table.log.version().number, job.table.log.unused_paths()) == (2, [])
    job.table.compact()
    assert_matches_sql(job.result(), FINAL_TABLES[CustomerUpsertJob], odd_dir)

"""Tests for rerunning jobs in the same root directory after their synthetic source data changes."""

from datetime import timedelta

import pytest

from tallyhouse.plans import intake, loads, streams, warehouse
from tallyhouse.sources import tables
from tallyhouse.sources.stored_table import StoredTable
from tallyhouse.sources.tables import CUSTOMER_CHANGES, DAY_FILES, LOANS, RISK_DRIVERS
from tests.odd_rows import write_rows
from tests.small_feeds import (
    NOON,
    RISK_HEADER,
    SEP_10,
    SEP_11,
    SEP_12,
    SEP_13,
    make_customer_change,
    make_event,
    make_loan,
    make_loan_file,
    risk,
    make_upload,
)
from tests.support import assert_rows, assert_values

HOUR = timedelta(hours=1)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends rows to a source table as a new Parquet file."""

    def append_file(source, *rows):
        table_dir = tmp_path / f"{source}.parquet"
        write_rows(
            table_dir / f"{len(list(table_dir.glob('*')))}.parquet", source, rows
        )

    return append_file


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **options: job(
        spark, str(tmp_path), root=f"{tmp_path}/root", **options
    )


def test_loan_aggregates_update_incrementally(deliver, run):
    deliver(RISK_DRIVERS, risk(SEP_10, "A", 50), risk(SEP_10, "A", 500))
    for row, totals in [
        (make_loan(SEP_10, "A", 5.0, rate=0.1), (2, 1, 2000.0, 0.1)),
        (make_loan(SEP_10, "A", 3000.0, rate=0.3), (4, 2, 8000.0, 0.2)),
        (make_loan(SEP_11, "A", 3000.0), (4, 2, 8000.0, 0.2)),
        (make_loan(SEP_10, "A", None, rate=None), (6, 3, 8000.0, 0.2)),
    ]:
        deliver(LOANS, row)
        assert_rows(
            run(streams.stream_loan_aggregates), [(SEP_10, "MASS", "USD", *totals)]
        )


def test_customers_are_upserted_incrementally(deliver, run):
    for row, names in [
        (make_customer_change(SEP_11, "A", "first"), ["first"]),
        (make_customer_change(SEP_10, "A", "late but older", filed=SEP_12), ["first"]),
        (make_customer_change(SEP_11, "A", "corrected", filed=SEP_12), ["corrected"]),
        (make_customer_change(SEP_13, "B", "other"), ["corrected", "other"]),
    ]:
        deliver(CUSTOMER_CHANGES, row, row, make_customer_change(None, "C"))
        assert_values(run(streams.stream_customer_upsert).select("first_name"), names)


def test_loan_files_are_landed_incrementally(deliver, run):
    for upload, amounts in [
        (make_loan_file(5, "a", 1, 1), [1, 1]),
        (make_loan_file(6, "b", 2, "unsound"), [1, 1, 2]),
        (make_loan_file(4, "a", 3), [1, 1, 2]),
        (make_upload(7, "transactions/a.csv", "wrong,header", "1,2"), [2]),
    ]:
        deliver(DAY_FILES, upload)
        assert_values(
            run(streams.stream_land_loan_files).selectExpr("int(loan_amount)"), amounts
        )


def test_event_monitor_updates_incrementally(deliver, run):
    for row, counts in [
        (make_event(1, None), (1, 0, 1, 0, 0, 0)),
        (make_event(1, None), (1, 1, 1, 0, 0, 0)),
        (make_event(2, NOON - HOUR, 1), (2, 1, 1, 1, 0, 0)),
        (make_event(3, NOON + HOUR, 3599, latitude=91.0), (3, 1, 1, 1, 1, 1)),
    ]:
        deliver(tables.PORTAL_EVENTS, row)
        assert_rows(run(streams.stream_quality_monitor), [(NOON, *counts)])


def test_rerun_reloads_previously_processed_day_or_range(deliver, run):
    def load_customer_ids(**date_range):
        return run(warehouse.silver_loan_transactions, **date_range).select(
            "customer_id"
        )

    deliver(LOANS, make_loan(SEP_12, "A", 1.0))
    assert_values(load_customer_ids(), "A")
    deliver(
        LOANS,
        make_loan(SEP_10, "B", 1.0),
        make_loan(SEP_11, "C", 1.0),
        make_loan(SEP_12, "D", 1.0),
    )
    assert_values(load_customer_ids(day=SEP_11), "AC")
    assert_values(load_customer_ids(first_day=SEP_10, day=SEP_11), "ABC")
    assert_values(load_customer_ids(), "ABCD")


def test_late_data_rerun_is_idempotent_and_skips_on_time_days(
    spark, tmp_path, deliver, run
):
    on_time_loans = [
        make_loan(SEP_10, None, 5.0),
        make_loan(SEP_11, "A", 2000.0),
        make_loan(SEP_13, "A", 1.0),
    ]
    deliver(LOANS, *on_time_loans, make_loan(SEP_10, None, 3000.0, filed=SEP_12))
    table = StoredTable(spark, tmp_path / "root")
    files_per_run = []
    for _ in range(2):
        expected = [
            (SEP_10, 1, 1, 2, True, 2, 4000.0),
            (SEP_11, 1, 0, None, False, 1, 2000.0),
        ]
        assert_rows(run(loads.rerun_late_days), expected)
        files_per_run.append(table.read(lambda day: day == str(SEP_11)).inputFiles())
    assert files_per_run[0] == files_per_run[1] != []


def test_new_uploads_reach_gold_and_full_refresh_drops_stale_rows(deliver, run):
    def load_totals(**options):
        return run(intake.files_to_gold, first_day=SEP_12, **options).select(
            "sum_loan_amount"
        )

    deliver(DAY_FILES, make_loan_file(1, "a", 2000))
    assert_values(load_totals(), [])
    deliver(
        DAY_FILES,
        make_upload(2, "customerDrivers/a.csv", RISK_HEADER, f"{SEP_12},A,1,1,1,X"),
    )
    assert_values(load_totals(), [2000.0])
    deliver(DAY_FILES, make_loan_file(3, "a", 3000))
    assert_values(load_totals(full_refresh=True), [3000.0])

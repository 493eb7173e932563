"""Test jobs on small synthetic inputs against results calculated by hand from business rules."""

import math
from datetime import date, datetime, timedelta

import pytest

from tallyhouse.plans.catalog import JOBS
from tallyhouse.sources import tables
from tallyhouse.sources.stored_table import StoredTable
from tallyhouse.sources.tables import CUSTOMER_CHANGES, LOANS, RISK_DRIVERS
from tests.odd_rows import write_sources
from tests.small_feeds import (
    RISK_HEADER,
    SEP_10,
    SEP_11,
    SEP_12,
    SEP_13,
    make_customer_change,
    make_loan,
    risk,
    make_upload,
)
from tests.support import assert_rows, assert_values, settings


@pytest.fixture
def job_on(spark, tmp_path):
    def prepare_job(job_name, sources):
        input_dir = write_sources(tmp_path, sources)
        return lambda **kwargs: JOBS[job_name](spark, input_dir, **kwargs)

    return prepare_job


def test_marketing_list_has_current_records_of_active_contactable_customers(job_on):
    changes = [
        make_customer_change(SEP_10, "moved", "Old"),
        make_customer_change(SEP_11, "moved", "", phone="", email="m@example.org"),
        make_customer_change(SEP_13, "moved", "Future"),
        make_customer_change(SEP_10, "left"),
        make_customer_change(SEP_10, "left", active=False, filed=SEP_11),
        make_customer_change(SEP_10, "tied", active=False),
        make_customer_change(SEP_10, "tied", phone=" "),
        make_customer_change(SEP_10, "unreachable", phone=""),
        make_customer_change(SEP_10, None),
    ]
    scores = [
        risk(SEP_10, "moved", 50),
        risk(SEP_11, "moved", None),
        risk(SEP_13, "moved", 50),
    ]
    loans = [
        make_loan(SEP_10, "moved", 1.0),
        make_loan(SEP_12, "moved", 1.0),
        make_loan(SEP_13, "moved", 1.0),
    ]
    sources = {CUSTOMER_CHANGES: changes, RISK_DRIVERS: scores, LOANS: loans}
    assert_rows(
        job_on("marketing_contact_list", sources)(),
        [
            ("moved", None, "Roe", None, "m@example.org", False, SEP_12),
            ("tied", "Ann", "Roe", " ", None, None, None),
        ],
    )


def test_exposure_sums_max_debt_and_all_usd_loans(job_on):
    debts = [
        risk(SEP_10, "A", debt=5.0),
        risk(SEP_10, "A", debt=7.0),
        risk(SEP_11, "A"),
    ]
    loans = [make_loan(SEP_10, "A", 20.0)] * 2 + [
        make_loan(SEP_10, "B", 9.0, currency="usd")
    ]
    loans += [make_loan(None, "A", 1.0), make_loan(SEP_10, None, 1.0)]
    assert_rows(
        job_on("customer_exposure", {RISK_DRIVERS: debts, LOANS: loans})(),
        [
            (SEP_10, "A", 7.0, 40.0, 47.0),
            (SEP_11, "A", None, None, 0.0),
            (SEP_10, "B", None, None, 0.0),
        ],
    )


def test_due_dates_keep_day_of_month_or_clamp_to_month_end(job_on):
    loans = [
        make_loan(date(2022, 1, 31), "A", 3000.0, term=2),
        make_loan(date(2022, 1, 28), "B", 5.0, term=1),
        make_loan(date(2022, 6, 30), "C", 1200.0, term=1, currency=None),
        *(make_loan(SEP_10, "D", 1000.0, term=term) for term in (0, 361, None)),
        make_loan(SEP_10, "E", None),
    ]
    assert_rows(
        job_on("loan_due_schedule", {LOANS: loans})(),
        [
            (date(2022, 2, 28), "USD", 2, 2500.0),
            (date(2022, 3, 31), "USD", 1, 1500.0),
            (date(2022, 7, 30), None, 1, 1200.0),
        ],
    )


def test_reconciliation_supports_relative_and_absolute_tolerance(job_on):
    loans = [
        make_loan(SEP_10, "A", 500.0),
        make_loan(SEP_11, "A", 96_000.0),
        make_loan(SEP_11, "alone", 4000.0),
    ]
    loans += [
        make_loan(SEP_12, "A", 2000.0),
        make_loan(SEP_10, "A", 2000.0, currency=None),
    ]
    scores = [risk(day, "A") for day in (SEP_10, SEP_11, SEP_12, SEP_12)]
    job = job_on("reconcile_loan_amounts", {LOANS: loans, RISK_DRIVERS: scores})
    assert_rows(
        job(),
        [
            (SEP_10, "USD", 500.0, 1000.0, 500.0, 1.0),
            (SEP_12, "USD", 2000.0, 4000.0, 2000.0, 1.0),
            (SEP_10, None, 2000.0, None, 2000.0, 1.0),
        ],
    )
    mismatches_df = job(tolerance=2000, relative=False)
    assert_rows(mismatches_df, [(SEP_11, "USD", 100_000.0, 96_000.0, 4000.0, 0.04)])


def test_row_counts_are_compared_per_day_and_overall(job_on):
    loans = [
        make_loan(SEP_10, "A", 1.0),
        make_loan(SEP_10, None, 1.0),
        make_loan(SEP_11, "A", 1.0),
    ]
    scores = [
        risk(SEP_10, "A"),
        risk(SEP_11, "B"),
        *(risk(SEP_12, id_) for id_ in "BBC"),
    ]
    assert_rows(
        job_on("check_row_counts", {LOANS: loans, RISK_DRIVERS: scores})(),
        [
            (SEP_10, 2, 1, 1, 1, 1, 0, 0, 0),
            (SEP_11, 1, 1, 1, 1, 0, 1, 1, 0),
            (SEP_12, 0, 3, 0, 2, 3, 3, 6, 2),
            (None, 3, 5, 1, 3, 2, 2, 7, 2),
        ],
    )


def test_types_are_inferred_from_latest_upload_only(job_on):
    lines = [
        "2022-02-30,1,5,1.5,,x",
        "2022-09-12,2,5.5,2,true,x",
        "too,short",
        '"open,1,x,x,x,x',
    ]
    files = [
        make_upload(1, "customerDrivers/a.csv", RISK_HEADER, "x,x,x,x,x,x"),
        make_upload(2, "customerDrivers/a.csv", RISK_HEADER, *lines),
        make_upload(
            3, "customerDrivers/b.csv", f"{RISK_HEADER},extra", "x,x,x,x,x,x,x"
        ),
    ]
    assert_rows(
        job_on("schema_contract_types", {tables.DAY_FILES: files})(),
        [
            ("customerDrivers/a.csv", "DATE", "date", "text", 1),
            ("customerDrivers/a.csv", "HEALTH_SCORE", "integer", "decimal", 1),
            ("customerDrivers/a.csv", "CURRENT_DEBT", "decimal", "boolean", 1),
        ],
    )


def test_pivot_returns_every_day_and_segment_regardless_of_column_limit(
    spark, job_on, tmp_path
):
    scores = [risk(SEP_10, id_, segment="mass") for id_ in ("A", "A", "B", None)]
    scores += [risk(None, "A", segment="MASS"), risk(SEP_11, "A", segment=None)]
    job = job_on("pivot_discovered_values", {RISK_DRIVERS: scores})
    root = f"{tmp_path}/wide"
    wide_rows = [(SEP_10, 2, 0), (SEP_11, 0, 0), (None, 0, 1)]
    long_rows = [
        (row[0], *cell) for row in wide_rows for cell in zip(["mass", "MASS"], row[1:])
    ]

    assert_rows(job(root=root), long_rows)
    assert_rows(
        StoredTable(spark, root).read().select("record_date", "mass", "mass_2"),
        wide_rows,
    )
    with settings(spark, {"spark.sql.pivotMaxValues": "1"}):
        assert_rows(job(root=root), long_rows)
    assert StoredTable(spark, root).read().columns == ["record_date", "mass"]


def test_moving_stdev_check_supports_custom_period_thresholds_and_transforms(job_on):
    amounts = {
        date(2022, 8, 15): 10.0,
        date(2022, 8, 22): 12.0,
        date(2022, 8, 31): 14.0,
    }
    loans = [make_loan(day, "A", amount) for day, amount in amounts.items()]
    job = job_on("check_moving_stdevs_daily", {LOANS: loans})
    weekly_options = {"period": "week", "take_logs": False, "take_diffs": False}
    assert_rows(job(**weekly_options), [])
    expected = [("Web", date(2022, 8, 29), 14.0, 14.0, 3 / math.sqrt(2))]
    assert_rows(job(**weekly_options, highest_sigma=2.0), expected)


def test_missing_periods_check_supports_fixed_bounds_and_exclusions(job_on):
    payouts = [(1, datetime(2022, 9, day, 8), 1.0) for day in (6, 8)]
    job = job_on("check_missing_periods", {tables.BRANCH_METRICS: payouts})

    def find_missing_days(**kwargs):
        return job(**kwargs).where("grain = 'day'").selectExpr("day(period_start)")

    assert_values(find_missing_days(), [7])
    week_bounds = {"start": SEP_12 - timedelta(days=7), "end": SEP_12}
    assert_values(
        find_missing_days(**week_bounds, exclude="weekday(period_start) > 4"), [5, 7, 9]
    )


def test_ungrouped_exclusive_ranges_check_requires_gaps(job_on):
    bounds = [(1, 9), (10, 20), (20, 90), (30, 30), (40, 50), (40, 50), (None, 5)]
    blocks = [(-n, "ab"[n % 2], *pair) for n, pair in enumerate(bounds)]
    assert_rows(
        job_on("check_exclusive_ranges_ungrouped", {tables.NUMBER_BLOCKS: blocks})(),
        [
            (-1, 10, 20, 20, True, False),
            (-2, 20, 90, 30, True, False),
            (-3, 30, 30, 40, False, True),
            (-5, 40, 50, 40, True, False),
            (-4, 40, 50, None, True, False),
            (-6, None, 5, None, False, True),
        ],
    )

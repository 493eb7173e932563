"""Tests for warehouse runs using a small synthetic customer dataset."""

from contextlib import contextmanager, suppress
from datetime import date

import pytest

from tallyhouse.operators.incremental import SchemaChangeError
from tallyhouse.plans.warehouse import silver_loan_transactions
from tallyhouse.plans.warehouse_sql import SILVER_LOAN_TRANSACTIONS
from tallyhouse.sources import tables
from tallyhouse.warehouse import models, runs
from tallyhouse.warehouse.days import DateRange
from tallyhouse.warehouse.store import Warehouse
from tests.odd_rows import write_sources
from tests.support import assert_matches_sql, assert_rows, assert_values, rows_of

FIRST = date(2022, 9, 10)
SECOND = date(2022, 9, 11)
BOTH_DAYS = DateRange(FIRST, SECOND)
NO_DELAY_RETRIES = runs.RetryPolicy(delay_seconds=0)

# Day 1 passes all data quality tests. On day 2, customer A is updated and B has a loan but no
# customer record.
FEEDS = {
    tables.CUSTOMER_CHANGES: [
        (FIRST, "A", "Sam", "Roe", None, None, "Male", None, True, FIRST),
        (SECOND, "A", "Sam", "Roe", None, None, "Female", None, True, SECOND),
    ],
    tables.RISK_DRIVERS: [
        (FIRST, "A", None, 99, None, "", FIRST),
        (SECOND, "A", 2000.0, 500, 10.0, "MASS", SECOND),
        (SECOND, "B", 3000.0, None, 20.0, None, SECOND),
    ],
    tables.LOANS: [
        (FIRST, "A", 12, 999.0, "USD", "Web", 0.1, FIRST),
        (SECOND, "A", 12, None, "USD", "Web", 0.1, SECOND),
        (SECOND, "B", 24, 5000.0, "EUR", "Web", 0.2, SECOND),
        (SECOND, None, 24, 5000.0, "EUR", "Web", 0.2, SECOND),
    ],
}


@pytest.fixture(scope="module")
def feeds_dir(spark, tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("feeds"), FEEDS)


@pytest.fixture
def warehouse(spark, feeds_dir, tmp_path):
    return Warehouse.over_feeds(spark, tmp_path, feeds_dir)


def get_row_counts(warehouse):
    return [warehouse.table(model).count() for model in models.MODELS]


@contextmanager
def outage(warehouse, failing_model):
    """Inject an OSError into `failing_model` loads ending on day 2 and expect the block to raise it."""
    original_load_table = warehouse.load_table
    failures = []

    def load_or_fail(model, days, run_id):
        if (model, days.last) == (failing_model, SECOND):
            failures.append(model)
            raise OSError("storage is away")
        return original_load_table(model, days, run_id)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        patch.setattr(warehouse, "load_table", load_or_fail)
        yield failures


def test_gold_has_cleaned_values_and_gender_as_of_loan_date(warehouse):
    warehouse.load(BOTH_DAYS)
    gold_df = warehouse.table(models.LOANS_WITH_DRIVERS).read()
    assert_rows(
        gold_df.drop(
            "payment_period", "currency_type", "evaluation_channel", "interest_rate"
        ),
        [
            (FIRST, "A", 1000.0, "Male", 1500.0, 100, 0.0, "NOT-CLASSIFIED", True),
            (SECOND, "A", None, "Female", 2000.0, 500, 10.0, "MASS", False),
            (SECOND, "B", 5000.0, None, 3000.0, 100, 20.0, "NOT-CLASSIFIED", False),
        ],
    )


@pytest.mark.parametrize("loaded_before", [[], [date(2022, 8, 31)]])
def test_range_load_matches_sequential_daily_loads(
    spark, odd_dir, tmp_path, loaded_before
):
    range_warehouse = Warehouse.over_feeds(spark, tmp_path / "range", odd_dir)
    daily_warehouse = Warehouse.over_feeds(spark, tmp_path / "days", odd_dir)
    for day in loaded_before:
        range_warehouse.load(DateRange.only(day))
        daily_warehouse.load(DateRange.only(day))

    date_range = DateRange(date(2022, 9, 9), SECOND)
    range_warehouse.load(date_range)
    for day in date_range.each():
        daily_warehouse.load(DateRange.only(day))
    for model in models.MODELS:
        assert_rows(
            range_warehouse.table(model).read(),
            rows_of(daily_warehouse.table(model).read()),
        )


@pytest.mark.parametrize(
    ("nulls_equal", "expected"), [(False, [1, 3, 5, 3, 4]), (True, [1, 3, 4, 3, 3])]
)
def test_rerun_duplicates_null_keys_unless_null_safe(warehouse, nulls_equal, expected):
    warehouse.nulls_equal = nulls_equal
    warehouse.load(BOTH_DAYS)
    warehouse.load(DateRange.only(SECOND))
    assert get_row_counts(warehouse) == expected


def test_aggregate_only_load_handles_hot_key_in_every_feed(spark, feeds_dir, tmp_path):
    num_copies = 100_000
    skewed_feeds = {
        name: df.selectExpr("*", f"explode(sequence(1, {num_copies}))")
        for name, df in tables.read_daily_feeds(spark, feeds_dir).items()
    }
    warehouse = Warehouse(
        spark, tmp_path, skewed_feeds, stored=[models.LOAN_AGGREGATES]
    )
    warehouse.load(DateRange.only(FIRST))
    aggregates_df = warehouse.table(models.LOAN_AGGREGATES).read()
    assert_rows(
        aggregates_df.select(
            "gender", "sum_loan_amount", "avg_loan_amount", "monthly_salary"
        ),
        [("Male", 1000.0 * num_copies**3, 1000.0, 1500.0)],
    )


def test_run_can_be_limited_to_one_layer(warehouse):
    report_df = runs.run_day(warehouse, FIRST, models.SILVER)
    assert_rows(
        report_df, [(model.name, 0, 0, 1, 1) for model in models.LOAD_STAGES[0]]
    )
    assert not warehouse.table(models.LOANS_WITH_DRIVERS).exists()
    skipped_tables = {
        result.table_name for result in warehouse.test() if result.failures is None
    }
    assert skipped_tables == {models.LOANS_WITH_DRIVERS.name}
    with pytest.raises(ValueError, match="layer"):
        warehouse.load(DateRange.only(FIRST), "platinum")
    with pytest.raises(ValueError, match="all layers at once"):
        warehouse.load(BOTH_DAYS, models.GOLD)


def test_gated_build_skips_tables_downstream_of_failed_test(warehouse):
    assert_values(
        runs.run_gated_build(warehouse, FIRST).select("status"), [runs.PASSED] * 5
    )
    assert runs.run_quality_gate(warehouse).passed
    assert_rows(
        runs.run_gated_build(warehouse, SECOND),
        [
            (models.CUSTOMERS.name, runs.PASSED, 0, 1),
            (models.RISK_DRIVERS.name, runs.FAILED, 1, 3),
            (models.LOANS.name, runs.FAILED, 2, 4),
            (models.LOANS_WITH_DRIVERS.name, runs.SKIPPED, None, 1),
            (models.LOAN_AGGREGATES.name, runs.SKIPPED, None, 1),
        ],
    )


def test_historical_load_retry_does_not_duplicate_rows(warehouse):
    with outage(warehouse, models.LOANS_WITH_DRIVERS):
        warehouse.load(BOTH_DAYS, run_id="history")
    assert get_row_counts(warehouse) == [0, 3, 4, 0, 0]
    warehouse.load(BOTH_DAYS, run_id="history")
    assert get_row_counts(warehouse) == [1, 3, 4, 3, 3]


def test_table_job_backfills_missing_days(spark, odd_dir, tmp_path):
    for day in (date(2022, 8, 31), date(2022, 9, 12)):
        loans_df = silver_loan_transactions(spark, odd_dir, day=day, root=str(tmp_path))
    assert_matches_sql(loans_df, SILVER_LOAN_TRANSACTIONS, odd_dir)


def test_single_table_load_uses_current_upstream_state(warehouse):
    warehouse.load(BOTH_DAYS)
    warehouse.load_table(models.LOANS_WITH_DRIVERS, BOTH_DAYS, alone=True)
    gold_df = (
        warehouse.table(models.LOANS_WITH_DRIVERS).read().where("customer_id = 'A'")
    )
    assert_values(gold_df.select("gender"), ["Female", "Female"])
    assert warehouse.table(models.LOAN_AGGREGATES).version().number == 1


def test_run_resumes_only_if_latest_and_incomplete(spark, tmp_path):
    def run_task(task, fail=False):
        executed = []
        with suppress(OSError), runs.StepLog.of_run(
            spark, tmp_path, task, None, NO_DELAY_RETRIES
        ) as step_log:
            step_log.run_once("step", lambda: executed.append(task))
            if fail:
                raise OSError("power cut")
        return bool(executed)

    assert [run_task("a", fail=True), run_task("a"), run_task("a")] == [
        True,
        False,
        True,
    ]
    assert [run_task("a", fail=True), run_task("b"), run_task("a")] == [
        True,
        True,
        True,
    ]


def test_backfill_resumed_after_mid_step_failure_does_not_duplicate_rows(warehouse):
    with outage(warehouse, models.RISK_DRIVERS) as failures:
        runs.backfill(warehouse, BOTH_DAYS, retries=NO_DELAY_RETRIES)
    assert len(failures) == 1 + 5
    assert get_row_counts(warehouse) == [1, 1, 4, 1, 1]

    runs.backfill(warehouse, BOTH_DAYS, retries=NO_DELAY_RETRIES)
    assert get_row_counts(warehouse) == [1, 3, 4, 3, 3]
    history_df = warehouse.results("test_history", "run_date").read()
    assert_rows(history_df.groupBy("run_date").count(), [(FIRST, 15), (SECOND, 15)])


def test_completed_step_is_skipped_and_schema_change_is_not_retried(spark, tmp_path):
    calls = []

    def raise_schema_change_error():
        calls.append("refused")
        raise SchemaChangeError({"id": "is missing"})

    for _ in range(2):
        step_log = runs.StepLog(spark, str(tmp_path), "run", NO_DELAY_RETRIES)
        step_log.run_once("first", lambda: calls.append("done"))
    with pytest.raises(SchemaChangeError):
        step_log.run_once("second", raise_schema_change_error)
    assert calls == ["done", "refused"]


def test_date_range_rejects_start_after_end():
    with pytest.raises(ValueError, match="after the last"):
        DateRange(SECOND, FIRST)

"""Warehouse run modes: daily load, gated build, backfill, and end-to-end run from daily files."""

from __future__ import annotations

import logging
import re
import time
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, lit

from tallyhouse.functions.columns import alias_columns, all_not_null
from tallyhouse.operators.incremental import SchemaChangeError, replace_partitions
from tallyhouse.operators.reshape import union_tables
from tallyhouse.quality.suite import ERROR, DataTestResult, all_passed, results_to_df
from tallyhouse.session import run_in_parallel, create_small_df
from tallyhouse.sources.files import SharedPath
from tallyhouse.sources.stored_table import StoredTable
from tallyhouse.warehouse.days import DateRange
from tallyhouse.warehouse.landing import LandingZone
from tallyhouse.warehouse.models import GOLD, MODELS, SILVER, LOAD_STAGES, Model
from tallyhouse.warehouse.store import Warehouse

logger = logging.getLogger(__name__)

PASSED = "passed"
FAILED = "failed"
SKIPPED = "skipped"

_AMOUNT_COLUMNS = ("loan_amount", "sum_loan_amount")


class QualityGateResult(NamedTuple):
    """Whether all data tests passed, along with the persisted test results."""

    passed: bool
    outcomes: DataFrame


def run_quality_gate(warehouse: Warehouse) -> QualityGateResult:
    """Run all declared data tests and overwrite the ``test_results`` table."""
    test_results = warehouse.test()
    results_table = warehouse.results("test_results")
    results_table.overwrite(results_to_df(warehouse.spark, test_results))
    return QualityGateResult(all_passed(test_results), results_table.read())


def run_day(warehouse: Warehouse, day: date, layer: str | None = None) -> DataFrame:
    """Load one day into one or all layers and return the row count changes per table.

    Data tests run if the gold layer was loaded. The report overwrites the ``run_results`` table.
    """
    spark = warehouse.spark
    selected = [model for model in warehouse.stored if layer in (None, model.layer)]

    def count_rows() -> dict[Model, int]:
        return dict(
            zip(
                selected,
                run_in_parallel(spark, lambda m: warehouse.table(m).count(), selected),
            )
        )

    before = count_rows()
    deleted_counts = warehouse.load(DateRange.only(day), layer)
    after = count_rows()
    if layer in (None, GOLD):
        run_quality_gate(warehouse)

    def summarize_changes(model: Model) -> tuple[str, int, int, int, int]:
        net_change = after[model] - before[model]
        deleted = deleted_counts[model]
        if deleted is None:
            deleted = warehouse.table(model).last_batch().count() - net_change
        return model.name, before[model], deleted, deleted + net_change, after[model]

    changes = [summarize_changes(model) for model in selected]
    schema = """table_name string, rows_before bigint, rows_deleted bigint,
                rows_inserted bigint, rows_after bigint"""
    results_table = warehouse.results("run_results")
    results_table.overwrite(create_small_df(spark, changes, schema))
    return results_table.read()


def run_gated_build(
    warehouse: Warehouse, day: date, selection: Collection[Model] = MODELS
) -> DataFrame:
    """Load and test each selected table, skipping tables downstream of a failed test.

    Unselected tables are not tested, so they cause no skips. Returns a report with each selected
    table's ``status``, which is persisted along with the results of the tests that ran.
    """
    spark = warehouse.spark
    results_by_model: dict[Model, list[DataTestResult]] = {}

    def load_and_test(model: Model) -> list[DataTestResult]:
        warehouse.load_table(model, DateRange.only(day))
        return warehouse.test_table(model)

    def has_failed_upstream(model: Model) -> bool:
        return any(
            has_failed_upstream(upstream)
            or not all_passed(results_by_model.get(upstream, []))
            for upstream in model.depends_on
        )

    def summarize_build(model: Model) -> tuple[str, str, int | None, int]:
        row_count = warehouse.table(model).count()
        if model not in results_by_model:
            return model.name, SKIPPED, None, row_count
        failed_count = sum(result.status == ERROR for result in results_by_model[model])
        return model.name, FAILED if failed_count else PASSED, failed_count, row_count

    for stage in LOAD_STAGES:
        runnable = [
            model
            for model in stage
            if model in selection and not has_failed_upstream(model)
        ]
        results_by_model.update(
            zip(runnable, run_in_parallel(spark, load_and_test, runnable))
        )

    test_results = [
        result for results in results_by_model.values() for result in results
    ]
    warehouse.results("test_results").overwrite(results_to_df(spark, test_results))
    summaries = run_in_parallel(
        spark, summarize_build, [model for model in MODELS if model in selection]
    )
    schema = "table_name string, status string, failed_tests int, rows_after bigint"
    results_table = warehouse.results("build_results")
    results_table.overwrite(create_small_df(spark, summaries, schema))
    return results_table.read()


@dataclass(frozen=True)
class RetryPolicy:
    """Retry limit and backoff for a failed step. The delay doubles from ``delay_seconds``."""

    times: int = 5
    delay_seconds: float = 1


class StepLog:
    """Tracks a run's completed steps with marker files so that a restart can skip them."""

    def __init__(
        self, spark: SparkSession, root: str, run_id: str, retries: RetryPolicy
    ) -> None:
        self._spark = spark
        self._folder = f"{root}/runs/{run_id}"
        self._retries = retries
        self.run_id = run_id

    @classmethod
    @contextmanager
    def of_run(
        cls,
        spark: SparkSession,
        root: str,
        task: str,
        run_id: str | None,
        retries: RetryPolicy,
    ) -> Iterator[StepLog]:
        """Yield the step log for ``run_id`` and mark the run complete if the block succeeds.

        Without an ID, resume the latest run if it is incomplete and has the same task; otherwise
        start a new run.
        """
        if run_id is None:
            existing_runs = SharedPath(spark, f"{root}/runs").children()
            numbered_runs = [
                name for name in existing_runs if re.match("[0-9]{8}[.]", name)
            ]
            run_id = f"{len(numbered_runs):08d}.{task}"
            if (
                run_id not in numbered_runs
                or cls(spark, root, run_id, retries)._marker("end").exists()
            ):
                run_id = f"{len(numbered_runs) + 1:08d}.{task}"
        step_log = cls(spark, root, run_id, retries)
        step_log.run_once("start", lambda: None)
        yield step_log
        step_log.run_once("end", lambda: None)

    def run_once(self, step: str, action: Callable[[], object]) -> None:
        """Run a step unless it is already complete. Re-raise its error if all retries fail."""
        marker = self._marker(step)
        if marker.exists():
            return
        for attempt in range(self._retries.times + 1):
            try:
                action()
                break
            except Exception as exc:
                # Schema changes need manual intervention, so they are not retried.
                if attempt == self._retries.times or isinstance(exc, SchemaChangeError):
                    raise
                logger.warning("step %s failed and will be tried again: %s", step, exc)
                time.sleep(self._retries.delay_seconds * 2**attempt)
        marker.create_text("")

    def _marker(self, step: str) -> SharedPath:
        return SharedPath(self._spark, f"{self._folder}/{step}.done")


def backfill(
    warehouse: Warehouse,
    days: DateRange,
    run_id: str | None = None,
    retries: RetryPolicy = RetryPolicy(),
) -> None:
    """Load silver and gold and run the data tests for each day in order, stopping if a load fails.

    Repeating the call resumes an interrupted run at its first incomplete step. After a completed
    run it reloads the days, unless given that run's ``run_id``. Each table commits the run's
    progress with its rows, so retrying a partially completed step creates no duplicates. Test
    failures are recorded per day and do not block loading.
    """
    task = f"backfill-{days.first}-to-{days.last}"
    with StepLog.of_run(
        warehouse.spark, warehouse.root, task, run_id, retries
    ) as step_log:
        _run_days(warehouse, days, step_log)


def run_from_files(
    uploads_df: DataFrame,
    root: str,
    days: DateRange,
    run_id: str | None = None,
    retries: RetryPolicy = RetryPolicy(),
    full_refresh: bool = False,
) -> Warehouse:
    """Reload all daily files into the landing zone and backfill ``days`` from them.

    The run is resumable, like ``backfill``. A ``full_refresh`` first truncates all silver and gold
    tables and the test history, so the result matches a newly built warehouse. Until it completes,
    readers see only the days loaded so far.
    """
    spark = uploads_df.sparkSession
    landing = LandingZone(uploads_df.sparkSession, root)
    task = f"{'refresh' if full_refresh else 'files'}-{days.first}-to-{days.last}"
    with StepLog.of_run(spark, root, task, run_id, retries) as step_log:
        step_log.run_once("landing", partial(landing.refresh, uploads_df))
        warehouse = Warehouse(spark, root, landing.register_sources())
        if full_refresh:
            step_log.run_once("clearing", partial(_clear_warehouse, warehouse))
        _run_days(warehouse, days, step_log)
    return warehouse


def count_rows_per_day(warehouse: Warehouse) -> DataFrame:
    """Return the ``row_count``, ``null_key_rows`` and total loan ``amount`` per table and day."""

    def aggregate_by_day(model: Model) -> DataFrame:
        df = warehouse.table(model).read()
        amount_expr = next(
            (name for name in _AMOUNT_COLUMNS if name in df.columns), "double(NULL)"
        )
        measures = {
            "row_count": "count(*)",
            "null_key_rows": count_if(~all_not_null(model.key)),
            "amount": f"sum({amount_expr})",
        }
        return df.groupBy("record_date").agg(*alias_columns(measures))

    return union_tables(
        {model.name: aggregate_by_day(model) for model in warehouse.stored},
        "table_name",
    )


def _run_days(warehouse: Warehouse, days: DateRange, step_log: StepLog) -> None:
    for day in days.each():
        for layer in (SILVER, GOLD):
            load_layer = partial(
                warehouse.load, DateRange.only(day), layer, step_log.run_id
            )
            step_log.run_once(f"{day}-{layer}", load_layer)
        step_log.run_once(f"{day}-tests", partial(_record_test_results, warehouse, day))


def _clear_warehouse(warehouse: Warehouse) -> None:
    for table in [
        *map(warehouse.table, warehouse.stored),
        _get_test_history(warehouse),
    ]:
        table.clear()


def _get_test_history(warehouse: Warehouse) -> StoredTable:
    return warehouse.results("test_history", partition_by="run_date")


def _record_test_results(warehouse: Warehouse, day: date) -> None:
    results_df = results_to_df(warehouse.spark, warehouse.test()).withColumn(
        "run_date", lit(day)
    )
    replace_partitions(_get_test_history(warehouse), results_df)

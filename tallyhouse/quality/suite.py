"""Run a suite of data quality tests against a table and assign each a status."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count_if

from tallyhouse.functions.columns import Expression, as_column
from tallyhouse.quality.bounds import Bounds
from tallyhouse.quality.measures import MeasureRule
from tallyhouse.quality.rows import RowRule
from tallyhouse.session import run_in_parallel, create_small_df

logger = logging.getLogger(__name__)

Check = Callable[[DataFrame], DataFrame]

PASS, WARN, ERROR = "pass", "warn", "error"


@dataclass(frozen=True, eq=False)
class DataTest:
    """A data quality check with its severity and failure thresholds.

    The check runs on rows matching ``where``. The failure count is the number of rows it returns,
    or the ``failures`` aggregate over them if set. The status is error if the count is within
    ``error_if`` and ``severity`` is error; otherwise it is warn if the count is within
    ``warn_if``. Both thresholds default to any nonzero count.
    """

    name: str
    check: Check
    column: str | None = None
    where: Expression | None = None
    failures: Expression | None = None
    severity: str = ERROR
    warn_if: Bounds | None = None
    error_if: Bounds | None = None

    def __post_init__(self) -> None:
        if self.severity not in (WARN, ERROR):
            raise ValueError(
                f"severity must be {WARN} or {ERROR}, not {self.severity!r}"
            )

    def status(self, failures: int) -> str:
        """Return the status for a failure count."""

        def meets_threshold(threshold: Bounds | None) -> bool:
            return failures != 0 if threshold is None else threshold.hold(failures)

        if self.severity == ERROR and meets_threshold(self.error_if):
            return ERROR
        return WARN if meets_threshold(self.warn_if) else PASS

    def found(self, table_name: str, failures: int) -> DataTestResult:
        """Build the result of a completed run from its failure count."""
        return DataTestResult(
            table_name, self.column, self.name, failures, self.status(failures)
        )

    def could_not_run(self, table_name: str, reason: str) -> DataTestResult:
        """Log an execution failure and return an error result, regardless of severity."""
        logger.error("test %s on %s could not run: %s", self.name, table_name, reason)
        return DataTestResult(table_name, self.column, self.name, None, ERROR, reason)


class DataTestResult(NamedTuple):
    """A test's result. If it could not run, ``failures`` is None and ``message`` says why."""

    table_name: str
    column_name: str | None
    test_name: str
    failures: int | None
    status: str
    message: str | None = None


def run_suite(
    table_name: str, table: DataFrame, tests: Sequence[DataTest]
) -> list[DataTestResult]:
    """Run every test, even if others fail or cannot run, and return the results in order.

    Row rules and whole-table measure rules are evaluated together in one scan. Every other test is
    a separate job, and the jobs run concurrently.
    """
    count_exprs = {test: _failure_count_expr(test) for test in tests}
    shared_scan_tests = [test for test in tests if count_exprs[test] is not None]
    jobs = [shared_scan_tests, *([test] for test in tests if count_exprs[test] is None)]

    def count_failures(job: list[DataTest]) -> Sequence[int | None]:
        if count_exprs[job[0]] is not None:
            return table.agg(*(count_exprs[test] for test in job)).first()
        (test,) = job
        violations_df = test.check(
            table if test.where is None else table.where(test.where)
        )
        return violations_df.agg(
            as_column("count(*)" if test.failures is None else test.failures)
        ).first()

    def run_job(job: list[DataTest]) -> dict[DataTest, DataTestResult]:
        try:
            counts = [int(count or 0) for count in count_failures(job)]
        except (PySparkException, Py4JJavaError, ValueError) as exc:
            if len(job) > 1:
                return {test: run_job([test])[test] for test in job}
            return {test: test.could_not_run(table_name, str(exc)) for test in job}
        return {test: test.found(table_name, count) for test, count in zip(job, counts)}

    results: dict[DataTest, DataTestResult] = {}
    for job_results in run_in_parallel(table.sparkSession, run_job, filter(None, jobs)):
        results |= job_results
    return [results[test] for test in tests]


def all_passed(results: Iterable[DataTestResult]) -> bool:
    """Return whether no test ended in an error. Warnings do not fail a run."""
    return all(result.status != ERROR for result in results)


def results_to_df(spark: SparkSession, results: Iterable[DataTestResult]) -> DataFrame:
    """Convert test results to a DataFrame for storage."""
    schema = """table_name string, column_name string, test_name string,
                failures bigint, status string, message string"""
    return create_small_df(spark, results, schema)


def _failure_count_expr(test: DataTest) -> Column | None:
    """Return a whole-table aggregate counting the test's failures, or None if there is none."""
    check = test.check
    if test.failures is not None:
        return None
    if isinstance(check, RowRule):
        return count_if(
            (check if test.where is None else check.where(test.where)).broken
        )
    if isinstance(check, MeasureRule) and test.where is None:
        return (~check.passes(as_column(check.measure))).cast("bigint")
    return None

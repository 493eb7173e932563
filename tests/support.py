"""Test helpers for comparing Spark results with expected rows and DuckDB query results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from threading import Event
from typing import Any

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession


def data_dir(scale_factor: str) -> str:
    """Return the source data directory for a scale factor, or skip if TEST_DATA_DIR is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


def rows_of(df: DataFrame) -> list[tuple]:
    """Collect all rows as plain tuples."""
    return _to_tuples(df.toArrow())


def assert_rows(df: DataFrame, expected: Iterable[Sequence[Any]]) -> None:
    """Assert that ``df`` has exactly the expected rows, in any order and within float tolerance."""
    _assert_same(rows_of(df), [tuple(row) for row in expected])


def assert_values(df: DataFrame, expected: Iterable[Any]) -> None:
    """Assert that a single-column DataFrame has exactly the expected values, in any order."""
    assert_rows(df, [(value,) for value in expected])


def run_sql(sql: str, source_dir: str) -> pa.Table:
    """Run SQL in DuckDB, registering the referenced Parquet tables in ``source_dir`` as views."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for path in Path(source_dir).glob("*.parquet"):
            if path.stem in sql:
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
                )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, source_dir: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(sql, source_dir)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    _assert_same(_to_tuples(actual), _to_tuples(expected))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[set[int]]:
    """Simulate executor loss by unregistering all shuffle output once per job.

    The output is dropped mid-stage, so some tasks read the original output and the rest read
    recomputed output. Yields a set that collects the IDs of stages observed being retried.
    """
    status_tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    stop_event = Event()
    affected_job_ids = set()
    retried_stage_ids = set()

    def inject_shuffle_loss() -> None:
        while not stop_event.wait(0.005):
            for job in filter(
                None, map(status_tracker.getJobInfo, status_tracker.getActiveJobsIds())
            ):
                stage_ids = list(job.stageIds)
                final_stage = (
                    status_tracker.getStageInfo(max(stage_ids))
                    if len(stage_ids) > 1
                    else None
                )
                if final_stage and final_stage.currentAttemptId:
                    retried_stage_ids.add(final_stage.stageId)
                elif (
                    final_stage
                    and final_stage.numCompletedTasks
                    and job.jobId not in affected_job_ids
                ):
                    affected_job_ids.add(job.jobId)
                    map_output_tracker.removeOutputsOnExecutor("driver")

    multi_wave_conf = {
        "spark.sql.shuffle.partitions": str(4 * spark.sparkContext.defaultParallelism),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, multi_wave_conf), ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_shuffle_loss)
        try:
            yield retried_stage_ids
        finally:
            stop_event.set()
        future.result()


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan chosen by adaptive query execution."""
    query_execution = df._jdf.queryExecution()
    query_execution.toRdd().count()
    return query_execution.executedPlan().toString().split("== Initial Plan ==")[0]


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(column.name, str(column.type)) for column in table.schema]


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> tuple:
    """Sort by non-floats, then rounded floats, then exact floats, whose last digits may differ."""
    non_float_key = [
        "float" if isinstance(value, float) else repr(value) for value in row
    ]
    floats = [value for value in row if isinstance(value, float)]
    return non_float_key, [float(f"{value:.7g}") for value in floats], floats


def _is_close(actual: Any, expected: Any) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _assert_same(actual: list[tuple], expected: list[tuple]) -> None:
    row_pairs = zip(sorted(actual, key=_sort_key), sorted(expected, key=_sort_key))
    for actual_row, expected_row in row_pairs:
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"got {actual_row}, expected {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"

"""SparkSession configuration and shared session utilities."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_JOBS = 4

# Above this input size, profiling the data is cheaper than a poorly planned shuffle.
LARGE_INPUT_BYTES = 8 << 20

# Sorting or grouping this many narrow rows uses tens of megabytes per task.
ROWS_PER_TASK = 500_000

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Use a shuffled hash join, avoiding the sort, when every partition of one side fits this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A warehouse run reuses more generated classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SETTINGS_LOCK = Lock()
_SETTING_HOLDERS: Counter[tuple[str, str]] = Counter()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config; ``master`` defaults to the launcher's."""
    builder = SparkSession.builder.appName("tallyhouse")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, or the default parallelism if higher."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, spark.sparkContext.defaultParallelism)


def estimate_num_tasks(spark: SparkSession, rows: int) -> int:
    """Return a task count that uses every core, with at most ``ROWS_PER_TASK`` rows per task."""
    return max(rows // ROWS_PER_TASK + 1, spark.sparkContext.defaultParallelism)


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of a DataFrame's input tables from plan statistics."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def is_large(df: DataFrame) -> bool:
    """Return whether a DataFrame's input size exceeds ``LARGE_INPUT_BYTES`` or is unknown."""
    return estimate_input_bytes(df) > LARGE_INPUT_BYTES


@contextmanager
def setting_unless_chosen(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily set a config value, unless it is already set on the session.

    The override is reference-counted across threads and unset when the last context exits.
    """
    session_key = (spark._jsparkSession.sessionUUID(), key)
    with _SETTINGS_LOCK:
        is_managed = (
            _SETTING_HOLDERS[session_key] > 0 or spark.conf.get(key, None) is None
        )
        if is_managed:
            _SETTING_HOLDERS[session_key] += 1
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            if is_managed:
                _SETTING_HOLDERS[session_key] -= 1
                if not _SETTING_HOLDERS[session_key]:
                    del _SETTING_HOLDERS[session_key]
                    spark.conf.unset(key)


def run_in_parallel(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently and return their results in input order.

    All jobs finish before the first failure is raised, so a retry never races with a write from
    the previous attempt.
    """
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as a run report, without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    rows = list(rows)
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def evaluate_constant(spark: SparkSession, expr: Column) -> Any:
    """Evaluate an expression with no column references, without triggering a Spark job."""
    return spark.sql("VALUES (0)").select(expr).first()[0]

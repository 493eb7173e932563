"""Compare every job with an exact result against DuckDB on typical, edge-case and empty tables."""

from importlib import import_module

import pytest
from pyspark.sql import DataFrameWriter

from tallyhouse.operators import skew
from tallyhouse.plans.catalog import JOBS
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.workspace import materialize
from tests.support import assert_matches_sql, settings

# These jobs have no exact expected output; ``test_estimates`` checks their error bounds instead.
ESTIMATES = {
    "approx_distinct_customers",
    "approx_loan_quantiles",
    "seeded_loan_sample",
    "learn_interest_rate",
    "learn_risky_customer",
}

# Plan nodes that compare all pairs of rows or call Python once per row.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)

# Jobs that use a different code path when a table is too large to broadcast and has a hot key.
SKEW_AWARE_JOBS = [
    "silver_customer_information",
    "gold_loans_with_drivers",
    "gold_loan_aggregates",
    "rerun_late_days",
    "land_loan_files",
    "check_computed_columns",
    "running_loan_totals",
    "period_differences",
    "check_relationships",
    "check_quantile_bounds",
    "check_exclusive_ranges",
    "check_sequential_values",
    "check_increasing_values",
    "check_decreasing_values",
]
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_reference_sql(job_name):
    return getattr(import_module(f"{JOBS[job_name].__module__}_sql"), job_name.upper())


def find_unscalable_operators(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [node for node in UNSCALABLE_OPERATORS if node in plan]


@pytest.fixture(autouse=True)
def written_frames_are_scalable(monkeypatch):
    """Check every Parquet write's plan, since a job's final plan may only scan what it wrote."""
    violations = []
    original_write = DataFrameWriter.parquet

    def check_and_write(writer, *args, **kwargs):
        violations.extend(find_unscalable_operators(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", check_and_write)
    yield violations
    assert violations == []


def test_detects_cross_join_in_materialized_table(spark, written_frames_are_scalable):
    materialize(spark.range(2).crossJoin(spark.range(2).toDF("other")), "pairs")
    assert written_frames_are_scalable.pop() in UNSCALABLE_OPERATORS


@pytest.mark.parametrize("name", [name for name in JOBS if name not in ESTIMATES])
def test_job_matches_reference_sql(spark, data_dirs, name):
    def check_job(input_dir):
        result_df = JOBS[name](spark, input_dir)
        assert_matches_sql(result_df, get_reference_sql(name), input_dir)
        assert find_unscalable_operators(result_df) == []

    run_in_parallel(spark, check_job, data_dirs)


@pytest.mark.parametrize("name", SKEW_AWARE_JOBS)
def test_skew_handling_matches_reference_sql(spark, odd_dir, monkeypatch, name):
    monkeypatch.setattr(skew, "SMALL_GROUP_ROWS", 2)
    monkeypatch.setattr(skew, "PROBE_SHARE", 1.0)
    with settings(spark, LARGE_TABLE_SETTINGS):
        assert_matches_sql(JOBS[name](spark, odd_dir), get_reference_sql(name), odd_dir)

"""Test the physical plan properties that determine whether a job scales on a large cluster."""

import pytest

from tallyhouse.plans import loans, row_checks, table_checks
from tallyhouse.plans.catalog import JOBS
from tests.support import data_dir, get_executed_plan

SHUFFLE_FREE_JOBS = [
    "check_value_ranges",
    "check_row_expression",
    "check_null_rules",
    "check_column_pairs",
    "check_unique_within_record",
    "check_string_lengths",
    "check_like_patterns",
    "check_regex_patterns",
    "customer_extract_without_pii",
    "unpivot_customer_fields",
]


@pytest.mark.parametrize("name", SHUFFLE_FREE_JOBS)
def test_row_level_jobs_scan_once_without_shuffling(spark, name):
    plan = get_executed_plan(JOBS[name](spark, data_dir("sf0.001")))
    assert plan.count("FileScan") == 1
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    "job", [loans.pivot_loans_by_channel, table_checks.check_aggregate_bounds]
)
def test_multiple_aggregates_share_one_scan_and_one_shuffle(spark, job):
    plan = get_executed_plan(job(spark, data_dir("sf0.001")))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


def test_range_checks_use_predicate_pushdown(spark):
    plan = get_executed_plan(row_checks.check_value_ranges(spark, data_dir("sf0.001")))
    assert "LessThan(monthly_salary,600.0)" in plan.partition("PushedFilters")[2]


def test_top_values_prunes_columns_and_avoids_global_sort(spark):
    plan = get_executed_plan(loans.top_column_values(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<customer_id:string>" in plan
    assert "TakeOrderedAndProject" in plan

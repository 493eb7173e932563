from functools import partial

import pytest

from tallyhouse.quality import keys, rows
from tallyhouse.quality.bounds import above, at_most, exactly
from tallyhouse.quality.measures import MeasureRule
from tallyhouse.quality.suite import ERROR, PASS, WARN, DataTest, all_passed, run_suite


@pytest.fixture(scope="module")
def table(frame):
    return frame("id int, x int", [(1, 5), (1, 50), (2, 70), (None, None)])


@pytest.mark.parametrize(
    ("options", "failures", "status"),
    [
        ({}, 0, PASS),
        ({}, 1, ERROR),
        ({"severity": WARN}, 1, WARN),
        ({"warn_if": above(10), "error_if": above(100)}, 10, PASS),
        ({"warn_if": above(10), "error_if": above(100)}, 100, WARN),
        ({"warn_if": above(10), "error_if": above(100)}, 101, ERROR),
        ({"error_if": exactly(0)}, 0, ERROR),
    ],
)
def test_status_reflects_severity_and_thresholds(options, failures, status):
    assert DataTest("any", lambda df: df, **options).status(failures) == status


def test_shared_scan_counts_failures_per_check(table):
    upper_bound_rule = rows.within("x", at_most(10))
    tests = [
        DataTest("small", upper_bound_rule),
        DataTest("small first", upper_bound_rule, where="id = 1"),
        DataTest("excess", upper_bound_rule, failures="sum(x)"),
        DataTest("no excess", upper_bound_rule, where="id = 9", failures="sum(x)"),
        DataTest("unique", partial(keys.duplicate_values, column="id")),
        DataTest("filled", rows.not_null("id")),
        DataTest("peak", MeasureRule("max(x)", at_most(60))),
        DataTest("first peak", MeasureRule("max(x)", at_most(60)), where="id = 1"),
    ]
    results = run_suite("table", table, tests)
    assert [result.test_name for result in results] == [test.name for test in tests]
    assert [result.failures for result in results] == [2, 1, 120, 0, 1, 1, 1, 0]


def test_execution_error_in_one_test_does_not_abort_suite(table):
    tests = [
        DataTest("typo", rows.not_null("no_such_column")),
        DataTest("filled", rows.not_null("id"), severity=WARN),
    ]
    error_result, warn_result = run_suite("table", table, tests)
    assert (error_result.status, error_result.failures) == (ERROR, None)
    assert "no_such_column" in error_result.message
    assert (warn_result.status, warn_result.failures) == (WARN, 1)
    assert all_passed([warn_result]) and not all_passed([warn_result, error_result])

"""Data test suites for the source tables, and the jobs that run them and report results."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.settings import CHANNELS, CUTOFF_TIME, CURRENCIES, SEGMENTS
from tallyhouse.quality import (
    comparison,
    freshness,
    keys,
    layout,
    measures,
    rows,
    values,
)
from tallyhouse.quality.bounds import above, at_least, below, between, exactly
from tallyhouse.quality.freshness import Age
from tallyhouse.quality.measures import MeasureRule
from tallyhouse.quality.suite import (
    WARN,
    DataTest,
    DataTestResult,
    results_to_df,
    run_suite,
)
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.stored_table import StoredTable
from tallyhouse.sources.tables import (
    CUSTOMER_CHANGES,
    LOANS,
    RISK_DRIVERS,
    read_daily_feeds,
    read_source,
)
from tallyhouse.sources.workspace import new_work_path
from tallyhouse.warehouse.rules import CUSTOMER_DAY_KEY, MINIMUM_LOAN


def check_suite_statuses(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Run the loan feed's suite, store the report, and return each test's failures and status."""
    results = run_suite(
        LOANS, read_source(spark, data_dir, LOANS), build_loan_feed_suite()
    )
    return _persist_report(spark, results, root).select(
        "test_name", "failures", "status"
    )


def check_feeds_before_load(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = CUTOFF_TIME,
    root: str | None = None,
) -> DataFrame:
    """Run table-level freshness and sanity checks on the three daily feeds before loading."""
    feeds = read_daily_feeds(spark, data_dir)
    suites = build_readiness_suites(feeds, now)
    results_per_feed = run_in_parallel(
        spark, lambda name: run_suite(name, feeds[name], suites[name]), suites
    )
    results = [result for feed_results in results_per_feed for result in feed_results]
    return _persist_report(spark, results, root).drop("column_name", "message")


def build_loan_feed_suite() -> list[DataTest]:
    """Build the data tests for the raw loan feed."""
    return [
        DataTest("id_not_null", rows.not_null("customer_id")),
        DataTest(
            "rate_floor", rows.within("interest_rate", at_least(0.05)), severity=WARN
        ),
        DataTest(
            "usd_term",
            rows.within("payment_period", at_least(12)),
            where="currency_type = 'USD'",
            warn_if=above(10),
            error_if=above(1_000),
        ),
        DataTest(
            "small_amounts",
            rows.within("loan_amount", at_least(MINIMUM_LOAN)),
            failures="count(DISTINCT customer_id)",
            warn_if=above(100),
            error_if=above(100_000),
        ),
        # Repeat customers are expected, so a lack of duplicate IDs indicates a data problem.
        DataTest(
            "id_repeats_expected",
            partial(keys.duplicate_values, column="customer_id"),
            warn_if=below(4),
            error_if=exactly(0),
        ),
        DataTest("file_date_not_null", rows.not_null("file_date")),
    ]


def build_readiness_suites(
    feeds: Mapping[str, DataFrame], now: datetime
) -> dict[str, list[DataTest]]:
    """Build a suite per feed to detect table-level delivery problems rather than invalid rows."""
    freshness_args = {"age": Age(1, "day"), "now": now}
    key_position_rules = [
        layout.has_column_at(name, position)
        for position, name in enumerate(CUSTOMER_DAY_KEY, 1)
    ]
    common_tests = [
        DataTest(
            "key_comes_first", partial(layout.layout_faults, rules=key_position_rules)
        ),
        DataTest(
            "delivered",
            partial(freshness.latest_too_old, column="file_date", **freshness_args),
        ),
        DataTest(
            "up_to_date",
            partial(freshness.no_recent_rows, column="record_date", **freshness_args),
        ),
    ]
    salary_bounds = between(1_000, 10_000)
    customer_tests = [
        DataTest(
            "deliveries_without_repeats",
            partial(
                comparison.row_count_mismatches,
                other=feeds[CUSTOMER_CHANGES].distinct(),
                group_by=["file_date"],
            ),
            severity=WARN,
        ),
        DataTest("has_emails", measures.has_values("email")),
        DataTest("activity_varies", measures.not_constant("is_active"), severity=WARN),
        DataTest(
            "ids_filled",
            MeasureRule(measures.filled_share("customer_id"), at_least(0.99)),
        ),
    ]
    risk_tests = [
        DataTest(
            "known_segments",
            partial(
                values.unexpected_values,
                column="category",
                values=SEGMENTS,
                null_passes=True,
            ),
            severity=WARN,
        ),
        DataTest(
            "median_salary",
            partial(
                measures.quantile_outside, column="monthly_salary", bounds=salary_bounds
            ),
        ),
        DataTest(
            "fewer_rows_than_loans",
            partial(comparison.not_fewer_rows, other=feeds[LOANS]),
            failures="sum(excess)",
            severity=WARN,
        ),
    ]
    loan_tests = [
        DataTest(
            "all_channels_present",
            partial(
                values.missing_values, column="evaluation_channel", values=CHANNELS
            ),
        ),
        DataTest(
            "no_placeholder_currency",
            partial(
                values.forbidden_values, column="currency_type", values=["XXX", ""]
            ),
            severity=WARN,
        ),
        DataTest(
            "main_currency",
            partial(
                values.common_value_outside, column="currency_type", values=CURRENCIES
            ),
        ),
    ]
    tests_by_feed = {
        CUSTOMER_CHANGES: customer_tests,
        RISK_DRIVERS: risk_tests,
        LOANS: loan_tests,
    }
    return {name: [*common_tests, *tests] for name, tests in tests_by_feed.items()}


def _persist_report(
    spark: SparkSession, results: Sequence[DataTestResult], root: str | None
) -> DataFrame:
    report = StoredTable(spark, root or new_work_path(spark, "test-results"))
    report.overwrite(results_to_df(spark, results))
    return report.read()

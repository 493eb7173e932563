"""Check the error bounds of approximate, sampling and ML jobs against exact computations."""

import math
from collections import Counter

import numpy as np
import pytest

from tallyhouse.plans import learning, loans
from tallyhouse.sources.tables import LOANS, RISK_DRIVERS, read_source
from tests.support import assert_matches_sql, data_dir, rows_of, run_sql

EXACT_CUSTOMERS_SQL = """
SELECT ['month_channel', 'month', NULL, 'all'][grouping(month_start, evaluation_channel) + 1],
       month_start, evaluation_channel, count(*), count(DISTINCT customer_id)
FROM (SELECT *, date_trunc('month', record_date)::DATE AS month_start FROM daily_loan_transactions)
GROUP BY ROLLUP (month_start, evaluation_channel)
"""

RATE_EXAMPLES_SQL = """
SELECT record_date, customer_id, payment_period, health_score, avg(interest_rate) AS actual_rate
FROM daily_loan_transactions
JOIN (SELECT record_date, customer_id, greatest(max(health_score), 100) AS health_score
      FROM daily_customer_drivers GROUP BY ALL) USING (record_date, customer_id)
WHERE payment_period IS NOT NULL AND interest_rate BETWEEN 0.05 AND 1
  AND record_date {} DATE '2022-09-01'
GROUP BY ALL
"""

RISK_EXAMPLES_SQL = """
SELECT record_date, customer_id, coalesce(max(monthly_salary), 1500) AS monthly_salary,
       coalesce(max(current_debt), 0) AS current_debt, min(health_score) < 100 AS is_risky
FROM daily_customer_drivers WHERE record_date >= DATE '2022-09-01' AND customer_id IS NOT NULL
GROUP BY ALL
"""


@pytest.fixture(params=["everyday", "odd"])
def folder(request, odd_dir):
    return odd_dir if request.param == "odd" else data_dir("sf0.01")


def fetch_sql_rows(sql, input_dir):
    return list(
        zip(*(column.to_pylist() for column in run_sql(sql, input_dir).columns))
    )


def area_under_curve(scores, labels):
    ranks, positives = scores.rank(), labels.sum()
    return (
        (ranks[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def test_approx_distinct_counts_are_within_five_percent(spark, folder):
    exact_counts = {
        row[:4]: row[4] for row in fetch_sql_rows(EXACT_CUSTOMERS_SQL, folder)
    }
    estimates = rows_of(loans.approx_distinct_customers(spark, folder))
    assert Counter(row[:4] for row in estimates) == Counter(exact_counts.keys())
    for *group, estimate in estimates:
        exact_count = exact_counts[tuple(group)]
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, folder):
    amounts_sql = """SELECT evaluation_channel, list(loan_amount) FILTER (loan_amount IS NOT NULL)
                 FROM daily_loan_transactions GROUP BY ALL"""
    amounts_by_channel = {
        channel: np.sort(values)
        for channel, values in fetch_sql_rows(amounts_sql, folder)
    }
    estimates = rows_of(loans.approx_loan_quantiles(spark, folder))
    assert len(estimates) == 6 * len(amounts_by_channel)
    for channel, percentile, count, estimate in estimates:
        values = amounts_by_channel[channel]
        ranks = np.flatnonzero(values == estimate) + 1
        assert count == len(values)
        assert np.abs(ranks - count * percentile / 100).min() <= 0.001 * count + 1


def test_sample_contains_about_ten_percent_of_each_group(spark, folder):
    population = fetch_sql_rows("FROM daily_loan_transactions", folder)
    sample = rows_of(loans.seeded_loan_sample(spark, folder))
    assert not Counter(sample) - Counter(population)
    hot_key = Counter(row[1] for row in population).most_common(1)[0][0]
    for key_fn in (
        len,
        lambda row: row[5],
        lambda row: row[7],
        lambda row: row[1] == hot_key,
    ):
        sample_counts = Counter(map(key_fn, sample))
        for group, size in Counter(map(key_fn, population)).items():
            assert abs(sample_counts[group] - size / 10) <= 3 + 1.8 * math.sqrt(size)


def test_rate_prediction_error_is_comparable_to_least_squares_baseline(spark, folder):
    result_df = learning.learn_interest_rate(spark, folder)
    assert_matches_sql(
        result_df.drop("predicted_rate"), RATE_EXAMPLES_SQL.format(">="), folder
    )

    def build_design_matrix(pdf):
        return np.column_stack(
            [np.ones(len(pdf)), pdf.payment_period, pdf.health_score]
        )

    train_pdf = run_sql(RATE_EXAMPLES_SQL.format("<"), folder).to_pandas()
    test_pdf = result_df.toArrow().to_pandas()
    weights = np.linalg.lstsq(
        build_design_matrix(train_pdf), train_pdf.actual_rate, rcond=None
    )[0]
    baseline_error = np.linalg.norm(
        build_design_matrix(test_pdf) @ weights - test_pdf.actual_rate
    )
    assert (
        np.linalg.norm(test_pdf.predicted_rate - test_pdf.actual_rate)
        <= 1.05 * baseline_error
    )


def test_every_holdout_customer_gets_a_risk_score(spark, odd_dir):
    result_df = learning.learn_risky_customer(spark, odd_dir)
    assert_matches_sql(result_df.drop("risk"), RISK_EXAMPLES_SQL, odd_dir)
    assert all(0 <= row[-1] <= 1 for row in rows_of(result_df))


def test_holdout_risk_auc_is_comparable_to_debt_ratio_baseline(spark):
    result_df = learning.learn_risky_customer(spark, data_dir("sf0.01"))
    scored_pdf = result_df.where("is_risky IS NOT NULL").toArrow().to_pandas()
    debt_ratio = scored_pdf.current_debt / scored_pdf.monthly_salary.clip(lower=1)
    baseline_auc = area_under_curve(debt_ratio, scored_pdf.is_risky)
    assert area_under_curve(scored_pdf.risk, scored_pdf.is_risky) >= baseline_auc - 0.05


def test_predicted_risk_is_zero_without_positive_labels(spark, odd_dir):
    low_risk_df = read_source(spark, odd_dir, RISK_DRIVERS).where("health_score >= 100")
    scores = rows_of(
        learning.predict_risk(low_risk_df, learning.FIRST_PREDICTED_DAY).select("risk")
    )
    assert set(scores) == {(0.0,)}


def test_no_rates_are_predicted_without_training_data(spark, odd_dir):
    holdout_df = read_source(spark, odd_dir, LOANS).where(
        "record_date >= DATE '2022-09-01'"
    )
    risk_df = read_source(spark, odd_dir, RISK_DRIVERS)
    assert learning.predict_rates(
        holdout_df, risk_df, learning.FIRST_PREDICTED_DAY
    ).isEmpty()


def test_estimates_handle_empty_tables(spark, empty_dir):
    assert rows_of(loans.approx_distinct_customers(spark, empty_dir)) == [
        ("all", None, None, 0, 0)
    ]
    assert loans.approx_loan_quantiles(spark, empty_dir).isEmpty()
    assert loans.seeded_loan_sample(spark, empty_dir).isEmpty()
    assert learning.learn_risky_customer(spark, empty_dir).isEmpty()

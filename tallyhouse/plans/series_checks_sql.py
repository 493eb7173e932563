"""DuckDB SQL that computes the expected series check results from the source tables."""

CHECK_EXCLUSIVE_RANGES = """
WITH ordered AS (
    SELECT plan_id, valid_from, valid_to, lead(valid_from) OVER in_order AS next_from,
           lead(plan_id) OVER in_order IS NULL AS is_last
    FROM repayment_periods
    WINDOW in_order AS (PARTITION BY plan_id ORDER BY valid_from NULLS LAST, valid_to NULLS LAST)
)
SELECT * FROM (
    SELECT 'gaps_allowed' AS rule_name, * EXCLUDE (is_last),
           coalesce(valid_from < valid_to, false) AS bounds_ok,
           coalesce(valid_to <= next_from, is_last) AS next_ok
    FROM ordered
    UNION ALL
    SELECT 'gaps_not_allowed', * EXCLUDE (is_last), coalesce(valid_from <= valid_to, false),
           coalesce(valid_to = next_from, is_last)
    FROM ordered
) WHERE NOT (bounds_ok AND next_ok)
"""

CHECK_EXCLUSIVE_RANGES_UNGROUPED = """
SELECT block_id, first_number, last_number, lead(first_number) OVER in_order AS next_first,
       coalesce(first_number < last_number, false) AS bounds_ok,
       coalesce(last_number < next_first, lead(block_id) OVER in_order IS NULL) AS next_ok
FROM number_blocks
WINDOW in_order AS (ORDER BY first_number NULLS LAST, last_number NULLS LAST, block_id)
QUALIFY NOT (bounds_ok AND next_ok)
"""

CHECK_COMPUTED_COLUMNS = """
WITH periods AS (
    SELECT plan_id, valid_from, coalesce(valid_to, DATE '2099-01-01') AS ends FROM repayment_periods
), judged AS (
    SELECT plan_id, valid_from, valid_from < ends AND (
        lead(plan_id) OVER in_order IS NULL OR ends <= lead(valid_from) OVER in_order) AS passes
    FROM periods WINDOW in_order AS (PARTITION BY plan_id ORDER BY valid_from NULLS LAST, ends)
)
SELECT 'open_ranges' AS rule_name, plan_id::VARCHAR AS subject, valid_from AS on_date,
       count(*) AS row_count
FROM judged WHERE passes IS NOT TRUE GROUP BY ALL
UNION ALL
SELECT 'email_once', lower(trim(email, ' ')), record_date, count(*) FROM daily_customer_cdc
WHERE email IS NOT NULL AND record_date IS NOT NULL GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'weekly_volume', lower(trim(evaluation_channel, ' ')),
       date_trunc('week', record_date)::DATE, count(*)
FROM daily_loan_transactions GROUP BY ALL HAVING count(*) NOT BETWEEN 10 AND 10000
"""

CHECK_SEQUENTIAL_VALUES = """
SELECT event_id, lag(event_id) OVER (ORDER BY event_id) AS previous_event_id
FROM portal_events QUALIFY event_id != previous_event_id + 1
"""

CHECK_SEQUENTIAL_DAYS = """
WITH days AS (
    SELECT 'daily_customer_cdc' AS table_name, record_date FROM daily_customer_cdc
    UNION SELECT 'daily_customer_drivers', record_date FROM daily_customer_drivers
    UNION SELECT 'daily_loan_transactions', record_date FROM daily_loan_transactions
)
SELECT *, lag(record_date) OVER (PARTITION BY table_name ORDER BY record_date) previous_record_date
FROM days WHERE record_date <= DATE '2022-09-12'
QUALIFY record_date != previous_record_date + 1
"""

CHECK_INCREASING_VALUES = """
SELECT event_id, created_at, lag(created_at) OVER (ORDER BY event_id) AS previous_created_at
FROM portal_events QUALIFY created_at < previous_created_at
"""

CHECK_DECREASING_VALUES = """
SELECT plan_id, valid_from, balance,
       lag(balance) OVER (PARTITION BY plan_id
                          ORDER BY valid_from NULLS LAST, balance DESC NULLS LAST) previous_balance
FROM repayment_periods QUALIFY balance >= previous_balance
"""

CHECK_MOVING_STDEVS_DAILY = """
WITH daily AS (
    SELECT evaluation_channel, record_date, sum(loan_amount) AS metric_value,
           CASE WHEN metric_value > 0 THEN ln(metric_value) ELSE 0 END AS height
    FROM daily_loan_transactions WHERE record_date IS NOT NULL
    GROUP BY evaluation_channel, record_date
), changes AS (
    SELECT * EXCLUDE (height),
           height - lag(height, 1, 0) OVER (PARTITION BY evaluation_channel ORDER BY record_date)
           AS test_value
    FROM daily
)
SELECT *, (test_value - avg(test_value) OVER week) / nullif(stddev_samp(test_value) OVER week, 0)
          AS sigma
FROM changes
WINDOW week AS (
    PARTITION BY evaluation_channel ORDER BY record_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
QUALIFY abs(sigma) > 3 AND record_date BETWEEN DATE '2022-08-30' AND DATE '2022-09-12'
"""

CHECK_MOVING_STDEVS_HOURLY = """
WITH hourly AS (
    SELECT date_trunc('hour', created_at) AS hour_start, count(DISTINCT event_id) AS events
    FROM portal_events WHERE created_at IS NOT NULL GROUP BY ALL
)
SELECT *, avg(events) OVER two_days AS rolling_average,
       stddev_samp(events) OVER two_days AS rolling_stddev,
       (events - rolling_average) / nullif(rolling_stddev, 0) AS sigma,
       coalesce(abs(sigma) <= 6, true) AS passed
FROM hourly WINDOW two_days AS (ORDER BY hour_start ROWS BETWEEN 48 PRECEDING AND 1 PRECEDING)
QUALIFY hour_start BETWEEN TIMESTAMP '2022-09-12 12:00:00' AND TIMESTAMP '2022-09-12 23:00:00'
"""

CHECK_MISSING_PERIODS = """
WITH times AS (
    SELECT measured_at FROM branch_metrics WHERE measured_at < TIMESTAMP '2022-09-13'
), grains AS (
    SELECT unnest(['hour', 'day', 'two_days']) AS grain, to_hours(unnest([1, 24, 48])) AS span,
           min(measured_at)::DATE::TIMESTAMP AS opens, max(measured_at)::DATE::TIMESTAMP AS closes
    FROM times
), periods AS (
    SELECT grain, span, unnest(range(opens, closes, span)) AS period_start FROM grains
)
SELECT grain, period_start
FROM periods LEFT JOIN times ON measured_at >= period_start AND measured_at < period_start + span
WHERE measured_at IS NULL
"""

_TIME_COLUMNS = {
    "daily_customer_cdc": "record_date",
    "daily_customer_drivers": "record_date",
    "daily_loan_transactions": "record_date",
    "day_files": "uploaded_at",
    "squad_responses": "fetched_at",
    "portal_events": "created_at",
    "branch_metrics": "measured_at",
}
_LATEST_TIMESTAMPS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, max({time_column})::TIMESTAMP AS latest_any,
               max({time_column}::TIMESTAMP) FILTER ({time_column} <= TIMESTAMP '2022-09-13 00:30:00') latest_past
        FROM {table}""" for table, time_column in _TIME_COLUMNS.items()
)

CHECK_SOURCE_FRESHNESS = f"""
SELECT *, CASE WHEN latest_past >= TIMESTAMP '2022-09-12 23:30:00' THEN 'pass'
               WHEN latest_past >= TIMESTAMP '2022-09-12 00:30:00' THEN 'warn'
               ELSE 'error' END AS status,
       coalesce(latest_any >= TIMESTAMP '2022-09-12 12:30:00', true) AS plain_recency_ok
FROM ({_LATEST_TIMESTAMPS})
"""

CHECK_GROUPED_RECENCY = """
SELECT branch_id, max(measured_at) AS latest_at FROM branch_metrics
WHERE branch_id IS NOT NULL AND measured_at <= TIMESTAMP '2022-09-13'
GROUP BY branch_id HAVING latest_at < TIMESTAMP '2022-09-06'
"""

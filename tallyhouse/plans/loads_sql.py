"""Expected results of the incremental loads, as DuckDB SQL over the source tables."""

UPSERT_RESENT_LOANS = """
SELECT * FROM daily_loan_transactions
QUALIFY record_date IS NULL OR customer_id IS NULL OR payment_period IS NULL
     OR file_date = max(file_date) OVER (PARTITION BY record_date, customer_id, payment_period)
"""

RERUN_LATE_DAYS = """
SELECT record_date, count(*) FILTER (file_date <= record_date) AS rows_before,
       count(*) FILTER (file_date > record_date) AS late_rows,
       (max(file_date - record_date) FILTER (file_date > record_date))::INT AS max_days_late,
       bool_or(file_date > record_date) AS rerun, count(*) AS rows_after,
       sum(CASE WHEN loan_amount < 1000 THEN 1000 ELSE loan_amount END) AS amount_after
FROM daily_loan_transactions WHERE record_date <= DATE '2022-09-12'
GROUP BY record_date
"""

INSERT_BY_PERIOD_LOAD = """
WITH periods AS (
    SELECT n::INT AS period_number, TIMESTAMP '2020-08-01' + to_weeks(n::INT - 1) AS period_start
    FROM range(1, 120) AS numbers (n)
)
SELECT period_number, period_start, count(*) AS rows_inserted, sum(row_value) AS total_value,
       max(measured_at) AS latest_at
FROM branch_metrics
JOIN periods ON measured_at > period_start AND measured_at <= period_start + INTERVAL 7 DAYS
WHERE measured_at < TIMESTAMP '2022-09-12 23:59:59.999'
GROUP BY ALL
"""

INSERT_BY_PERIOD_RESUME = """
WITH first_load AS (
    SELECT event_id, customer_id, created_at, 1 AS load_number FROM portal_events
    WHERE received_epoch < 1661990400 AND created_at > TIMESTAMP '2021-08-01'
      AND created_at < TIMESTAMP '2022-08-31 23:59:59.999'
)
SELECT * FROM first_load
UNION ALL
SELECT event_id, customer_id, created_at, 2 FROM portal_events
WHERE created_at > (SELECT coalesce(max(created_at), TIMESTAMP '2021-08-01') FROM first_load)
  AND created_at < TIMESTAMP '2022-09-12 23:59:59.999'
"""

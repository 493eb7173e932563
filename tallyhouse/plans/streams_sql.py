"""DuckDB SQL that computes the streaming jobs' expected final tables from the source tables."""

from tallyhouse.plans.intake_sql import LANDED_LOANS_WITH_UPLOAD

STREAM_LAND_LOAN_FILES = LANDED_LOANS_WITH_UPLOAD

STREAM_CUSTOMER_UPSERT = """
SELECT * FROM daily_customer_cdc WHERE customer_id IS NOT NULL AND record_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY record_date DESC, file_date DESC, first_name DESC NULLS LAST,
             last_name DESC NULLS LAST, phone DESC NULLS LAST, email DESC NULLS LAST,
             gender DESC NULLS LAST, address DESC NULLS LAST, is_active DESC NULLS LAST) = 1
"""

STREAM_LOAN_AGGREGATES = """
SELECT record_date, coalesce(nullif(category, ''), 'NOT-CLASSIFIED') AS category, currency_type,
       count(*) AS loans, count(*) FILTER (health_score < 100) AS risky_loans,
       sum(CASE WHEN loan_amount < 1000 THEN 1000 ELSE loan_amount END) AS sum_loan_amount,
       avg(interest_rate) AS avg_interest_rate
FROM daily_loan_transactions JOIN daily_customer_drivers USING (record_date, customer_id)
GROUP BY 1, 2, 3
"""

STREAM_QUALITY_MONITOR = """
SELECT date_trunc('hour', received_at) AS hour_start, count(DISTINCT event_id) AS events,
       count(*) - count(DISTINCT event_id) AS repeats,
       count(DISTINCT event_id) FILTER (created_at IS NULL) AS missing_time,
       count(DISTINCT event_id) FILTER (created_at < received_at - INTERVAL 1 HOUR) AS late_events,
       count(DISTINCT event_id) FILTER (created_at > received_at) AS future_events,
       count(DISTINCT event_id) FILTER (abs(latitude) > 90 OR abs(longitude) > 180) AS bad_place
FROM (SELECT *, make_timestamp(received_epoch * 1000000) AS received_at FROM portal_events)
GROUP BY ALL
"""

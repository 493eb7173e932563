"""Expected results of the loan reports, as DuckDB SQL over the source tables."""

LOAN_SURROGATE_KEYS = """
SELECT md5(concat(record_date, '-', customer_id, '-', payment_period)) AS loan_key,
       count(*) AS row_count,
       count(DISTINCT (record_date, customer_id, payment_period)) AS natural_keys
FROM daily_loan_transactions GROUP BY ALL
"""

_CHANNELS = {
    "branch": "Branch",
    "web": "Web",
    "mobile_app": "Mobile App",
    "call_center": "Call-Center",
    "broker": "Broker",
    "atm": "ATM",
}
_CHANNEL_COUNT_COLUMNS = ", ".join(
    f"count(*) FILTER (evaluation_channel = '{channel}') AS loans_{name}"
    for name, channel in _CHANNELS.items()
)
_CHANNEL_AMOUNT_COLUMNS = ", ".join(
    f"sum(CASE WHEN evaluation_channel = '{channel}' THEN loan_amount ELSE 0 END) AS amount_{name}"
    for name, channel in _CHANNELS.items()
)

PIVOT_LOANS_BY_CHANNEL = f"""
SELECT record_date, currency_type, {_CHANNEL_COUNT_COLUMNS}, {_CHANNEL_AMOUNT_COLUMNS} FROM daily_loan_transactions GROUP BY ALL
"""

TOP_COLUMN_VALUES = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, customer_id NULLS LAST))::INT AS value_rank,
       customer_id, count(*) AS row_count
FROM daily_loan_transactions GROUP BY customer_id QUALIFY value_rank <= 100
"""

LOAN_AMOUNT_HISTOGRAM = """
WITH counted AS (
    SELECT currency_type,
           CASE WHEN loan_amount < 0 THEN 0 WHEN loan_amount >= 50000 THEN 21
                ELSE floor(loan_amount / 2500)::INT + 1 END AS bucket,
           count(*) AS row_count
    FROM daily_loan_transactions GROUP BY ALL
)
SELECT *, row_count / sum(row_count) OVER (PARTITION BY currency_type) AS share FROM counted
"""

LOAN_DUE_SCHEDULE = """
WITH instalments AS (
    SELECT record_date, currency_type, greatest(loan_amount, 1000) / payment_period AS principal,
           unnest(generate_series(1, payment_period))::INT AS n
    FROM daily_loan_transactions
    WHERE record_date IS NOT NULL AND loan_amount IS NOT NULL AND payment_period BETWEEN 1 AND 360
)
SELECT (record_date + to_months(n))::DATE AS due_date, currency_type, count(*) AS instalments,
       sum(principal) AS principal_due
FROM instalments GROUP BY ALL
"""

RUNNING_LOAN_TOTALS = """
SELECT customer_id, record_date, loan_amount,
       sum(loan_amount) OVER (
           PARTITION BY customer_id ORDER BY record_date NULLS LAST) AS amount_to_date,
       sum(loan_amount) OVER (
           PARTITION BY customer_id ORDER BY record_date DESC NULLS FIRST) AS amount_from_date
FROM daily_loan_transactions
"""

"""DuckDB SQL queries that compute the expected table check results from the source tables."""

CHECK_UNIQUE_KEYS = """
SELECT * FROM (
    SELECT 'loan_key' AS rule_name, record_date, customer_id, payment_period, count(*) AS row_count
    FROM daily_loan_transactions GROUP BY ALL
    UNION ALL
    SELECT 'driver_key', record_date, customer_id, NULL, count(*) FROM daily_customer_drivers
    WHERE record_date IS NOT NULL OR customer_id IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'customer_day', record_date, customer_id, NULL, count(*) FROM daily_customer_cdc
    WHERE record_date IS NOT NULL AND customer_id IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'inactive_customer', NULL, customer_id, NULL, count(*) FROM daily_customer_cdc
    WHERE NOT is_active AND customer_id IS NOT NULL GROUP BY ALL
) WHERE row_count > 1
"""

CHECK_RELATIONSHIPS = """
SELECT record_date, customer_id, payment_period, loan_amount FROM daily_loan_transactions l
WHERE customer_id IS NOT NULL AND loan_amount > 0 AND NOT EXISTS (
    SELECT 1 FROM daily_customer_cdc c WHERE c.is_active AND c.customer_id = l.customer_id)
"""

CHECK_COLUMN_COMPLETENESS = " UNION ALL ".join(
    f"""SELECT file_date, '{name}' AS column_name, count({name}) / count(*) AS filled_share,
               count({name}) > 0 AS at_least_one, count(DISTINCT {name}) != 1 AS not_constant,
               count({name}) * 100 >= count(*) * 95 AS share_ok
        FROM daily_customer_drivers GROUP BY file_date"""
    for name in "record_date customer_id monthly_salary health_score current_debt category".split()
)

CHECK_DISTINCT_VALUE_SETS = """
WITH seen AS (SELECT record_date, evaluation_channel FROM daily_loan_transactions),
expected AS (
    SELECT record_date, unnest(['Branch', 'Web', 'Mobile App', 'Call-Center', 'Broker', 'ATM'])
    FROM daily_loan_transactions GROUP BY record_date
)
SELECT *, 'unexpected' AS problem FROM (FROM seen EXCEPT FROM expected)
UNION ALL SELECT *, 'missing' FROM (FROM expected EXCEPT FROM seen)
"""

CHECK_DISTINCT_COUNTS = """
SELECT *, currencies = 2 AS currencies_ok, channels < 7 AS channels_ok,
       terms BETWEEN 5 AND 10 AS terms_ok, customers > 20 AS customers_ok,
       coalesce(unique_share BETWEEN 0.5 AND 1, true) AS share_ok
FROM (SELECT record_date, count(DISTINCT currency_type) AS currencies,
             count(DISTINCT evaluation_channel) AS channels, count(DISTINCT payment_period) terms,
             count(DISTINCT customer_id) AS customers,
             count(DISTINCT customer_id) / nullif(count(customer_id), 0) AS unique_share
      FROM daily_loan_transactions GROUP BY record_date)
"""

_MEASURES = {
    "row_count": ("count(*)", "BETWEEN 10 AND 1000000"),
    "min": ("min(loan_amount)", ">= 1000"),
    "max": ("max(loan_amount)", "<= 150000"),
    "sum": ("sum(loan_amount)", "> 0"),
    "mean": ("avg(loan_amount)", "BETWEEN 5000 AND 12000"),
    "stddev": ("stddev_samp(loan_amount)", "<= 20000"),
}

CHECK_AGGREGATE_BOUNDS = " UNION ALL ".join(
    f"""SELECT record_date, currency_type, '{name}' AS measure, {measure}::DOUBLE AS observed,
               coalesce({measure} {bounds}, true) AS passed
        FROM daily_loan_transactions GROUP BY record_date, currency_type"""
    for name, (measure, bounds) in _MEASURES.items()
)

_QUANTILE_BOUNDS = {
    5: ">= 1000",
    50: "BETWEEN 4000 AND 8000",
    95: "<= 30000",
    99: "<= 50000",
}

CHECK_QUANTILE_BOUNDS = " UNION ALL ".join(
    f"""SELECT currency_type, {percentile} AS "percent",
               quantile_cont(loan_amount, {percentile / 100}) AS observed,
               coalesce(observed {bounds}, true) AS passed
        FROM daily_loan_transactions GROUP BY currency_type"""
    for percentile, bounds in _QUANTILE_BOUNDS.items()
)

_USUAL_VALUES = {
    "currency_type": "'USD', 'EUR'",
    "evaluation_channel": "'Branch', 'Web'",
    "payment_period": "12, 24, 36",
}

CHECK_MOST_COMMON_VALUE = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name,
               (row_number() OVER (ORDER BY count(*) DESC, {name} NULLS LAST))::INT AS top_n,
               {name}::TEXT AS observed, count(*) AS row_count,
               coalesce({name} IN ({expected_values}), true) AS passed
        FROM daily_loan_transactions GROUP BY {name} QUALIFY top_n <= 3"""
    for name, expected_values in _USUAL_VALUES.items()
)

CHECK_CONSISTENT_CASING = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, lower({name}) AS lower_value,
               count(DISTINCT {name}) AS spellings
        FROM daily_customer_cdc GROUP BY ALL HAVING spellings > 1"""
    for name in ("last_name", "email", "gender")
)

CHECK_MULTICOLUMN_SUM = """
SELECT plan_id, sum(principal_bp)::BIGINT AS principal_total,
       sum(interest_bp)::BIGINT AS interest_total, principal_total + interest_total AS total_bp
FROM repayment_periods GROUP BY plan_id HAVING total_bp != 10000
"""

CHECK_GROUP_STDEVS = """
WITH totals AS (
    SELECT 'day' AS rule_name, record_date::TEXT AS group_value, sum(loan_amount) AS total
    FROM daily_loan_transactions GROUP BY ALL
    UNION ALL
    SELECT 'customer', customer_id, sum(loan_amount) FROM daily_loan_transactions GROUP BY ALL
)
SELECT *, avg(total) OVER per_rule AS mean_total, stddev_samp(total) OVER per_rule AS stddev_total,
       (total - mean_total) / nullif(stddev_total, 0) AS sigma
FROM totals WINDOW per_rule AS (PARTITION BY rule_name) QUALIFY abs(sigma) > 3
"""

CHECK_CARDINALITY_EQUALITY = """
WITH loans AS (SELECT customer_id, count(*) AS row_count FROM daily_loan_transactions GROUP BY ALL),
risk AS (SELECT customer_id, count(*) AS row_count FROM daily_customer_drivers GROUP BY ALL)
SELECT 'loans' AS side, * FROM (FROM loans EXCEPT FROM risk)
UNION ALL SELECT 'drivers', * FROM (FROM risk EXCEPT FROM loans)
"""

CHECK_TABLE_EQUALITY = """
WITH a AS (
    SELECT customer_id, monthly_salary, category FROM daily_customer_drivers
    WHERE file_date < DATE '2022-08-01'
), b AS (
    SELECT customer_id, monthly_salary, category FROM daily_customer_drivers
    WHERE file_date >= DATE '2022-08-01'
), differences AS (
    SELECT 'a_minus_b' AS which_diff, * FROM (FROM a EXCEPT FROM b)
    UNION ALL SELECT 'b_minus_a', * FROM (FROM b EXCEPT FROM a)
)
SELECT *,
       (count(*) OVER () + abs(sum(if(which_diff = 'a_minus_b', 1, -1)) OVER ()))::BIGINT failures
FROM differences
"""

CHECK_ROW_COUNTS = """
WITH counted AS (
    SELECT file_date, count(*) FILTER (is_loan) AS loan_rows,
           count(*) FILTER (NOT is_loan) AS driver_rows,
           count(DISTINCT customer_id) FILTER (is_loan) AS loan_customers,
           count(DISTINCT customer_id) FILTER (NOT is_loan) AS driver_customers
    FROM (SELECT file_date, customer_id, true AS is_loan FROM daily_loan_transactions
          UNION ALL SELECT file_date, customer_id, false FROM daily_customer_drivers)
    GROUP BY ROLLUP (file_date)
)
SELECT *, abs(loan_rows - driver_rows) AS equal_failures,
       CASE WHEN driver_rows < loan_rows THEN 0 WHEN driver_rows = loan_rows THEN 1
            ELSE driver_rows - loan_rows END AS fewer_failures,
       abs(loan_rows - 2 * driver_rows) AS factor_failures,
       abs(loan_customers - driver_customers) AS customer_failures
FROM counted
"""

RECONCILE_LOAN_AMOUNTS = """
WITH raw AS (
    SELECT record_date, currency_type, sum(loan_amount) AS raw_total
    FROM daily_loan_transactions GROUP BY ALL
), paired AS (
    SELECT record_date, currency_type,
           sum(CASE WHEN loan_amount < 1000 THEN 1000 ELSE loan_amount END) AS compare_total
    FROM daily_loan_transactions JOIN daily_customer_drivers USING (record_date, customer_id)
    GROUP BY ALL
)
SELECT *, abs(raw_total - coalesce(compare_total, 0)) AS difference,
       difference / raw_total AS difference_share
FROM raw LEFT JOIN paired USING (record_date, currency_type)
WHERE raw_total > 0 AND difference_share > 0.05
"""

"""DuckDB SQL queries that compute the expected source test suite results from the source tables."""

from tallyhouse.sources.tables import CUSTOMER_CHANGES, DAILY_FEEDS, LOANS, RISK_DRIVERS

CHECK_SUITE_STATUSES = """
WITH loans AS (FROM daily_loan_transactions)
SELECT 'id_not_null' AS test_name, count(*) AS failures, if(count(*) > 0, 'error', 'pass') AS status
FROM loans WHERE customer_id IS NULL
UNION ALL
SELECT 'rate_floor', count(*), if(count(*) > 0, 'warn', 'pass')
FROM loans WHERE interest_rate < 0.05
UNION ALL
SELECT 'usd_term', count(*) AS n, if(n > 1000, 'error', if(n > 10, 'warn', 'pass'))
FROM loans WHERE currency_type = 'USD' AND payment_period < 12
UNION ALL
SELECT 'small_amounts', count(DISTINCT customer_id) AS n,
       if(n > 100000, 'error', if(n > 100, 'warn', 'pass'))
FROM loans WHERE loan_amount < 1000
UNION ALL
SELECT 'id_repeats_expected', count(customer_id) AS n, if(n = 0, 'error', if(n < 4, 'warn', 'pass'))
FROM (SELECT customer_id FROM loans GROUP BY ALL HAVING count(*) > 1)
UNION ALL
SELECT 'file_date_not_null', count(*), if(count(*) > 0, 'error', 'pass')
FROM loans WHERE file_date IS NULL
"""

_HAS_RECENT_ROWS = (
    "bool_or(record_date BETWEEN DATE '2022-09-12' AND DATE '2022-09-13')"
)
_IS_UNKNOWN_SEGMENT = (
    "category NOT IN ('STARTER', 'MASS', 'AFFLUENT', 'PREMIUM', 'PRIVATE')"
)
_IS_KNOWN_CHANNEL = "evaluation_channel IN ('Branch', 'Web', 'Mobile App', 'Call-Center', 'Broker', 'ATM')"
_MISSING_CHANNEL_COUNT = (
    f"6 - count(DISTINCT evaluation_channel) FILTER ({_IS_KNOWN_CHANNEL})"
)
_ROW_COUNT_DIFF = f"count(*) - (SELECT count(*) FROM {LOANS})"
_EXCESS_ROW_FAILURES = f"if({_ROW_COUNT_DIFF} = 0, 1, greatest({_ROW_COUNT_DIFF}, 0))"
_PLACEHOLDER_CURRENCY_COUNT = (
    "count(DISTINCT currency_type) FILTER (currency_type IN ('XXX', ''))"
)
_MOST_COMMON_CURRENCY = f"""(SELECT currency_type FROM {LOANS} GROUP BY ALL
                      ORDER BY count(*) DESC, currency_type NULLS LAST LIMIT 1)"""
_DELIVERIES_WITH_DUPLICATES = f"""(SELECT count(DISTINCT file_date) FROM (
    SELECT *, count(*) AS copies FROM {CUSTOMER_CHANGES} GROUP BY ALL) WHERE copies > 1)"""

# Each entry is (table, test name, failure count aggregate, status on failure).
_READINESS_TESTS = [
    *(
        (feed, "delivered", "max(file_date) < DATE '2022-09-12'", "error")
        for feed in DAILY_FEEDS
    ),
    *(
        (feed, "up_to_date", f"{_HAS_RECENT_ROWS} IS NOT TRUE", "error")
        for feed in DAILY_FEEDS
    ),
    *((feed, "key_comes_first", "count(NULL)", "error") for feed in DAILY_FEEDS),
    (
        CUSTOMER_CHANGES,
        "deliveries_without_repeats",
        f"max({_DELIVERIES_WITH_DUPLICATES})",
        "warn",
    ),
    (CUSTOMER_CHANGES, "has_emails", "count(email) = 0", "error"),
    (CUSTOMER_CHANGES, "activity_varies", "count(DISTINCT is_active) = 1", "warn"),
    (
        CUSTOMER_CHANGES,
        "ids_filled",
        "count(customer_id) * 100 < count(*) * 99",
        "error",
    ),
    (
        RISK_DRIVERS,
        "known_segments",
        f"count(DISTINCT category) FILTER ({_IS_UNKNOWN_SEGMENT})",
        "warn",
    ),
    (
        RISK_DRIVERS,
        "median_salary",
        "median(monthly_salary) NOT BETWEEN 1000 AND 10000",
        "error",
    ),
    (RISK_DRIVERS, "fewer_rows_than_loans", _EXCESS_ROW_FAILURES, "warn"),
    (LOANS, "all_channels_present", _MISSING_CHANNEL_COUNT, "error"),
    (LOANS, "no_placeholder_currency", _PLACEHOLDER_CURRENCY_COUNT, "warn"),
    (
        LOANS,
        "main_currency",
        f"count(*) > 0 AND {_MOST_COMMON_CURRENCY} NOT IN ('USD', 'EUR')",
        "error",
    ),
]

CHECK_FEEDS_BEFORE_LOAD = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{name}' AS test_name, failures,
               if(failures = 0, 'pass', '{status}') AS status
        FROM (SELECT coalesce(({failures_expr})::BIGINT, 0) AS failures FROM {table})"""
    for table, name, failures_expr, status in _READINESS_TESTS
)

"""Expected results of the cross-feed reports, as DuckDB SQL over the source tables."""

from tallyhouse.sources.tables import DAILY_FEEDS, SCHEMAS

UNION_FEEDS_BY_NAME = """
SELECT 'daily_customer_cdc' AS source_relation,
       * EXCLUDE (first_name, last_name, phone, email, address)
FROM daily_customer_cdc
UNION ALL BY NAME
SELECT 'daily_customer_drivers' AS source_relation, * REPLACE (health_score::DOUBLE AS health_score)
FROM daily_customer_drivers
UNION ALL BY NAME
SELECT 'daily_loan_transactions' AS source_relation, * FROM daily_loan_transactions
"""


def _column_profile_sql(table: str, column: str, data_type: str) -> str:
    numeric_expr = f"{column if data_type in ('int', 'double') else 'NULL'}::DOUBLE"
    length_expr = f"length({column})::INT" if data_type == "string" else "NULL::INT"
    empty_count_expr = (
        f"count(*) FILTER ({column} = '')" if data_type == "string" else "NULL::BIGINT"
    )
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
       count(*) FILTER ({column} IS NULL) AS null_count, count(DISTINCT {column}) AS distinct_count,
       min({numeric_expr}) AS min_value, max({numeric_expr}) AS max_value, avg({numeric_expr}) AS mean_value,
       stddev_samp({numeric_expr}) AS stddev_value, {empty_count_expr} AS empty_count,
       min({length_expr}) AS min_length, max({length_expr}) AS max_length
FROM {table}"""


TABLE_PROFILE = " UNION ALL ".join(
    _column_profile_sql(table, *column_ddl.split())
    for table in DAILY_FEEDS
    for column_ddl in SCHEMAS[table].split(",")
)

FEED_KEY_OVERLAP = """
WITH loans AS (SELECT record_date, customer_id FROM daily_loan_transactions),
risk AS (SELECT record_date, customer_id FROM daily_customer_drivers),
pairs AS (
    SELECT *, 'both' AS side FROM (FROM loans INTERSECT FROM risk)
    UNION ALL SELECT *, 'loans' FROM (FROM loans EXCEPT FROM risk)
    UNION ALL SELECT *, 'risk' FROM (FROM risk EXCEPT FROM loans)
)
SELECT record_date, count(*) FILTER (side = 'both') AS in_both,
       count(*) FILTER (side = 'loans') AS loans_only, count(*) FILTER (side = 'risk') drivers_only
FROM pairs GROUP BY record_date
"""

PIVOT_DISCOVERED_VALUES = """
WITH cells AS (
    SELECT record_date,
           unnest((SELECT list(DISTINCT category) FROM daily_customer_drivers)) AS category
    FROM daily_customer_drivers GROUP BY record_date
)
SELECT c.record_date, c.category, count(DISTINCT d.customer_id) AS customers
FROM cells c
LEFT JOIN daily_customer_drivers d
       ON d.record_date IS NOT DISTINCT FROM c.record_date AND d.category = c.category
WHERE c.category IS NOT NULL
GROUP BY ALL
"""

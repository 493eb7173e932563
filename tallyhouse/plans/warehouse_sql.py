"""DuckDB SQL queries that compute the expected warehouse job results from the source tables."""

# Maps each CTE alias to its warehouse table name and key columns.
TABLES = {
    "customers": ("silver_customer_information", "customer_id"),
    "risk": ("silver_customer_drivers", "record_date, customer_id"),
    "loans": ("silver_loan_transactions", "record_date, customer_id, payment_period"),
    "paired": ("gold_loans_with_drivers", "record_date, customer_id, payment_period"),
    "totals": (
        "gold_loan_aggregates",
        "record_date, payment_period, evaluation_channel, category, currency_type, gender",
    ),
}

JOINED_COLUMNS = """l.*, c.gender, r.monthly_salary, r.health_score, r.current_debt, r.category,
           r.is_risky_customer"""

_AGGREGATE_COLUMNS = f"""{TABLES["totals"][1]},
           sum(loan_amount) AS sum_loan_amount, avg(loan_amount) AS avg_loan_amount,
           sum(current_debt) AS sum_current_debt, avg(current_debt) AS avg_current_debt,
           max(interest_rate) AS max_interest_rate, min(interest_rate) AS min_interest_rate,
           avg(interest_rate) AS avg_interest_rate, avg(health_score) AS health_score,
           avg(monthly_salary) AS monthly_salary"""


def build_warehouse_ctes(days: str, prefix: str = "") -> str:
    """Build CTEs for the five tables after loading, in order, the dates that match ``days``."""
    return f"""
customer_changes AS (
    SELECT record_date, customer_id, first_name, last_name, phone, email, gender, address, is_active
    FROM {prefix}daily_customer_cdc WHERE record_date {days}
), customers AS (
    SELECT * FROM customer_changes
    QUALIFY customer_id IS NULL OR record_date = max(record_date) OVER (PARTITION BY customer_id)
), risk AS (
    SELECT record_date, customer_id, coalesce(d.monthly_salary, 1500) AS monthly_salary,
           CASE WHEN d.health_score >= 100 THEN d.health_score ELSE 100 END AS health_score,
           coalesce(d.current_debt, 0) AS current_debt,
           coalesce(nullif(d.category, ''), 'NOT-CLASSIFIED') AS category,
           coalesce(d.health_score < 100, false) AS is_risky_customer
    FROM {prefix}daily_customer_drivers d WHERE record_date {days}
), loans AS (
    SELECT record_date, customer_id, payment_period,
           CASE WHEN loan_amount < 1000 THEN 1000 ELSE loan_amount END AS loan_amount,
           currency_type, evaluation_channel, interest_rate
    FROM {prefix}daily_loan_transactions WHERE record_date {days}
), last_change AS (
    SELECT l.record_date, l.customer_id, max(c.record_date) AS changed_on
    FROM loans l
    LEFT JOIN customer_changes c ON c.customer_id = l.customer_id AND c.record_date <= l.record_date
    GROUP BY ALL
), paired AS (
    SELECT {JOINED_COLUMNS}
    FROM loans l
    JOIN risk r USING (record_date, customer_id)
    JOIN last_change USING (record_date, customer_id)
    LEFT JOIN customer_changes c ON c.customer_id = l.customer_id AND c.record_date = changed_on
), totals AS (
    SELECT {_AGGREGATE_COLUMNS}
    FROM paired GROUP BY ALL
)"""


_FULL_LOAD_CTES = build_warehouse_ctes("<= DATE '2022-09-12'")

SILVER_CUSTOMER_INFORMATION = f"WITH {_FULL_LOAD_CTES} SELECT * FROM customers"
SILVER_CUSTOMER_DRIVERS = f"WITH {_FULL_LOAD_CTES} SELECT * FROM risk"
SILVER_LOAN_TRANSACTIONS = f"WITH {_FULL_LOAD_CTES} SELECT * FROM loans"
GOLD_LOANS_WITH_DRIVERS = f"WITH {_FULL_LOAD_CTES} SELECT * FROM paired"
GOLD_LOAN_AGGREGATES = f"WITH {_FULL_LOAD_CTES} SELECT * FROM totals"

_TARGET_DAY = "DATE '2022-09-11'"

_DATED_TABLE_CHANGES = " UNION ALL ".join(
    f"""SELECT '{name}', count(*) FILTER (record_date < {_TARGET_DAY}), 0,
               count(*) FILTER (record_date = {_TARGET_DAY}), count(*) FROM {alias}"""
    for alias, (name, _) in TABLES.items()
    if alias != "customers"
)

WAREHOUSE_DAILY_RUN = f"""
WITH {build_warehouse_ctes(f"<= {_TARGET_DAY}")}, earlier AS (
    SELECT * FROM customer_changes WHERE record_date < {_TARGET_DAY}
    QUALIFY customer_id IS NULL OR record_date = max(record_date) OVER (PARTITION BY customer_id)
), batch AS (
    SELECT * FROM customer_changes WHERE record_date = {_TARGET_DAY}
)
SELECT 'silver_customer_information' AS table_name,
       (SELECT count(*) FROM earlier) AS rows_before,
       (SELECT count(*) FROM earlier SEMI JOIN batch USING (customer_id)) AS rows_deleted,
       (SELECT count(*) FROM batch) AS rows_inserted,
       (SELECT count(*) FROM customers) AS rows_after
UNION ALL {_DATED_TABLE_CHANGES}
"""

_ON_TARGET_DAY = f"record_date = {_TARGET_DAY}"
_RERUN_JOINED_BATCH = f"""
    SELECT {JOINED_COLUMNS}
    FROM loans_after l
    JOIN risk_after r USING (record_date, customer_id)
    LEFT JOIN customers_after c ON c.customer_id = l.customer_id
    WHERE l.{_ON_TARGET_DAY}"""
_RERUN_AGGREGATE_BATCH = (
    f"SELECT {_AGGREGATE_COLUMNS} FROM paired_after WHERE {_ON_TARGET_DAY} GROUP BY ALL"
)


def build_upsert_ctes(alias: str, batch_sql: str, eq_op: str = "=") -> str:
    """Build CTEs for a batch and for the table after upserting that batch."""
    join_cond = " AND ".join(
        f"old.{name} {eq_op} new.{name}" for name in _get_key_columns(alias)
    )
    return f"""{alias}_batch AS ({batch_sql}), {alias}_after AS (
    SELECT * FROM {alias} old ANTI JOIN {alias}_batch new ON {join_cond}
    UNION ALL SELECT * FROM {alias}_batch
)"""


def _get_key_columns(alias: str) -> list[str]:
    return TABLES[alias][1].split(", ")


def _build_rerun_ctes(eq_op: str) -> str:
    batches = {
        "customers": f"SELECT * FROM customer_changes WHERE {_ON_TARGET_DAY}",
        "risk": f"SELECT * FROM risk WHERE {_ON_TARGET_DAY}",
        "loans": f"SELECT * FROM loans WHERE {_ON_TARGET_DAY}",
        "paired": _RERUN_JOINED_BATCH,
        "totals": _RERUN_AGGREGATE_BATCH,
    }
    return ", ".join(
        [
            _FULL_LOAD_CTES,
            *(build_upsert_ctes(*batch, eq_op) for batch in batches.items()),
        ]
    )


WAREHOUSE_RERUN_DAY = f"WITH {_build_rerun_ctes('=')} SELECT * FROM totals_after"

_AMOUNT_COLUMNS = {
    "loans": "loan_amount",
    "paired": "loan_amount",
    "totals": "sum_loan_amount",
}
_BEFORE_AND_AFTER_ROWS = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, record_date, {bool(suffix)} AS is_after,
               {" IS NULL OR ".join(_get_key_columns(alias))} IS NULL AS has_null,
               {_AMOUNT_COLUMNS.get(alias, "NULL::DOUBLE")} AS amount
        FROM {alias}{suffix}"""
    for alias, (name, _) in TABLES.items()
    for suffix in ("", "_after")
)

WAREHOUSE_RERUN_DAY_NULL_SAFE = f"""
WITH {_build_rerun_ctes("IS NOT DISTINCT FROM")}
SELECT table_name, record_date,
       count(*) FILTER (NOT is_after) AS rows_before, count(*) FILTER (is_after) AS rows_after,
       count(*) FILTER (has_null AND NOT is_after) AS null_key_rows_before,
       count(*) FILTER (has_null AND is_after) AS null_key_rows_after,
       sum(amount) FILTER (is_after) AS amount_after
FROM ({_BEFORE_AND_AFTER_ROWS}) GROUP BY ALL
"""

_TESTS = [
    *(
        (alias, "customer_id", name, failure_clause)
        for alias in ("customers", "risk", "loans", "paired")
        for name, failure_clause in [
            ("unique", "IS NOT NULL GROUP BY customer_id HAVING count(*) > 1"),
            ("not_null", "IS NULL"),
        ]
    ),
    ("customers", "first_name", "not_null", "IS NULL"),
    ("customers", "last_name", "not_null", "IS NULL"),
    ("risk", "monthly_salary", "between", "NOT BETWEEN 600 AND 150000"),
    ("risk", "health_score", "between", "NOT BETWEEN 100 AND 900"),
    ("loans", "payment_period", "between", "< 12"),
    ("loans", "loan_amount", "between", "< 1000"),
    ("loans", "interest_rate", "between", "< 0.05"),
]
_TEST_RESULTS = " UNION ALL ".join(
    f"""
    SELECT '{TABLES[alias][0]}' AS table_name, '{column}' AS column_name, '{name}' AS test_name,
           count(*) AS failures
    FROM (SELECT 1 FROM {alias} WHERE {column} {failure_clause})"""
    for alias, column, name, failure_clause in _TESTS
)

WAREHOUSE_QUALITY_GATE = f"""
WITH {_FULL_LOAD_CTES}, outcomes AS ({_TEST_RESULTS})
SELECT *, if(failures = 0, 'pass', 'error') AS status FROM outcomes
"""

_ROW_COUNTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS built_rows,
               count(*) FILTER (record_date < DATE '2022-09-12') AS skipped_rows,
               {max(index - 2, 0)} AS wave
        FROM {alias}""" for index, (alias, (name, _)) in enumerate(TABLES.items())
)

WAREHOUSE_GATED_BUILD = f"""
WITH {_FULL_LOAD_CTES}, outcomes AS ({_TEST_RESULTS}), sizes AS ({_ROW_COUNTS}), graded AS (
    SELECT *, (SELECT count(*) FROM outcomes o
               WHERE o.table_name = s.table_name AND failures > 0)::INT AS failed
    FROM sizes s
), gated AS (
    SELECT *, EXISTS (SELECT 1 FROM graded u WHERE u.wave < g.wave AND u.failed > 0) AS skipped
    FROM graded g
)
SELECT table_name,
       CASE WHEN skipped THEN 'skipped' WHEN failed > 0 THEN 'failed' ELSE 'passed' END AS status,
       if(skipped, NULL, failed) AS failed_tests,
       if(skipped, skipped_rows, built_rows) AS rows_after
FROM gated
"""

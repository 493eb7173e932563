"""DuckDB SQL that computes the expected row check results from the source tables."""


def _violations_sql(table: str, select_list: str, rules: dict[str, str]) -> str:
    """Build a query that selects the rows matching each rule's violation condition."""
    return " UNION ALL ".join(
        f"SELECT '{name}' AS rule_name, {select_list} FROM {table} WHERE {condition}"
        for name, condition in rules.items()
    )


def _violations_with_observed_sql(
    table: str, rules: dict[str, tuple[str, str]], alias: str = "observed"
) -> str:
    """Build a violations query with the record date, customer ID and each rule's observed value."""
    return " UNION ALL ".join(
        _violations_sql(
            table, f"record_date, customer_id, {observed} AS {alias}", {name: condition}
        )
        for name, (observed, condition) in rules.items()
    )


CHECK_VALUE_RANGES = _violations_with_observed_sql(
    "daily_customer_drivers",
    {
        "salary": ("monthly_salary", "observed < 600 OR observed > 150000"),
        "score": ("health_score", "observed < 100 OR observed > 900"),
        "debt": ("current_debt", "observed < 0"),
        "private_debt": (
            "current_debt",
            "category = 'PRIVATE' AND (observed <= 0 OR observed >= 100000)",
        ),
    },
)

CHECK_ROW_EXPRESSION = _violations_sql(
    "daily_loan_transactions",
    "record_date, customer_id, payment_period, loan_amount, currency_type",
    {
        "instalment": "currency_type = 'USD' AND loan_amount > 2500 * payment_period::BIGINT",
        "long_or_small": "payment_period < 24 AND loan_amount > 50000",
        "atm_offer": """evaluation_channel = 'ATM'
            AND (currency_type != 'USD' OR payment_period != 12)
            AND (currency_type != 'USD' OR payment_period != 24)
            AND (currency_type != 'EUR' OR payment_period != 12)""",
    },
)

_VALUE_RULES = {
    "currency_in_set": (
        "currency_type",
        "observed IS NULL OR observed NOT IN ('USD', 'EUR')",
    ),
    "channel_accepted": (
        "evaluation_channel",
        "observed NOT IN ('Branch', 'Web', 'Mobile App', 'Call-Center', 'Broker', 'ATM')",
    ),
    "currency_not_in_set": ("currency_type", "observed IN ('XXX', '')"),
    "term_not_accepted": ("payment_period::TEXT", "payment_period IN (0, 6)"),
}

CHECK_VALUE_SETS = " UNION ALL ".join(
    f"""SELECT '{name}' AS rule_name, file_date, {observed} AS observed, count(*) AS failing_rows
        FROM daily_loan_transactions WHERE {condition} GROUP BY ALL"""
    for name, (observed, condition) in _VALUE_RULES.items()
)

CHECK_COLUMN_PAIRS = _violations_sql(
    "repayment_periods",
    "plan_id, valid_from, valid_to, amount_due, amount_paid",
    {
        "ends_after_start": "valid_to <= valid_from",
        "not_overpaid": "amount_due < amount_paid",
        "paid_in_full": "amount_paid != amount_due",
        "paid_null_safe": "valid_to <= '2022-09-12' AND amount_paid IS DISTINCT FROM amount_due",
    },
)

CHECK_NULL_RULES = _violations_with_observed_sql(
    "daily_customer_cdc",
    {
        "id_not_null": ("customer_id", "observed IS NULL"),
        "active_has_email": ("email", "is_active AND observed IS NULL"),
        "inactive_has_no_phone": ("phone", "NOT is_active AND observed IS NOT NULL"),
        "name_not_empty": ("last_name", "observed = ''"),
    },
)

_FIELDS = "[first_name, last_name, phone, email]"
_DISTINCT_FIELD_COUNT = f"list_unique({_FIELDS})::INT"

CHECK_UNIQUE_WITHIN_RECORD = _violations_with_observed_sql(
    "daily_customer_cdc",
    {
        "all_values_are_missing": (
            _DISTINCT_FIELD_COUNT,
            "distinct_values BETWEEN 1 AND 3",
        ),
        "any_value_is_missing": (
            _DISTINCT_FIELD_COUNT,
            f"distinct_values < 4 AND list_count({_FIELDS}) = 4",
        ),
    },
    "distinct_values",
)

CHECK_STRING_LENGTHS = _violations_with_observed_sql(
    "daily_customer_cdc",
    {
        "id": ("length(customer_id)::INT", "observed_length != 14"),
        "phone": ("length(phone)::INT", "observed_length != 14"),
        "first_name": (
            "length(first_name)::INT",
            "observed_length NOT BETWEEN 2 AND 100",
        ),
        "address": (
            "length(address)::INT",
            "is_active AND observed_length NOT BETWEEN 8 AND 199",
        ),
    },
    "observed_length",
)

CHECK_LIKE_PATTERNS = _violations_with_observed_sql(
    "daily_customer_cdc",
    {
        "email_like": ("email", "email NOT LIKE '%@%'"),
        "phone_any": (
            "phone",
            "phone NOT LIKE '(___) ___-____' AND length(phone) != 10",
        ),
        "email_all": ("email", "email NOT LIKE '_%@%' OR email NOT LIKE '%.%'"),
        "email_not_like": ("email", "email LIKE '%&%'"),
        "address_none": ("address", "address LIKE 'PO Box%' OR address = 'unknown'"),
        "address_not_both": ("address", "address LIKE '%,%' AND address LIKE '%Flat%'"),
    },
)


def _full_match_rule(column: str, pattern: str) -> tuple[str, str]:
    return column, f"{column} IS NULL OR NOT regexp_full_match({column}, '{pattern}')"


CHECK_REGEX_PATTERNS = _violations_with_observed_sql(
    "daily_customer_cdc",
    {
        "email_form": _full_match_rule("email", "[a-zA-Z0-9.]+@[a-zA-Z.]+"),
        "phone_any": _full_match_rule(
            "phone", "[(][0-9]{3}[)] [0-9]{3}-[0-9]{4}|[0-9]{10}"
        ),
        "address_all": _full_match_rule("address", "(?s)[0-9].*[A-Z].*"),
        "email_not": ("email", "contains(email, '&')"),
        "name_none": (
            "last_name",
            "regexp_matches(last_name, '^[a-z]') OR last_name LIKE '% '",
        ),
        "email_not_both": (
            "email",
            "regexp_matches(email, '[A-Z]') AND regexp_matches(email, '[0-9]')",
        ),
    },
)

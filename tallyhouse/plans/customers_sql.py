"""Expected results of the customer reports, as DuckDB SQL over the source tables."""

_TRACKED_COLUMNS = (
    "first_name",
    "last_name",
    "phone",
    "email",
    "gender",
    "address",
    "is_active",
)
_CONTENT_EXPR = " || '-' || ".join(
    f"coalesce({name}::TEXT, '')" for name in _TRACKED_COLUMNS
)

CUSTOMER_HISTORY_RANGES = f"""
WITH daily AS (
    SELECT customer_id, record_date, md5({_CONTENT_EXPR}) AS content_key
    FROM daily_customer_cdc WHERE customer_id IS NOT NULL AND record_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, record_date ORDER BY file_date DESC, content_key DESC) = 1
), starts AS (
    SELECT * FROM daily
    QUALIFY content_key IS DISTINCT FROM
            lag(content_key) OVER (PARTITION BY customer_id ORDER BY record_date)
)
SELECT customer_id, record_date AS valid_from, lead(record_date) OVER in_order AS valid_to,
       (row_number() OVER in_order)::INT AS version_number, content_key
FROM starts WINDOW in_order AS (PARTITION BY customer_id ORDER BY record_date)
"""

MARKETING_CONTACT_LIST = """
WITH newest AS (
    SELECT * FROM daily_customer_cdc
    WHERE customer_id IS NOT NULL AND record_date <= DATE '2022-09-12'
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY record_date DESC, file_date DESC, is_active DESC NULLS LAST, email DESC NULLS LAST,
                 phone DESC NULLS LAST, last_name DESC NULLS LAST, first_name DESC NULLS LAST) = 1
), last_review AS (
    SELECT * FROM daily_customer_drivers WHERE record_date <= DATE '2022-09-12'
    QUALIFY record_date = max(record_date) OVER (PARTITION BY customer_id)
)
SELECT customer_id, nullif(first_name, '') AS first_name, nullif(last_name, '') AS last_name,
       nullif(phone, '') AS phone, nullif(email, '') AS email,
       (SELECT bool_or(coalesce(health_score < 100, false)) FROM last_review r
        WHERE r.customer_id = c.customer_id) AS is_risky_customer,
       (SELECT max(record_date) FROM daily_loan_transactions l
        WHERE l.customer_id = c.customer_id AND l.record_date <= DATE '2022-09-12') last_loan_date
FROM newest c WHERE is_active AND (c.phone != '' OR c.email != '')
"""

CUSTOMER_EXTRACT_WITHOUT_PII = """
SELECT record_date AS cdc_record_date_v1, nullif(customer_id, '') AS cdc_customer_id_v1,
       nullif(gender, '') AS cdc_gender_v1, is_active AS cdc_is_active_v1,
       file_date AS cdc_file_date_v1
FROM daily_customer_cdc
"""

UNPIVOT_CUSTOMER_FIELDS = " UNION ALL ".join(
    f"""SELECT record_date, customer_id, '{name}' AS field_name, {name}::TEXT AS value
        FROM daily_customer_cdc""" for name in _TRACKED_COLUMNS
)

CUSTOMER_EXPOSURE = """
WITH debts AS (
    SELECT record_date, customer_id, max(current_debt) AS current_debt
    FROM daily_customer_drivers GROUP BY ALL
), requests AS (
    SELECT record_date, customer_id, sum(loan_amount) FILTER (currency_type = 'USD') requested_usd
    FROM daily_loan_transactions GROUP BY ALL
)
SELECT record_date, customer_id, current_debt, requested_usd,
       coalesce(current_debt, 0) + coalesce(requested_usd, 0) AS exposure
FROM debts FULL JOIN requests USING (record_date, customer_id)
WHERE record_date IS NOT NULL AND customer_id IS NOT NULL
"""

CUSTOMER_CONTACT_CLUSTERS = """
WITH RECURSIVE contacts AS (
    SELECT DISTINCT customer_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits,
           lower(trim(email, ' ')) AS mailbox
    FROM daily_customer_cdc WHERE customer_id IS NOT NULL
), links AS (
    SELECT a.customer_id, b.customer_id AS other FROM contacts a JOIN contacts b USING (digits)
    WHERE trim(digits, '0') != ''
    UNION
    SELECT a.customer_id, b.customer_id FROM contacts a JOIN contacts b USING (mailbox)
    WHERE mailbox != ''
), reach (customer_id, other) AS (
    SELECT customer_id, customer_id FROM contacts
    UNION
    SELECT reach.customer_id, links.other FROM reach JOIN links ON links.customer_id = reach.other
)
SELECT customer_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY ALL
"""

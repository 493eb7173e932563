"""Expected results of the file ingestion jobs, as DuckDB SQL over the source tables."""

from tallyhouse.plans.warehouse_sql import build_warehouse_ctes
from tallyhouse.sources.day_files import (
    CUSTOMER_FILES,
    FEEDS,
    LOAN_FILES,
    RISK_DRIVER_FILES,
    Feed,
)

_CONTRACT_COLUMNS = ", ".join(
    f"('{feed.folder}', {position}, '{column.heading.upper()}', '{column.kind}')"
    for feed in FEEDS
    for position, column in enumerate(feed.columns, 1)
)

_FIELD = '("(?:[^"]|"")*"|[^",]*)'

# Split each file into lines, then explode each line into one row per field.
_PARSED_CTES = rf"""
agreed (feed, place, heading, kind) AS (
    VALUES {_CONTRACT_COLUMNS}
), files AS (
    SELECT *, count(*) OVER (PARTITION BY object_key) AS uploads,
           nullif(regexp_extract(
               object_key, '^(customer|customerDrivers|transactions)/[^/]*\.csv$', 1), '') AS feed,
           list_filter(
               regexp_split_to_array(regexp_replace(file_text, '^\x{{FEFF}}', ''), '\r?\n'),
               lambda line: line != '') AS lines
    FROM day_files
    QUALIFY row_number() OVER (
        PARTITION BY object_key ORDER BY uploaded_at DESC, upload_id DESC) = 1
), lines AS (
    SELECT object_key, upload_id, feed, line_number,
           CASE WHEN regexp_full_match(line, '{_FIELD}(,{_FIELD})*') THEN list_transform(
               regexp_extract_all(line || ',', '{_FIELD},', 1),
               lambda field: if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
           ) END AS fields
    FROM (SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_number FROM files)
), headers AS (
    SELECT f.object_key, f.feed,
           coalesce(list_transform(l.fields, lambda field: upper(field)), []) AS headings,
           list_sort(headings) = a.sorted AS sound, a.wanted
    FROM files f
    JOIN (SELECT feed, list(heading ORDER BY heading) AS sorted, list(heading ORDER BY place) wanted
          FROM agreed GROUP BY feed) a USING (feed)
    LEFT JOIN lines l ON l.object_key = f.object_key AND l.line_number = 1
), cells AS (
    SELECT *, lower(value) IN ('true', 'false') AS is_boolean,
           regexp_full_match(value, '-?[0-9]+')
               AND try_cast(value AS INT) IS NOT NULL AS is_integer,
           regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?') AS is_decimal,
           regexp_full_match(value, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND value >= '0001'
               AND try_cast(value AS DATE) IS NOT NULL AS is_date,
           value IS NULL OR CASE kind WHEN 'boolean' THEN is_boolean WHEN 'integer' THEN is_integer
               WHEN 'decimal' THEN is_decimal WHEN 'date' THEN is_date ELSE true END AS fits
    FROM (SELECT object_key, upload_id, feed, line_number, unnest(headings) AS heading,
                 nullif(unnest(fields), '') AS value
          FROM lines JOIN headers USING (object_key, feed)
          WHERE sound AND line_number > 1 AND len(fields) = len(headings))
    JOIN agreed USING (feed, heading)
)"""


def _landing_sql(feed: Feed) -> str:
    columns = ", ".join(
        f"try_cast(max(value) FILTER (heading = '{c.heading.upper()}') AS {c.spark_type}) {c.name}"
        for c in feed.columns
    )
    return f"""
    SELECT object_key, upload_id, {columns}
    FROM cells WHERE feed = '{feed.folder}'
    GROUP BY object_key, upload_id, line_number HAVING bool_and(fits)"""


def _bronze(feed: Feed) -> str:
    return (
        f"WITH {_PARSED_CTES} SELECT * EXCLUDE (upload_id) FROM ({_landing_sql(feed)})"
    )


RAW_ZONE_PUBLISH = f"""
WITH {_PARSED_CTES}
SELECT object_key, upload_id, uploads, strlen(file_text) AS size_bytes, md5(file_text) content_md5
FROM files WHERE feed IS NOT NULL
"""

LAND_CUSTOMER_FILES = _bronze(CUSTOMER_FILES)
LAND_DRIVER_FILES = _bronze(RISK_DRIVER_FILES)
LAND_LOAN_FILES = _bronze(LOAN_FILES)
LAND_LOANS_FROM_RAW_ZONE = LAND_LOAN_FILES
LANDED_LOANS_WITH_UPLOAD = f"WITH {_PARSED_CTES} {_landing_sql(LOAN_FILES)}"

LANDING_SYNC_REPORT = f"""
WITH {_PARSED_CTES}, loaded AS (
    SELECT object_key, count(*) AS sound_lines
    FROM (SELECT object_key FROM cells GROUP BY object_key, line_number HAVING bool_and(fits))
    GROUP BY object_key
)
SELECT object_key, upload_id, files.feed,
       CASE WHEN files.feed IS NULL THEN 'ignored' WHEN len(lines) = 0 THEN 'empty'
            WHEN NOT sound THEN 'refused' ELSE 'loaded' END AS status,
       if(status IN ('ignored', 'empty'), 0, len(lines) - 1) AS data_lines,
       coalesce(sound_lines, 0) AS rows_loaded, data_lines - rows_loaded AS rows_rejected
FROM files LEFT JOIN headers USING (object_key) LEFT JOIN loaded USING (object_key)
"""

_LANDING_CTES = ", ".join(
    f"landed_{feed.source} AS ({_landing_sql(feed)})" for feed in FEEDS
)
_BACKFILL_CTES = build_warehouse_ctes(
    "BETWEEN DATE '2022-09-10' AND DATE '2022-09-12'", prefix="landed_"
)

FILES_TO_GOLD = (
    f"WITH {_PARSED_CTES}, {_LANDING_CTES}, {_BACKFILL_CTES} SELECT * FROM totals"
)

SCHEMA_CONTRACT_COLUMNS = f"""
WITH {_PARSED_CTES}, places AS (
    SELECT DISTINCT object_key, column_name, list_position(wanted, column_name) AS expected,
           list_position(headings, column_name) AS observed
    FROM (SELECT *, unnest(wanted || headings) AS column_name FROM headers)
)
SELECT object_key,
       CASE WHEN observed IS NULL THEN 'missing' WHEN expected IS NULL THEN 'unexpected'
            ELSE 'moved' END AS rule_name,
       column_name, expected, observed
FROM places WHERE expected IS DISTINCT FROM observed
UNION ALL
SELECT object_key, 'forbidden', column_name, expected, observed
FROM places WHERE column_name = 'NATIONALID'
UNION ALL
SELECT object_key, 'count', NULL, len(wanted)::INT, len(headings)::INT
FROM headers WHERE len(wanted) != len(headings)
"""

SCHEMA_CONTRACT_TYPES = f"""
WITH {_PARSED_CTES}
SELECT object_key, heading AS column_name, kind AS expected_type,
       CASE WHEN bool_and(is_boolean) THEN 'boolean' WHEN bool_and(is_integer) THEN 'integer'
            WHEN bool_and(is_decimal) THEN 'decimal' WHEN bool_and(is_date) THEN 'date'
            ELSE 'text' END AS observed_type,
       count(*) FILTER (NOT fits) AS bad_values
FROM cells WHERE value IS NOT NULL
GROUP BY object_key, heading, kind
HAVING kind NOT IN ('text', observed_type) AND (kind, observed_type) != ('decimal', 'integer')
"""

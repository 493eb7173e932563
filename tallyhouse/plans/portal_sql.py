"""DuckDB SQL that computes the expected portal report results from the source tables."""

URL_ROLLUP = """
WITH cut AS (
    SELECT *, replace(replace(url, 'http://', ''), 'https://', '') AS address,
           replace(replace(replace(url, 'android-app://', ''), 'http://', ''), 'https://', '') bare
    FROM portal_events
)
SELECT regexp_extract(bare, '^[^/?]*') AS host,
       CASE WHEN contains(address, '/') THEN regexp_extract(address, '/([^/?]*)', 1)
            WHEN contains(address, '?') THEN '' ELSE address END AS section,
       nullif(split_part(string_split(url, 'utm_source=')[2], '&', 1), '') AS utm_source,
       nullif(split_part(string_split(url, 'utm_medium=')[2], '&', 1), '') AS utm_medium,
       count(DISTINCT event_id) AS events, count(DISTINCT customer_id) AS customers
FROM cut GROUP BY ALL
"""

_PATTERNS = {
    "secure": "regexp_matches(url, '^[hH][tT][tT][pP][sS]://')",
    "offer_page": "regexp_matches(url, '/offers/[0-9]+')",
    "campaign": "regexp_matches(url, '[?&]utm_(source|medium)=[^&]')",
    "nested_url": "url LIKE '%://%://%'",
    "has_query": "url LIKE '%?_%'",
}

PATTERN_AUDIT = " UNION ALL ".join(
    f"""SELECT event_name, '{name}' AS pattern_name, count(*) AS row_count,
               count(*) FILTER ({condition}) AS matching_rows
        FROM portal_events GROUP BY event_name"""
    for name, condition in _PATTERNS.items()
)

DISTANCE_PAIRS = """
WITH events AS (
    SELECT DISTINCT event_id, radians(latitude) AS lat, radians(longitude) AS lon FROM portal_events
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), sites AS (
    SELECT branch_id, radians(latitude) AS lat, radians(longitude) AS lon FROM branches
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
)
SELECT event_id, branch_id,
       2 * 3961 * asin(least(1, sqrt(pow(sin((e.lat - s.lat) / 2), 2)
           + cos(e.lat) * cos(s.lat) * pow(sin((e.lon - s.lon) / 2), 2)))) AS distance_mi,
       distance_mi * 1.60934 AS distance_km
FROM events e JOIN sites s ON e.lat BETWEEN s.lat - 0.001 AND s.lat + 0.001
WHERE distance_km <= 5
"""

_MICROSECONDS_PER_UNIT = {
    "day": 86_400_000_000,
    "hour": 3_600_000_000,
    "minute": 60_000_000,
    "second": 1_000_000,
    "millisecond": 1_000,
    "microsecond": 1,
}
_TIME_DIFF_COLUMNS = ", ".join(
    f"""(epoch_us(date_trunc('{unit}', b)) - epoch_us(date_trunc('{unit}', a))) // {microseconds}
        AS diff_{unit}s"""
    for unit, microseconds in _MICROSECONDS_PER_UNIT.items()
)

PERIOD_DIFFERENCES = f"""
WITH pairs AS (
    SELECT event_id, lag(event_id) OVER in_order AS previous_event_id,
           lag(created_at) OVER in_order AS a, created_at AS b
    FROM (SELECT DISTINCT event_id, customer_id, created_at FROM portal_events)
    WHERE customer_id IS NOT NULL AND created_at IS NOT NULL
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY created_at, event_id)
)
SELECT event_id, previous_event_id, year(b) - year(a) AS diff_years,
       diff_years * 4 + quarter(b) - quarter(a) AS diff_quarters,
       diff_years * 12 + month(b) - month(a) AS diff_months,
       ((b::DATE - dayofweek(b)::INT) - (a::DATE - dayofweek(a)::INT)) // 7 AS diff_weeks,
       {_TIME_DIFF_COLUMNS}
FROM pairs WHERE a IS NOT NULL
"""

_FEATURES = {
    "day_name": "dayname(created_at)",
    "month_name": "monthname(created_at)",
    "day_of_week": "dayofweek(created_at) + 1",
    "week_start": "created_at::DATE - dayofweek(created_at)::INT",
    "iso_week_start": "date_trunc('week', created_at)::DATE",
    "week_of_year": "(dayofyear(created_at) + 6) // 7",
    "iso_week_of_year": "week(created_at)",
    "month_end": "last_day(created_at)",
    "quarter_end": "last_day(date_trunc('quarter', created_at) + INTERVAL 2 MONTHS)",
    "nearest_day": "(created_at + INTERVAL 12 HOURS)::DATE",
}

CALENDAR_FEATURES = " UNION ALL ".join(
    f"""SELECT '{name}' AS feature, ({expression})::TEXT AS feature_value,
               count(DISTINCT event_id) AS events
        FROM portal_events WHERE created_at IS NOT NULL GROUP BY ALL"""
    for name, expression in _FEATURES.items()
)

LOCAL_DAY_COUNTS = """
SELECT wall_clock::DATE AS local_day, hour(wall_clock)::INT AS local_hour,
       count(DISTINCT event_id) AS events, floor(epoch(min(created_at)))::BIGINT first_created_epoch
FROM (SELECT *, timezone('America/Los_Angeles', to_timestamp(received_epoch)) AS wall_clock
      FROM portal_events)
GROUP BY ALL
"""

RECENT_PERIOD_SPINES = """
WITH spine AS (
    SELECT 'hour' AS grain, range AS period_start, range + INTERVAL 1 HOUR AS period_end
    FROM range(TIMESTAMP '2022-08-15', TIMESTAMP '2022-09-13', INTERVAL 1 HOUR)
    UNION ALL
    SELECT 'week', range, range + INTERVAL 7 DAYS
    FROM range(TIMESTAMP '2021-09-13', TIMESTAMP '2022-09-12', INTERVAL 7 DAYS)
)
SELECT grain, period_start, count(DISTINCT event_id) AS events
FROM spine LEFT JOIN portal_events ON created_at >= period_start AND created_at < period_end
GROUP BY ALL
"""

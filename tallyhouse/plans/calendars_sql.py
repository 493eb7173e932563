"""DuckDB queries that compute the calendar jobs' expected results from the source tables."""

_DAYS_CTE = """days AS (
    SELECT range::DATE AS d FROM range(DATE '2015-01-01', DATE '2022-12-31', INTERVAL 1 DAY)
)"""

DATE_DIMENSION = f"""
WITH {_DAYS_CTE}, shifted AS (SELECT d, (d - INTERVAL 1 YEAR)::DATE AS y, d - 364 AS w FROM days)
SELECT d AS date_day, d - 1 AS prior_date_day, d + 1 AS next_date_day, y AS prior_year_date_day,
       w AS prior_year_over_year_date_day, isodow(d)::INT AS day_of_week,
       dayname(d) AS day_of_week_name, dayname(d)[:3] AS day_of_week_name_short,
       day(d)::INT AS day_of_month, dayofyear(d)::INT AS day_of_year,
       d - dayofweek(d)::INT AS week_start_date, week_start_date + 6 AS week_end_date,
       w - dayofweek(w)::INT AS prior_year_week_start_date,
       prior_year_week_start_date + 6 AS prior_year_week_end_date,
       ceil(dayofyear(d) / 7)::INT AS week_of_year,
       date_trunc('week', d)::DATE AS iso_week_start_date,
       iso_week_start_date + 6 AS iso_week_end_date,
       date_trunc('week', w)::DATE AS prior_year_iso_week_start_date,
       prior_year_iso_week_start_date + 6 AS prior_year_iso_week_end_date,
       week(d)::INT AS iso_week_of_year, ceil(dayofyear(w) / 7)::INT AS prior_year_week_of_year,
       week(w)::INT AS prior_year_iso_week_of_year, month(d)::INT AS month_of_year,
       monthname(d) AS month_name, monthname(d)[:3] AS month_name_short,
       date_trunc('month', d)::DATE AS month_start_date, last_day(d) AS month_end_date,
       date_trunc('month', y)::DATE AS prior_year_month_start_date,
       last_day(y) AS prior_year_month_end_date, quarter(d)::INT AS quarter_of_year,
       date_trunc('quarter', d)::DATE AS quarter_start_date,
       last_day(quarter_start_date + INTERVAL 2 MONTHS) AS quarter_end_date,
       year(d)::INT AS year_number, make_date(year(d), 1, 1) AS year_start_date,
       make_date(year(d), 12, 31) AS year_end_date,
       (SELECT count(*) FROM repayment_periods WHERE valid_from = d) AS periods_starting
FROM shifted
"""


def _fiscal_periods_cte(month: int, last_weekday: int) -> str:
    """Build CTEs that list all fiscal periods.

    Each fiscal year ends on the ISO weekday ``last_weekday`` nearest to the end of ``month``.
    """
    return f"""year_ends AS (
    SELECT y, last_day(make_date(y, {month}, 1)) + unnest(range(-3, 4))::INT AS year_end
    FROM range(1, 9999) AS years (y)
), years AS (
    SELECT (y - 1)::INT AS fiscal_year_number, lag(year_end) OVER (ORDER BY y) + 1 AS year_start,
           year_end
    FROM year_ends WHERE isodow(year_end) = {last_weekday}
), fiscal_periods AS (
    SELECT *, unnest(range(1, 13))::INT AS fiscal_period_number,
           year_start + 7 * unnest([0, 4, 9, 13, 17, 22, 26, 30, 35, 39, 43, 48]) period_start_date,
           coalesce(year_start - 1 + 7 * unnest([4, 9, 13, 17, 22, 26, 30, 35, 39, 43, 48, NULL]),
                    year_end) AS period_end_date
    FROM years WHERE year_start IS NOT NULL
)"""


FISCAL_CALENDAR = f"""
WITH {_DAYS_CTE}, {_fiscal_periods_cte(month=1, last_weekday=7)}, whole_years AS (
    SELECT * FROM fiscal_periods WHERE year_start >= DATE '2015-01-01' AND year_end <= '2022-12-30'
)
SELECT d AS date_day, fiscal_year_number, year_start AS fiscal_year_start_date,
       year_end AS fiscal_year_end_date, d - ((d - year_start) % 7)::INT AS week_start_date,
       week_start_date + 6 AS week_end_date, ((d - year_start) // 7 + 1)::INT fiscal_week_of_year,
       ((d - period_start_date) // 7 + 1)::INT AS fiscal_week_of_period, fiscal_period_number,
       (fiscal_period_number + 2) // 3 AS fiscal_quarter_number,
       (fiscal_period_number - 1) % 3 + 1 AS fiscal_period_of_quarter,
       (SELECT count(*) FROM repayment_periods WHERE valid_to = d) AS periods_due
FROM days LEFT JOIN whole_years ON d BETWEEN period_start_date AND period_end_date
"""

METRICS_BY_FISCAL_PERIOD = f"""
WITH {_fiscal_periods_cte(month=12, last_weekday=6)}
SELECT branch_id, fiscal_year_number, fiscal_period_number, period_start_date, period_end_date,
       count(*) AS row_count, sum(row_value) AS total_value
FROM branch_metrics
JOIN fiscal_periods ON measured_at::DATE BETWEEN period_start_date AND period_end_date
GROUP BY ALL
"""

YEAR_OVER_YEAR_METRICS = """
WITH daily AS (
    SELECT branch_id, measured_at::DATE AS date_day, sum(row_value) AS total_value
    FROM branch_metrics WHERE branch_id IS NOT NULL AND measured_at IS NOT NULL GROUP BY ALL
)
SELECT d.*, y.total_value AS prior_year_value, w.total_value AS prior_364_value,
       d.total_value / nullif(w.total_value, 0) AS ratio_364
FROM daily d
LEFT JOIN daily y ON y.branch_id = d.branch_id AND y.date_day = d.date_day - INTERVAL 1 YEAR
LEFT JOIN daily w ON w.branch_id = d.branch_id AND w.date_day = d.date_day - 364
"""

OPEN_PERIODS_BY_DAY = f"""
WITH {_DAYS_CTE}
SELECT d AS date_day, count(plan_id) AS open_periods, count(DISTINCT plan_id) AS open_plans
FROM days
LEFT JOIN repayment_periods ON valid_from <= d AND d < coalesce(valid_to, DATE '9999-12-31')
GROUP BY d
"""

RELATIVE_PERIODS = """
WITH spans (period_name, start_date, end_date) AS (
    VALUES ('yesterday', DATE '2022-08-30', DATE '2022-08-30'),
           ('today', '2022-08-31', '2022-08-31'), ('tomorrow', '2022-09-01', '2022-09-01'),
           ('7_days_ago', '2022-08-24', '2022-08-24'), ('last_week', '2022-08-22', '2022-08-28'),
           ('next_week', '2022-09-05', '2022-09-11'), ('4_weeks_ago', '2022-08-01', '2022-08-07'),
           ('4_weeks_away', '2022-09-26', '2022-10-02'), ('last_month', '2022-07-01', '2022-07-31'),
           ('next_month', '2022-09-01', '2022-09-30'), ('6_months_ago', '2022-02-01', '2022-02-28'),
           ('6_months_away', '2023-02-01', '2023-02-28')
)
SELECT spans.*, monthname(start_date)[:3] AS month_name,
       date_diff('month', date_trunc('month', start_date), DATE '2022-08-01')::INT AS months_since,
       count(plan_id) AS periods_due, sum(amount_due) AS amount_due
FROM spans LEFT JOIN repayment_periods ON valid_to BETWEEN start_date AND end_date
GROUP BY ALL
"""

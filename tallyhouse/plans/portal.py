"""Reports on events from the bank's website and app. Duplicate events are counted once."""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    expr,
    hour,
    last_day,
    weekofyear,
)

from tallyhouse.functions import periods, urls
from tallyhouse.functions.clock import Clock
from tallyhouse.functions.columns import alias_columns, all_not_null
from tallyhouse.functions.geo import UNITS_PER_MILE
from tallyhouse.functions.periods import MONDAY, SUNDAY
from tallyhouse.functions.text import matches_regex
from tallyhouse.operators.calendar import count_in_recent_periods
from tallyhouse.operators.neighbours import with_previous
from tallyhouse.operators.proximity import distance_join
from tallyhouse.operators.reshape import union_tables, unpivot
from tallyhouse.plans.settings import LAST_DAY, LOCAL_TIMEZONE
from tallyhouse.sources.tables import BRANCHES, PORTAL_EVENTS, read_source


def url_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct events and customers by host, site section, campaign source and medium."""
    url_parts = {
        "host": urls.url_host("url"),
        "section": urls.url_section("url"),
        "utm_source": urls.url_parameter("url", "utm_source"),
        "utm_medium": urls.url_parameter("url", "utm_medium"),
    }
    aggregates = {
        "events": "count(DISTINCT event_id)",
        "customers": "count(DISTINCT customer_id)",
    }
    return (
        read_source(spark, data_dir, PORTAL_EVENTS)
        .groupBy(*alias_columns(url_parts))
        .agg(*alias_columns(aggregates))
    )


def pattern_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows matching each URL pattern per event name, including duplicates."""
    patterns = {
        "secure": matches_regex("url", "^https://", flags="i"),
        "offer_page": matches_regex("url", "/offers/[0-9]+"),
        "campaign": matches_regex("url", "[?&]utm_(source|medium)=[^&]"),
        "nested_url": col("url").like("%://%://%"),
        "has_query": col("url").like("%?_%"),
    }
    aggregates = {"row_count": "count(*)"} | {
        name: count_if(is_match) for name, is_match in patterns.items()
    }
    counts = (
        read_source(spark, data_dir, PORTAL_EVENTS)
        .groupBy("event_name")
        .agg(*alias_columns(aggregates))
    )
    unpivoted = counts.unpivot(
        ["event_name", "row_count"], None, "pattern_name", "matching_rows"
    )
    return unpivoted.select("event_name", "pattern_name", "row_count", "matching_rows")


def distance_pairs(
    spark: SparkSession, data_dir: str, *, limit_km: float = 5.0
) -> DataFrame:
    """Join each geolocated event to every branch within ``limit_km`` kilometres."""
    events = read_source(spark, data_dir, PORTAL_EVENTS).select(
        "event_id", "latitude", "longitude"
    )
    branches = read_source(spark, data_dir, BRANCHES).drop("branch_name")
    return distance_join(events.distinct(), branches, limit_km, "km").select(
        "event_id",
        "branch_id",
        (col("distance") / UNITS_PER_MILE["km"]).alias("distance_mi"),
        col("distance").alias("distance_km"),
    )


def period_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the period boundaries between a customer's consecutive events, in ten time units."""
    events = read_source(spark, data_dir, PORTAL_EVENTS)
    valid_events = events.select("customer_id", "created_at", "event_id").where(
        all_not_null(["customer_id", "created_at"])
    )
    differences = {
        f"diff_{unit}s": periods.count_period_boundaries(
            "previous.created_at", "created_at", unit
        )
        for unit in periods.UNITS
    }
    return (
        with_previous(valid_events, ["created_at", "event_id"], ["customer_id"])
        .where("previous.event_id != event_id")
        .select(
            "event_id",
            expr("previous.event_id AS previous_event_id"),
            *alias_columns(differences),
        )
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per weekday, week, month, quarter and nearest day.

    Every feature is constant within a half-day, so events are pre-aggregated to that grain.
    """
    events = read_source(spark, data_dir, PORTAL_EVENTS).where("created_at IS NOT NULL")
    half_day_keys = {
        "day": periods.as_date("created_at"),
        "nearest": periods.nearest_day("created_at"),
    }
    counts = events.groupBy(*alias_columns(half_day_keys)).agg(
        count_distinct("event_id").alias("events")
    )
    features = {
        "day_name": periods.day_name("day"),
        "month_name": periods.month_name("day"),
        "day_of_week": periods.day_of_week("day", SUNDAY),
        "week_start": periods.week_start("day", SUNDAY),
        "iso_week_start": periods.week_start("day", MONDAY),
        "week_of_year": periods.week_of_year("day"),
        "iso_week_of_year": weekofyear("day"),
        "month_end": last_day("day"),
        "quarter_end": periods.last_day("day", "quarter"),
        "nearest_day": "nearest",
    }
    wide = counts.select("events", *alias_columns(features))
    unpivoted = unpivot(
        wide, keep=["events"], field_name="feature", value_name="feature_value"
    )
    return unpivoted.groupBy("feature", "feature_value").agg(
        F.sum("events").alias("events")
    )


def local_day_counts(
    spark: SparkSession, data_dir: str, *, zone: str = LOCAL_TIMEZONE
) -> DataFrame:
    """Count events by local date and hour received, with each group's earliest device timestamp."""
    local_time = periods.convert_time_zone(periods.from_epoch("received_epoch"), zone)
    return (
        read_source(spark, data_dir, PORTAL_EVENTS)
        .groupBy(
            periods.as_date(local_time).alias("local_day"),
            hour(local_time).alias("local_hour"),
        )
        .agg(
            count_distinct("event_id").alias("events"),
            periods.to_epoch(F.min("created_at")).alias("first_created_epoch"),
        )
    )


def recent_period_spines(
    spark: SparkSession, data_dir: str, *, today: date = LAST_DAY
) -> DataFrame:
    """Count events hourly for the last 4 weeks and weekly for the last 52, zero-filling gaps."""
    events = read_source(spark, data_dir, PORTAL_EVENTS)
    clock = Clock(datetime.combine(today, time()))
    event_count = count_distinct("event_id")
    counts_by_grain = {
        unit: count_in_recent_periods(
            events, "created_at", event_count, unit, lookback, clock
        )
        for unit, lookback in {"hour": 28 * 24, "week": 52}.items()
    }
    return union_tables(counts_by_grain, "grain").withColumnRenamed("count", "events")

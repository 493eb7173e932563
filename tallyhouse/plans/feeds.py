"""Reports that span the three daily feeds."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count_distinct, expr, inline, lit, struct

from tallyhouse.operators import reshape
from tallyhouse.operators.statistics import profile
from tallyhouse.plans.settings import PII_COLUMNS
from tallyhouse.quality.comparison import count_rows_per_side
from tallyhouse.sources.stored_table import StoredTable
from tallyhouse.sources.tables import LOANS, RISK_DRIVERS, read_daily_feeds, read_source
from tallyhouse.sources.workspace import materialize, new_work_path
from tallyhouse.warehouse.rules import CUSTOMER_DAY_KEY

logger = logging.getLogger(__name__)


def union_feeds_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the three feeds by column name, dropping PII and tagging each row with its feed."""
    feeds = read_daily_feeds(spark, data_dir)
    return reshape.union_tables(
        feeds, exclude=PII_COLUMNS, types={"health_score": "double"}
    )


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed column: completeness, distinct count, numeric range and string lengths."""
    feeds = read_daily_feeds(spark, data_dir)
    return reshape.union_tables(
        {name: profile(feed) for name, feed in feeds.items()}, "table_name"
    )


def feed_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers per day found in both the loan and risk feeds, and in only one."""
    loans = read_source(spark, data_dir, LOANS)
    risk = read_source(spark, data_dir, RISK_DRIVERS)
    return (
        count_rows_per_side(loans, risk, CUSTOMER_DAY_KEY)
        .groupBy("record_date")
        .agg(
            expr("count_if(left_rows > 0 AND right_rows > 0) AS in_both"),
            expr("count_if(right_rows = 0) AS loans_only"),
            expr("count_if(left_rows = 0) AS drivers_only"),
        )
    )


def pivot_discovered_values(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Count distinct customers per day and segment, and write the counts pivoted by segment.

    The returned long-format result includes every segment. The pivoted table is limited to the
    ``spark.sql.pivotMaxValues`` most frequent segments; a warning is logged if there are more.
    """
    risk = read_source(spark, data_dir, RISK_DRIVERS)
    customer_count = count_distinct("customer_id").alias("customers")
    counts = materialize(
        risk.groupBy("record_date", "category").agg(customer_count), "segment-cells"
    )

    max_values = int(spark.conf.get("spark.sql.pivotMaxValues"))
    segments = reshape.collect_distinct_values(
        risk.dropna(subset="category"), "category", limit=max_values + 1
    )
    if len(segments) > max_values:
        logger.warning(
            "the wide table has only the %d most frequent segments", max_values
        )
    pivoted = (
        counts.groupBy("record_date")
        .pivot("category", segments[:max_values])
        .sum("customers")
    )
    column_names = reshape.pivot_column_names(
        segments[:max_values], taken=["record_date"]
    )
    table = StoredTable(spark, root or new_work_path(spark, "customers-per-segment"))
    table.overwrite(pivoted.toDF("record_date", *column_names).fillna(0))

    # The set stays small, with one entry per date. The struct stops collect_set dropping null.
    days = counts.agg(collect_set(struct("record_date"))).scalar()
    zero_counts = (
        counts.select("category")
        .dropna()
        .distinct()
        .select(inline(days), "category", lit(0))
    )
    grouped = (
        counts.dropna(subset="category")
        .union(zero_counts)
        .groupBy("record_date", "category")
    )
    return grouped.agg(F.sum("customers").alias("customers"))

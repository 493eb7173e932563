"""Operators for dated change feeds.

Each operator first reduces its input to one row per key, or per key and day. Window partitions
therefore have at most one row per day, regardless of how many input rows a key has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_last,
    col,
    count,
    datediff,
    desc_nulls_first,
    lag,
    lead,
    lit,
    row_number,
    struct,
    unix_date,
    when,
)

from tallyhouse.functions.columns import all_not_null
from tallyhouse.operators.skew import lookup_join


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``, breaking ties on the remaining columns.

    Nulls sort lowest. Using an aggregation lets each task pre-aggregate before the shuffle.
    """
    other_cols = [name for name in df.columns if name not in (*key, *order_by)]
    latest = df.groupBy(*key).agg(
        F.max(struct(*order_by, *other_cols)).alias("_latest")
    )
    return latest.select(*key, "_latest.*").select(*df.columns)


def build_scd2_versions(
    snapshots: DataFrame, key: Sequence[str], date_col: str, value_col: str
) -> DataFrame:
    """Build SCD Type 2 versions from one snapshot per key and day, skipping unchanged days.

    Each version has ``valid_from``, ``valid_to`` (exclusive; null for the current version), a
    1-based ``version_number`` and ``value_col``.
    """
    window = Window.partitionBy(*key).orderBy(date_col)
    is_unchanged = lag(struct(value_col)).over(window).eqNullSafe(struct(value_col))
    return (
        snapshots.withColumn("_unchanged", is_unchanged)
        .where("NOT _unchanged")
        .select(
            *key,
            col(date_col).alias("valid_from"),
            lead(date_col).over(window).alias("valid_to"),
            row_number().over(window).alias("version_number"),
            value_col,
        )
    )


def join_as_of(
    df: DataFrame, changes: DataFrame, key: Sequence[str], date_col: str
) -> DataFrame:
    """Join each row to its key's changes from the latest change date on or before its own date.

    Adds the columns of ``changes`` other than the key and date. They are null for rows that precede
    all changes. Null keys and dates never match.

    A window resolves the effective date once per key and day, so both joins are equi-joins.
    Identical changes are deduplicated first, and the added ``copies`` column holds the number of
    matches each output row represents.
    """
    key_and_date = [*key, date_col]
    changes = changes.where(all_not_null(key_and_date))
    distinct_changes = changes.groupBy(*changes.columns).agg(count("*").alias("copies"))
    lookup_dates = df.where(all_not_null(key_and_date)).select(
        *key_and_date, lit(False).alias("_changes")
    )
    window = (
        Window.partitionBy(*key)
        .orderBy(date_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    effective_changes = (
        lookup_dates.union(changes.select(*key_and_date, lit(True)))
        .groupBy(*key_and_date)
        .agg(
            F.max("_changes").alias("_changes"), F.max(~col("_changes")).alias("_asked")
        )
        .withColumn("_since", F.max(when(col("_changes"), col(date_col))).over(window))
        .where("_asked")
        .join(distinct_changes.withColumnRenamed(date_col, "_since"), [*key, "_since"])
        .drop("_changes", "_asked", "_since")
    )
    return lookup_join(df, effective_changes, [date_col, *key], "left").fillna(
        {"copies": 1}
    )


def with_running_totals(
    df: DataFrame,
    key: Sequence[str],
    date_col: str,
    value_col: str,
    total_col: str,
    reverse_total_col: str,
) -> DataFrame:
    """Add forward and reverse running totals of ``value_col`` per key, ordered by date.

    Both totals include the row's own date. Null keys form a group, and null dates sort last.
    """
    window = Window.partitionBy(*key)
    totals = (
        df.groupBy(*key, date_col)
        .agg(F.sum(value_col).alias("_daily"))
        .select(
            *key,
            date_col,
            F.sum("_daily")
            .over(window.orderBy(asc_nulls_last(date_col)))
            .alias(total_col),
            F.sum("_daily")
            .over(window.orderBy(desc_nulls_first(date_col)))
            .alias(reverse_total_col),
        )
    )
    return lookup_join(df, totals, [*key, date_col], "left", nulls_equal=True)


def with_prior_year(
    daily_df: DataFrame, key: Sequence[str], date_col: str, value_col: str
) -> DataFrame:
    """Add ``prior_year_value`` and ``prior_364_value`` to data with one row per key and day.

    They hold the values for the same date and the same weekday a year earlier. A single window
    computes both, whereas self-joins would shuffle the table three times.
    """
    window = Window.partitionBy(*key).orderBy(unix_date(date_col))
    lagged = {
        n: F.max(value_col).over(window.rangeBetween(-n, -n)) for n in (364, 365, 366)
    }
    spans_leap_day = datediff(date_col, add_months(date_col, -12)) == 366
    return daily_df.withColumns(
        {
            "prior_year_value": when(spans_leap_day, lagged[366]).otherwise(
                lagged[365]
            ),
            "prior_364_value": lagged[364],
        }
    )

"""Streaming jobs for file ingestion, customer upserts, loan aggregation and event monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, trunc, try_divide

from tallyhouse.functions import periods
from tallyhouse.functions.columns import alias_columns, all_not_null
from tallyhouse.functions.geo import is_valid_coordinate
from tallyhouse.operators.incremental import add_to_totals
from tallyhouse.operators.keyed_log import UpsertLog
from tallyhouse.sources import tables
from tallyhouse.sources.day_files import LOAN_FILES, Feed
from tallyhouse.sources.stored_table import WriterProgress, StoredTable
from tallyhouse.streaming.runner import StreamJob
from tallyhouse.warehouse import rules
from tallyhouse.warehouse.landing import LandingTable
from tallyhouse.warehouse.rules import CUSTOMER_DAY_KEY


class FileLandingJob(StreamJob):
    """Ingests a feed's daily files as they are uploaded. A re-uploaded file replaces its rows."""

    source = tables.DAY_FILES

    def __init__(self, spark: SparkSession, root: str, feed: Feed = LOAN_FILES) -> None:
        super().__init__(spark, root)
        self.landing = LandingTable(spark, self.root, feed)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where(self.landing.feed.owns_key())

    def apply(self, batch_df: DataFrame, progress: WriterProgress) -> None:
        self.landing.update(batch_df)

    def result(self) -> DataFrame:
        return self.landing.rows()


class CustomerUpsertJob(StreamJob):
    """Maintains the latest record for each customer, tolerating late and duplicate changes."""

    source = tables.CUSTOMER_CHANGES

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.table = UpsertLog(
            spark,
            f"{self.root}/customers",
            ["customer_id"],
            newest_by=["record_date", "file_date"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where(all_not_null(CUSTOMER_DAY_KEY))

    def apply(self, batch_df: DataFrame, progress: WriterProgress) -> None:
        self.table.upsert(batch_df, progress=progress)

    def result(self) -> DataFrame:
        return self.table.read()


class LoanAggregationJob(StreamJob):
    """Joins loans to the raw ``risk_drivers`` and maintains daily totals by segment and currency.

    Both sides are pre-aggregated by customer and day to avoid join fan-out on hot keys. Duplicate
    keys are accounted for by multiplying counts rather than producing extra rows.
    """

    source = tables.LOANS

    KEY = ("record_date", "category", "currency_type")

    def __init__(self, spark: SparkSession, root: str, risk_drivers: DataFrame) -> None:
        super().__init__(spark, root)
        self.table = StoredTable(spark, f"{self.root}/totals")
        self._risk_drivers = rules.clean_risk_drivers(risk_drivers)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        loans = rules.clean_loans(stream_df.where(all_not_null(CUSTOMER_DAY_KEY)))
        return loans.select(
            *CUSTOMER_DAY_KEY, "currency_type", "loan_amount", "interest_rate"
        )

    def apply(self, batch_df: DataFrame, progress: WriterProgress) -> None:
        # Distinct dates are few enough to collect, and filtering on them prunes the risk driver scan.
        dates = [
            row.record_date
            for row in batch_df.select("record_date").distinct().collect()
        ]
        profile_aggs = {"profiles": "count(*)", "risky": "count_if(is_risky_customer)"}
        profile_counts = (
            self._risk_drivers.where(periods.is_in_dates("record_date", dates))
            .groupBy(*CUSTOMER_DAY_KEY, "category")
            .agg(*alias_columns(profile_aggs))
        )
        loan_aggs = {
            "requests": "count(*)",
            "amount": "sum(loan_amount)",
            "rate": "sum(interest_rate)",
            "rated": "count(interest_rate)",
        }
        weighted_aggs = {
            "loans": "sum(requests * profiles)",
            "risky_loans": "sum(requests * risky)",
            "sum_loan_amount": "sum(amount * profiles)",
            "sum_interest_rate": "sum(rate * profiles)",
            "rated_loans": "sum(rated * profiles)",
        }
        increments = (
            batch_df.groupBy(*CUSTOMER_DAY_KEY, "currency_type")
            .agg(*alias_columns(loan_aggs))
            .join(profile_counts, list(CUSTOMER_DAY_KEY))
            .groupBy(*self.KEY)
            .agg(*alias_columns(weighted_aggs))
        )
        add_to_totals(self.table, increments, self.KEY, progress)

    def result(self) -> DataFrame:
        avg_rate = try_divide("sum_interest_rate", "rated_loans")
        totals = self.table.read().withColumn("avg_interest_rate", avg_rate)
        return totals.drop("sum_interest_rate", "rated_loans")


class EventMonitorJob(StreamJob):
    """Counts events, duplicates, and events with bad timestamps or coordinates by hour received.

    ``seen`` stores processed event IDs for deduplication. A redelivered event has the same ID and
    receipt time, so each batch scans only its own month partitions, filtered to its own ID range.
    """

    source = tables.PORTAL_EVENTS

    FAULTS = ("missing_time", "late_events", "future_events", "bad_place")

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.table = StoredTable(spark, f"{self.root}/hourly_counts")
        self.seen = StoredTable(spark, f"{self.root}/seen_events", "received_month")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        derived_columns = {
            "hour_start": periods.truncate("received_at", "hour"),
            "received_month": trunc(periods.as_date("received_at"), "month"),
            "missing_time": "created_at IS NULL",
            "late_events": "created_at < received_at - INTERVAL 1 HOUR",
            "future_events": "created_at > received_at",
            "bad_place": ~is_valid_coordinate(),
        }
        events = stream_df.withColumn(
            "received_at", periods.from_epoch("received_epoch")
        )
        return events.select("event_id", *alias_columns(derived_columns))

    def apply(self, batch_df: DataFrame, progress: WriterProgress) -> None:
        seen_version = self.seen.version()
        if seen_version.includes(progress):
            return
        events = batch_df.groupBy(*batch_df.columns).agg(count("*").alias("deliveries"))
        staged_chunks = self.seen.stage(events)
        seen_events = self.seen.scan(seen_version.beside(staged_chunks), events.schema)
        increments = self._hourly_counts(
            self.seen.scan(staged_chunks, events.schema), seen_events
        )
        # Commit ``seen`` last: after a failure between the two commits, the replay only updates ``seen``.
        add_to_totals(self.table, increments, ["hour_start"], progress)
        self.seen.publish(
            seen_version,
            events.schema,
            [*seen_version.chunks, *staged_chunks],
            progress,
        )

    def result(self) -> DataFrame:
        return self.table.read()

    def _hourly_counts(self, events: DataFrame, seen_events: DataFrame) -> DataFrame:
        min_id, max_id = events.agg(F.min("event_id"), F.max("event_id")).first()
        seen_in_range = seen_events.where(col("event_id").between(min_id, max_id))
        seen_ids = seen_in_range.selectExpr("event_id", "true AS known").distinct()
        count_aggs = {
            "events": "count_if(known IS NULL)",
            "repeats": "sum(deliveries) - count_if(known IS NULL)",
            **{flag: f"count_if(known IS NULL AND {flag})" for flag in self.FAULTS},
        }
        return (
            events.join(seen_ids, "event_id", "left")
            .groupBy("hour_start")
            .agg(*alias_columns(count_aggs))
        )

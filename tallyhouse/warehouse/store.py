"""Warehouse tables on shared storage and their incremental daily loads."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from contextlib import nullcontext
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.incremental import upsert
from tallyhouse.operators.keyed_log import UpsertLog
from tallyhouse.quality.suite import DataTestResult, run_suite
from tallyhouse.session import run_in_parallel, setting_unless_chosen
from tallyhouse.sources.day_files import FEEDS, Feed
from tallyhouse.sources.stored_table import WriterProgress, StoredTable
from tallyhouse.sources.tables import read_source
from tallyhouse.warehouse import models
from tallyhouse.warehouse.batches import BatchBuilder
from tallyhouse.warehouse.days import DateRange
from tallyhouse.warehouse.models import MODELS, Model

# Keep feed input partitions small: the read task may also sort by day and should not spill.
_FEED_PARTITION_SIZE_SETTING = ("spark.sql.files.maxPartitionBytes", "16m")


def create_bronze_view(
    feed: Feed, source_df: DataFrame, lineage: Collection[str] = ()
) -> DataFrame:
    """Register ``bronze_<source>`` with any ``lineage`` columns, then the typed feed columns."""
    cast_exprs = [f"cast({c.name} AS {c.spark_type}) AS {c.name}" for c in feed.columns]
    bronze_df = source_df.selectExpr(*lineage, *cast_exprs)
    bronze_df.createOrReplaceTempView(f"{models.BRONZE}_{feed.source}")
    return bronze_df


class Warehouse:
    """Bronze views over ``sources``, plus silver and gold tables in subdirectories of ``root``.

    Only the models in ``stored`` are materialized. The others are computed from the sources when a
    stored model depends on them. ``nulls_equal`` enables null-safe matching of upsert keys, so
    rerunning a day does not duplicate rows with null keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        sources: Mapping[str, DataFrame],
        stored: Collection[Model] = MODELS,
        nulls_equal: bool = False,
    ) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.stored = tuple(stored)
        self.nulls_equal = nulls_equal
        self._bronze = {
            feed.source: create_bronze_view(feed, sources[feed.source])
            for feed in FEEDS
            if feed.source in sources
        }

    @classmethod
    def over_feeds(
        cls,
        spark: SparkSession,
        root: str,
        data_dir: str,
        stored: Collection[Model] = MODELS,
        nulls_equal: bool = False,
    ) -> Warehouse:
        """Create a warehouse from the landed feeds in ``data_dir``, reading only those it needs."""
        required_sources = {name for model in stored for name in model.sources()}
        sources = {
            name: read_source(spark, data_dir, name) for name in required_sources
        }
        return cls(spark, root, sources, stored, nulls_equal)

    def table(self, model: Model) -> StoredTable | UpsertLog:
        """Return a model's date-partitioned table or upsert log.

        Unpartitioned models use a log because any file may contain any key.
        """
        path = f"{self.root}/{model.layer}/{model.name.removeprefix(f'{model.layer}_')}"
        if model.partition_by is None:
            return UpsertLog(self.spark, path, model.key)
        return StoredTable(self.spark, path, model.partition_by)

    def results(self, name: str, partition_by: str | None = None) -> StoredTable:
        """Return the run report table with the given name."""
        return StoredTable(self.spark, f"{self.root}/results/{name}", partition_by)

    def load(
        self, days: DateRange, layer: str | None = None, run_id: str | None = None
    ) -> dict[Model, int | None]:
        """Upsert ``days`` into all stored tables, or those in ``layer``, using ``load_table``.

        A date range is loaded in a single pass, equivalent to loading each day once in order.
        With a ``run_id``, tables that already loaded these days in that run are skipped.
        """
        if layer not in (None, *models.LAYERS):
            raise ValueError(
                f"layer must be one of {', '.join(models.LAYERS)}; got {layer!r}"
            )
        if layer and not days.is_single:
            raise ValueError("a range of days goes into all layers at once")
        load_table = partial(self.load_table, days=days, run_id=run_id)
        deleted_counts: dict[Model, int | None] = {}
        for stage in models.LOAD_STAGES if days.is_single else models.RANGE_LOAD_STAGES:
            selected = [
                m for m in stage if m in self.stored and layer in (None, m.layer)
            ]
            deleted_counts.update(
                zip(selected, run_in_parallel(self.spark, load_table, selected))
            )
        return deleted_counts

    def load_table(
        self,
        model: Model,
        days: DateRange,
        run_id: str | None = None,
        alone: bool = False,
    ) -> int | None:
        """Upsert ``days`` into one table and return the deleted row count (None for an upsert log).

        ``alone`` loads the table in isolation, using the current state of the other tables.
        """
        tables = {m: self.table(m) for m in self.stored}
        batch_builder = BatchBuilder(days, self._bronze, tables, alone)
        table = self.table(model)
        batch_df = batch_builder.of(model)
        progress = WriterProgress(run_id, days.last.toordinal()) if run_id else None
        if isinstance(table, UpsertLog):
            return table.upsert(
                batch_df, nulls_equal=self.nulls_equal, progress=progress
            )
        with (
            setting_unless_chosen(self.spark, *_FEED_PARTITION_SIZE_SETTING)
            if model.source
            else nullcontext()
        ):
            return upsert(
                table,
                batch_df,
                model.key,
                nulls_equal=self.nulls_equal,
                progress=progress,
                arranged=batch_builder.is_arranged(model),
            )

    def next_day(self, model: Model) -> date:
        """The day after the last one that a table has rows of."""
        table = self.table(model)
        max_date = (
            table.read().agg(F.max("record_date")).first()[0]
            if table.exists()
            else None
        )
        return max_date + timedelta(days=1) if max_date else date.min

    def test_table(self, model: Model) -> list[DataTestResult]:
        """Run a model's data tests on its full table. All report errors if the table is missing."""
        tests, table = model.tests(), self.table(model)
        if tests and table.exists():
            return run_suite(model.name, table.read(), tests)
        return [
            test.could_not_run(model.name, "the table has not been built")
            for test in tests
        ]

    def test(self) -> list[DataTestResult]:
        """Run the declared data tests for all stored tables."""
        results_per_table = run_in_parallel(self.spark, self.test_table, self.stored)
        return [result for results in results_per_table for result in results]

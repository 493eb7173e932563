"""A merge-on-read table for keys spread across all files. Upsert cost scales with batch size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.functions.columns import all_not_null
from tallyhouse.operators.history import latest_per_key
from tallyhouse.operators.incremental import append
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.stored_table import WriterProgress, StoredTable

# Metadata columns: the row's batch number, and whether it replaces earlier rows with the same key.
_BATCH, _REPLACES = "_batch", "_replaces"


class UpsertLog:
    """A table that appends upserts to ``log`` and filters out superseded rows on read.

    The first batch is the base snapshot. Reads aggregate only the keys of later (delta) batches,
    and ``compact`` merges those into the base. Read through this class, not directly from ``log``.

    By default, a batch replaces earlier rows with the same keys. With ``newest_by``, each key keeps
    the single row with the greatest values in those columns, regardless of arrival order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        newest_by: Sequence[str] = (),
    ) -> None:
        self.log = StoredTable(spark, path)
        self._key = list(key)
        self._newest_by = newest_by

    def exists(self) -> bool:
        return self.log.exists()

    def count(self) -> int:
        """Return the current row count, or 0 before the first write."""
        return self.read().count() if self.exists() else 0

    def upsert(
        self,
        batch: DataFrame,
        *,
        nulls_equal: bool = False,
        progress: WriterProgress | None = None,
    ) -> None:
        """Write a batch with ``incremental.upsert`` semantics, without reading existing data."""
        if self._newest_by:
            batch = latest_per_key(batch, self._key, self._newest_by)
        batch_number = lit(self.log.version().number).cast("long")
        replaces = lit(nulls_equal) | all_not_null(self._key)
        tagged_batch = batch.select(
            "*", batch_number.alias(_BATCH), replaces.alias(_REPLACES)
        )
        append(self.log, tagged_batch, progress)

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows that is unaffected by later writes."""
        version = self.log.version()
        if len(version.chunks) < 2:
            return self.log.read(version=version).drop(_BATCH, _REPLACES)
        log_df, delta_df = (
            self.log.scan(version.chunks[start:], version.schema) for start in (0, 1)
        )
        if self._newest_by:
            return self._newest(
                log_df.drop(_BATCH, _REPLACES), delta_df.select(*self._key).distinct()
            )
        latest_batches = (
            delta_df.where(_REPLACES)
            .groupBy(*self._key)
            .agg(F.max(_BATCH).alias("_last"))
        )
        is_superseded = col(_BATCH) < col("_last")
        return self._join(log_df, latest_batches, "left_anti", is_superseded).drop(
            _BATCH, _REPLACES
        )

    def last_batch(self) -> DataFrame:
        """Return the rows added by the latest write."""
        version = self.log.version()
        return self.log.scan(version.chunks[-1:], version.schema).drop(
            _BATCH, _REPLACES
        )

    def compact(self) -> None:
        """Rewrite the current rows as the base snapshot so that reads need no join."""
        base = self.log.version()
        if len(base.chunks) > 1:
            snapshot = self.read().selectExpr(
                "*", f"0L AS {_BATCH}", f"false AS {_REPLACES}"
            )
            self.log.publish(base, base.schema, self.log.stage(snapshot))

    def clear(self) -> None:
        self.log.clear()

    def _newest(self, df: DataFrame, changed_keys: DataFrame) -> DataFrame:
        unchanged_df, changed_df = (
            self._join(df, changed_keys, how) for how in ("left_anti", "left_semi")
        )
        return unchanged_df.unionByName(
            latest_per_key(changed_df, self._key, self._newest_by)
        )

    def _join(
        self, df: DataFrame, keys: DataFrame, how: str, condition: Column | None = None
    ) -> DataFrame:
        return lookup_join(
            df,
            keys,
            self._key,
            how,
            nulls_equal=True,
            condition=condition,
            recurring=True,
        )

"""Landing tables: typed rows parsed from a feed's daily files, plus all rejected records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnull, lit

from tallyhouse.operators.incremental import upsert
from tallyhouse.operators.reshape import union_all
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.day_files import (
    ACCEPTED,
    FEEDS,
    FILE,
    NO_HEADER,
    REJECTED,
    Feed,
    get_latest_feed_files,
    get_latest_files,
    lookup_by_feed,
    parse_feed_lines,
)
from tallyhouse.sources.stored_table import (
    ORIGIN_COLUMN,
    StoredTable,
    find_matching_files,
)
from tallyhouse.sources.workspace import materialize_for_broadcast


class LandingTable:
    """One feed's accepted lines, rejected lines and file metadata.

    All three are partitions of the same stored table, so files are parsed only once and the rows
    always stay consistent with the metadata of their source files.
    """

    def __init__(self, spark: SparkSession, root: str, feed: Feed) -> None:
        self.feed = feed
        self._table = StoredTable(
            spark, f"{root}/landing/{feed.source}", "part", rebalance=False
        )

    def refresh(self, uploads: DataFrame) -> None:
        """Overwrite the table with the latest upload of each of the feed's files."""
        self._table.overwrite(
            parse_feed_lines(get_latest_feed_files(uploads, [self.feed]), self.feed)
        )

    def update(self, uploads: DataFrame) -> None:
        """Upsert uploads by object key, replacing an ingested file only with a newer upload.

        Uploads may arrive out of order or more than once. The file metadata identifies the writes
        that contain a replaced key, so lines from other writes are not read.
        """
        files, affected_files = get_latest_feed_files(uploads, [self.feed]), {}
        version = self._table.version()
        if metadata_chunks := [
            chunk for chunk in version.chunks if chunk.partition == FILE
        ]:
            metadata_df = self._table.scan(metadata_chunks, version.schema, origin=True)
            existing = metadata_df.join(
                uploads.select("object_key"), "object_key", "left_semi"
            ).selectExpr(
                "object_key", "(uploaded_at, upload_id) AS landed", ORIGIN_COLUMN
            )
            existing = materialize_for_broadcast(existing, "landed-before")
            is_newer = expr("(uploaded_at, upload_id) > landed")
            affected_files = find_matching_files(
                uploads.join(existing, "object_key"), is_newer
            )
            files = files.join(existing, "object_key", "left").where(
                isnull("landed") | is_newer
            )
        write_ids = {file.write_id for file in affected_files}
        upsert(
            self._table,
            parse_feed_lines(files, self.feed),
            ["object_key"],
            only_in_writes=write_ids,
        )

    def compact(self) -> None:
        """Compact the files from incremental updates into a single write."""
        self._table.compact()

    def rows(self) -> DataFrame:
        """Return accepted rows with ``object_key``, ``upload_id`` and the feed's typed columns."""
        column_names = [column.name for column in self.feed.columns]
        return self._part(ACCEPTED).select("object_key", "upload_id", *column_names)

    def rejected_lines(self) -> DataFrame:
        """Return rejected lines with their source file, raw text and rejection reason."""
        rejected_df = self._part(REJECTED)
        return rejected_df.select(
            "object_key", "upload_id", "line_number", "line", "reason"
        )

    def files(self) -> DataFrame:
        """Return each file with its header ``line``. Empty or rejected files also have a ``reason``."""
        return self._part(FILE).select(
            "object_key", "upload_id", "uploaded_at", "line", "reason"
        )

    def report(self) -> DataFrame:
        """Return each file's ``status`` (loaded, refused or empty) and line counts."""
        status_expr = f"""CASE WHEN bool_or(part = '{FILE}' AND reason IS NULL) THEN 'loaded'
                          WHEN bool_or(reason = '{NO_HEADER}') THEN 'empty'
                          ELSE 'refused' END"""
        return (
            self._table.read()
            .groupBy("object_key", "upload_id", lit(self.feed.folder).alias("feed"))
            .agg(
                expr(f"{status_expr} AS status"),
                expr(f"count_if(part != '{FILE}') AS data_lines"),
                expr(f"count_if(part = '{ACCEPTED}') AS rows_loaded"),
                expr(f"count_if(part = '{REJECTED}') AS rows_rejected"),
            )
        )

    def _part(self, partition_value: str) -> DataFrame:
        return self._table.read(lambda partition: partition == partition_value)


class LandingZone:
    """The landing tables for all feeds."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self.tables = [LandingTable(spark, root, feed) for feed in FEEDS]

    def refresh(self, uploads: DataFrame) -> None:
        """Run a full refresh of every table."""
        run_in_parallel(self._spark, lambda table: table.refresh(uploads), self.tables)

    def register_sources(self) -> dict[str, DataFrame]:
        """Register accepted rows as ``landing_<source>`` temp views and return them by source name."""
        sources = {table.feed.source: table.rows() for table in self.tables}
        for name, df in sources.items():
            df.createOrReplaceTempView(f"landing_{name}")
        return sources

    def report(self, uploads: DataFrame) -> DataFrame:
        """Union all table reports, listing object keys that match no feed as ``ignored``."""
        unmatched_df = uploads.drop("file_text").where(
            isnull(lookup_by_feed(lambda feed: feed.folder))
        )
        ignored_df = get_latest_files(unmatched_df).selectExpr(
            "object_key",
            "upload_id",
            "string(NULL) AS feed",
            "'ignored' AS status",
            "0L AS data_lines",
            "0L AS rows_loaded",
            "0L AS rows_rejected",
        )
        return union_all([*(table.report() for table in self.tables), ignored_df])

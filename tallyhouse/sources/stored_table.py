"""Versioned Parquet tables with atomic commits.

Spark cannot overwrite a directory it is reading, and an interrupted overwrite leaves a partial
table. Each write therefore goes to a new directory, and a numbered manifest lists the live paths::

    <table>/data/write_id=<id>/[<column>=<value>/]part-*.parquet
    <table>/versions/0000000007.json

Readers see a consistent snapshot from before or after a write, and writing one partition leaves
the files of other partitions untouched. Nothing is ever deleted: ``unused_paths`` lists what a
retention job may remove. Each table supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count_distinct,
    count_if,
    lit,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse.functions.columns import quoted
from tallyhouse.session import setting_unless_chosen
from tallyhouse.sources.files import SharedPath

# Optional column added by ``scan`` that holds each row's source file.
ORIGIN_COLUMN = "_origin"

_WRITE_ID_COLUMN = "write_id"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)

# Output file limit for skipping the shuffle: a fixed number per partition, plus one per N rows.
_FILES_PER_PARTITION = 4
_ROWS_PER_EXTRA_FILE = 10_000


class Chunk(NamedTuple):
    """A partition directory created by one write, or a single ``file`` within it.

    ``folder`` is empty for unpartitioned tables.
    """

    write_id: str
    folder: str = ""
    file: str = ""

    @property
    def partition(self) -> str | None:
        """The partition value as a string."""
        value = self.folder.partition("=")[2]
        return None if value in ("", _NULL_PARTITION) else unquote(value)

    @property
    def whole_folder(self) -> Chunk:
        return Chunk(self.write_id, self.folder)


class WriterProgress(NamedTuple):
    """A named writer's checkpoint, committed with the data to make writes idempotent."""

    writer: str
    position: int


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot after a commit. Version 0 means the table does not exist yet."""

    number: int = 0
    schema: StructType | None = None
    chunks: tuple[Chunk, ...] = ()
    positions: Mapping[str, int] = field(default_factory=dict)

    def includes(self, progress: WriterProgress | None) -> bool:
        """Return whether the write with this checkpoint has already been committed."""
        if progress is None or progress.writer not in self.positions:
            return False
        return self.positions[progress.writer] >= progress.position

    def beside(self, other_chunks: Sequence[Chunk]) -> list[Chunk]:
        """Return the chunks that share a partition with any of ``other_chunks``."""
        partitions = {chunk.partition for chunk in other_chunks}
        return [chunk for chunk in self.chunks if chunk.partition in partitions]


class StoredTable:
    """A versioned table at ``path``, optionally partitioned by the ``partition_by`` column.

    Rows are rebalanced by partition before writing, which coalesces a small partition into one
    file and splits a large one. Disable ``rebalance`` if there are only a few partitions. As usual
    in Spark, empty strings in the partition column are read back as null.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        rebalance: bool = True,
    ) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.partition_by = partition_by
        self._rebalance = rebalance

    def version(self) -> TableVersion:
        """Return the latest committed version."""
        number = self._latest_number()
        if not number:
            return TableVersion()
        manifest = json.loads(self._version_file(number).read_text())
        return TableVersion(
            number=number,
            schema=StructType.fromJson(manifest["schema"]),
            chunks=tuple(Chunk(*chunk) for chunk in manifest["chunks"]),
            positions=manifest["positions"],
        )

    def exists(self) -> bool:
        return self._version_file(1).exists()

    def read(
        self,
        partition_filter: Callable[[str | None], bool] | None = None,
        version: TableVersion | None = None,
    ) -> DataFrame:
        """Read a snapshot of the latest or given ``version``, unaffected by later writes.

        ``partition_filter`` selects partitions by string value. The rest are pruned before listing.
        """
        version = version or self.version()
        if version.schema is None:
            raise FileNotFoundError(f"no table has been stored at {self.path}")
        chunks = [
            chunk
            for chunk in version.chunks
            if partition_filter is None or partition_filter(chunk.partition)
        ]
        return self.scan(chunks, version.schema)

    def count(self) -> int:
        """Return the row count, or 0 if the table does not exist yet."""
        return self.read().count() if self.exists() else 0

    def overwrite(self, df: DataFrame, progress: WriterProgress | None = None) -> None:
        """Replace the table's data and schema."""
        base = self.version()
        if not base.includes(progress):
            self.publish(base, df.schema, self.stage(df), progress)

    def clear(self) -> None:
        """Truncate the table if it exists."""
        base = self.version()
        if base.chunks:
            self.publish(base, base.schema, [])

    def compact(self) -> None:
        """Rewrite each fragmented partition as a single chunk to keep the manifest small."""
        base = self.version()
        chunk_counts = Counter(chunk.partition for chunk in base.chunks)
        if fragmented := [
            chunk for chunk in base.chunks if chunk_counts[chunk.partition] > 1
        ]:
            unchanged = [
                chunk for chunk in base.chunks if chunk_counts[chunk.partition] == 1
            ]
            self.publish(
                base,
                base.schema,
                unchanged + self.stage(self.scan(fragmented, base.schema)),
            )

    def stage(self, df: DataFrame, skip_shuffle: bool = False) -> list[Chunk]:
        """Write rows to new directories that stay invisible to readers until committed.

        Set ``skip_shuffle`` if the rows are already clustered by partition.
        """
        write_id = uuid.uuid4().hex
        target = self._location(Chunk(write_id))
        if self.partition_by is None:
            df.write.parquet(target)
        else:
            if self._rebalance and not skip_shuffle:
                df = df.hint("rebalance", self.partition_by)
            df.write.partitionBy(self.partition_by).parquet(target)
        return self._folders_of(write_id)

    def take_over(self, other: StoredTable, staged_chunk: Chunk) -> Chunk:
        """Move a directory staged by another table into this unpartitioned table."""
        chunk = Chunk(uuid.uuid4().hex)
        source = SharedPath(self.spark, other._location(staged_chunk))
        source.move_to(SharedPath(self.spark, self._location(chunk)))
        return chunk

    def scan(
        self, chunks: Sequence[Chunk], schema: StructType, origin: bool = False
    ) -> DataFrame:
        """Read staged or committed chunks, adding ``ORIGIN_COLUMN`` if ``origin`` is set."""
        if not chunks:
            null_columns = [
                lit(None).cast(column.dataType).alias(column.name) for column in schema
            ]
            return self.spark.range(0).select(*null_columns)
        read_schema = StructType(
            [*schema.fields, StructField(_WRITE_ID_COLUMN, StringType())]
        )
        reader = self.spark.read.schema(read_schema).option(
            "basePath", f"{self.path}/data"
        )
        # By default, Spark launches one task per path, which costs far more than the listing itself.
        parallelism = str(self.spark.sparkContext.defaultParallelism)
        with setting_unless_chosen(
            self.spark, _LISTING_PARALLELISM_SETTING, parallelism
        ):
            df = reader.parquet(*map(self._location, chunks))
        columns = [quoted(name) for name in schema.names]
        if origin:
            columns.append(
                f"substring_index(_metadata.file_path, '/{_WRITE_ID_COLUMN}=', -1) AS {ORIGIN_COLUMN}"
            )
        return df.selectExpr(*columns)

    def publish(
        self,
        base: TableVersion,
        schema: StructType,
        chunks: Sequence[Chunk],
        progress: WriterProgress | None = None,
    ) -> None:
        """Commit ``chunks`` as the table's contents. Fails if ``base`` is not the latest version."""
        if any(
            chunk.folder.partition("=")[0] != (self.partition_by or "")
            for chunk in chunks
        ):
            raise ValueError(
                f"{self.path} is not stored with partition_by={self.partition_by!r}"
            )
        positions = dict(base.positions)
        if progress is not None:
            positions[progress.writer] = progress.position
        manifest = {
            "schema": schema.jsonValue(),
            "chunks": chunks,
            "positions": positions,
        }
        self._version_file(base.number + 1).create_text(json.dumps(manifest))

    def unused_paths(self) -> list[str]:
        """List superseded or uncommitted paths. Call only when no write is in progress."""
        live_chunks = set(self.version().chunks)
        partly_live_dirs = {chunk.whole_folder for chunk in live_chunks if chunk.file}
        write_dirs = SharedPath(self.spark, f"{self.path}/data").children()
        all_dirs = {
            directory
            for name in write_dirs
            for directory in self._folders_of(name.split("=")[1])
        }
        files = {
            file for directory in partly_live_dirs for file in self.files_of(directory)
        }
        return sorted(
            map(self._location, (all_dirs - partly_live_dirs | files) - live_chunks)
        )

    def files_of(self, chunk: Chunk) -> list[Chunk]:
        """List the individual Parquet files in a chunk."""
        if chunk.file:
            return [chunk]
        names = SharedPath(self.spark, self._location(chunk)).children()
        return [
            chunk._replace(file=name) for name in names if name.endswith(".parquet")
        ]

    def _latest_number(self) -> int:
        """Find the latest version by exponential search, since version numbers are contiguous."""

        def is_missing(number: int) -> bool:
            return not self._version_file(number).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _folders_of(self, write_id: str) -> list[Chunk]:
        if self.partition_by is None:
            return [Chunk(write_id)]
        names = SharedPath(self.spark, self._location(Chunk(write_id))).children()
        return [Chunk(write_id, name) for name in names if "=" in name]

    def _location(self, chunk: Chunk) -> str:
        return f"{self.path}/data/{_WRITE_ID_COLUMN}=" + "/".join(filter(None, chunk))

    def _version_file(self, number: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.path}/versions/{number:010d}.json")


def can_write_without_shuffle(df: DataFrame, partition_by: str) -> bool:
    """Return whether a partitioned write stays within the output file limit without a shuffle.

    Only the partition column is computed.
    """
    output_files = df.groupBy(spark_partition_id(), quoted(partition_by)).count()
    num_partitions = count_distinct(struct(quoted(partition_by)))
    max_files = (
        _FILES_PER_PARTITION * num_partitions + F.sum("count") / _ROWS_PER_EXTRA_FILE
    )
    return bool(output_files.agg(F.count("*") <= max_files).first()[0])


def find_matching_files(
    df: DataFrame, condition: Column
) -> dict[Chunk, tuple[int, int]]:
    """Return the matching and total row counts for each file with at least one match.

    ``df`` must be scanned with ``origin=True``.
    """
    counts_by_file = df.groupBy(ORIGIN_COLUMN).agg(
        count_if(condition).alias("matches"), F.count("*")
    )
    matching_files = {}
    for origin, match_count, row_count in counts_by_file.where("matches > 0").collect():
        *dir_parts, file = unquote(origin).split("/")
        matching_files[Chunk(*dir_parts, file=file)] = match_count, row_count
    return matching_files

"""Incremental loads into stored tables: upsert, append, partition overwrite and running totals.

Every load creates the table if needed, rejects batches with a mismatched schema, and commits
atomically. When given a ``WriterProgress`` marker, a load that was already committed is skipped,
which makes retries and replayed streaming batches idempotent.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.types import StructType

from tallyhouse.functions.columns import quoted
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.stored_table import (
    ORIGIN_COLUMN,
    Chunk,
    WriterProgress,
    StoredTable,
    find_matching_files,
)

_TABLE_NAME = re.compile("[A-Za-z0-9][A-Za-z0-9_-]*")


class SchemaChangeError(ValueError):
    """Raised when batch and table schemas differ. ``columns`` lists the mismatches in lowercase."""

    def __init__(self, differences: dict[str, str]) -> None:
        self.columns = list(differences)
        details = "; ".join(
            f"{name} {problem}" for name, problem in differences.items()
        )
        super().__init__(f"batch refused: {details}")


def conform_to_schema(batch: DataFrame, schema: StructType | None) -> DataFrame:
    """Align a batch's column order and case with ``schema``. Names and types must match."""
    if schema is None:
        return batch
    table_types = {
        column.name.lower(): column.dataType.simpleString() for column in schema
    }
    batch_types = {name.lower(): dtype for name, dtype in batch.dtypes}
    name_counts = Counter(name.lower() for name in batch.columns)
    differences = {}
    for name in table_types | batch_types:
        if name not in batch_types:
            differences[name] = "is missing"
        elif name not in table_types:
            differences[name] = "is not in the table"
        elif name_counts[name] > 1:
            differences[name] = "occurs more than once"
        elif batch_types[name] != table_types[name]:
            differences[name] = f"is {batch_types[name]} instead of {table_types[name]}"
    if differences:
        raise SchemaChangeError(differences)
    return batch.selectExpr(
        *(f"{quoted(name)} AS {quoted(name)}" for name in schema.names)
    )


def append(
    table: StoredTable, batch: DataFrame, progress: WriterProgress | None = None
) -> None:
    """Append a batch without reading or rewriting existing data files."""
    base = table.version()
    if not base.includes(progress):
        batch = conform_to_schema(batch, base.schema)
        table.publish(base, batch.schema, [*base.chunks, *table.stage(batch)], progress)


def replace_partitions(table: StoredTable, batch: DataFrame) -> None:
    """Overwrite each partition present in the batch, dropping all of its existing rows."""
    if table.partition_by is None:
        raise ValueError("only a partitioned table has partitions to replace")
    base = table.version()
    batch = conform_to_schema(batch, base.schema)
    staged_chunks = table.stage(batch)
    retained_chunks = sorted(set(base.chunks) - set(base.beside(staged_chunks)))
    table.publish(base, batch.schema, [*retained_chunks, *staged_chunks])


def upsert(
    table: StoredTable,
    batch: DataFrame,
    key: Sequence[str],
    *,
    nulls_equal: bool = False,
    progress: WriterProgress | None = None,
    only_in_writes: Collection[str] | None = None,
    arranged: bool = False,
) -> int:
    """Delete existing rows that match the batch's keys, then insert the entire batch.

    The batch is not deduplicated. Unless ``nulls_equal`` is set, keys containing a null never
    match, so resending a batch duplicates those rows. Only files with both matching and
    non-matching rows are rewritten. Returns the number of rows deleted.

    Pass ``only_in_writes`` to limit the scan if you know which earlier writes may contain the keys.
    Set ``arranged`` to skip the write shuffle when the batch is already grouped by partition.
    """
    if not key:
        raise ValueError("an upsert needs at least one key column")
    base = table.version()
    if base.includes(progress):
        return 0
    batch = conform_to_schema(batch, base.schema)
    staged_chunks = table.stage(batch, arranged)
    # A key that includes the partition column can only match within the batch's own partitions.
    candidate_chunks = (
        base.beside(staged_chunks) if table.partition_by in key else base.chunks
    )
    if only_in_writes is not None:
        candidate_chunks = [
            chunk for chunk in candidate_chunks if chunk.write_id in only_in_writes
        ]
    retained_chunks, num_deleted = base.chunks, 0
    if staged_chunks and candidate_chunks:
        keys = table.scan(staged_chunks, batch.schema).select(*key).distinct()
        remaining_chunks, num_deleted = _delete_matching_keys(
            table, candidate_chunks, batch.schema, keys, nulls_equal
        )
        retained_chunks = [
            *sorted(set(base.chunks) - set(candidate_chunks)),
            *remaining_chunks,
        ]
    table.publish(base, batch.schema, [*retained_chunks, *staged_chunks], progress)
    return num_deleted


def keep_latest_batch_per_key(
    df: DataFrame, key: Sequence[str], batch_col: str
) -> DataFrame:
    """Merge multiple batches into one that is equivalent to upserting them in ``batch_col`` order.

    Keeps all rows from each key's latest batch, plus all rows with a null in the key. Only keys
    that occur in multiple batches are joined, so the lookup side is usually small.
    """
    multi_batch_keys = (
        df.groupBy(*key)
        .agg(
            F.min(batch_col).alias("_first_batch"),
            F.max(batch_col).alias("_last_batch"),
        )
        .where("_first_batch < _last_batch")
    )
    is_superseded = col(batch_col) < col("_last_batch")
    return lookup_join(df, multi_batch_keys, key, "left_anti", condition=is_superseded)


def add_to_totals(
    table: StoredTable,
    increments: DataFrame,
    key: Sequence[str],
    progress: WriterProgress,
) -> None:
    """Add increments to a table of per-key counts and sums. Null keys form their own groups.

    The whole table is rewritten, which suits aggregates that are small relative to the source data.
    """
    base = table.version()
    if base.schema is not None:
        increments = table.read().unionByName(
            conform_to_schema(increments, base.schema)
        )
    sums = [F.sum(name).alias(name) for name in increments.columns if name not in key]
    table.overwrite(increments.groupBy(*key).agg(*sums), progress)


def split_into_tables(
    df: DataFrame, name_col: str, root: str, always: Sequence[str] = ()
) -> dict[str, StoredTable]:
    """Overwrite one table under ``root`` per value of ``name_col``, in a single pass over the data.

    The column itself is not stored, and rows where it is null or empty are dropped. Tables listed
    in ``always`` are written as empty tables if they receive no rows.
    """
    spark = df.sparkSession
    staging_table = StoredTable(spark, f"{root}/_fan_out", partition_by=name_col)
    staged_chunks = staging_table.stage(df.where(col(name_col) != ""))
    chunk_by_name = {chunk.partition: chunk for chunk in staged_chunks}
    if invalid_names := [
        name for name in chunk_by_name if not _TABLE_NAME.fullmatch(name)
    ]:
        raise ValueError(
            f"{name_col} holds values that cannot name a table: {invalid_names}"
        )
    tables = {
        name: StoredTable(spark, f"{root}/{name}") for name in [*always, *chunk_by_name]
    }
    schema = df.drop(name_col).schema
    for name, table in tables.items():
        chunks = (
            [table.take_over(staging_table, chunk_by_name[name])]
            if name in chunk_by_name
            else []
        )
        table.publish(table.version(), schema, chunks)
    return tables


def _delete_matching_keys(
    table: StoredTable,
    chunks: Sequence[Chunk],
    schema: StructType,
    keys: DataFrame,
    nulls_equal: bool,
) -> tuple[list[Chunk], int]:
    """Delete rows matching ``keys`` and return the remaining chunks and the deleted row count.

    An initial scan reads only the key columns to find the affected files.
    """

    def join_with_keys(df: DataFrame, how: str) -> DataFrame:
        flagged_keys = keys.selectExpr("*", "1 AS _hit")
        return lookup_join(df, flagged_keys, keys.columns, how, nulls_equal=nulls_equal)

    flagged_df = join_with_keys(
        table.scan(chunks, schema, origin=True).select(*keys.columns, ORIGIN_COLUMN),
        "left",
    )
    counts_by_file = find_matching_files(flagged_df, isnotnull("_hit"))
    affected_folders = {file.whole_folder for file in counts_by_file}
    retained_chunks = []
    for chunk in chunks:
        parts = (
            table.files_of(chunk) if chunk.whole_folder in affected_folders else [chunk]
        )
        retained_chunks += [part for part in parts if part not in counts_by_file]
    if files_to_rewrite := [
        file for file, (matched, total) in counts_by_file.items() if matched < total
    ]:
        retained_chunks += table.stage(
            join_with_keys(table.scan(files_to_rewrite, schema), "left_anti")
        )
    return retained_chunks, sum(matched for matched, _ in counts_by_file.values())

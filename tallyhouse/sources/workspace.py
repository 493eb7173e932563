"""Intermediate data written to shared cluster storage so that it survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import (
    can_broadcast,
    estimate_input_bytes,
    setting_unless_chosen,
    get_shuffle_partitions,
)
from tallyhouse.sources.files import SharedPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_AQE_COALESCE_SETTINGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)
_SMALL_FILE_BYTES = 4 << 20


class Materializer(Protocol):
    """A callable that writes a DataFrame to shared storage and reads it back."""

    def __call__(self, df: DataFrame, *, keep_order: bool = False) -> DataFrame: ...


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_work_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint root."""
    return f"{get_checkpoint_root(spark)}/tallyhouse/{label}-{uuid.uuid4().hex}"


def compact_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small DataFrame to avoid writing many small files.

    AQE partition coalescing normally handles this. The extra shuffle is added only when coalescing
    is disabled and the shuffle partition count is far too high for the input size.
    """
    spark = df.sparkSession
    if all(spark.conf.get(setting) == "true" for setting in _AQE_COALESCE_SETTINGS):
        return df
    num_files = estimate_input_bytes(df) // _SMALL_FILE_BYTES + 1
    return (
        df.repartition(num_files)
        if 4 * num_files < get_shuffle_partitions(spark)
        else df
    )


def materialize(df: DataFrame, label: str, keep_order: bool = False) -> DataFrame:
    """Compute ``df`` once, write it to shared storage and read it back.

    This truncates the lineage, freezes results that depend on sampling, and gives the optimizer
    accurate size statistics. With ``keep_order``, each partition is written as is to one file.
    """
    return _write_and_read(df, new_work_path(df.sparkSession, label), keep_order)


def materialize_once(
    spark: SparkSession, directory: str, name: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read table ``name`` from ``directory``, computing it unless a previous run fully wrote it.

    Each attempt writes to a unique path and then records that path in a marker file, so partial
    output from an interrupted attempt is never read.
    """
    marker = SharedPath(spark, f"{directory}/{name}.done")
    if not marker.exists():
        attempt_dir = f"{name}-{uuid.uuid4().hex}"
        compact_if_small(compute()).write.parquet(
            f"{directory}/{attempt_dir}", compression="zstd"
        )
        marker.create_text(attempt_dir)
    return spark.read.parquet(f"{directory}/{marker.read_text()}")


def fingerprint_files(spark: SparkSession, path: str) -> str:
    """Hash a table's file paths, sizes and modification times without reading file contents."""
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    hash_expr = "hex(coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0))"
    return files.selectExpr(hash_expr).first()[0]


def materialize_for_broadcast(df: DataFrame, label: str) -> DataFrame:
    """Materialize the small side of a join if Spark needs its actual size to broadcast it."""
    return df if can_broadcast(df) else materialize(df, label)


@contextmanager
def scratch(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a function like ``materialize`` for results needed only inside the ``with`` block.

    Results go to a temporary directory that is deleted on exit. Shuffle files are cleaned up after
    each write, so a multi-step job needs shuffle disk space for only one step at a time.
    """
    with SharedPath(spark, f"{get_checkpoint_root(spark)}/tallyhouse").temporary_folder(
        label
    ) as temp_dir:

        def materialize_temp(df: DataFrame, keep_order: bool = False) -> DataFrame:
            with setting_unless_chosen(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
                return _write_and_read(df, f"{temp_dir}/{uuid.uuid4().hex}", keep_order)

        yield materialize_temp


def _write_and_read(df: DataFrame, path: str, keep_order: bool) -> DataFrame:
    columns = df.columns
    if len({name.lower() for name in columns}) < len(columns):
        # Parquet rejects duplicate column names, which can occur after a join.
        renamed_df = df.toDF(*(f"{name}_{i}" for i, name in enumerate(columns)))
        return _write_and_read(renamed_df, path, keep_order).toDF(*columns)
    (df if keep_order else compact_if_small(df)).write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Read and write the raw zone, which stores an exact copy of each daily file at its object key."""

from __future__ import annotations

import hashlib
import posixpath
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from tallyhouse.session import get_shuffle_partitions, create_small_df
from tallyhouse.sources.files import SharedPath
from tallyhouse.sources.workspace import materialize


def publish_files(files: DataFrame, raw_dir: str) -> DataFrame:
    """Write each row's ``file_text`` to its ``object_key``, overwriting any existing file.

    Keys must be unique. Executors write to a hidden temporary file and rename it on completion,
    so a lost executor or a task retry never leaves a partial file at the target path.

    Returns the remaining columns of ``files``, plus ``size_bytes`` and ``content_md5`` computed by
    reading each file back from storage.
    """
    root_uri = SharedPath(files.sparkSession, raw_dir).arrow_uri()

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(root_uri)

        def write_and_read_back(key: str, text: str) -> bytes:
            if {"", ".", ".."} & set(key.split("/")):
                raise ValueError(f"object key {key!r} is not a plain relative path")
            target = posixpath.join(root, key)
            temp_path = posixpath.join(
                posixpath.dirname(target), f".{uuid.uuid4().hex}.draft"
            )
            file_system.create_dir(posixpath.dirname(target))
            with file_system.open_output_stream(temp_path, compression=None) as stream:
                stream.write(text.encode())
            file_system.move(temp_path, target)
            with file_system.open_input_file(target) as stream:
                return stream.read()

        for batch in batches:
            sizes, digests = [], []
            for key, text in zip(batch["object_key"], batch["file_text"]):
                stored_bytes = write_and_read_back(key.as_py(), text.as_py())
                sizes.append(len(stored_bytes))
                digests.append(
                    hashlib.md5(stored_bytes, usedforsecurity=False).hexdigest()
                )
            yield (
                batch.drop_columns("file_text")
                .append_column("size_bytes", pa.array(sizes, pa.int64()))
                .append_column("content_md5", pa.array(digests, pa.string()))
            )

    schema = f"{files.drop('file_text').schema.toDDL()}, size_bytes bigint, content_md5 string"
    return materialize(files.mapInArrow(write_files, schema), "published-files")


def read_raw_files(
    spark: SparkSession, raw_dir: str, subdirs: Sequence[str]
) -> DataFrame:
    """Read the CSV files in the given raw zone subdirectories, using the uploads table schema.

    There is only one file per key, so ``upload_id`` is always 0. Missing subdirectories produce no
    rows. Executors list and open the files directly, because Spark's built-in readers skip files
    that are empty or whose names start with a dot or an underscore.
    """
    root_uri = SharedPath(spark, raw_dir).arrow_uri()

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(root_uri)
        for subdir in (
            name for batch in batches for name in batch["folder"].to_pylist()
        ):
            selector = FileSelector(posixpath.join(root, subdir), allow_not_found=True)
            entries = file_system.get_file_info(selector)
            files = [
                entry
                for entry in entries
                if entry.is_file and entry.path.endswith(".csv")
            ]
            keys = pa.array(
                [f"{subdir}/{file.base_name}" for file in files], pa.string()
            )
            mtimes = pa.array(
                [file.mtime_ns // 1000 for file in files], pa.timestamp("us")
            )
            yield pa.record_batch({"object_key": keys, "uploaded_at": mtimes})

    @arrow_udf("binary")
    def read_contents(key_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        file_system, root = FileSystem.from_uri(root_uri)
        for key in (key for keys in key_batches for key in keys.to_pylist()):
            with file_system.open_input_file(posixpath.join(root, key)) as stream:
                yield pa.array([stream.read()], pa.binary())

    subdirs_df = create_small_df(spark, [(name,) for name in subdirs], "folder string")
    listing = subdirs_df.mapInArrow(
        list_files, "object_key string, uploaded_at timestamp_ntz"
    )
    listing = materialize(
        listing.repartition(get_shuffle_partitions(spark), "object_key"), "raw-listing"
    )
    file_text = read_contents("object_key").cast("string").alias("file_text")
    return listing.select(expr("0L AS upload_id"), "*", file_text)

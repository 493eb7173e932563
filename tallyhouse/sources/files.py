"""Directory listing and small text file I/O through the Hadoop FileSystem API."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession

# Arrow uses the s3 scheme in place of Hadoop's s3a and s3n.
HADOOP_S3_SCHEMES = "^s3[an]:"


class SharedPath:
    """A path on shared storage, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._text = path
        self._path = self._java("org.apache.hadoop.fs.Path")(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def arrow_uri(self) -> str:
        """Return a fully qualified URI that Arrow can open from any node."""
        uri = self._file_system.makeQualified(self._path).toUri().toASCIIString()
        return re.sub(HADOOP_S3_SCHEMES, "s3:", uri)

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._path)

    def children(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        statuses = self._file_system.listStatus(self._path)
        if not statuses:
            return []
        # Fetch a single string, "{parent/a,parent/b}", to avoid several Py4J calls per entry.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        parent = paths[0].getParent().toString().rstrip("/")
        return sorted(f",{listing[1:-1]}".split(f",{parent}/")[1:])

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_file = SharedPath(self._spark, f"{self._text}.{uuid.uuid4().hex}.draft")
        stream = self._file_system.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: SharedPath) -> None:
        """Rename this file or directory to ``target``, which must not already exist."""
        self._file_system.mkdirs(target._path.getParent())
        if target.exists():
            raise FileExistsError(f"{target._text} was created by another writer")
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"could not rename {self._text} to {target._text}")

    @contextmanager
    def temporary_folder(self, label: str) -> Iterator[str]:
        """Create a temporary subdirectory and delete it recursively on exit."""
        temp_dir = SharedPath(self._spark, f"{self._text}/{label}-{uuid.uuid4().hex}")
        if temp_dir.exists() or not self._file_system.mkdirs(temp_dir._path):
            raise OSError(f"could not create {temp_dir._text}")
        try:
            yield temp_dir._text
        finally:
            self._file_system.delete(temp_dir._path, True)

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self._spark._jvm, class_name)

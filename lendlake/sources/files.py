"""Helpers for paths and small metadata files on any file system Spark is configured to use."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from typing import Any

from pyspark.sql import SparkSession


def join_path(base_dir: str, *segments: str) -> str:
    """Join `segments` onto `base_dir`, which may be a plain path or a URI."""
    return "/".join([str(base_dir).rstrip("/"), *segments])


class HadoopPath:
    """A file or directory accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._name = path
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size_in_bytes(self) -> int:
        return self._fs.getContentSummary(self._path).getLength()

    def files(self) -> Iterator[tuple[str, int, int]]:
        """Recursively yield each file's full path, size and modification time, if any exist."""
        listing = self._fs.listFiles(self._path, True) if self.exists() else None
        while listing and listing.hasNext():
            status = listing.next()
            yield status.getPath().toString(), status.getLen(), status.getModificationTime()

    def move_to(self, target: HadoopPath) -> None:
        """Rename this file or directory to `target`, which must not already exist."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"Cannot move {self._name} to {target._name}")

    def read_json(self) -> Any:
        stream = self._fs.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, content: Any) -> None:
        """Atomically write `content` as JSON. The file must not already exist."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(self._name)


class NewFolder(HadoopPath):
    """A directory created on instantiation. Only directories created this way are ever deleted."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self._fs.mkdirs(self._path)

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)


class Journal:
    """A durable, single-writer, append-only log that stores each record as a numbered JSON file."""

    def __init__(self, spark: SparkSession, journal_dir: str) -> None:
        self._spark = spark
        self._folder = journal_dir
        self._length = self._stored_length()

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, index: int) -> dict[str, Any]:
        return self._file(range(self._length)[index]).read_json()

    def append(self, record: dict[str, Any]) -> None:
        """Append a record. Fails if another writer has appended since the journal was opened."""
        self._file(self._length).create_json(record)
        self._length += 1

    def _file(self, index: int) -> HadoopPath:
        return HadoopPath(self._spark, join_path(self._folder, f"{index:010d}.json"))

    def _stored_length(self) -> int:
        """Find the record count by exponential search to avoid listing a large directory."""
        length, step = 0, 1
        while step:
            if self._file(length + step - 1).exists():
                length, step = length + step, step * 2
            else:
                step //= 2
        return length

"""A Parquet table with one row per key and exactly-once batch upserts."""

from __future__ import annotations

import time
import uuid
from collections import deque
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lendlake.sources.files import Journal, HadoopPath, NewFolder, join_path
from lendlake.sources.scratch import create_small_dataframe

SMALL_TABLE_BYTES = 128 * 2**20

# How long a replaced directory is retained for queries that are still reading it.
RETENTION_SECONDS = 6 * 3600


class UpsertTable:
    """A single-writer keyed table, stored as immutable Parquet directories and a commit journal.

    `merge` reduces rows with the table's schema to one row per key. Its result must not depend on
    row order or on whether some of the rows have already been merged.

    An upsert writes a new directory, then commits one journal record listing the live directories
    and the batches applied so far. Readers see the previous snapshot until the commit; after it,
    replaying the batch is a no-op.

    A small table is fully rewritten on every upsert. To limit write amplification on large tables,
    a directory is compacted only once the newer ones add up to its size, and the few live
    directories are merged on read. Each row is therefore rewritten a logarithmic number of times.

    A long-running writer deletes its own directories once `retention_seconds` have passed since
    they were replaced. Directories from earlier runs are never deleted, but the journal records
    when each was replaced, and `expired_folders` lists those that are safe to delete.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_dir: str,
        schema: StructType | str,
        merge: Callable[[DataFrame], DataFrame],
        small_bytes: int = SMALL_TABLE_BYTES,
        retention_seconds: float = RETENTION_SECONDS,
    ) -> None:
        self._spark = spark
        self._folder = table_dir
        self._schema = schema if isinstance(schema, str) else schema.toDDL()
        self._merge = merge
        self._small_bytes = small_bytes
        self._retention_seconds = retention_seconds
        self._written: dict[str, NewFolder] = {}
        self._retired: deque[tuple[float, NewFolder]] = deque()

    def read(self) -> DataFrame:
        """Return the current snapshot, with one row per key, valid for the retention period."""
        live_paths = self.live_folders()
        df = self._read(self._spark, live_paths)
        return self._merge(df) if len(live_paths) > 1 else df

    def live_folders(self) -> list[str]:
        """List the live data directories. Any others are obsolete and may be cleaned up."""
        parts, _ = self._state(self._journal())
        return [self._data_folder(name) for name, _ in parts]

    def expired_folders(self) -> list[str]:
        """List replaced data directories, from any run, still on disk past the retention period."""
        cutoff_time = time.time() - self._retention_seconds
        expired_paths = [
            self._data_folder(name)
            for record in self._journal()
            for name in record.get("replaced", ())
            if record["time"] <= cutoff_time
        ]
        return [
            path for path in expired_paths if HadoopPath(self._spark, path).exists()
        ]

    def has_batch(self, batch_id: int) -> bool:
        _, applied_ranges = self._state(self._journal())
        return any(start <= batch_id <= end for start, end in applied_ranges)

    def upsert(self, df: DataFrame, batch_id: int) -> bool:
        """Merge `df` into the table and return True, or False if the batch was already applied."""
        journal = self._journal()
        parts, applied_ranges = self._state(journal)
        if self.has_batch(batch_id):
            return False

        num_retained = self._parts_to_keep([size for _, size in parts])
        paths_to_compact = [self._data_folder(name) for name, _ in parts[num_retained:]]
        part_name = f"{len(journal):010d}-{uuid.uuid4().hex}"
        merged_df = self._merge(
            df.unionByName(self._read(df.sparkSession, paths_to_compact))
        )
        path = self._data_folder(part_name)
        self._written[path] = NewFolder(self._spark, path)
        merged_df.write.mode("append").parquet(path)

        live_parts = [
            *parts[:num_retained],
            [part_name, self._written[path].size_in_bytes()],
        ]
        tombstones = {
            "replaced": [name for name, _ in parts[num_retained:]],
            "time": time.time(),
        }
        journal.append(
            {
                "parts": live_parts,
                "applied": _add_batch_to_ranges(applied_ranges, batch_id),
                **tombstones,
            }
        )
        self._retire(paths_to_compact)
        return True

    def _retire(self, paths: list[str]) -> None:
        """Queue this writer's replaced directories for deletion and delete any past retention."""
        now = time.monotonic()
        owned_paths = [path for path in paths if path in self._written]
        self._retired.extend((now, self._written.pop(path)) for path in owned_paths)
        while self._retired and now - self._retired[0][0] >= self._retention_seconds:
            _, expired_dir = self._retired.popleft()
            expired_dir.remove()

    def _parts_to_keep(self, sizes: list[int]) -> int:
        """Count the oldest parts that each exceed `small_bytes` and all newer parts combined."""
        for index, size in enumerate(sizes):
            if size <= max(self._small_bytes, sum(sizes[index + 1 :])):
                return index
        return len(sizes)

    def _read(self, spark: SparkSession, paths: list[str]) -> DataFrame:
        if not paths:
            return create_small_dataframe(spark, [], self._schema)
        return spark.read.schema(self._schema).parquet(*paths)

    def _data_folder(self, name: str) -> str:
        return join_path(self._folder, "data", name)

    def _journal(self) -> Journal:
        return Journal(self._spark, join_path(self._folder, "journal"))

    @staticmethod
    def _state(journal: Journal) -> tuple[list[list], list[list[int]]]:
        """Return the live parts as (name, bytes), oldest first, and the applied batch ID ranges."""
        record = journal[-1] if len(journal) else {"parts": [], "applied": []}
        return record["parts"], record["applied"]


def _add_batch_to_ranges(
    applied_ranges: list[list[int]], batch_id: int
) -> list[list[int]]:
    """Add `batch_id` to the batch ID ranges, merging adjacent ranges to keep the list compact."""
    ranges: list[list[int]] = []
    for start, end in sorted([*applied_ranges, [batch_id, batch_id]]):
        if ranges and ranges[-1][1] + 1 == start:
            ranges[-1][1] = end
        else:
            ranges.append([start, end])
    return ranges

"""Output directory for the tables and files that jobs write."""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from lendlake.session import map_concurrently
from lendlake.sources.files import Journal, HadoopPath, NewFolder, join_path
from lendlake.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

TABLE_FOLDER = "tables"
STAGING = "staging"
REPLACED = "replaced"

# RFC 4180 CSV with a header. Leading and trailing whitespace in values is preserved.
_CSV_FORMAT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class InterruptedWrite(RuntimeError):
    """Raised when reading a table whose multi-table commit is in progress or was interrupted."""


class Workspace:
    """Read and write job outputs, each stored under `<root>/<kind>/<name>`.

    A write overwrites only the output with the same kind and name. If no root is given, a new one
    is created in the cluster's shared scratch directory.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = str(root) if root else new_scratch_path(spark, "output")

    def path(self, kind: str, name: str) -> str:
        return join_path(self.root, kind, name)

    def has_table(self, name: str) -> bool:
        return HadoopPath(self.spark, self.path(TABLE_FOLDER, name)).exists()

    def write_table(
        self, name: str, df: DataFrame, kind: str = TABLE_FOLDER
    ) -> DataFrame:
        """Overwrite a Parquet table and read it back."""
        self._replace(kind, name, df.write.format("parquet"))
        return self.read_table(name, df.schema, kind)

    def write_tables(self, tables: Mapping[tuple[str, str], DataFrame]) -> None:
        """Overwrite Parquet tables, keyed by (kind, name), in a single all-or-nothing commit.

        Tables are written to a staging directory and then renamed into place. Previous versions
        are kept under `replaced` for rollback until the user deletes them. If the process is
        killed between renames, reads of these tables fail until they are rewritten.
        """
        version = (
            f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"
        )
        staging_dir = NewFolder(self.spark, self.path(STAGING, version))

        def stage_table(key: tuple[str, str]) -> None:
            self._replace(
                STAGING, join_path(version, *key), tables[key].write.format("parquet")
            )

        try:
            map_concurrently(self.spark, stage_table, tables, len(tables))
            self._switch_to(version, tables)
        finally:
            staging_dir.remove()

    def read_table(
        self,
        name: str,
        schema: StructType | str | None = None,
        kind: str = TABLE_FOLDER,
    ) -> DataFrame:
        """Read a Parquet table. Raise `InterruptedWrite` if it is part of an incomplete commit."""
        if join_path(kind, name) in _get_uncommitted_tables(self._switches()):
            raise InterruptedWrite(
                f"{self.path(kind, name)} is half replaced. Write it again."
            )
        return self.spark.read.load(self.path(kind, name), "parquet", schema)

    def write_csv(self, kind: str, name: str, df: DataFrame, **options: object) -> None:
        """Overwrite a CSV output. Sort order is preserved across the numbered part files."""
        self._replace(
            kind, name, df.write.format("csv").options(**_CSV_FORMAT, **options)
        )

    def read_csv(
        self, kind: str, name: str, schema: StructType | None = None, **options: object
    ) -> DataFrame:
        """Read a CSV output. If a schema is given, a mismatched header fails the read."""
        return self.spark.read.csv(
            self.path(kind, name), schema, enforceSchema=False, **_CSV_FORMAT, **options
        )

    def _switches(self) -> Journal:
        return Journal(self.spark, self.path("journals", "switches"))

    def _switch_to(self, version: str, tables: Collection[tuple[str, str]]) -> None:
        """Rename staged tables into place, marking them uncommitted until done or rolled back."""
        journal = self._switches()
        table_names = {join_path(*table) for table in tables}
        previously_uncommitted = _get_uncommitted_tables(journal)
        journal.append({"unsettled": sorted(previously_uncommitted | table_names)})
        completed_moves = []
        try:
            for table in tables:
                staged_path, current_path, backup_path = (
                    HadoopPath(self.spark, join_path(self.root, *prefix, *table))
                    for prefix in ((STAGING, version), (), (REPLACED, version))
                )
                if current_path.exists():
                    current_path.move_to(backup_path)
                    completed_moves.append((current_path, backup_path))
                staged_path.move_to(current_path)
                completed_moves.append((staged_path, current_path))
        except (Exception, KeyboardInterrupt):
            for source, target in reversed(completed_moves):
                target.move_to(source)
            journal.append({"unsettled": sorted(previously_uncommitted)})
            raise
        journal.append({"unsettled": sorted(previously_uncommitted - table_names)})

    def _replace(self, kind: str, name: str, writer: DataFrameWriter) -> None:
        log.info("Writing %s", self.path(kind, name))
        writer.mode("overwrite").save(self.path(kind, name))


def _get_uncommitted_tables(journal: Journal) -> set[str]:
    return set(journal[-1]["unsettled"]) if journal else set()

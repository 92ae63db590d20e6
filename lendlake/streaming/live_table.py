"""Exactly-once upserts of streaming micro-batches into a stored table."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lendlake.sources.files import join_path
from lendlake.sources.schemas import TableSpec
from lendlake.sources.scratch import scratch_scope
from lendlake.sources.upsert_table import UpsertTable

LIVE = "live"


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    spec: TableSpec,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files in `input_dir` as a stream, using the schema from `spec`."""
    reader = spark.readStream.schema(spec.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


@dataclass(frozen=True)
class LiveTable:
    """A table that is updated incrementally from a stream.

    `changes` takes a micro-batch and its ID and returns rows matching `schema`. `merge` aggregates
    those rows to one per key, as in `UpsertTable`, and `publish` transforms the result on read.

    Spark replays an uncommitted batch with the same ID, and the table skips IDs it has already
    applied, so stopping at any point neither loses nor duplicates rows. Batch IDs are specific to
    the stream's checkpoint, so the checkpoint and the table are stored together in `folder`.
    """

    stream: DataFrame
    folder: str
    schema: str
    changes: Callable[[DataFrame, int], DataFrame]
    merge: Callable[[DataFrame], DataFrame]
    publish: Callable[[DataFrame], DataFrame] | None = None
    default_settings: Mapping[str, str] = field(default_factory=dict)

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the streaming query. Without an `interval`, process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with _temporary_conf_defaults(self.stream.sparkSession, self.default_settings):
            return (
                self.stream.writeStream.foreachBatch(self._apply)
                .option("checkpointLocation", join_path(self.folder, "checkpoint"))
                .trigger(**trigger)
                .start()
            )

    def catch_up(self) -> DataFrame:
        """Process all new data since the last checkpoint and return the updated table."""
        self.start().awaitTermination()
        return self.read()

    def read(self) -> DataFrame:
        """Return the table as of the last committed batch."""
        df = self._table.read()
        return self.publish(df) if self.publish else df

    @cached_property
    def _table(self) -> UpsertTable:
        return UpsertTable(
            self.stream.sparkSession, self.folder, self.schema, self.merge
        )

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        if self._table.has_batch(batch_id):
            # Stateful operators commit their state only when the batch is consumed.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope():
            self._table.upsert(self.changes(batch, batch_id), batch_id)


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `settings` for config keys that are not already set.

    A streaming query copies the session config when it starts, so they can be unset afterwards.
    """
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)

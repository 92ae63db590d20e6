"""Intermediate tables in the cluster's shared checkpoint directory.

Results reused by multiple jobs are materialized there as Parquet. They survive executor loss,
support column pruning, and give the optimizer accurate sizes for choosing a join strategy.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendlake.session import map_concurrently
from lendlake.sources.files import NewFolder, join_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lendlake-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return join_path(
        get_checkpoint_dir(spark), "lendlake", f"{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables materialized within this context on exit."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_scope.reset, _scope.set(cleanup_stack))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet and read them back, truncating lineage to avoid recomputation.

    The files are deleted when the enclosing `scratch_scope` exits, or else at application exit.
    """
    spark = rows.sparkSession
    scratch_path = new_scratch_path(spark, "scratch")
    scratch_dir = NewFolder(spark, scratch_path)
    scratch_dir.remove_at_exit()
    if cleanup_stack := _scope.get():
        cleanup_stack.callback(scratch_dir.remove)
    table_path = join_path(scratch_path, "rows")
    rows.write.parquet(table_path)
    return spark.read.schema(rows.schema).parquet(table_path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize multiple DataFrames concurrently."""
    return map_concurrently(dfs[0].sparkSession, materialize, dfs)


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Checkpoint vector-heavy rows, avoiding the per-element Parquet encoding of `materialize`.

    Partitioning and row order are preserved. The optimizer gets no size statistics and estimates
    each vector as a single number, so joins against the result need a hint.
    """
    sc = rows.sparkSession.sparkContext
    checkpoint_dir = get_checkpoint_dir(rows.sparkSession)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few summary rows, using Arrow so no Python worker is needed."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )

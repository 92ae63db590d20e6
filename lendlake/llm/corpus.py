"""Read corpus tables, locate tokenizer files and assign documents to holdout folds."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from lendlake.sources.files import HadoopPath, join_path

# Below this size, repartitioning a table with few files to use every core is worth the shuffle.
SMALL_TABLE_BYTES = 64 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet`, repartitioning small tables with fewer files than cores."""
    path = _table_path(folder, name)
    df = spark.read.parquet(path)
    num_cores = spark.sparkContext.defaultParallelism
    has_few_files = len(df.inputFiles()) < num_cores
    if has_few_files and HadoopPath(spark, path).size_in_bytes() < SMALL_TABLE_BYTES:
        return df.repartition(num_cores)
    return df


def corpus_fingerprint(spark: SparkSession, folder: str, *tables: str) -> str:
    """Hash the paths, sizes and modification times of the tables' files."""
    files = [
        sorted(HadoopPath(spark, _table_path(folder, name)).files()) for name in tables
    ]
    return hashlib.sha256(repr(files).encode()).hexdigest()


def tokenizer_file(name: str) -> str:
    """Resolve the path of a vocabulary file using the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"Pass the path of {name}, or set TOKENIZER_DIR to its folder."
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def in_fold(fold: int, num_folds: int) -> Column:
    """Check if the id string's CRC-32 modulo `num_folds` equals `fold`. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _table_path(folder: str, name: str) -> str:
    return join_path(folder, f"{name}.parquet")

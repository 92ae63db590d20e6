"""Tests for scratch storage, the journal and the upsert table."""

from __future__ import annotations

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lendlake import Bank
from lendlake.plans.reports import top_district_by_clients
from lendlake.session import map_concurrently, locked_cached_property
from lendlake.sources.files import Journal, NewFolder
from lendlake.sources.scratch import (
    checkpoint_rows,
    materialize,
    materialize_all,
    scratch_scope,
    get_checkpoint_dir,
    create_small_dataframe,
)
from lendlake.sources.upsert_table import UpsertTable
from tests.support import assert_same_rows

SCHEMA = "k string, n bigint"


def add_up(rows):
    return rows.groupBy("k").agg(F.sum("n").alias("n"))


def fake_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    """Return a stub SparkSession with a YARN master and the given configuration."""
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_cluster_session_requires_checkpoint_dir():
    assert (
        get_checkpoint_dir(fake_cluster_session({"spark.checkpoint.dir": "hdfs:///x"}))
        == "hdfs:///x"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(fake_cluster_session({}))


def test_materialize_writes_to_checkpoint_dir_and_survives_source_deletion(
    spark, tmp_path
):
    spark.range(10).write.parquet(str(tmp_path / "source"))
    df = materialize(spark.read.parquet(str(tmp_path / "source")))
    shutil.rmtree(tmp_path / "source")
    assert df.count() == 10
    checkpoint_dir = get_checkpoint_dir(spark).removeprefix("file:")
    assert all(checkpoint_dir in path for path in df.inputFiles())


def test_checkpoint_preserves_partitions_and_survives_source_deletion(spark, tmp_path):
    spark.range(10).write.parquet(str(tmp_path / "source"))
    df = checkpoint_rows(
        spark.read.parquet(str(tmp_path / "source")).repartition(3, "id")
    )
    shutil.rmtree(tmp_path / "source")
    assert df.count() == 10 and df.rdd.getNumPartitions() == 3
    assert list(
        Path(get_checkpoint_dir(spark).removeprefix("file:")).glob(
            "**/rdd-*/part-00002"
        )
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def exists_on_disk(files: list[str]) -> bool:
        return Path(files[0].removeprefix("file://")).exists()

    outer_files = materialize(spark.range(3)).inputFiles()
    with scratch_scope():
        inner_files = [
            df.inputFiles() for df in materialize_all(spark.range(3), spark.range(4))
        ]
        assert all(map(exists_on_disk, inner_files))
    assert exists_on_disk(outer_files) and not any(map(exists_on_disk, inner_files))


def test_new_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        NewFolder(spark, str(tmp_path))


def test_journal_persists_records_and_rejects_stale_writer(spark, tmp_path):
    for index in range(11):
        journal = Journal(spark, str(tmp_path))
        assert len(journal) == index
        journal.append({"n": index})
    stale_journal = Journal(spark, str(tmp_path))
    journal.append({"n": "ž"})
    with pytest.raises(FileExistsError):
        stale_journal.append({"n": "lost"})
    assert [record["n"] for record in Journal(spark, str(tmp_path))] == [
        *range(11),
        "ž",
    ]


@pytest.mark.parametrize("small_bytes", [10**9, 0], ids=["small table", "large table"])
def test_upsert_is_idempotent_for_out_of_order_batches(spark, tmp_path, small_bytes):
    def open_table() -> UpsertTable:
        return UpsertTable(spark, str(tmp_path), SCHEMA, add_up, small_bytes)

    assert open_table().read().collect() == []
    seen, max_live_folders = set(), 0
    for batch_id in (3, 0, 3, 1, 7, 2, 0, 2, 5, 6, 4, 7):
        df = create_small_dataframe(
            spark, [(None, 1), (f"only {batch_id}", 1), (None, 1)], SCHEMA
        )
        assert open_table().upsert(df, batch_id) == (batch_id not in seen)
        seen.add(batch_id)
        assert_same_rows(
            open_table().read(),
            [(None, 2 * len(seen)), *((f"only {n}", 1) for n in seen)],
        )
        max_live_folders = max(max_live_folders, len(open_table().live_folders()))
    assert max_live_folders == 1 if small_bytes else 1 < max_live_folders <= 4


def test_small_batches_do_not_rewrite_large_table(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, add_up, small_bytes=10_000)
    table.upsert(spark.range(50_000).selectExpr("string(id) AS k", "1L AS n"), 0)
    [base_folder] = table.live_folders()
    for batch_id in (1, 2, 3):
        table.upsert(create_small_dataframe(spark, [("7", 10)], SCHEMA), batch_id)
    assert table.live_folders()[0] == base_folder and len(table.live_folders()) == 2
    assert_same_rows(table.read().filter("n > 1"), [("7", 31)])


@pytest.mark.parametrize(("retention_seconds", "folders_left"), [(0, 2), (3600, 4)])
def test_writer_deletes_only_its_own_expired_folders(
    spark, tmp_path, retention_seconds, folders_left
):
    batch_df = create_small_dataframe(spark, [("a", 1)], SCHEMA)
    previous_writer = UpsertTable(spark, str(tmp_path), SCHEMA, add_up)
    previous_writer.upsert(batch_df, 0)
    snapshot_df = previous_writer.read()
    table = UpsertTable(
        spark, str(tmp_path), SCHEMA, add_up, retention_seconds=retention_seconds
    )
    for batch_id in (1, 2, 3):
        table.upsert(batch_df, batch_id)
    assert len(list((tmp_path / "data").iterdir())) == folders_left
    assert_same_rows(table.read(), [("a", 4)])
    assert_same_rows(snapshot_df, [("a", 1)])
    previous_writer_folder = str(min((tmp_path / "data").iterdir()))
    assert table.expired_folders() == (
        [] if retention_seconds else [previous_writer_folder]
    )


def test_failed_upsert_leaves_table_intact_and_can_be_retried(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, add_up)
    table.upsert(create_small_dataframe(spark, [("a", 1)], SCHEMA), 0)
    snapshot_df = table.read()
    failing_df = spark.range(8).selectExpr(
        "'a' AS k", "if(id = 7, raise_error('broken'), 1L) AS n"
    )
    with pytest.raises(Exception, match="broken"):
        table.upsert(failing_df, 1)
    assert_same_rows(table.read(), [("a", 1)])
    assert table.upsert(create_small_dataframe(spark, [("a", 2)], SCHEMA), 1)
    assert_same_rows(table.read(), [("a", 3)])
    assert_same_rows(snapshot_df, [("a", 1)])


def test_bank_loads_from_catalog(spark, small_books):
    session = spark.newSession()
    Bank.from_folder(session, small_books).create_views()
    result_df = top_district_by_clients(session, Bank.from_catalog(session))
    assert_same_rows(result_df, top_district_by_clients(spark, small_books))


def test_map_concurrently_raises_after_other_jobs_complete(spark):
    completed = []

    def run_job(size: int) -> None:
        if not spark.range(size).filter("id % 2 = 0").count():
            raise ValueError("nothing to count")
        completed.append(size)

    with pytest.raises(ValueError, match="nothing to count"):
        map_concurrently(spark, run_job, [0, 10**8])
    assert completed == [10**8]


def test_concurrent_jobs_compute_cached_property_once(spark):
    calls = []

    class Holder:
        @locked_cached_property
        def size(self) -> int:
            calls.append(self)
            return spark.range(10).count()

    holder = Holder()
    assert map_concurrently(spark, lambda _: holder.size, range(4)) == [10] * 4
    assert len(calls) == 1

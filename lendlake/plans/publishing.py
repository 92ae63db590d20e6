"""Publish the loaded tables and model scores to a Spark catalog or JDBC database."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from lendlake.plans.model_grid import SCORE_TABLE
from lendlake.session import map_concurrently
from lendlake.sources.bank import Source, open_bank
from lendlake.sources.schemas import TABLES
from lendlake.sources.scratch import create_small_dataframe
from lendlake.sources.workspace import Workspace


def publish_tables(
    spark: SparkSession,
    source: Source,
    target: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Overwrite the eight bank tables in `target`, plus the score table if `source` has one.

    `target` is an existing Spark catalog namespace or a JDBC URL. `options` are passed to the
    writer; for JDBC, `numPartitions` limits the number of connections per table.
    """
    bank = open_bank(spark, source)
    tables = {spec.loaded_name: bank.table(spec) for spec in TABLES}
    if isinstance(source, str) and Workspace(spark, source).has_table(SCORE_TABLE):
        tables[SCORE_TABLE] = Workspace(spark, source).read_table(SCORE_TABLE)

    def publish_table(name: str) -> None:
        writer = tables[name].write.mode("overwrite").options(**(options or {}))
        if target.startswith("jdbc:"):
            writer.jdbc(target, name)
        else:
            writer.saveAsTable(f"{target}.{name}")

    map_concurrently(spark, publish_table, tables)
    return create_small_dataframe(
        spark, [(name,) for name in tables], "table_name string"
    )

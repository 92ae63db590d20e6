"""Row numbering, running totals and row replication that avoid single-task bottlenecks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    get,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    zeroifnull,
)

from lendlake.functions.arrays import array_literal
from lendlake.session import get_shuffle_partitions
from lendlake.sources.scratch import materialize

ROWS_PER_BLOCK = 10_000


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers in the given sort order. Tied rows must be interchangeable.

    `row_number` over an unpartitioned window sorts everything in one task. Instead, this range
    partitions and materializes the rows, then collects only per-partition stats to compute offsets.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_piece": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    stats = partitioned_df.groupBy("_piece").agg(F.min("_place"), count("*")).collect()
    offsets = [0] * (1 + max((partition_id for partition_id, _, _ in stats), default=0))
    for partition_id, min_row_id, row_count in sorted(stats):
        offsets[partition_id] = start - min_row_id
        start += row_count
    row_number = col("_place") + get(array_literal(offsets, "bigint"), "_piece")
    return partitioned_df.withColumn(output_col, row_number).drop("_piece", "_place")


def with_running_total(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[str],
    weight: Column,
    output_col: str,
) -> DataFrame:
    """Add the sum of `weight` over the preceding rows of each group. Group keys must not be null.

    Large groups are range partitioned and summed per partition, then offset by the total of the
    preceding partitions. Only a partition's first group can start in an earlier partition, so the
    offsets table has at most one row per partition and can be broadcast.
    """
    partitioned_df = materialize(
        df.repartitionByRange(group_col, *order_by).withColumn(
            "_piece", spark_partition_id()
        )
    )
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_partitions = preceding.partitionBy(group_col).orderBy("_piece")
    offsets_df = (
        partitioned_df.groupBy(group_col, "_piece")
        .agg(F.sum(weight).alias("_carried"))
        .withColumn("_carried", F.sum("_carried").over(preceding_partitions))
        .filter(isnotnull("_carried"))
    )
    local_total = F.sum(weight).over(
        preceding.partitionBy(group_col, "_piece").orderBy(*order_by)
    )
    return (
        partitioned_df.join(broadcast(offsets_df), [group_col, "_piece"], "left")
        .withColumn(output_col, zeroifnull("_carried") + zeroifnull(local_total))
        .select(*df.columns, output_col)
    )


def repeat_rows(
    df: DataFrame,
    num_copies: Column | str,
    output_col: str,
    block: int = ROWS_PER_BLOCK,
    in_place: int = 0,
) -> DataFrame:
    """Repeat each row `num_copies` times, numbering the copies from 1 in `output_col`.

    Rows with up to `in_place` copies are exploded without a shuffle. To avoid skew, the rest are
    first repartitioned in blocks of copies, so a row with a billion copies spans many tasks.
    """
    counted_df = df.withColumn("_times", zeroifnull(num_copies).cast("bigint"))
    blocks_df = (
        counted_df.filter(col("_times") > in_place)
        .withColumn("_first", expr(f"explode(sequence(1L, _times, {block}L))"))
        .repartition(get_shuffle_partitions(df.sparkSession), *df.columns, "_first")
        .withColumn("_times", least("_times", col("_first") + block - 1))
    )
    if in_place:
        unshuffled_df = counted_df.filter(col("_times").between(1, in_place))
        blocks_df = blocks_df.unionByName(unshuffled_df.withColumn("_first", lit(1)))
    return blocks_df.withColumn(output_col, explode(sequence("_first", "_times"))).drop(
        "_times", "_first"
    )

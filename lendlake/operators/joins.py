"""Union helpers and skew-tolerant joins.

Adaptive query execution (AQE) splits a skewed join automatically, but only if both inputs come
straight from a shuffle, and it never splits the right side of a left join. The joins here cover the
other cases.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from lendlake.sources.scratch import materialize

SALT_BUCKETS = 4096

# Broadcast threshold for a join side of known size, measured in 8-byte values.
MAX_BROADCAST_VALUES = 4_000_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def count_rows_per_key(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Count the rows of several DataFrames by key, in one shuffle of partial counts.

    `tables` maps a name to a DataFrame and its key column. The result has a `_key` column, in which
    null counts as a key, and one count column per name.
    """
    tagged_df = union_all(
        df.selectExpr(f"{key} AS _key", f"{tag} AS _tag")
        for tag, (df, key) in enumerate(tables.values())
    )
    count_aggs = [
        expr(f"count_if(_tag = {tag}) AS {name}") for tag, name in enumerate(tables)
    ]
    return tagged_df.groupBy("_key").agg(*count_aggs)


def hint_join_strategy(df: DataFrame, num_values: int) -> DataFrame:
    """Hint a broadcast join if `num_values` is within the threshold, otherwise a sort-merge join.

    Without a hint, the optimizer relies on file sizes, and vectors compress about 100x on disk.
    """
    return df.hint("broadcast" if num_values <= MAX_BROADCAST_VALUES else "merge")


def filter_by_batch_keys(df: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
    """Filter a large table to the keys present in a materialized batch.

    The batch cannot be broadcast as the left side of a left join, but its keys can. Unless the
    batch is also large, only the matching rows are shuffled.
    """
    return df.join(
        hint_join_strategy(batch_df.select(key).distinct(), batch_df.count()),
        key,
        "left_semi",
    )


def salted_lookup(
    rows: DataFrame, lookup_df: DataFrame, key: str, id_col: str
) -> DataFrame:
    """Left join a lookup table with one row per key, using salting to handle skew in `rows`.

    Rows are salted by ID. A lookup row is replicated only for the salts that occur with its key, so
    regular keys are not inflated and hot keys need not be known in advance.
    """
    salted_df = rows.withColumn("_salt", pmod(xxhash64(id_col), lit(SALT_BUCKETS)))
    salted_lookup_df = salted_df.select(key, "_salt").distinct().join(lookup_df, key)
    return salted_df.join(salted_lookup_df, [key, "_salt"], "left").drop("_salt")


def skewed_left_join(left_df: DataFrame, right_df: DataFrame, key: str) -> DataFrame:
    """Left join where either side may have a hot key.

    The result is materialized as an inner join plus an anti join, both of which AQE can split.
    """
    right_keys_df = materialize(right_df.select(key).distinct())
    return materialize(
        union_all(
            [left_df.join(right_df, key), left_df.join(right_keys_df, key, "left_anti")]
        )
    )

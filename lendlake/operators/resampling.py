"""Resampling of binary classes to exactly equal sizes, and train/test splitting.

Random values are hashes of the seed and the row key, so results do not depend on input order or
partitioning. Rows are never ranked within a class, as that would process the class in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    get,
    lit,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    zip_with,
)

from lendlake.functions.draws import random_bits, random_fraction, random_index
from lendlake.operators.joins import hint_join_strategy, union_all
from lendlake.operators.neighbours import (
    DEFAULT_NUM_NEIGHBOURS,
    find_nearest_neighbours,
)
from lendlake.operators.numbering import repeat_rows, with_row_number
from lendlake.session import locked_cached_property, get_shuffle_partitions

TRAIN_FRACTION = 0.7

_DRAW_BITS = 60
_BITS_PER_PASS = 12


@dataclass(frozen=True)
class ClassBalance:
    """The minority label and both class sizes. `minority` is None if there is only one class."""

    minority: int | None
    smaller: int
    larger: int

    @property
    def shortfall(self) -> int:
        return self.larger - self.smaller


@dataclass(frozen=True)
class LabelledRows:
    """A dataset with a unique key, a binary (0/1) label and a feature vector.

    Caches results that the resamplers share. `laid_out_size` is the row count, set once the rows
    have been partitioned for model fitting.
    """

    rows: DataFrame
    key: tuple[str, ...]
    label: str
    features: str
    laid_out_size: int | None = None

    @locked_cached_property
    def balance(self) -> ClassBalance:
        """The class sizes. On a tie, label 1 is treated as the minority."""
        label = col(self.label)
        zeros, ones, total = self.rows.agg(
            count_if(label == 0), count_if(label == 1), count("*")
        ).first()
        if zeros + ones != total:
            raise ValueError(
                f"{total - zeros - ones} rows have a {self.label} other than 0 or 1"
            )
        if not (zeros and ones):
            return ClassBalance(None, total, total)
        return ClassBalance(int(ones <= zeros), min(zeros, ones), max(zeros, ones))

    @property
    def minority(self) -> DataFrame:
        return self.rows.filter(col(self.label) == self.balance.minority)

    @locked_cached_property
    def indexed_minority(self) -> DataFrame:
        """The materialized minority rows, with a zero-based `_index` column in key order."""
        return with_row_number(self.minority, self.key, "_index", start=0)


def in_training(
    seed: int, *key: Column | str, fraction: float = TRAIN_FRACTION
) -> Column:
    """Return a column that is true with probability `fraction`, sampled independently per key."""
    return random_fraction(seed, "split", *key) < fraction


def undersample(data: LabelledRows, seed: int) -> DataFrame:
    """Downsample the majority class to the minority size, uniformly and without replacement.

    Keeps the majority rows with the smallest hashes. Once the cutoff is known, sampling is just a
    filter, so the feature vectors are never shuffled.
    """
    balance = data.balance
    if not balance.shortfall:
        return data.rows
    row_hash = shiftrightunsigned(
        random_bits(seed, "undersample", *data.key), 64 - _DRAW_BITS
    )
    is_minority = col(data.label) == balance.minority
    sort_keys_df = data.rows.filter(~is_minority).select(
        row_hash.alias("_draw"), *data.key
    )
    cutoff_row = _find_nth_smallest(sort_keys_df, balance.smaller)
    sort_key = struct(row_hash.alias("_draw"), *data.key)
    cutoff_key = struct(*map(lit, cutoff_row)).cast(sort_keys_df.schema)
    return data.rows.filter(is_minority | (sort_key <= cutoff_key))


def _find_nth_smallest(candidates_df: DataFrame, place: int) -> Sequence:
    """Return the row at one-based rank `place`, ordered by `_draw` and then by key.

    Uses radix selection: each pass buckets the candidates by the next bits of `_draw` and keeps
    the bucket containing the target rank. Three passes reduce 100 trillion rows to a few thousand.
    """
    for shift in range(_DRAW_BITS - _BITS_PER_PASS, -1, -_BITS_PER_PASS):
        prefix = shiftright("_draw", shift)
        for bucket, bucket_size in sorted(
            candidates_df.groupBy(prefix).count().collect()
        ):
            if place <= bucket_size:
                candidates_df = candidates_df.filter(prefix == bucket)
                break
            place -= bucket_size
        if bucket_size <= 2**_BITS_PER_PASS:
            break
    return sorted(candidates_df.collect())[place - 1]


def oversample(data: LabelledRows, seed: int) -> DataFrame:
    """Add copies of minority rows, sampled with replacement, until the classes are balanced.

    `copy_no` is 0 for original rows and numbers each row's copies from 1.
    """
    original_df = data.rows.withColumn("copy_no", lit(0).cast("bigint"))
    if not data.balance.shortfall:
        return original_df
    copies_df = repeat_rows(
        _sample_minority_with_replacement(data, seed, "oversample"), "_draws", "copy_no"
    )
    return original_df.unionByName(copies_df.drop("_draws"))


def smote(
    data: LabelledRows,
    seed: int,
    neighbours: int = DEFAULT_NUM_NEIGHBOURS,
    *,
    reach: float = 1.0,
) -> DataFrame:
    """Add synthetic minority rows until the classes are balanced (Chawla et al., 2002).

    Each synthetic row is interpolated by the fraction `gap` from a sampled base row towards one of
    its nearest neighbours. It keeps the base row's key and stores the neighbour's key in
    `neighbour_<key column>`. `synthetic_no` is 0 for original rows and counts from 1 per base row.
    A `reach` below 1 uses approximate nearest neighbours.
    """
    key, features = data.key, data.features
    neighbour_key = [f"neighbour_{name}" for name in key]
    null_key = {
        alias: lit(None).cast(data.rows.schema[name].dataType)
        for name, alias in zip(key, neighbour_key)
    }
    original_df = data.rows.withColumns(
        {
            "synthetic_no": lit(0).cast("bigint"),
            **null_key,
            "gap": lit(None).cast("double"),
        }
    )
    if not data.balance.shortfall:
        return original_df

    minority_df = data.indexed_minority
    neighbours_df = (
        find_nearest_neighbours(
            minority_df, key, features, neighbours, reach=reach, stored=True
        )
        .groupBy(*key)
        .agg(sort_array(collect_list(struct(*neighbour_key))).alias("_partners"))
    )
    self_key = struct(
        *(col(name).alias(alias) for name, alias in zip(key, neighbour_key))
    )
    k = max(1, min(neighbours, data.balance.smaller - 1))
    neighbour_index = random_index(
        k, seed, "smote neighbour", *key, "synthetic_no"
    ).cast("int")
    base_df = _sample_minority_with_replacement(data, seed, "smote base").join(
        neighbours_df, list(key), "left"
    )
    target_df = minority_df.select(
        self_key.alias("_partner"), col(features).alias("_target")
    )
    [row_width] = minority_df.select(size(features) + len(key)).first()

    synthetic_df = (
        repeat_rows(base_df, "_draws", "synthetic_no")
        .withColumn("_partner", coalesce(get("_partners", neighbour_index), self_key))
        .withColumn("gap", random_fraction(seed, "smote gap", *key, "synthetic_no"))
        .join(
            hint_join_strategy(target_df, data.balance.smaller * row_width), "_partner"
        )
        .withColumn(features, zip_with(features, "_target", _interpolate))
        .select("*", "_partner.*")
    )
    return union_all([original_df, synthetic_df.select(original_df.columns)])


def _interpolate(start: Column, target: Column) -> Column:
    return start + col("gap") * (target - start)


def _sample_minority_with_replacement(
    data: LabelledRows, seed: int, salt: str
) -> DataFrame:
    """Draw `shortfall` minority samples and return each sampled row with its count in `_draws`."""
    spark = data.rows.sparkSession
    balance = data.balance
    counts_df = (
        spark.range(balance.shortfall, numPartitions=get_shuffle_partitions(spark))
        .groupBy(random_index(balance.smaller, seed, salt, "id").alias("_index"))
        .agg(count("*").alias("_draws"))
    )
    counts_df = hint_join_strategy(counts_df, balance.smaller * len(counts_df.columns))
    return data.indexed_minority.join(counts_df, "_index").drop("_index")

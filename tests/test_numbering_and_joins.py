"""Test the skew-safe operators against Python reference implementations and standard joins."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, spark_partition_id

from lendlake.operators.fan_out import (
    KeySkewStats,
    join_with_row_numbers,
    spread_numbered_join,
)
from lendlake.operators.joins import count_rows_per_key, salted_lookup, skewed_left_join
from lendlake.operators.numbering import (
    repeat_rows,
    with_row_number,
    with_running_total,
)
from lendlake.sources.scratch import create_small_dataframe
from tests.support import (
    LARGE_SCALE_PLANS,
    assert_same_rows,
    session_settings,
    sorted_rows,
)


@pytest.fixture(autouse=True)
def large_scale_plans(spark):
    with session_settings(spark, LARGE_SCALE_PLANS):
        yield


def largest_task_share(df) -> float:
    partition_sizes = Counter(pid for pid, in df.select(spark_partition_id()).collect())
    return max(partition_sizes.values()) / partition_sizes.total()


def test_row_numbers_follow_sort_order_across_partitions(spark):
    df = spark.range(2000).selectExpr("id", "id % 7 AS score")
    numbered_df = with_row_number(df, [desc("score"), "id"], "place", start=5)
    sorted_ids = sorted(range(2000), key=lambda key: (-(key % 7), key))
    assert_same_rows(
        numbered_df, [(key, key % 7, rank) for rank, key in enumerate(sorted_ids, 5)]
    )
    assert with_row_number(df.limit(0), ["id"], "place").isEmpty()


def test_running_totals_handle_groups_spanning_partitions(spark):
    rows = [(0 if key % 3 else key % 50, key, key % 4) for key in range(3000)]
    totals, expected = Counter(), []
    for group, key, weight in rows:
        expected.append((group, key, weight, totals[group]))
        totals[group] += weight
    df = create_small_dataframe(spark, rows, "g int, id int, weight int")
    assert_same_rows(
        with_running_total(df, "g", ["id"], col("weight"), "total"), expected
    )


def test_repeat_rows_distributes_copies_across_partitions(spark):
    repeat_counts = {"many": 5003, "block": 50, "one": 1, "none": 0, "unknown": None}
    df = create_small_dataframe(spark, repeat_counts.items(), "name string, n int")
    repeated_df = repeat_rows(df, "n", "i", block=50)
    expected = [
        (name, n, i + 1) for name, n in repeat_counts.items() for i in range(n or 0)
    ]
    assert_same_rows(repeated_df, expected)
    assert largest_task_share(repeated_df) < 0.3


def test_count_rows_per_key_includes_null_keys(spark):
    left = create_small_dataframe(spark, [(1,), (1,), (None,)], "a bigint")
    right = create_small_dataframe(spark, [(1,), (2,)], "b bigint")
    counts = count_rows_per_key({"lefts": (left, "a"), "rights": (right, "b")})
    assert_same_rows(counts, [(None, 1, 0), (1, 2, 1), (2, 0, 1)])


def test_skew_stats_multiply_only_joinable_row_counts(spark):
    def make_input(column: str, *keys: int | None):
        return (
            create_small_dataframe(spark, [(key,) for key in keys], f"{column} bigint"),
            column,
        )

    stats = KeySkewStats.measure(
        "k",
        a=make_input("k", 1, 1, 1, 2, 2),
        b=make_input("k", 2, 2, 3),
        c=make_input("j", 7, 7),
        d=make_input("k"),
    )
    assert stats == KeySkewStats({"a": 3, "b": 2, "c": 2, "d": 1}, worst_case=2 * 2 * 2)
    assert stats.is_unique("d") and not stats.is_unique("a", "d")


def test_salted_lookup_matches_left_join_and_distributes_hot_key(spark):
    df = spark.range(4000).selectExpr("if(id < 3000, 1, nullif(id % 90, 5)) AS k", "id")
    lookup_df = spark.range(60).selectExpr("id AS k", "id * 2 AS double_k")
    joined_df = salted_lookup(df, lookup_df, "k", "id")
    assert_same_rows(joined_df, df.join(lookup_df, "k", "left"))
    assert largest_task_share(joined_df) < 0.2


def test_skewed_left_join_matches_left_join(spark):
    left = create_small_dataframe(
        spark, [(1, "a"), (1, "a"), (2, "b"), (None, "c")], "k bigint, l string"
    )
    right = spark.range(300).selectExpr(
        "if(id < 200, 1, nullif(id, 250)) AS k", "id AS r"
    )
    assert_same_rows(skewed_left_join(left, right, "k"), left.join(right, "k", "left"))


def reference_join(base: list[tuple], sides: list[list[tuple]]) -> list[tuple]:
    groups = defaultdict(list)
    for key, group, *rest in base:
        matches = [
            [row[1:] for row in side if key is not None and row[0] == key]
            or [(None, None)]
            for side in sides
        ]
        for combination in itertools.product(*matches):
            groups[group].append((key, group, *rest, *itertools.chain(*combination)))
    return [
        (*row, row_no)
        for rows in groups.values()
        for row_no, row in enumerate(sorted_rows(rows), 1)
    ]


@pytest.mark.parametrize(("seed", "unique_groups"), [(1, True), (2, False), (3, False)])
def test_fan_out_joins_match_reference_row_numbers(spark, seed, unique_groups):
    rng = random.Random(seed)

    def make_keys(count: int, hot_key: int | None) -> list[int | None]:
        return [
            rng.choice([hot_key, hot_key, hot_key, None, *range(9)])
            for _ in range(count)
        ]

    base = [
        (key, index if unique_groups else rng.randrange(25), rng.choice([None, "x"]))
        for index, key in enumerate(
            make_keys(45, hot_key=None) + make_keys(15, hot_key=0) + [77]
        )
    ]
    sides = [
        [
            (key, rng.randrange(4), rng.choice([None, "a", "b"]))
            for key in make_keys(25, hot_key)
        ]
        for hot_key in (1, 2, 2)
    ]
    sides[0] += [(99, 0, "of no base row")] * 30
    inputs = (
        create_small_dataframe(spark, base, "k bigint, g bigint, note string"),
        [
            create_small_dataframe(
                spark, side, f"k bigint, id{index} int, v{index} string"
            )
            for index, side in enumerate(sides)
        ],
    )
    expected = reference_join(base, sides)
    assert_same_rows(
        join_with_row_numbers(*inputs, "k", "g", unique_groups=unique_groups), expected
    )
    joined_df = spread_numbered_join(
        *inputs, "k", "g", unique_groups=unique_groups, max_rows=10
    )
    assert_same_rows(joined_df, expected)


@pytest.mark.parametrize(
    "item", ["id", "0"], ids=["distinct rows", "copies of one row"]
)
def test_hot_key_is_distributed_across_partitions(spark, item):
    base_df = spark.range(20).selectExpr("id AS k", "id AS g")
    skewed_df = spark.range(200_000).selectExpr("0L AS k", f"{item} AS item")
    joined_df = spread_numbered_join(
        base_df, [skewed_df], "k", "g", unique_groups=True, max_rows=1000
    )
    row_no = col("row_no")
    stats_df = joined_df.filter("k = 0").agg(
        count_distinct(row_no), F.min(row_no), F.max(row_no)
    )
    assert tuple(stats_df.first()) == (200_000, 1, 200_000)
    assert largest_task_share(joined_df) < 0.35

"""Distributed k-nearest-neighbour search by Euclidean distance, without comparing all pairs.

1. For heavily duplicated vectors, search only the first few rows, so duplicates cannot skew a cell.
2. Partition the space into k-d tree cells of a few thousand points. Tasks choose the splits from
   samples. A cell that cannot be split on any axis is sharded by ID, and the shards search each other.
3. Find each point's neighbours within its own cell. This gives an upper bound on the distance to
   its true neighbours.
4. Search the other cells within that radius. Most points have few or none.
5. Keep the top k candidates for each point.

The cost is proportional to the row count times the cells searched per point. That is close to linear
as long as a few features dominate the distances, as unscaled amounts and account numbers do.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_list,
    inline,
    lit,
    row_number,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from lendlake.functions.draws import random_fraction
from lendlake.operators import cells
from lendlake.operators.cells import KDTree, as_lists, as_matrix, build_kd_tree, nearest
from lendlake.operators.joins import hint_join_strategy, union_all
from lendlake.session import get_shuffle_partitions
from lendlake.sources.scratch import (
    checkpoint_rows,
    materialize,
    create_small_dataframe,
)

# Pickle the array helpers with the task closures, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(cells)

DEFAULT_NUM_NEIGHBOURS = 5
POINTS_PER_CELL = 2048
QUERY_POINTS_PER_TASK = 50_000

# Approximate cap on the cell count, which bounds the broadcast tree. Beyond it, cells get larger.
MAX_CELLS = 2**20

# Up to this many duplicates of a vector are cheaper to search than to handle separately.
_MAX_SEARCHED_DUPLICATES = 64

_MIN_CELLS = 16
_SAMPLES_PER_CELL = 64
_SAMPLES_PER_TASK = 16_384
_SUBTREE_SCHEMA = "cell bigint, axis array<bigint>, level array<double>, lower array<bigint>, sizes array<bigint>"


def find_nearest_neighbours(
    rows: DataFrame,
    key: Sequence[str],
    features_col: str,
    count: int = DEFAULT_NUM_NEIGHBOURS,
    *,
    reach: float = 1.0,
    stored: bool = False,
    points_per_cell: int = POINTS_PER_CELL,
    visitors_per_task: int = QUERY_POINTS_PER_TASK,
) -> DataFrame:
    """Return the `count` nearest other rows for each row, or all other rows if there are fewer.

    The result has the `key` columns, which must be a unique key, then `neighbour_rank`, the
    neighbour's key as `neighbour_<column>`, and `distance`. Ties go to the smaller key.

    With `reach` 1 the result is exact. A smaller value skips the cells beyond that fraction of a
    point's search radius: fewer points are shuffled, and each returned distance is at most
    1 / `reach` times the true distance at that rank. `rows` is read several times, so it is
    checkpointed unless `stored` is set.
    """
    if not 0 < reach <= 1:
        raise ValueError(f"reach must be above 0 and at most 1, not {reach}")
    vector = col(features_col).cast("array<double>")
    points_df = rows.select(struct(*key).alias("id"), vector.alias("vector"))
    if not stored:
        points_df = checkpoint_rows(points_df)
    point_count, max_duplicates = (
        points_df.groupBy(xxhash64("vector"))
        .count()
        .selectExpr("zeroifnull(sum(count))", "zeroifnull(max(count))")
        .first()
    )
    candidate_dfs = []
    if max_duplicates > _MAX_SEARCHED_DUPLICATES:
        points_df, duplicate_neighbours_df = _split_duplicate_points(points_df, count)
        point_count = points_df.count()
        candidate_dfs = [duplicate_neighbours_df]

    cell_size = max(
        min(points_per_cell, math.ceil(point_count / _MIN_CELLS)),
        math.ceil(point_count / MAX_CELLS),
        _SAMPLES_PER_CELL,
    )
    broadcast_tree = _build_partition_tree(
        points_df, point_count, cell_size, least=count + 1
    )
    local_results_df = checkpoint_rows(
        _search_own_cells(points_df, broadcast_tree, count, reach)
    )
    candidate_dfs += [
        local_results_df.select("id", inline("found")),
        _search_other_cells(local_results_df, count, visitors_per_task),
    ]

    rank_window = Window.partitionBy("id").orderBy("distance", "neighbour")
    return (
        union_all(candidate_dfs)
        .withColumn("neighbour_rank", row_number().over(rank_window))
        .filter(col("neighbour_rank") <= count)
        .selectExpr(
            "id.*",
            "neighbour_rank",
            *(f"neighbour.{name} AS neighbour_{name}" for name in key),
            "distance",
        )
    )


def _split_duplicate_points(
    points_df: DataFrame, count: int
) -> tuple[DataFrame, DataFrame]:
    """Return the first `count` + 1 points per vector, and neighbours for the remaining duplicates.

    The neighbours of a remaining duplicate are the first `count` points with the same vector. Each
    task keeps only its own first few rows per vector before the window shuffle.
    """
    duplicate_rank = row_number().over(
        Window.partitionBy("hash", "vector").orderBy("id")
    )
    points_df = points_df.withColumn("hash", xxhash64("vector"))
    top_ranked_df = checkpoint_rows(
        points_df.withColumn("copy_no", duplicate_rank).filter(
            f"copy_no <= {count + 2}"
        )
    )
    hot_vectors_df = materialize(
        top_ranked_df.groupBy("hash", "vector")
        .agg(sort_array(collect_list("id")).alias("ids"))
        .filter(F.size("ids") > count + 1)
    )
    [num_values] = hot_vectors_df.agg(
        zeroifnull(F.sum(F.size("vector") + F.size("ids")))
    ).first()
    duplicate_neighbours_df = (
        points_df.join(
            hint_join_strategy(hot_vectors_df, num_values), ["hash", "vector"]
        )
        .filter(col("id") > col("ids")[count])
        .selectExpr(
            "id", f"explode(slice(ids, 1, {count})) AS neighbour", "0d AS distance"
        )
    )
    return (
        top_ranked_df.filter(f"copy_no <= {count + 1}").select("id", "vector"),
        duplicate_neighbours_df,
    )


def _random_tiebreaker() -> Column:
    return random_fraction(0, "lot", "id")


def _with_cell(points_df: DataFrame, broadcast_tree: Broadcast) -> DataFrame:
    if len(KDTree(*broadcast_tree.value).axis) == 1:
        return points_df.withColumn("cell", lit(0).cast("bigint"))

    @arrow_udf("bigint")
    def assign_cell(vectors: pa.Array, tiebreakers: pa.Array) -> pa.Array:
        return pa.array(
            KDTree(*broadcast_tree.value).cells_of(
                as_matrix(vectors), tiebreakers.to_numpy()
            )
        )

    return points_df.withColumn("cell", assign_cell("vector", _random_tiebreaker()))


def _build_partition_tree(
    points_df: DataFrame, point_count: int, cell_size: int, least: int
) -> Broadcast:
    """Build and broadcast a k-d tree with at most about `cell_size` points per cell.

    Each pass samples every oversized cell and has one task split it a few hundred ways, so three
    passes are enough to reach `MAX_CELLS`. Only the subtrees are collected to the driver.
    """
    spark = points_df.sparkSession

    def split_cell(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by("draw")
        vectors = as_matrix(sample["vector"])
        tiebreakers = sample["lot"].to_numpy()
        tree, sizes = build_kd_tree(vectors, tiebreakers, _SAMPLES_PER_CELL, least)
        tree_columns = {
            name: [values]
            for name, values in {**tree._asdict(), "sizes": sizes}.items()
        }
        return pa.table({"cell": sample["cell"][:1], **tree_columns})

    broadcast_tree = spark.sparkContext.broadcast(tuple(KDTree.uncut()))
    oversized_cells = {0: point_count} if point_count > cell_size else {}
    while oversized_cells:
        sample_rates = {
            cell: min(_SAMPLES_PER_CELL / cell_size, _SAMPLES_PER_TASK / size)
            for cell, size in oversized_cells.items()
        }
        sample_rates_df = create_small_dataframe(
            spark, sample_rates.items(), "cell bigint, rate double"
        )
        subtrees = (
            _with_cell(points_df, broadcast_tree)
            .join(broadcast(sample_rates_df), "cell")
            .withColumn("draw", random_fraction(0, "cuts", "cell", "id"))
            .filter("draw < rate")
            .withColumn("lot", _random_tiebreaker())
            .groupBy("cell")
            .applyInArrow(split_cell, _SUBTREE_SCHEMA)
            .collect()
        )
        subtrees = [row for row in subtrees if len(row.axis) > 1]
        tree, node_offsets = KDTree(*broadcast_tree.value).refined(
            {
                row.cell: KDTree(*map(np.array, (row.axis, row.level, row.lower)))
                for row in subtrees
            }
        )
        broadcast_tree = spark.sparkContext.broadcast(tuple(tree))
        oversized_cells = {
            node_offsets[row.cell] + node: sample_count / sample_rates[row.cell]
            for row in subtrees
            for node, sample_count in enumerate(row.sizes)
            if sample_count > math.ceil(cell_size * sample_rates[row.cell])
        }
    return broadcast_tree


def _search_own_cells(
    points_df: DataFrame, broadcast_tree: Broadcast, count: int, reach: float
) -> DataFrame:
    """Return each point with its cell, its neighbours in that cell, and the other cells to search."""
    id_type = points_df.schema["id"].dataType.simpleString()

    def search_cell(cell_points: pa.Table) -> pa.Table:
        cell_points = cell_points.sort_by("id")
        vectors = as_matrix(cell_points["vector"])
        point_count = cell_points.num_rows
        query_indices, neighbour_indices, distances = nearest(vectors, vectors, count)
        radii = (
            distances[count - 1 :: count]
            if point_count > count
            else np.full(point_count, np.inf)
        )
        neighbours = pa.StructArray.from_arrays(
            [
                cell_points["id"].combine_chunks().take(neighbour_indices),
                pa.array(distances),
            ],
            ["neighbour", "distance"],
        )
        # Pad the radius so that rounding error cannot exclude a point exactly on the boundary.
        point_indices, nearby_cells = KDTree(*broadcast_tree.value).cells_near(
            vectors, radii * reach * (1 + 1e-9)
        )
        is_other_cell = nearby_cells != cell_points["cell"][0].as_py()
        return (
            cell_points.append_column("radius", pa.array(radii))
            .append_column("found", as_lists(query_indices, neighbours, point_count))
            .append_column(
                "visits",
                as_lists(
                    point_indices[is_other_cell],
                    pa.array(nearby_cells[is_other_cell]),
                    point_count,
                ),
            )
        )

    return (
        _with_cell(points_df, broadcast_tree)
        .repartition(get_shuffle_partitions(points_df.sparkSession), "cell")
        .groupBy("cell")
        .applyInArrow(
            search_cell,
            f"id {id_type}, vector array<double>, cell bigint, radius double, "
            f"found array<struct<neighbour: {id_type}, distance: double>>, visits array<bigint>",
        )
    )


def _search_other_cells(
    local_results_df: DataFrame, count: int, visitors_per_task: int
) -> DataFrame:
    """Find candidate neighbours in other cells, replicating heavily queried cells across tasks.

    The table of shard counts has no more rows than the k-d tree has nodes, so it is also broadcast.
    """
    id_type = local_results_df.schema["id"].dataType.simpleString()

    def search_shard(queries: pa.Table, cell_points: pa.Table) -> pa.Table:
        if not queries.num_rows:
            empty_ids = queries["id"]
            return pa.table(
                {"id": empty_ids, "neighbour": empty_ids, "distance": queries["radius"]}
            )
        cell_points = cell_points.sort_by("id")
        query_indices, neighbour_indices, distances = nearest(
            as_matrix(queries["vector"]),
            as_matrix(cell_points["vector"]),
            count,
            queries["radius"].to_numpy(),
        )
        query_ids = queries["id"].take(query_indices)
        neighbour_ids = cell_points["id"].take(neighbour_indices)
        return pa.table(
            {"id": query_ids, "neighbour": neighbour_ids, "distance": distances}
        )

    cell_queries_df = local_results_df.selectExpr(
        "explode(visits) AS cell", "id", "vector", "radius"
    )
    shard_counts_df = broadcast(
        cell_queries_df.groupBy("cell").agg(
            ceil(F.count("*") / visitors_per_task).alias("shards")
        )
    )
    queries = cell_queries_df.join(shard_counts_df, "cell").selectExpr(
        "cell", "pmod(xxhash64(id), shards) AS shard", "id", "vector", "radius"
    )
    cell_points = local_results_df.join(shard_counts_df, "cell").selectExpr(
        "cell", "explode(sequence(0L, shards - 1)) AS shard", "id", "vector"
    )
    num_partitions = get_shuffle_partitions(local_results_df.sparkSession)
    # Both sides share a lineage; `toDF` assigns new attribute IDs to avoid ambiguous references.
    queries, cell_points = (
        df.toDF(*df.columns)
        .repartition(num_partitions, "cell", "shard")
        .groupBy("cell", "shard")
        for df in (queries, cell_points)
    )
    return queries.cogroup(cell_points).applyInArrow(
        search_shard, f"id {id_type}, neighbour {id_type}, distance double"
    )

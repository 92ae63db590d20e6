"""The array arithmetic that the neighbour search runs inside its tasks."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# How many doubles one intermediate matrix may hold.
_BLOCK_VALUES = 2_000_000
_LEAF = -1
_RANDOM_AXIS = -2


class KDTree(NamedTuple):
    """A binary tree of axis-parallel cuts. Its leaves are cells, known by their node numbers.

    At node `n` a vector goes to `lower[n]` if its value on `axis[n]` is at most `level[n]`, and
    otherwise to `lower[n] + 1`. Vectors that no axis can part are parted by a lot that each has
    drawn, and both sides of such a cut count as near.
    """

    axis: np.ndarray
    level: np.ndarray
    lower: np.ndarray

    @classmethod
    def uncut(cls) -> KDTree:
        return cls(np.array([_LEAF]), np.zeros(1), np.zeros(1, dtype=np.int64))

    def refined(self, subtrees: dict[int, KDTree]) -> tuple[KDTree, dict[int, int]]:
        """Replace cells by trees. Also returns by how much each tree's node numbers moved."""
        pieces = [KDTree(*(part.copy() for part in self))]
        shifts = {}
        size = len(self.axis)
        for cell, subtree in sorted(subtrees.items()):
            shifts[cell] = size - 1
            moved = subtree._replace(lower=subtree.lower + shifts[cell])
            for own, part in zip(pieces[0], moved):
                own[cell] = part[0]
            pieces.append(KDTree(*(part[1:] for part in moved)))
            size += len(subtree.axis) - 1
        return KDTree(*map(np.concatenate, zip(*pieces))), shifts

    def cells_of(self, vectors: np.ndarray, lots: np.ndarray) -> np.ndarray:
        """The cell in which each vector lies."""
        nodes = np.zeros(len(vectors), dtype=np.int64)
        while len(rows := np.flatnonzero(self.axis[nodes] != _LEAF)):
            at = nodes[rows]
            axis = self.axis[at]
            values = np.where(
                axis == _RANDOM_AXIS, lots[rows], vectors[rows, axis.clip(0)]
            )
            nodes[rows] = self.lower[at] + (values > self.level[at])
        return nodes

    def cells_near(
        self, vectors: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a row and a cell, sorted by row, that cover the ball around each vector."""
        rows = np.arange(len(vectors))
        nodes = np.zeros(len(vectors), dtype=np.int64)
        found_rows, found_cells = [], []
        while len(rows):
            leaf = self.axis[nodes] == _LEAF
            found_rows.append(rows[leaf])
            found_cells.append(nodes[leaf])
            rows, nodes = rows[~leaf], nodes[~leaf]
            axis = self.axis[nodes]
            height = np.where(
                axis == _RANDOM_AXIS, 0, vectors[rows, axis.clip(0)] - self.level[nodes]
            )
            below = height <= radii[rows]
            above = -height <= radii[rows]
            rows = np.concatenate([rows[below], rows[above]])
            nodes = np.concatenate(
                [self.lower[nodes[below]], self.lower[nodes[above]] + 1]
            )
        rows = np.concatenate(found_rows)
        cells = np.concatenate(found_cells)
        order = np.argsort(rows, kind="stable")
        return rows[order], cells[order]


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A non-empty Arrow column of equally long lists as a matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def as_lists(rows: np.ndarray, items: pa.Array, row_count: int) -> pa.ListArray:
    """Gather items, which are sorted by row, into one list for each row."""
    offsets = np.searchsorted(rows, np.arange(row_count + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)


def build_kd_tree(
    sample: np.ndarray, lots: np.ndarray, most: int, least: int
) -> tuple[KDTree, np.ndarray]:
    """Cut until cells hold at most `most` sampled vectors, never leaving fewer than `least`.

    Also returns the number of sampled vectors in each cell, by node number.
    """
    members, nodes = [np.arange(len(sample))], []
    for rows in members:
        cut = None
        if len(rows) > most:
            cut = _find_best_split(sample[rows], least) or _find_random_split(
                lots[rows], least
            )
        if cut is None:
            nodes.append((_LEAF, 0.0, 0, len(rows)))
        else:
            axis, level = cut
            nodes.append((axis, level, len(members), 0))
            above = (lots[rows] if axis == _RANDOM_AXIS else sample[rows, axis]) > level
            members += [rows[~above], rows[above]]
    *tree, sizes = map(np.array, zip(*nodes))
    return KDTree(*tree), sizes


def _find_best_split(vectors: np.ndarray, least: int) -> tuple[int, float] | None:
    """The gap nearest the median of the widest axis that has one; equal values stay together."""
    for axis in np.argsort(-vectors.std(axis=0), kind="stable"):
        values = np.sort(vectors[:, axis])
        gaps = 1 + np.flatnonzero(values[1:] > values[:-1])
        gaps = gaps[(gaps >= least) & (gaps <= len(values) - least)]
        if len(gaps):
            gap = gaps[np.argmin(np.abs(2 * gaps - len(values)))]
            low, high = values[gap - 1], values[gap]
            middle = low / 2 + high / 2
            return int(axis), float(middle if low <= middle < high else low)
    return None


def _find_random_split(lots: np.ndarray, least: int) -> tuple[int, float] | None:
    cut = _find_best_split(lots[:, None], least)
    return cut and (_RANDOM_AXIS, cut[1])


def nearest(
    queries: np.ndarray, points: np.ndarray, count: int, radii: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's `count` nearest points, as (query, point, distance) in ascending order.

    With `radii`, only points within a query's radius count. Without, the queries are the points
    themselves, and none finds itself. Ties go to the earlier point.

    A matrix product gives all squared distances quickly, but loses digits when features are large.
    It only rules out points that are farther than its error can explain; the rest are measured.
    """
    centre = points.mean(axis=0)
    centred = points - centre
    norms = np.einsum("ij,ij->i", centred, centred)
    relative_error = 8 * (points.shape[1] + 4) * np.finfo(float).eps
    last = min(count, len(points)) - 1
    step = max(1, _BLOCK_VALUES // len(points))

    found = []
    for start in range(0, len(queries), step):
        block = queries[start : start + step] - centre
        rows = np.arange(start, start + len(block))
        block_norms = np.einsum("ij,ij->i", block, block)
        rough = block_norms[:, None] + norms - 2 * (block @ centred.T)
        if radii is None:
            rough[rows - start, rows] = np.inf
        reach = np.finfo(float).max if radii is None else radii[rows] ** 2
        limit = np.minimum(np.partition(rough, last, axis=1)[:, last], reach)
        limit += relative_error * (block_norms + norms.max())

        query, point = np.nonzero(rough <= limit[:, None])
        query += start
        distance = _distances(queries, points, query, point)
        order = np.lexsort((point, distance, query))
        order = order[np.arange(len(order)) - np.searchsorted(query, query) < count]
        found.append((query[order], point[order], distance[order]))
    return tuple(map(np.concatenate, zip(*found)))


def _distances(
    queries: np.ndarray, points: np.ndarray, query: np.ndarray, point: np.ndarray
) -> np.ndarray:
    distances = np.empty(len(query))
    step = max(1, _BLOCK_VALUES // points.shape[1])
    for start in range(0, len(query), step):
        pairs = slice(start, start + step)
        distances[pairs] = np.linalg.norm(
            queries[query[pairs]] - points[point[pairs]], axis=1
        )
    return distances

"""Unregularised logistic regression that converges in few passes over the data.

One-hot features are collinear, and rare ones nearly separate the classes. Spark's L-BFGS then needs
many hundreds of passes, and its IRLS solver, which has no step size control, can diverge. Newton's
method with step halving needs about twenty. In each pass, tasks sum the loss, gradient and Hessian
of their rows, and only those sums are collected to the driver. The Hessian is sparse, with an entry
for each pair of co-occurring features, so the same method works for any number of features.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.operators.classifiers import laid_out
from lendlake.operators.resampling import LabelledRows

MAX_PASSES = 100

_DAMPING = 1e-10
_BLOCK_ROWS = 512


class NotConverged(RuntimeError):
    """Raised when the fit does not converge within the maximum number of passes."""


class _LossStats(NamedTuple):
    """The mean loss, gradient and Hessian, with the Hessian in sparse coordinate (COO) format."""

    loss: float
    gradient: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    curvature: np.ndarray


def fit_to_convergence(
    dataset: LabelledRows, tolerance: float = 1e-8, max_passes: int = MAX_PASSES
) -> tuple[float, np.ndarray]:
    """Return the intercept and coefficients that minimise the mean log loss.

    Both classes must be present. Fitting stops when the predicted loss reduction of a full Newton
    step is below `tolerance`, and raises `NotConverged` if that takes more than `max_passes`.
    Constant features get a coefficient of 0.
    """
    summarizer = Summarizer.metrics("mean", "std", "numNonZeros", "count")
    *feature_stats, num_rows = dataset.rows.agg(
        summarizer.summary(array_to_vector(dataset.features))
    ).first()[0]
    mean, std, nonzero_counts = (vector.toArray() for vector in feature_stats)
    # Leave mostly-zero features uncentred to preserve sparsity. They are already far from
    # collinear with the intercept.
    centre = np.where(2 * nonzero_counts > num_rows, mean, 0)
    scale = np.divide(1, std, out=np.zeros_like(std), where=std > 0)

    train_df = (
        laid_out(dataset, num_rows)
        .rows.select(dataset.features, dataset.label)
        .persist()
    )
    weights = step = np.zeros(len(centre) + 1)
    best_loss = np.inf
    try:
        for _ in range(max_passes):
            stats = _aggregate_loss_stats(
                train_df, num_rows, centre, scale, weights - step
            )
            if not stats.loss <= best_loss:
                step = step / 2
                continue
            weights, best_loss, step = weights - step, stats.loss, _newton_step(stats)
            if stats.gradient @ step / 2 < tolerance:
                coefficients = weights[1:] * scale
                return float(weights[0] - coefficients @ centre), coefficients
    finally:
        train_df.unpersist()
    raise NotConverged(
        f"The loss of {best_loss:g} was still falling after {max_passes} passes"
    )


def _newton_step(stats: _LossStats) -> np.ndarray:
    """Solve for the Newton step by conjugate gradients, damped to handle a singular Hessian."""
    rows = stats.rows
    columns = stats.columns
    num_weights = len(stats.gradient)
    preconditioner = (
        np.sqrt(np.bincount(rows, stats.curvature * (rows == columns), num_weights))
        + _DAMPING
    )
    scaled_hessian = stats.curvature / (preconditioner[rows] * preconditioner[columns])
    step = np.zeros(num_weights)
    residual = direction = stats.gradient / preconditioner
    error = initial_error = residual @ residual
    for _ in range(20 * num_weights):
        if error <= 1e-12 * initial_error:
            break
        hessian_product = (
            np.bincount(rows, scaled_hessian * direction[columns], num_weights)
            + _DAMPING * direction
        )
        step_size = error / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        direction = residual + residual @ residual / error * direction
        error = residual @ residual
    return step / preconditioner


def _aggregate_loss_stats(
    train_df: DataFrame,
    num_rows: int,
    centre: np.ndarray,
    scale: np.ndarray,
    weights: np.ndarray,
) -> _LossStats:
    """Compute the mean loss, gradient and Hessian in a single pass.

    Partial sums are keyed by a flat index: the loss at -1, the gradient from 0, then the Hessian in
    row-major order.
    """
    num_weights = len(weights)

    def sum_block(
        features: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        active = np.flatnonzero((features != centre).any(axis=0))
        design_matrix = np.column_stack(
            [
                np.ones(len(labels)),
                (features[:, active] - centre[active]) * scale[active],
            ]
        )
        weight_indices = np.append(0, active + 1)
        sign = 2 * labels - 1
        margin = sign * (design_matrix @ weights[weight_indices])
        loss = np.logaddexp(0, -margin)
        error_prob = np.exp(-np.logaddexp(0, margin))
        hessian = (design_matrix.T * (error_prob * np.exp(-loss))) @ design_matrix
        rows, columns = np.nonzero(hessian)
        indices = [
            [-1],
            weight_indices,
            (weight_indices[rows] + 1) * num_weights + weight_indices[columns],
        ]
        values = [
            [loss.sum()],
            -(sign * error_prob) @ design_matrix,
            hessian[rows, columns],
        ]
        return np.concatenate(indices), np.concatenate(values)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indices = np.empty(0, np.int64)
        totals = np.empty(0)
        for batch in batches:
            features = batch[0].flatten().to_numpy().reshape(batch.num_rows, -1)
            split_points = range(_BLOCK_ROWS, batch.num_rows, _BLOCK_ROWS)
            block_sums = map(
                sum_block,
                np.split(features, split_points),
                np.split(batch[1].to_numpy(), split_points),
            )
            indices, values = map(np.concatenate, zip((indices, totals), *block_sums))
            indices, inverse = np.unique(indices, return_inverse=True)
            totals = np.bincount(inverse, values)
        yield pa.record_batch({"place": indices, "total": totals})

    partial_sums_df = train_df.mapInArrow(sum_partition, "place bigint, total double")
    means_table = (
        partial_sums_df.groupBy("place")
        .agg(F.sum("total") / num_rows)
        .toArrow()
        .sort_by("place")
    )
    indices, means = (column.to_numpy() for column in means_table)
    rows, columns = np.divmod(indices, num_weights)
    gradient = np.bincount(columns[rows == 0], means[rows == 0], num_weights)
    return _LossStats(
        means[0], gradient, rows[rows > 0] - 1, columns[rows > 0], means[rows > 0]
    )

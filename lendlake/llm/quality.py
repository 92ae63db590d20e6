"""A text quality classifier trained by positive-unlabelled (PU) learning on trusted and web text.

Web text is a mixture of positives (high quality) and negatives. The risk on negatives is estimated
as the risk on all web text minus the prior-weighted risk on trusted text, and is constrained to be
non-negative (Kiryo et al., 2017). The class prior comes from best bin estimation (Garg et al., 2021).
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    exp,
    floor,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from lendlake.llm.batches import annotate, make_row_kernel, sanitise_text

SAMPLE_ROWS = 20_000

# Byte classes: uppercase, digits, spaces, line breaks, basic punctuation, exclamation and question
# marks, quotes/parentheses/hyphens, and other symbols. All remaining bytes count as letters.
BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t",
    b"\r\n",
    b".,;:",
    b"!?",
    b"'\"()-",
    b"#$%&*+/<=>@[\\]^_`{|}~",
)
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(BYTE_CLASSES, 1)
            if value in members
        ),
        0,
    )
    for value in range(256)
)
MAX_WORD_LENGTH_BIN = 16
PASSAGE_WORDS = 100

TRAINING_STEPS = 400
LEARNING_RATE = 0.05
WEIGHT_DECAY = 0.005
BINS_PER_LOGIT = 20
PRIOR_ERROR_PROBABILITY = 0.1

_SAMPLE_HASH_RANGE = 2**53


@dataclass(frozen=True)
class QualityModel:
    """A linear model over text profiles, with the positive class prior used to fit it."""

    weights: tuple[float, ...]
    bias: float
    prior: float

    def score(self, profiles: DataFrame) -> DataFrame:
        """Add a quality `score` from 0 to 1 (higher is better) to the output of `profile_texts`."""
        return profiles.withColumn(
            "score", 1 / (1 + exp(-_logit(self.weights, self.bias)))
        )


def profile_texts(docs: DataFrame) -> DataFrame:
    """Add `profile`, a vector of byte class, word length and repetition features of the full text.

    The features suit any language with whitespace-delimited words and are all zero for null or
    empty text. Rows are processed independently. An existing `profile` column is overwritten.
    """
    return annotate(
        docs,
        make_row_kernel(_compute_profile),
        "profile array<float>",
        sanitise_text().cast("binary"),
    )


def fit_quality_model(
    trusted: DataFrame,
    unlabelled: DataFrame,
    prior: float | None = None,
    sample_rows: int = SAMPLE_ROWS,
) -> QualityModel:
    """Fit a model on the `profile` column of trusted and unlabelled texts, which may overlap.

    Weights are fitted on at most `sample_rows` rows per input, sampled by a hash of id and profile.
    If `prior` is omitted, it is estimated from all rows. Both inputs are scanned several times, so
    materialise them first. If either is empty, the model is untrained and scores every text 0.5.
    """
    good, good_folds = _sample_profiles(trusted, sample_rows)
    web, web_folds = _sample_profiles(unlabelled, sample_rows)
    if not len(good) or not len(web):
        return QualityModel((), 0.0, 0.5 if prior is None else prior)
    if prior is None:
        # Cross-fit to avoid leakage: score each fold with a model trained on the other.
        even_model_logit, odd_model_logit = (
            _logit(
                *_minimise_risk(
                    good[good_folds == fold], web[web_folds == fold], _ranking_gradients
                )
            )
            for fold in (0, 1)
        )
        ranking_score = when(_sample_hash() % 2 == 0, odd_model_logit).otherwise(
            even_model_logit
        )
        prior = estimate_prior(trusted, unlabelled, ranking_score)
    weights, bias = _minimise_risk(
        good, web, lambda *logits: non_negative_risk_gradients(*logits, prior)
    )
    return QualityModel(weights, bias, prior)


def estimate_prior(
    trusted: DataFrame, unlabelled: DataFrame, ranking_score: Column
) -> float:
    """Estimate the fraction of positives in the unlabelled data.

    For a threshold that excludes all negatives, this is the ratio of the unlabelled and trusted
    pass rates. The threshold that minimises the upper confidence bound on that ratio is used.
    """
    max_bin = 10 * BINS_PER_LOGIT
    score_bin = greatest(
        lit(-max_bin), least(lit(max_bin), floor(ranking_score * BINS_PER_LOGIT))
    )
    tail_counts = np.zeros((2, 2 * max_bin + 1))
    binned = trusted.select(lit(0), score_bin).union(
        unlabelled.select(lit(1), score_bin)
    )
    for dataset_id, bin_id, n_rows in (
        binned.toDF("side", "band").groupBy("side", "band").count().collect()
    ):
        tail_counts[dataset_id, : bin_id + max_bin + 1] += n_rows
    totals = tail_counts[:, 0]
    good_rates, web_rates = (tail_counts / totals[:, None])[:, tail_counts[0] > 0]
    margin = np.sqrt(math.log(4 / PRIOR_ERROR_PROBABILITY) / (2 * totals)).sum()
    best_bin = np.argmin((web_rates + margin) / good_rates)
    return float(web_rates[best_bin] / good_rates[best_bin])


def non_negative_risk_gradients(
    good: np.ndarray, web: np.ndarray, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return gradients of the sigmoid-loss PU risk with respect to the trusted and web logits.

    If the estimated risk on negatives is below zero, the gradients push it back to zero instead.
    """
    good, web = _sigmoid(good), _sigmoid(web)
    good_grads = prior * good * (1 - good) / len(good)
    web_grads = web * (1 - web) / len(web)
    if web.mean() < prior * good.mean():
        return good_grads, -web_grads
    return -2 * good_grads, web_grads


def _ranking_gradients(
    good: np.ndarray, web: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the logistic loss gradients for classifying trusted versus unlabelled texts."""
    return (_sigmoid(good) - 1) / len(good), _sigmoid(web) / len(web)


def _minimise_risk(
    good: np.ndarray, web: np.ndarray, gradient_fn: Callable
) -> tuple[tuple[float, ...], float]:
    """Minimise a risk with Adam on standardised features; return raw-scale weights and bias."""
    if not len(good) or not len(web):
        return (), 0.0
    centre = good.mean(axis=0)
    scale = web.std(axis=0) + 0.01
    good, web = (
        np.column_stack([(features - centre) / scale, np.ones(len(features))])
        for features in (good, web)
    )
    decay = np.append(np.full(len(scale), WEIGHT_DECAY), 0)
    params, first_moment, second_moment = np.zeros((3, len(decay)))
    for step in range(1, TRAINING_STEPS + 1):
        good_grads, web_grads = gradient_fn(good @ params, web @ params)
        gradient = good_grads @ good + web_grads @ web + decay * params
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        params = params - LEARNING_RATE * (1 - step / TRAINING_STEPS) * update
    weights = params[:-1] / scale
    return tuple(weights.tolist()), float(params[-1] - weights @ centre)


def _sample_hash() -> Column:
    return pmod(xxhash64("doc_id", "profile"), lit(_SAMPLE_HASH_RANGE))


def _sample_profiles(
    profiles: DataFrame, max_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the profiles with the smallest hashes and their folds (hash parity).

    A pre-filter keeps the sort small.
    """
    candidates = profiles.filter(
        _sample_hash() / _SAMPLE_HASH_RANGE * profiles.count() < 2 * max_rows
    )
    features, folds = (
        candidates.orderBy(_sample_hash())
        .limit(max_rows)
        .select("profile", _sample_hash() % 2)
        .toArrow()
    )
    return np.array(features.to_numpy().tolist(), np.float64), folds.to_numpy()


def _logit(weights: tuple[float, ...], bias: float) -> Column:
    return sum(
        (col("profile")[i] * weight for i, weight in enumerate(weights)), lit(bias)
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _compute_profile(text: bytes) -> tuple[np.ndarray]:
    """Compute a text's features, smoothing denominators so one unusual word is not an outlier."""
    class_counts = np.bincount(
        np.frombuffer(text.translate(_BYTE_TO_CLASS), np.uint8),
        minlength=len(BYTE_CLASSES) + 1,
    )
    words, lines = text.split(), text.splitlines()
    lengths = np.minimum(np.fromiter(map(len, words), np.int64), MAX_WORD_LENGTH_BIN)
    length_counts = np.bincount(lengths // 2, minlength=MAX_WORD_LENGTH_BIN // 2 + 1)
    n_distinct = sum(
        len(set(words[i : i + PASSAGE_WORDS]))
        for i in range(0, len(words), PASSAGE_WORDS)
    )
    repeat_counts = np.array(
        [sum(map(operator.eq, words, words[1:])), len(words) - n_distinct]
    )
    features = [
        class_counts[1:] / (len(text) + 10),
        np.append(length_counts, repeat_counts) / (len(words) + 2),
        [
            (len(lines) - len(set(lines))) / (len(lines) + 2),
            math.log1p(len(words)) / 10,
        ],
    ]
    return (np.concatenate(features).astype(np.float32),)

"""Bit-level text prediction with logistic context mixing (Mahoney, 2005).

Each n-gram is a byte and its preceding context, packed into one integer. For each bit of the byte:

1. every context order looks up a hashed counter of the zeros and ones observed in training;
2. the counters' logits are mixed using one of several weight sets, selected by a gate based on the
   longest matching context and the confidence of its counter;
3. an adaptive probability map (APM) refines the result, conditioned on the byte's preceding bits;
4. a final mixer, trained online on the text being scored, combines that prediction with two
   low-order contexts, which are more robust on out-of-domain text.

The first three steps depend only on the n-gram, so they are computed once per distinct n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from lendlake.llm.batches import ranges

# This byte never occurs in UTF-8. It terminates each text and serves as its initial context.
END_OF_TEXT = b"\xff"

# Sentinel used to pad the last block of a text.
PADDING_GRAM = np.uint64(2**64 - 1)

COUNTER_LIMIT = 255
CONFIDENCE_STEPS = (1, 2, 4, 16, 128)
CONFIDENCE_LEVELS = 2 * len(CONFIDENCE_STEPS) + 1
MAP_LOGIT_LIMIT = 12
MAP_POINTS = 2 * MAP_LOGIT_LIMIT + 1

TRAINING_GRAMS = 256
LEARNING_RATE = 0.05
BLOCK_BYTES = 256
ONLINE_INPUTS = 3
ONLINE_RATE = 0.001

GRAMS_PER_BATCH = 2048
BLOCKS_PER_BATCH = 32
MAX_DISTINCT_GRAMS = 400_000

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BIT_POSITIONS = np.arange(8)[:, None]


class Blocks(NamedTuple):
    """Texts split into fixed-size blocks of n-grams.

    `grams` has one row per block, `owners` holds each block's text index, `turns` holds its
    position within that text, and `padding` holds the padding length of each text.
    """

    grams: np.ndarray
    owners: np.ndarray
    turns: np.ndarray
    padding: np.ndarray


@dataclass(frozen=True)
class Contexts:
    """One predictor per context order, sharing a hash table of `2 ** table_bits` counters."""

    orders: tuple[int, ...] = (0, 1, 2, 3, 4)
    table_bits: int = 23

    def __post_init__(self) -> None:
        if not self.orders or not 0 <= min(self.orders) <= max(self.orders) <= 6:
            raise ValueError("Context orders must lie between 0 and 6.")
        if not 8 <= self.table_bits <= 28:
            raise ValueError("The table must have between 8 and 28 bits.")

    def blocks(self, texts: pa.Array) -> Blocks:
        """Split texts and their terminators into n-gram blocks, sorted by position in the text."""
        max_order = max(self.orders)
        encoded = texts.to_pylist()
        stream = (END_OF_TEXT * (max_order + 1)).join(
            [b"", *encoded, END_OF_TEXT * (BLOCK_BYTES + 8)]
        )
        sizes = np.fromiter(map(len, encoded), np.int64) + 1
        starts = np.cumsum(sizes + max_order) - sizes - max_order + 1
        block_counts = -(-sizes // BLOCK_BYTES)
        block_positions = ranges(np.zeros_like(block_counts), block_counts)
        order = np.argsort(block_positions, kind="stable")
        block_positions = block_positions[order]
        text_ids = np.repeat(np.arange(len(block_counts)), block_counts)[order]

        words = np.ndarray(len(stream) - 7, "<u8", stream, strides=(1,))
        ngrams = sliding_window_view(words, BLOCK_BYTES)[
            starts[text_ids] + block_positions * BLOCK_BYTES
        ]
        ngrams &= np.uint64(256 ** (max_order + 1) - 1)
        remaining = sizes[text_ids] - block_positions * BLOCK_BYTES
        partial = np.flatnonzero(remaining < BLOCK_BYTES)
        ngrams[partial] = np.where(
            np.arange(BLOCK_BYTES) < remaining[partial, None],
            ngrams[partial],
            PADDING_GRAM,
        )
        return Blocks(
            ngrams, text_ids, block_positions, block_counts * BLOCK_BYTES - sizes
        )

    def steps(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return target bits, bit prefixes and each order's hash slots, indexed by bit and n-gram.

        A prefix is a leading 1 followed by the preceding bits of the byte.
        """
        max_order = max(self.orders)
        marked_bytes = (ngrams >> 8 * max_order).astype(np.int64) | 256
        prefixes = marked_bytes >> 8 - _BIT_POSITIONS
        slots = np.empty((len(self.orders), *prefixes.shape), np.int64)
        for order, order_slots in zip(self.orders, slots):
            context = (ngrams >> 8 * (max_order - order)) & np.uint64(256**order - 1)
            hashed = (context + np.uint64(order + 1 << 56)) * _HASH_MULTIPLIER
            base = (hashed ^ hashed >> 29) * _HASH_MULTIPLIER >> 64 - self.table_bits
            np.bitwise_xor(base.view(np.int64), prefixes, out=order_slots)
        return marked_bytes >> 7 - _BIT_POSITIONS & 1, prefixes, slots

    def untrained_parameters(self) -> np.ndarray:
        """Return the initial parameters: uniform weights for every gate, then an identity APM."""
        n_inputs = len(self.orders)
        return np.append(
            np.full(n_inputs * n_inputs * CONFIDENCE_LEVELS, 1 / n_inputs),
            np.zeros(256 * MAP_POINTS),
        )


class Mixer:
    """A gated logistic mixer.

    `counters` are packed as zeros * 256 + ones; `parameters` holds the gated weights and the APM.
    """

    def __init__(
        self, contexts: Contexts, counters: np.ndarray, parameters: np.ndarray
    ) -> None:
        self._contexts = contexts
        self._counters = counters
        self.parameters = parameters.astype(np.float32)
        weights, self._map = np.split(self.parameters, [-256 * MAP_POINTS])
        self._weights = weights.reshape(len(contexts.orders), -1)
        zeros, ones = np.divmod(np.arange(256 * 256), 256)
        self._logit_of = np.log((ones + 0.4) / (zeros + 0.4)).astype(np.float32)
        count_bins = np.searchsorted(CONFIDENCE_STEPS, zeros + ones, "right")
        self._confidence_of = (2 * count_bins - (zeros * ones > 0)).astype(np.uint8)

    def learn(self, ngrams: np.ndarray, occurrences: np.ndarray) -> None:
        """Run one online AdaGrad pass over count-weighted n-grams, using leave-one-out counters."""
        grad_sq_sum = np.full(len(self.parameters), 10.0 * occurrences.mean() ** 2)
        input_offsets = (
            self._weights.shape[1] * np.arange(len(self._weights))[:, None, None]
        )
        for start in range(0, len(ngrams), TRAINING_GRAMS):
            batch = slice(start, start + TRAINING_GRAMS)
            bits, prefixes, slots = self._contexts.steps(ngrams[batch])
            logits, gates = self._inputs(_leave_one_out(self._counters[slots], bits))
            mixed = (self._weights[:, gates] * logits).sum(axis=0)
            refined, knots, fraction = self._refine(mixed, prefixes)

            mixed_error, map_error = (
                (bits - _sigmoid(z)) * occurrences[batch] for z in (mixed, refined)
            )
            knots = knots + self._weights.size
            param_indices = np.concatenate([gates + input_offsets, [knots, knots + 1]])
            grad_terms = np.concatenate(
                [
                    mixed_error * logits,
                    [map_error * (1 - fraction), map_error * fraction],
                ]
            )
            gradient = np.bincount(
                param_indices.ravel(), grad_terms.ravel(), len(grad_sq_sum)
            )
            grad_sq_sum += gradient**2
            self.parameters += LEARNING_RATE * gradient / np.sqrt(grad_sq_sum)

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each UTF-8 text, including its terminator.

        Texts are processed in lockstep, one block at a time, but scored independently. Each has its
        own final mixer, gated by bit position, which takes a gradient step after scoring a block.
        """
        ngrams, text_ids, block_positions, padding = self._contexts.blocks(texts)
        bit_mask = np.tile(np.eye(8, dtype=np.float32), (ONLINE_INPUTS, 1))
        weights = np.zeros((len(texts), *bit_mask.shape), np.float32)
        weights[:, :8] = bit_mask[:8]
        # Padding has all-zero inputs and costs exactly 8 bits per byte, so subtract it up front.
        lengths = -8.0 * padding
        for block_slice, inputs in self._inputs_by_turn(ngrams, block_positions):
            active = text_ids[block_slice]
            odds_against = inputs @ weights[active]
            np.exp(
                odds_against.clip(-MAP_LOGIT_LIMIT, MAP_LOGIT_LIMIT, out=odds_against),
                out=odds_against,
            )
            inverse_probs = odds_against + 1
            products = inverse_probs.reshape(len(active), 4, -1).prod(axis=1)
            lengths[active] += np.log2(products).sum(axis=1, dtype=np.float64)
            gradient = inputs.transpose(0, 2, 1) @ (odds_against / inverse_probs)
            weights[active] -= gradient * (ONLINE_RATE * bit_mask)
        return lengths

    def _inputs_by_turn(
        self, ngrams: np.ndarray, block_positions: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield the final mixer's inputs in batches containing at most one block per text."""
        offset = 0
        while offset < len(ngrams):
            codes, distinct = pd.factorize(ngrams[offset:].ravel(), size_hint=1 << 17)
            codes = codes.reshape(-1, BLOCK_BYTES)
            distinct_counts = np.maximum.accumulate(codes.max(axis=1)) + 1
            n_blocks = np.searchsorted(distinct_counts, MAX_DISTINCT_GRAMS, "right")
            table = self._evidence(distinct[: distinct_counts[n_blocks - 1]])
            position_changes = (
                np.flatnonzero(np.diff(block_positions[offset : offset + n_blocks])) + 1
            )
            batch_starts = np.union1d(
                position_changes, np.arange(0, n_blocks, BLOCKS_PER_BATCH)
            ).tolist()
            for start, stop in zip(batch_starts, [*batch_starts[1:], n_blocks]):
                yield slice(offset + start, offset + stop), table.take(
                    codes[start:stop], axis=0
                )
            offset += n_blocks
            del codes, table

    def _evidence(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the log-odds against each observed bit of each n-gram.

        There are three per bit, from the refined mix and the first and middle context orders.
        """
        table = np.empty((len(ngrams), 8 * ONLINE_INPUTS), np.float32)
        for start in range(0, len(ngrams), GRAMS_PER_BATCH):
            batch = ngrams[start : start + GRAMS_PER_BATCH]
            is_valid = batch != PADDING_GRAM
            bits, prefixes, slots = self._contexts.steps(batch * is_valid)
            logits, gates = self._inputs(self._counters.take(slots))
            mixed = (self._weights.take(gates, axis=1) * logits).sum(axis=0)
            inputs = np.stack(
                [self._refine(mixed, prefixes)[0], logits[0], logits[len(logits) // 2]]
            )
            inputs *= (1 - 2 * bits.astype(np.float32)) * is_valid
            table[start : start + GRAMS_PER_BATCH] = inputs.reshape(-1, len(batch)).T
        return table

    def _inputs(self, counters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each order's logit and the gate index.

        The gate encodes the last order with a non-zero counter and that counter's confidence level.
        """
        confidence = self._confidence_of.take(counters)
        order_offsets = (
            CONFIDENCE_LEVELS * np.arange(len(counters), dtype=np.uint8)[:, None, None]
        )
        gates = ((confidence + order_offsets) * (confidence > 0)).max(axis=0)
        return self._logit_of.take(counters), gates

    def _refine(
        self, mixed: np.ndarray, prefixes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Apply the APM; return the refined logit, lower knot index and interpolation fraction."""
        position = np.clip(mixed + MAP_LOGIT_LIMIT, 0, MAP_POINTS - 1.001)
        lower = np.floor(position)
        knots = prefixes * MAP_POINTS + lower.astype(np.int64)
        fraction = position - lower
        correction = (
            self._map.take(knots) * (1 - fraction)
            + self._map.take(knots + 1) * fraction
        )
        return mixed + correction, knots, fraction


def _leave_one_out(counters: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Subtract one occurrence of each bit, except in rescaled counters, where it is negligible."""
    is_exact = (counters >> 8 < COUNTER_LIMIT) & (counters & 255 < COUNTER_LIMIT)
    return counters - is_exact * np.where(bits, 1, 256)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)

"""A Bloom filter over a benchmark's windows (word n-grams) that prunes most documents in one pass.

The filter has no false negatives. Its size is capped regardless of the benchmark's size, and a
saturated filter only passes more false positives to the matching automata.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, octet_length
from xxhash import xxh64_intdigest

from lendlake.llm.batches import (
    annotate,
    limit_arrow_batch_size,
    iter_slices,
    temp_column_name,
    sanitise_text,
)
from lendlake.llm.words import split_words

NUM_HASHES = 8

# Cells are 64 bits wide, giving about 50 bits per benchmark word, capped at 64 MB in total.
TEXT_BYTES_PER_CELL = 8
MAX_CELLS = 1 << 23

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class WindowBloomFilter:
    """A broadcast Bloom filter with its window sizes (in words) and tokenizer alphabet."""

    cells: Broadcast
    sizes: tuple[int, ...]
    alphabet: bytes

    @classmethod
    def fit(
        cls, items: DataFrame, alphabet: bytes, window_size_fn: Callable[[int], int]
    ) -> WindowBloomFilter:
        """Build a filter from all windows of each `text`, sized `window_size_fn(word_count)`."""
        texts_df = limit_arrow_batch_size(items).select(sanitise_text().alias("text"))
        text_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
        n_cells = min(text_bytes // TEXT_BYTES_PER_CELL + 1, MAX_CELLS)

        def build_entries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in (
                batch[0][rows] for batch in batches for rows in iter_slices(batch[0])
            ):
                word_hashes, word_rows = _hash_words(chunk, alphabet)
                window_sizes = np.array(
                    [window_size_fn(n) for n in np.bincount(word_rows).tolist()],
                    np.int64,
                )
                for size, hashes, window_rows in _hash_windows(
                    word_hashes, word_rows, set(window_sizes.tolist())
                ):
                    for probe in range(NUM_HASHES):
                        cell_idx, bitmask = _probe_positions(
                            hashes[window_sizes[window_rows] == size], probe, n_cells
                        )
                        yield pa.record_batch(
                            {
                                "size": np.full(len(cell_idx), size),
                                "cell": cell_idx,
                                "bit": bitmask,
                            }
                        )

        entries_df = texts_df.mapInArrow(
            build_entries, "size long, cell long, bit long"
        )
        cell_indices, cell_values = (
            entries_df.groupBy("cell").agg(bit_or("bit")).toArrow().columns
        )
        cells = np.zeros(n_cells, np.int64)
        cells[cell_indices.to_numpy()] = cell_values.to_numpy()
        sizes = sorted(
            size for (size,) in entries_df.select("size").distinct().collect()
        )
        return cls(
            items.sparkSession.sparkContext.broadcast(cells), tuple(sizes), alphabet
        )

    def suspects(self, docs: DataFrame) -> DataFrame:
        """Return all rows whose `text` contains a benchmark window, plus any false positives.

        Null or empty text never matches.
        """
        candidate_col = temp_column_name()
        flagged_df = annotate(
            docs, self._may_match, f"{candidate_col} boolean", sanitise_text()
        )
        return flagged_df.filter(col(candidate_col)).drop(candidate_col)

    def _may_match(self, texts: pa.Array) -> list[np.ndarray]:
        cells = self.cells.value
        is_candidate = np.zeros(len(texts), bool)
        for _, hashes, window_rows in _hash_windows(
            *_hash_words(texts, self.alphabet), self.sizes
        ):
            for probe in range(NUM_HASHES):
                cell_idx, bitmask = _probe_positions(hashes, probe, len(cells))
                is_set = cells[cell_idx] & bitmask != 0
                hashes = hashes[is_set]
                window_rows = window_rows[is_set]
            is_candidate[window_rows] = True
        return [is_candidate]


def _hash_words(texts: pa.Array, alphabet: bytes) -> tuple[np.ndarray, np.ndarray]:
    words, word_rows = split_words(texts, alphabet)
    encoded = words.dictionary_encode()
    hashes = np.fromiter(
        map(xxh64_intdigest, encoded.dictionary.to_pylist()), np.uint64
    )
    return hashes[encoded.indices.to_numpy()], word_rows


def _hash_windows(
    word_hashes: np.ndarray, word_rows: np.ndarray, sizes: Collection[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (size, window hashes, row indices) for each size, skipping windows that cross rows."""
    hashes = np.zeros(len(word_hashes) + 1, np.uint64)
    for size in range(1, max(sizes, default=0) + 1):
        hashes = hashes[:-1] * _HASH_MULTIPLIER + word_hashes[size - 1 :]
        if size in sizes:
            same_row = word_rows[: len(hashes)] == word_rows[size - 1 :]
            yield size, hashes[same_row], word_rows[size - 1 :][same_row]


def _probe_positions(
    hashes: np.ndarray, probe: int, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cell index and single-bit mask of each hash for the given probe number."""
    mixed = (hashes + np.uint64(probe)) * _HASH_MULTIPLIER
    mixed = (mixed ^ mixed >> 32) * _HASH_MULTIPLIER
    cell_idx = (mixed >> 16) % np.uint64(n_cells)
    bitmask = np.uint64(1) << (mixed >> 58)
    return cell_idx.view(np.int64), bitmask.view(np.int64)

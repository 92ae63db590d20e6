"""Word tokenization and corpus word counts."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, floor, log2, octet_length

from lendlake.llm.batches import (
    flatten_to_bytes,
    limit_arrow_batch_size,
    iter_slices,
    sanitise_text,
)

COUNTING_SLICE_BYTES = 8 << 20
MAX_FREQUENT_WORD_LENGTH = 32


def word_alphabet(pattern: bytes) -> bytes:
    """Build a translation table that lower-cases A-Z, then maps non-`pattern` bytes to spaces."""
    lowered = (bytes([value]).lower() for value in range(256))
    return b"".join(byte if re.fullmatch(pattern, byte) else b" " for byte in lowered)


def split_words(texts: pa.Array, alphabet: bytes) -> tuple[pa.Array, np.ndarray]:
    """Return all words in order, along with the index of each word's source text."""
    data, offsets = flatten_to_bytes(texts)
    buffers = pa.py_buffer(offsets), pa.py_buffer(data.tobytes().translate(alphabet))
    word_lists = pc.ascii_split_whitespace(
        pa.LargeStringArray.from_buffers(len(texts), *buffers)
    )
    words = word_lists.flatten()
    non_empty = pc.greater(pc.binary_length(words), 0)
    return (
        words.filter(non_empty),
        word_lists.value_parent_indices().filter(non_empty).to_numpy(),
    )


def word_counts(docs: DataFrame, alphabet: bytes) -> DataFrame:
    """Count each word across `docs`, returning the columns `word` and `occurrences`.

    Counts are pre-aggregated per slice and task, so frequent words do not skew the shuffle.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch[0], COUNTING_SLICE_BYTES):
                words, counts = (
                    split_words(batch[0][row_slice], alphabet)[0]
                    .value_counts()
                    .flatten()
                )
                yield pa.record_batch(
                    {"word": words.cast(pa.string()), "occurrences": counts}
                )

    return (
        limit_arrow_batch_size(docs)
        .select(sanitise_text().alias("text"))
        .mapInArrow(count_partition, "word string, occurrences long")
        .groupBy("word")
        .agg(F.sum("occurrences").alias("occurrences"))
    )


def frequent_words(counts: DataFrame, limit: int) -> pa.Table:
    """Return the `limit` most frequent words from materialized `word_counts` output.

    Long words are excluded and ties are broken by word. A histogram of the counts gives a minimum
    frequency first, so only a few rows need sorting.
    """
    short_words = counts.filter(octet_length("word") <= MAX_FREQUENT_WORD_LENGTH)
    histogram = short_words.groupBy(floor(log2("occurrences"))).agg(
        F.min("occurrences"), count("*")
    )
    min_occurrences = n_words = 0
    for _, bucket_min, bucket_size in sorted(histogram.collect(), reverse=True):
        if n_words < limit:
            min_occurrences = bucket_min
            n_words = n_words + bucket_size
    candidates = short_words.filter(col("occurrences") >= min_occurrences)
    return candidates.orderBy(desc("occurrences"), "word").limit(limit).toArrow()

"""Score texts by how well they compress under a context-mixing model trained on the corpus."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, greatest, least, lit, pmod, rint, xxhash64

from lendlake.llm.batches import (
    annotate,
    limit_arrow_batch_size,
    iter_slices,
    sanitise_text,
)
from lendlake.llm.mixer import COUNTER_LIMIT, PADDING_GRAM, Contexts, Mixer
from lendlake.sources.scratch import materialize

SLICE_BYTES = 4 << 20

# Each task flushes its partial counts once it has buffered this many distinct n-grams.
MAX_BUFFERED_GRAMS = 2_000_000

# The mixer is trained on shards of about this many distinct n-grams, then parameters are averaged.
SHARD_GRAMS = 500_000
MIN_SHARDS = 4


@dataclass(frozen=True)
class LanguageModel:
    """Context counters and mixer parameters. Size depends only on `contexts` (16 MB by default)."""

    contexts: Contexts
    counters: Broadcast
    parameters: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, contexts: Contexts = Contexts()) -> LanguageModel:
        """Train on every byte of every text. An empty corpus gives each bit probability 0.5."""
        gram_counts = materialize(_count_grams(docs, contexts))
        counters = docs.sparkSession.sparkContext.broadcast(
            _fill_counters(gram_counts, contexts)
        )
        return cls(contexts, counters, _train_mixer(gram_counts, contexts, counters))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `bits`, `bits_per_byte` and `log10_prob`, computed over each full text.

        End-of-text is encoded as an extra byte, so null and empty texts also get a score. The model
        adapts within a text and resets between texts, so identical texts get the same score
        regardless of position. Existing columns with an output name are overwritten.
        """
        contexts = self.contexts
        counters = self.counters
        parameters = self.parameters

        def score_batch(texts: pa.Array) -> list[np.ndarray]:
            bits = Mixer(contexts, counters.value, parameters).code_lengths(texts)
            return [
                bits,
                bits / (pc.binary_length(texts).to_numpy() + 1),
                -bits * math.log10(2),
            ]

        schema = "bits double, bits_per_byte double, log10_prob double"
        return annotate(
            docs,
            score_batch,
            schema,
            sanitise_text().cast("binary"),
            slice_bytes=SLICE_BYTES,
        )


def _count_grams(docs: DataFrame, contexts: Contexts) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = empty_table = pa.table(
            {"gram": np.empty(0, np.int64), "occurrences": np.empty(0, np.int64)}
        )
        for batch in batches:
            for row_slice in iter_slices(batch[0], SLICE_BYTES):
                grams = contexts.blocks(batch[0][row_slice]).grams.ravel()
                grams.sort()
                grams = grams[: np.searchsorted(grams, PADDING_GRAM)].view(np.int64)
                run_starts = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
                slice_counts = grams[run_starts], np.diff(run_starts, append=len(grams))
                combined = pa.concat_tables(
                    [buffer, pa.table(slice_counts, buffer.column_names)]
                )
                aggregated = combined.group_by("gram", use_threads=False).aggregate(
                    [("occurrences", "sum")]
                )
                buffer = aggregated.rename_columns(buffer.column_names)
                if len(buffer) >= MAX_BUFFERED_GRAMS:
                    yield from buffer.to_batches()
                    buffer = empty_table
        yield from buffer.to_batches()

    return (
        limit_arrow_batch_size(docs)
        .select(sanitise_text().cast("binary").alias("text"))
        .mapInArrow(count_partition, "gram long, occurrences long")
        .groupBy("gram")
        .agg(F.sum("occurrences").alias("occurrences"))
    )


def _fill_counters(gram_counts: DataFrame, contexts: Contexts) -> np.ndarray:
    """Count zeros and ones per slot, scaling both down if either exceeds `COUNTER_LIMIT`."""

    def count_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bit_counts = np.zeros(2 << contexts.table_bits, np.int64)
        for batch in batches:
            bits, _, slots = contexts.steps(batch["gram"].to_numpy().view(np.uint64))
            occurrences = np.broadcast_to(batch["occurrences"].to_numpy(), slots.shape)
            np.add.at(bit_counts, (2 * slots + bits).ravel(), occurrences.ravel())
        used_slots = np.flatnonzero(np.logical_or(bit_counts[::2], bit_counts[1::2]))
        yield pa.record_batch(
            {
                "slot": used_slots.astype(np.int32),
                "zeros": bit_counts[2 * used_slots],
                "ones": bit_counts[2 * used_slots + 1],
            }
        )

    zeros, ones = F.sum("zeros"), F.sum("ones")
    scale = least(lit(1.0), COUNTER_LIMIT / greatest(zeros, ones))
    slot_counters = (
        gram_counts.mapInArrow(count_bits, "slot int, zeros long, ones long")
        .groupBy("slot")
        .agg(
            (rint(zeros * scale) * 256 + rint(ones * scale))
            .cast("int")
            .alias("counter")
        )
        .toArrow()
    )
    counters = np.zeros(1 << contexts.table_bits, np.uint16)
    counters[slot_counters["slot"].to_numpy()] = slot_counters["counter"].to_numpy()
    return counters


def _train_mixer(
    gram_counts: DataFrame, contexts: Contexts, counters: Broadcast
) -> np.ndarray:
    """Train one mixer per shard and average the parameters.

    N-grams are sharded and ordered by hash, so the result is independent of input partitioning.
    """
    parameters = contexts.untrained_parameters()

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        mixer = Mixer(contexts, counters.value, contexts.untrained_parameters())
        mixer.learn(
            shard["gram"].to_numpy().view(np.uint64), shard["occurrences"].to_numpy()
        )
        return pa.table(
            {"place": np.arange(len(mixer.parameters)), "value": mixer.parameters}
        )

    n_shards = max(MIN_SHARDS, math.ceil(gram_counts.count() / SHARD_GRAMS))
    averaged = (
        gram_counts.withColumn("draw", xxhash64("gram"))
        .withColumn("shard", pmod("draw", lit(n_shards)).cast("int"))
        .repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(train_shard, "place long, value float")
        .groupBy("place")
        .agg(avg("value").alias("value"))
        .toArrow()
    )
    parameters[averaged["place"].to_numpy()] = averaged["value"].to_numpy()
    return parameters

"""Near-duplicate document detection using SimHash (Charikar, 2002)."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, struct
from xxhash import xxh64_intdigest

from lendlake.llm.batches import (
    annotate,
    make_row_kernel,
    row_key,
    temp_column_name,
    sanitise_text,
)
from lendlake.llm.components import connected_components
from lendlake.llm.trie_join import PAIR_ROWS, link_fingerprints
from lendlake.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
SHINGLES_PER_BATCH = 65_535


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash: the bits set in more than half of the shingle hashes.

    Words are split on ASCII whitespace, with A-Z lower-cased. Text shorter than a shingle is
    treated as a single shingle, and text with no words has fingerprint 0.
    """
    words = text.lower().split()
    size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(size)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    pair_rows: int = PAIR_ROWS,
) -> DataFrame:
    """Group documents into connected components of fingerprints within `max_distance` bits.

    Returns, for each row, `doc_id`, `fingerprint`, `component_id` (the group's smallest id),
    `row_key` and `keeper_key` (the `row_key` of the group's first, or canonical, document). Null
    and empty texts have fingerprint 0 and are matched normally. Null ids sort last, so
    `component_id` is null only if every id in the group is null. Duplicate rows are preserved;
    other columns are ignored.

    Fingerprints are deduplicated before the join, and no text is shuffled.
    """
    simhash_kernel = make_row_kernel(lambda text: (fingerprint(text, shingle_words),))
    keyed_df = docs.select("doc_id", "text", row_key().alias("row_key"))
    hashed_df = annotate(
        keyed_df, simhash_kernel, "fingerprint long", sanitise_text().cast("binary")
    )
    hashed_df = materialize(hashed_df.drop("text"))

    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "row_key")
    distinct_df = materialize(
        hashed_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    roots_df = connected_components(
        link_fingerprints(distinct_df, max_distance, pair_rows)
    )
    components_df = distinct_df.join(
        roots_df.toDF("fingerprint", "root"), "fingerprint", "left"
    )
    components_df = components_df.withColumn("root", coalesce("root", "fingerprint"))
    canonical_df = materialize(
        components_df.groupBy("root").agg(F.min("first").alias("keeper"))
    )
    groups_df = materialize(
        components_df.join(canonical_df, "root").select("fingerprint", "keeper")
    )
    return hashed_df.join(groups_df, "fingerprint").select(
        "doc_id",
        "fingerprint",
        col("keeper.doc_id").alias("component_id"),
        "row_key",
        col("keeper.row_key").alias("keeper_key"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from `near_duplicate_groups`, with all columns unchanged.

    The row with the smallest id is kept. Ties between rows with the same id and text are broken
    arbitrarily.
    """
    key_col = temp_column_name()
    groups_df = near_duplicate_groups(docs, shingle_words, max_distance)
    duplicates_df = materialize(
        groups_df.groupBy(
            col("row_key").alias(key_col), expr("row_key = keeper_key").alias("stays")
        )
        .count()
        .filter("NOT stays OR count > 1")
    )
    keyed_df = docs.withColumn(key_col, row_key())
    deduped_df = keyed_df.join(duplicates_df.select(key_col), key_col, "left_anti")
    tied_keys_df = duplicates_df.filter("stays").select(key_col)
    if not tied_keys_df.isEmpty():
        deduped_df = deduped_df.union(
            keyed_df.join(tied_keys_df, key_col, "left_semi").dropDuplicates([key_col])
        )
    return deduped_df.drop(key_col)

"""A word unigram model with add-one smoothing, used as a baseline for language model scores."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    log10,
    monotonically_increasing_id,
    zeroifnull,
)

from lendlake.llm.batches import annotate, temp_column_name, sanitise_text
from lendlake.llm.words import (
    COUNTING_SLICE_BYTES,
    frequent_words,
    split_words,
    word_alphabet,
    word_counts,
)
from lendlake.sources.scratch import materialize

# Words are separated by ASCII whitespace.
ALPHABET = word_alphabet(rb"[^\x20\x09-\x0D]")

HEAD_WORDS = 250_000


@dataclass(frozen=True)
class UnigramModel:
    """Materialized word counts of the training corpus. Each text also contributes an end token."""

    counts: DataFrame
    texts: int
    tokens: int
    distinct_tokens: int

    @classmethod
    def fit(cls, docs: DataFrame) -> UnigramModel:
        counts = materialize(word_counts(docs, ALPHABET))
        n_texts = docs.count()
        n_words, n_distinct_words = counts.agg(F.sum("occurrences"), count("*")).first()
        return cls(
            counts,
            n_texts,
            (n_words or 0) + n_texts,
            n_distinct_words + min(n_texts, 1),
        )

    def score(self, docs: DataFrame, head_words: int = HEAD_WORDS) -> DataFrame:
        """Replace the `text` column with `n_tokens`, `n_known` and `unigram_log10_prob`.

        Counts for the `head_words` most frequent words are sent to the tasks for a map-side lookup.
        Only the remaining words are joined, so frequent words are never shuffled and the result is
        still exact. Null or empty text has only its end token. Every row is scored in full,
        including duplicates. Existing columns with the output names are overwritten.
        """
        head_counts = frequent_words(self.counts, head_words)
        head_vocab = head_counts["word"].combine_chunks().cast(pa.large_string())
        log_counts = np.append(
            np.log10(head_counts["occurrences"].to_numpy() + 1.0), 0.0
        )

        def score_head_words(texts: pa.Array) -> list:
            tokens, text_indices = split_words(texts, ALPHABET)
            vocab_indices = pc.index_in(tokens, head_vocab).fill_null(-1).to_numpy()
            totals = np.bincount(text_indices, minlength=len(texts))
            tail_counts = np.bincount(
                text_indices[vocab_indices < 0], minlength=len(texts)
            )
            tail_words = tokens.filter(vocab_indices < 0).cast(pa.string())
            tail_lists = pa.ListArray.from_arrays(
                np.append(0, np.cumsum(tail_counts)), tail_words
            )
            return [
                totals,
                totals - tail_counts,
                np.bincount(text_indices, log_counts[vocab_indices], len(texts)),
                tail_lists,
            ]

        row_id_col, tail_col, known_col, log_count_col = (
            temp_column_name() for _ in range(4)
        )
        schema = f"n_tokens long, n_known long, unigram_log10_prob double, {tail_col} array<string>"
        head_scores = annotate(
            docs,
            score_head_words,
            schema,
            sanitise_text(),
            slice_bytes=COUNTING_SLICE_BYTES,
        )
        head_scores = materialize(
            head_scores.drop("text").withColumn(
                row_id_col, monotonically_increasing_id()
            )
        )
        tail_scores = (
            head_scores.select(row_id_col, explode(tail_col).alias("word"))
            .join(self.counts, "word")
            .groupBy(row_id_col)
            .agg(
                count("*").alias(known_col),
                F.sum(log10(col("occurrences") + 1)).alias(log_count_col),
            )
        )
        n_tokens = col("n_tokens") + 1
        log_numerator = (
            col("unigram_log10_prob")
            + zeroifnull(log_count_col)
            + math.log10(self.texts + 1)
        )
        log_denominator = n_tokens * math.log10(self.tokens + self.distinct_tokens + 1)
        output_columns = {
            "n_tokens": n_tokens,
            "n_known": col("n_known") + zeroifnull(known_col) + min(self.texts, 1),
            "unigram_log10_prob": log_numerator - log_denominator,
        }
        joined = head_scores.drop(tail_col).join(tail_scores, row_id_col, "left")
        return joined.withColumns(output_columns).drop(
            row_id_col, known_col, log_count_col
        )

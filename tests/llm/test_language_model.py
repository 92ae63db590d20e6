"""Tests for the context-mixing language model and the unigram baseline."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lendlake.llm import mixer
from lendlake.llm.language_model import LanguageModel
from lendlake.llm.mixer import Contexts, Mixer
from lendlake.llm.queries import language_model_scores
from lendlake.llm.unigrams import UnigramModel
from tests.llm.support import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    read_supplied_documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

CONTEXTS = Contexts(table_bits=21)
TRAINING_DOCUMENTS = [(i, generate_text(i, 200)) for i in range(150)]


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(make_documents_df(spark, TRAINING_DOCUMENTS), CONTEXTS)


def compute_code_lengths(model, texts, parameters=None):
    parameters = model.parameters if parameters is None else parameters
    return Mixer(CONTEXTS, model.counters.value, parameters).code_lengths(
        pa.array(texts, pa.binary())
    )


def reference_unigram_scores(train_rows, rows):
    def tokenize(text):
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    denominator = counts.total() + len(counts) + 1
    return [
        (
            doc_id,
            len(tokenize(text)),
            sum(token in counts for token in tokenize(text)),
            math.fsum(
                math.log10((counts[token] + 1) / denominator)
                for token in tokenize(text)
            ),
        )
        for doc_id, text in rows
    ]


@pytest.mark.parametrize(("trained", "head_words"), [(9, 0), (9, 50), (0, 50)])
def test_unigram_scores_are_exact_for_any_broadcast_vocabulary_size(
    spark, trained, head_words
):
    rows = make_edge_case_documents()
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), ["word", "occurrences", "n_tokens"]
    )
    scored_df = UnigramModel.fit(make_documents_df(spark, rows[:trained])).score(
        docs_df, head_words
    )
    actual_df = scored_df.where("word = 'mine'").select(
        "doc_id", "n_tokens", "n_known", "unigram_log10_prob"
    )
    assert_same_rows(actual_df, reference_unigram_scores(rows[:trained], rows))


def test_counters_include_every_training_bit(spark):
    rows = [(1, "abab"), (2, None), (3, "abc")]
    contexts = Contexts((1,), 20)
    counters = LanguageModel.fit(
        make_documents_df(spark, rows), contexts
    ).counters.value
    assert (counters >> 8).sum() + (counters & 255).sum() == 8 * len("abab$$abc$")
    b_after_a = np.array([ord("a") + 256 * ord("b")], np.uint64)
    assert divmod(int(counters[contexts.steps(b_after_a)[2][0, 7, 0]]), 256) == (3, 0)


def test_next_byte_probabilities_sum_to_one(model):
    predictor = Mixer(CONTEXTS, model.counters.value, model.parameters)
    for context in (b"ba c", b"\xff\xff\xff\xff", b"QQ#7"):
        ngrams = int.from_bytes(context, "little") + (
            np.arange(256, dtype=np.uint64) << 32
        )
        negated_logits = predictor._evidence(ngrams)[:, :8].astype(np.float64)
        assert (1 / (1 + np.exp(negated_logits))).prod(axis=1).sum() == pytest.approx(
            1, abs=1e-5
        )


def test_unseen_text_code_length_beats_shuffled_zlib_and_untrained_baselines(model):
    text = generate_text(-1, 500)
    shuffled = "".join(random.Random(0).sample(text, len(text)))
    original_bits, shuffled_bits = compute_code_lengths(model, [text, shuffled])
    assert original_bits < 0.5 * shuffled_bits and original_bits < 8 * len(
        zlib.compress(text.encode())
    )
    assert (
        original_bits
        < compute_code_lengths(model, [text], CONTEXTS.untrained_parameters())[0]
    )


def test_model_adapts_to_out_of_distribution_text(model, monkeypatch):
    uppercase_texts = [generate_text(-2, 2000).upper()]
    adapted_bits = compute_code_lengths(model, uppercase_texts)[0]
    monkeypatch.setattr(mixer, "ONLINE_RATE", 0.0)
    assert adapted_bits < 0.9 * compute_code_lengths(model, uppercase_texts)[0]


def test_scores_are_independent_of_batching_and_memory_limit(model, monkeypatch):
    texts = [text or "" for _, text in make_edge_case_documents()]
    batched_bits = compute_code_lengths(model, texts)
    monkeypatch.setattr(mixer, "MAX_DISTINCT_GRAMS", 5000)
    assert batched_bits == pytest.approx(
        [compute_code_lengths(model, [text])[0] for text in texts], rel=1e-6
    )


def test_fit_is_independent_of_partitioning(spark, model):
    refitted_model = LanguageModel.fit(
        make_documents_df(spark, TRAINING_DOCUMENTS[::-1]).repartition(5), CONTEXTS
    )
    assert np.array_equal(refitted_model.counters.value, model.counters.value)
    assert refitted_model.parameters == pytest.approx(model.parameters, abs=1e-9)


def test_untrained_model_uses_eight_bits_per_byte_and_end_marker(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, make_edge_case_documents()), ["bits", "gram"]
    )
    scored_df = LanguageModel.fit(docs_df.limit(0), CONTEXTS).score(docs_df)
    expected = [
        (8.0 * (len((text or "").encode()) + 1), 8.0)
        for _, text in make_edge_case_documents()
    ]
    assert_same_rows(scored_df.select("bits", "bits_per_byte"), expected)


def test_language_model_scores_trains_on_six_of_seven_hash_buckets(spark, small_books):
    rows = read_supplied_documents(small_books)
    train_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 7 != 2]
    scores = language_model_scores(spark, small_books)
    assert_same_rows(
        scores.select("doc_id", "n_tokens", "n_known", "base_score"),
        reference_unigram_scores(train_rows, rows),
    )
    scores = scores.toPandas()
    assert set(scores.doc_id[~scores.held_out]) == {doc_id for doc_id, _ in train_rows}
    assert set(scores.train_tokens) == {scores.n_tokens[~scores.held_out].sum()}
    assert (scores.score < 0).all() and scores.bits_per_byte[
        scores.held_out
    ].median() < 2.7

"""Tests for the pipeline from raw documents to token IDs, and behaviour shared by all queries."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from lendlake.llm import queries
from lendlake.llm.corpus import tokenizer_file
from tests.llm.support import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    to_arrow_table,
    with_conflicting_columns,
    write_corpus,
)

PER_DOCUMENT_QUERIES = [
    queries.piece_round_trip,
    queries.contamination_report,
    queries.quality_scores,
    queries.repeated_passages,
    queries.secret_report,
    queries.language_model_scores,
    queries.simhash_components,
]


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    clean_docs = {i: generate_text(i, 60 + i) for i in range(200)}
    benchmark_text = generate_text(-500, 27)
    # The low-quality text and the credential are synthetic test data.
    dirty_docs = {
        300 + i: generate_text(300 + i).upper().replace(" ", "!! ") for i in range(40)
    } | {
        400: clean_docs[5],
        401: clean_docs[6].replace(" ", "  ", 1),
        402: f"{generate_text(402)} {benchmark_text} {generate_text(403)}",
        403: f"{benchmark_text} {benchmark_text} {generate_text(404, 18)}",
        404: f"{generate_text(405, 200)} password = hunter2hunter2 {generate_text(406)}",
    }
    rows = [
        (doc_id, text, len(text)) for doc_id, text in (clean_docs | dirty_docs).items()
    ]
    corpus_dir = write_corpus(
        tmp_path,
        documents=to_arrow_table(
            rows, doc_id=pa.int64(), text=pa.string(), n_chars=pa.int64()
        ),
        labels=to_arrow_table(
            [(i, 1) for i in range(0, 200, 2)], doc_id=pa.int64(), quality=pa.int32()
        ),
        benchmark=to_arrow_table(
            [(1, benchmark_text)], item_id=pa.int64(), text=pa.string()
        ),
    )
    result = corpus_pipeline.run(spark, corpus_dir).collect()
    assert {row.doc_id: row.text for row in result} == clean_docs | {
        402: f"{generate_text(402)} . {generate_text(403)}",
        404: dirty_docs[404].replace("hunter2hunter2", "[SECRET]"),
    }
    reference = SentencePieceProcessor(
        model_file=tokenizer_file(queries.PIECE_MODEL_FILE)
    )
    for row in result:
        assert (row.ids, row.n_chars) == (
            reference.encode(row.text, add_bos=True, add_eos=True),
            len(row.text),
        )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_handles_edge_cases_and_preserves_columns(spark, odd_corpus, name, stage):
    conflicting_columns = [
        "score",
        "profile",
        "fingerprint",
        "n_hit",
        "clean_text",
        "masked_text",
        "column_1",
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, make_edge_case_documents()), conflicting_columns
    )
    docs_df = docs_df.withColumn("n_chars", lit(None).cast("long"))
    result_df = stage(spark, docs_df, odd_corpus)
    assert result_df.dtypes == docs_df.dtypes, name
    result_rows = result_df.collect()
    assert result_rows and {value for row in result_rows for value in row[2:-1]} == {
        "mine"
    }


@pytest.mark.parametrize(
    "query", [*PER_DOCUMENT_QUERIES, queries.page_texts, corpus_pipeline.run]
)
def test_empty_input_returns_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


@pytest.mark.parametrize(
    "query", [queries.quality_scores, queries.language_model_scores]
)
def test_training_and_scoring_include_rows_with_null_ids(spark, odd_corpus, query):
    scores = query(spark, odd_corpus).collect()
    assert len(scores) == len(make_edge_case_documents())
    assert all(value is not None for row in scores for value in row[1:])

"""Corpus pipeline: quality filtering, deduplication, decontamination, secret masking, tokenization.

Each stage takes the Spark session, the previous stage's output and the corpus directory, which
contains the `documents`, `labels` and `benchmark` tables. All stages except the last preserve the
input columns. Stages accept nulls in any column, arbitrary column names, duplicate rows and empty
tables.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from lendlake.cli import main
from lendlake.llm.corpus import corpus_fingerprint, read_table, tokenizer_file
from lendlake.llm.decontamination import find_contamination
from lendlake.llm.pieces import PieceModel, encode_pieces
from lendlake.llm.quality import profile_texts
from lendlake.llm.queries import (
    PIECE_MODEL_FILE,
    QUALITY_THRESHOLD,
    train_quality_model,
)
from lendlake.llm.secret_scan import fit_secret_scanner, scan_secrets
from lendlake.llm.simhash import drop_near_duplicates
from lendlake.runs import Stage, run_stages, build_stage_report
from lendlake.sources.scratch import materialize, scratch_scope
from lendlake.sources.workspace import Workspace

# Drop a document entirely if more than this fraction of its words are in benchmark passages.
MAX_CONTAMINATED_SHARE = 0.5


def filter_quality(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Train a quality classifier on the documents and their labels, and drop low-scoring rows.

    Null text is scored as an empty string. If there are no trusted documents, all rows are kept.
    """
    profiles = materialize(profile_texts(docs.select("doc_id", "text")).drop("text"))
    model = train_quality_model(profiles, read_table(spark, source, "labels"))
    return _apply_text_operator(
        docs,
        lambda df: model.score(profile_texts(df)).filter(
            col("score") >= QUALITY_THRESHOLD
        ),
    )


def deduplicate(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keep the row with the lowest id per SimHash cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Remove benchmark passages and drop documents that are mostly contaminated."""

    def filter_contaminated(df: DataFrame) -> DataFrame:
        scanned = find_contamination(
            df, read_table(spark, source, "benchmark"), near_misses=False
        )
        return scanned.filter(col("n_hit") <= MAX_CONTAMINATED_SHARE * col("n_words"))

    return _apply_text_operator(docs, filter_contaminated, new_text="clean_text")


def mask_secrets(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Mask each detected secret without dropping any documents."""
    scanner = fit_secret_scanner(docs)
    return _apply_text_operator(
        docs, lambda df: scan_secrets(df, scanner), new_text="masked_text"
    )


def encode(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Add token `ids`, byte `offsets` and `n_tokens`, overwriting columns with the same names."""
    return encode_pieces(docs, PieceModel.load(tokenizer_file(PIECE_MODEL_FILE)))


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", mask_secrets),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, source, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, source))
    return docs


@dataclass(frozen=True)
class CorpusSettings:
    """Settings that, together with the input data, determine a run's output."""

    tokenizer: str
    quality_threshold: float = QUALITY_THRESHOLD
    max_contaminated_share: float = MAX_CONTAMINATED_SHARE


def prepare_corpus(
    spark: SparkSession, source: str, output_dir: str, resume: bool = False
) -> DataFrame:
    """Write each stage's result to `<output_dir>/tables/<stage>` and report the row counts.

    A failed stage is retried up to twice, and scratch tables are deleted as soon as a stage ends.
    With `resume`, completed stages are skipped if the corpus and settings are unchanged.
    """
    workspace = Workspace(spark, output_dir)

    def write_output(
        name: str, stage: Callable, read_input: Callable[[], DataFrame]
    ) -> None:
        with scratch_scope():
            workspace.write_table(name, stage(spark, read_input(), source))

    def read_outputs(name: str) -> list[DataFrame]:
        return [workspace.read_table(name)]

    stages, read_input = [], partial(read_table, spark, source, "documents")
    for name, stage in STAGES:
        stages.append(
            Stage(
                name,
                partial(write_output, name, stage, read_input),
                partial(read_outputs, name),
            )
        )
        read_input = partial(workspace.read_table, name)

    settings = CorpusSettings(tokenizer_file(PIECE_MODEL_FILE))
    fingerprint = corpus_fingerprint(spark, source, "documents", "labels", "benchmark")
    run_stages(stages, workspace, settings, source=fingerprint, resume=resume)
    return build_stage_report(stages, workspace)


def _apply_text_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], new_text: str = "text"
) -> DataFrame:
    """Apply `operator`, take `text` from its `new_text` column and update `n_chars` on change.

    Pass-through columns are temporarily renamed so they cannot collide with the operator's output.
    """
    temp_names = [
        name if name in ("doc_id", "text") else f"column_{i}"
        for i, name in enumerate(docs.columns)
    ]
    columns = dict(zip(docs.columns, map(col, temp_names))) | {"text": col(new_text)}
    if "n_chars" in columns:
        is_unchanged = col(new_text).eqNullSafe(col("text"))
        columns["n_chars"] = when(is_unchanged, columns["n_chars"]).otherwise(
            length(new_text)
        )
    return operator(docs.toDF(*temp_names)).select(
        *(column.alias(name) for name, column in columns.items())
    )


if __name__ == "__main__":
    main(modules=[sys.modules[__name__]], program="corpus_pipeline")

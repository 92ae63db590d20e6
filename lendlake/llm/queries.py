"""Queries that run each operator over a full corpus table and return a summary row per input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from lendlake.llm.batches import row_key
from lendlake.llm.corpus import in_fold, read_table, tokenizer_file
from lendlake.llm.decontamination import find_contamination
from lendlake.llm.extraction import extract_main_text
from lendlake.llm.hamming_search import find_nearest_codes, with_sign_codes
from lendlake.llm.language_model import LanguageModel
from lendlake.llm.pieces import PieceModel, encode_pieces
from lendlake.llm.quality import QualityModel, fit_quality_model, profile_texts
from lendlake.llm.repeats import remove_repeats
from lendlake.llm.secret_scan import NOVEL, fit_secret_scanner, scan_secrets
from lendlake.llm.simhash import near_duplicate_groups
from lendlake.llm.templates import infer_templates
from lendlake.llm.unigrams import UnigramModel
from lendlake.sources.scratch import materialize

PIECE_MODEL_FILE = "piece_bpe_32k.model"
QUALITY_THRESHOLD = 0.3


def piece_round_trip(
    spark: SparkSession, source: str, model_path: str | None = None
) -> DataFrame:
    """Encode and decode each document; return its token count and hashes of both outputs."""
    model = PieceModel.load(model_path or tokenizer_file(PIECE_MODEL_FILE))
    return encode_pieces(_read_documents(spark, source), model, round_trip=True).select(
        "doc_id",
        "n_tokens",
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def contamination_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's 10-gram overlap with the benchmark: matched words and items."""
    docs = _read_documents(spark, source)
    benchmark_items = read_table(spark, source, "benchmark")
    return find_contamination(docs, benchmark_items, near_misses=False).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def nearest_embeddings(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    """Find the `k` nearest neighbours of each embedding whose id is divisible by 100.

    All embeddings are candidates, ranked by Hamming distance between sign bits.
    """
    embeddings = read_table(spark, source, "embeddings")
    codes = materialize(with_sign_codes(embeddings).select("vec_id", "code"))
    return find_nearest_codes(codes, codes.filter(col("vec_id") % 100 == 0), k)


def train_quality_model(profiles: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on materialised profiles with a 20% holdout, using `quality = 1` rows as positives."""
    training = profiles.filter(~in_fold(0, 5))
    positive_ids = labels.filter("quality = 1").select("doc_id")
    return fit_quality_model(
        materialize(training.join(positive_ids, "doc_id", "left_semi")), training
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    profiles = materialize(profile_texts(_read_documents(spark, source)).drop("text"))
    model = train_quality_model(profiles, read_table(spark, source, "labels"))
    return model.score(profiles).select(
        "doc_id",
        in_fold(0, 5).alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate 200-byte substrings; return each document's removal counts and output hash."""
    return remove_repeats(_read_documents(spark, source), length=200).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of each page using templates inferred from the same pages."""
    pages = read_table(spark, source, "pages")
    return extract_main_text(pages, infer_templates(pages)).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def secret_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's secrets: counts by kind, a hash of known-kind spans, and all spans.

    A span covers the full match, so an assignment's span starts at the variable name.
    """

    def count_findings(kind: str) -> Column:
        matching = F.filter("findings", lambda finding: finding["kind"] == kind)
        return size(matching).cast("long").alias(f"n_{kind}")

    def build_span(finding: Column, index: Column) -> Column:
        start = finding["match_start"]
        text = concat_ws(":", finding["kind"], start, finding["end"])
        return struct(start.alias("start"), index.alias("place"), text.alias("text"))

    def format_spans(findings: Column) -> Column:
        return array_join(sort_array(transform(findings, build_span))["text"], ",")

    docs = _read_documents(spark, source)
    known_findings = F.filter("findings", lambda finding: finding["kind"] != NOVEL)
    return scan_secrets(docs, fit_secret_scanner(docs)).select(
        "doc_id",
        *map(count_findings, ("assign", "access", "hex")),
        sha2(format_spans(known_findings), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
        count_findings(NOVEL),
    )


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's log10 probability under context mixing and the unigram baseline.

    Both models are trained on six of seven folds. Scoring runs in separate passes so that no task
    holds both models in memory.
    """
    docs = _read_documents(spark, source).withColumns(
        {"held_out": in_fold(2, 7), "key": row_key()}
    )
    training = docs.filter(~col("held_out"))
    baseline = UnigramModel.fit(training)
    model = LanguageModel.fit(training)
    mixer_scores = (
        model.score(docs)
        .select("key", "log10_prob", "bits_per_byte")
        .dropDuplicates(["key"])
    )
    joined_scores = baseline.score(docs).join(materialize(mixer_scores), "key")
    return joined_scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(baseline.tokens).cast("long").alias("train_tokens"),
        col("unigram_log10_prob").alias("base_score"),
        col("log10_prob").alias("score"),
        "bits_per_byte",
    )


def simhash_components(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    return near_duplicate_groups(
        _read_documents(spark, source), shingle_words=3, max_distance=3
    ).select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def _read_documents(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "documents").select("doc_id", "text")

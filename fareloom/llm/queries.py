"""Predefined queries that run each corpus operator, with its standard settings, on a directory of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareloom.llm.chat import render_participant_views
from fareloom.llm.corpus import read_corpus_table, read_documents, text_or_empty
from fareloom.llm.decontamination import flag_contaminated
from fareloom.llm.language import fit_languages, identify_languages
from fareloom.llm.minhash import SimilarityConfig
from fareloom.llm.mixing import plan_mix
from fareloom.llm.near_duplicates import find_near_duplicates
from fareloom.llm.personal_data import find_personal_data, fit_span_classifier
from fareloom.llm.quality import evaluate_quality
from fareloom.llm.repeats import remove_repeated_substrings
from fareloom.llm.sharding import assign_shards
from fareloom.llm.span_kinds import BASE_KINDS
from fareloom.llm.toxicity import fit_toxicity, score_toxicity

SOURCE_WEIGHT_CYCLE = (1, 2, 3)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language spans, training on three quarters of the documents."""
    documents = read_documents(spark, data_dir)
    held_out = _assign_fold(4) == 2
    predictions = identify_languages(
        documents, fit_languages(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain an exact or edited copy of a benchmark item, and locate the closest match."""
    return flag_contaminated(
        read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and nearest examples, training on four fifths of the labels."""
    documents = read_documents(spark, data_dir)
    held_out = _assign_fold(5) == 0
    model = fit_toxicity(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "evidence"
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what is removed per document when 100-byte substrings are deduplicated to their first occurrence."""
    n_removed = F.aggregate(
        "removed",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span.end - span.start,
    )
    return remove_repeated_substrings(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document: counts and a digest for the base kinds, and a list of all spans."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    documents = read_documents(spark, data_dir)
    return find_personal_data(documents, fit_span_classifier(documents)).select(
        "doc_id",
        *map(count_spans, BASE_KINDS),
        F.sha2(format_spans(F.filter("spans", lambda span: span.base)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, at 80 percent Jaccard similarity over 4-word shingles."""
    return find_near_duplicates(
        read_documents(spark, data_dir), SimilarityConfig(shingle_words=4)
    ).drop("row_key")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, across 16 shards whose row counts differ by at most one."""
    return assign_shards(
        read_corpus_table(spark, data_dir, "documents"), F.xxhash64(text_or_empty())
    ).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("bigint") + 1).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation as training text from each participant's perspective, with its loss spans."""
    return render_participant_views(read_corpus_table(spark, data_dir, "conversations"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the mix, with source weights cycling through 1, 2 and 3."""
    plan = plan_mix(read_documents(spark, data_dir), SOURCE_WEIGHT_CYCLE)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the base rules and the outlier test."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluate_quality(read_documents(spark, data_dir)).select(
        "doc_id", *count_columns, "base_failed", "kept", "distance"
    )


def _assign_fold(n_folds: int) -> Column:
    """Assign a fold from the CRC32 of ``doc_id``, so that other tools can reproduce the split."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds

"""Corpus table readers and helpers for applying per-document decisions to the source rows.

Operators select only the columns they need and return their own output columns, which avoids name collisions with
other input columns. Operators that keep, drop or replicate documents return a ``row_key``, which works as a join key
even when ids are null or duplicated. ``replicate_rows`` and ``exclude_rows`` then apply the decisions to the full rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareloom.operators.keyed import broadcast_if_few_rows
from fareloom.session import materialize
from fareloom.sources.files import Location
from fareloom.sources.tables import table_path

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

ROW_KEY_TYPE = "struct<doc_id: bigint, content: bigint>"

_ONE_SPLIT_BYTES = 128 * 2**20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(CORPUS_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``data_dir``.

    A single small file would be processed by one task, so it is repartitioned across all cores.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    location = Location(spark, table_path(data_dir, "documents"))
    if location.is_folder() or location.size() > _ONE_SPLIT_BYTES:
        return documents
    return documents.repartition(spark.sparkContext.defaultParallelism, "doc_id")


def document_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def row_key(*extra_cols: str) -> Column:
    """Build a document's join key from its id and a hash of its text and any ``extra_cols`` a decision depends on."""
    content_hash = F.xxhash64(
        text_or_empty(),
        *[part for name in extra_cols for part in (F.isnull(name), name)],
    )
    return F.struct(document_id(), content_hash.alias("content")).alias("row_key")


def duplicate_row_salt() -> Column:
    """Return a salt to use as the final sort key, so range partitioning can split large runs of identical rows.

    The relative order of identical rows can't affect any result.
    """
    return F.spark_partition_id()


def replicate_rows(
    documents: DataFrame, key: Column, decisions: DataFrame
) -> DataFrame:
    """Replicate each document according to ``decisions``, defaulting to one copy.

    ``decisions`` has one row per ``row_key`` with its number of ``copies``. Only rows where ``copies != 1`` are joined.
    If there are few enough, they are broadcast to avoid shuffling the documents.
    """
    overrides = materialize(
        decisions.filter(F.col("copies") != 1).select("row_key", "copies"), "decisions"
    )
    keyed_documents = documents.select(F.struct("*").alias("document"), key)
    joined = keyed_documents.join(broadcast_if_few_rows(overrides), "row_key", "left")
    explode_copies = F.explode(
        F.array_repeat(F.lit(True), F.coalesce(F.col("copies").cast("int"), F.lit(1)))
    )
    return joined.select("document", explode_copies).select("document.*")


def exclude_rows(documents: DataFrame, key: Column, rejected: DataFrame) -> DataFrame:
    """Drop documents whose ``key`` matches a ``row_key`` in ``rejected``, preserving all columns."""
    return replicate_rows(
        documents,
        key,
        rejected.select("row_key").distinct().withColumn("copies", F.lit(0)),
    )

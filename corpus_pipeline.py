"""Build a sharded training mix from raw documents using five ``fareloom.llm`` stages.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the document schema. Each stage's output is materialised as Parquet in the shared directory, so losing an
executor never triggers recomputation of completed stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareloom.llm.corpus import read_corpus_table, read_documents
from fareloom.llm.decontamination import drop_contaminated
from fareloom.llm.mixing import apply_mix, plan_mix
from fareloom.llm.near_duplicates import drop_near_duplicates
from fareloom.llm.quality import drop_low_quality
from fareloom.llm.queries import SOURCE_WEIGHT_CYCLE
from fareloom.llm.sharding import assign_shards
from fareloom.session import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, short and repetitive documents, and outliers for their language and source."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row in each near-duplicate cluster (80 percent similarity on 5-word shingles)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing an exact or fuzzy match of a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0 to 3 times to match source weights that cycle through 1, 2 and 3 (null source last)."""
    return apply_mix(docs, plan_mix(docs, SOURCE_WEIGHT_CYCLE))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, giving each row a unique slot and spacing copies of a document far apart."""
    return assign_shards(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, which must also contain ``benchmark``. Empty input is allowed."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs

"""Near-duplicate clustering using MinHash, LSH banding and star-shaped candidate edges.

1. Documents with identical shingle sets collapse into one *node*, so exact duplicates add no further work.
2. Nodes whose signatures match in a band share a bucket. Each is compared only with the bucket's *hub*, so a
   bucket of n nodes costs n - 1 comparisons. Comparisons always use the full shingle sets.
3. A star can miss an edge between two spokes. If a bucket's spokes end up in different components, exact bounds
   (``prefix_filter``) identify the few pairs that could still match, and those are verified as well.

Buckets are never capped or collected in one task: hubs come from an aggregation and are attached to their spokes
with a splittable join.
"""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareloom.llm.batches import map_texts, counts_to_offsets
from fareloom.llm.components import connected_components
from fareloom.llm.corpus import ROW_KEY_TYPE, replicate_rows, row_key, text_or_empty
from fareloom.llm.minhash import (
    N_BINS,
    SimilarityConfig,
    band_keys,
    shingle_sets,
    signature,
)
from fareloom.llm.prefix_filter import find_candidate_pairs
from fareloom.operators.keyed import broadcast_if_few_rows, join_lookup
from fareloom.session import checkpoint, materialize


def find_near_duplicates(
    documents: DataFrame, resemblance: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates into connected components. Words are split on ASCII whitespace, with A-Z lowercased.

    Returns, per row: ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in its cluster), ``kept`` (whether
    the row is the cluster's representative) and ``row_key``. A text with fewer words than the shingle size forms a
    single shingle. Null and blank texts have no shingles and match nothing. Duplicate rows get the same result. A row
    with a null id is kept only if all ids in its cluster are null and it sorts first by hash; the same hash breaks
    ties between texts that share an id. Empty input returns no rows.
    """
    texts = documents.select(row_key(), text_or_empty())
    schema = f"row_key {ROW_KEY_TYPE}, n_shingles bigint, digest binary, buckets array<bigint>"
    sketches = materialize(
        map_texts(texts, partial(_sketch_batch, resemblance=resemblance), schema),
        "sketches",
    )
    sort_key = F.struct(
        F.col("row_key.doc_id").isNull().alias("unnumbered"), "row_key"
    ).alias("senior")
    nodes = (
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min(F.struct(sort_key, "buckets")).alias("first"))
    )
    nodes = materialize(
        nodes.select(
            F.monotonically_increasing_id().alias("node"), "digest", "first.*"
        ),
        "nodes",
    )

    members = checkpoint(_bucket_members(nodes))
    node_keys = checkpoint(
        nodes.join(members.select("node").distinct(), "node").select(
            "node", "senior.row_key"
        )
    )
    node_texts = (
        texts.join(broadcast_if_few_rows(node_keys), "row_key")
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    components = _link_nodes(
        members, materialize(node_texts, "node-texts"), resemblance
    )

    clustered = _with_component(nodes.select("node", "digest", "senior"), components)
    representatives = clustered.groupBy("component").agg(
        F.min("senior").row_key.alias("leader")
    )
    representative_by_digest = join_lookup(
        clustered, representatives, "component"
    ).select("digest", "leader")
    representative = F.coalesce("leader", "row_key")
    return sketches.join(representative_by_digest, "digest", "left").select(
        "row_key.doc_id",
        "n_shingles",
        representative.doc_id.alias("component_id"),
        (representative == F.col("row_key")).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(
    documents: DataFrame, resemblance: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per ``find_near_duplicates`` cluster, with all its columns.

    Duplicate rows are kept only once. Among rows with the same id and text, the one that sorts first when cast to a
    string is kept.
    """
    key_counts = (
        find_near_duplicates(documents, resemblance).groupBy("row_key", "kept").count()
    )
    key_counts = checkpoint(key_counts.filter(~F.col("kept") | (F.col("count") > 1)))
    unique_docs = replicate_rows(
        documents, row_key(), key_counts.withColumn("copies", F.lit(0))
    )
    duplicate_keys = key_counts.filter("kept").select("row_key")
    if duplicate_keys.isEmpty():
        return unique_docs
    duplicates = documents.select(F.struct("*").alias("document"), row_key()).join(
        broadcast_if_few_rows(duplicate_keys), "row_key"
    )
    first_doc = F.min_by("document", F.col("document").cast("string")).alias("document")
    return unique_docs.union(
        duplicates.groupBy("row_key").agg(first_doc).select("document.*")
    )


def _sketch_batch(batch: pa.RecordBatch, resemblance: SimilarityConfig) -> dict:
    sets = shingle_sets(batch["text"], resemblance.shingle_words)
    sizes = np.array([len(shingles) for shingles in sets])
    signatures = np.array(
        [signature(shingles) for shingles in sets if len(shingles)], np.uint64
    ).reshape(-1, N_BINS)
    keys = band_keys(signatures, resemblance.band_width).view(np.int64)
    return {
        "row_key": batch["row_key"],
        "n_shingles": sizes,
        "digest": [
            hashlib.blake2b(shingles, digest_size=16).digest() for shingles in sets
        ],
        "buckets": pa.ListArray.from_arrays(
            counts_to_offsets((sizes > 0) * keys.shape[1]).astype(np.int32),
            keys.ravel(),
        ),
    }


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return ``bucket`` and ``node`` for multi-node buckets. ``centrality`` sums those buckets' sizes per node."""
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    collisions = join_lookup(
        members,
        members.groupBy("bucket").count().filter("count > 1"),
        "bucket",
        "inner",
    )
    return collisions.select(
        "bucket",
        "node",
        F.sum("count").over(Window.partitionBy("node")).alias("centrality"),
    )


def _link_nodes(
    members: DataFrame, node_texts: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has a verified edge.

    A bucket's hub is its node with the highest centrality. That node is likely the original the others were copied
    from, and the hub of their other buckets too, so different bands mostly produce the same edges.
    """
    hubs = members.groupBy("bucket").agg(
        F.max(F.struct("centrality", "node")).node.alias("hub")
    )
    spokes = checkpoint(
        join_lookup(members, hubs, "bucket", "inner")
        .filter("node != hub")
        .select("bucket", "hub", "node")
    )
    hub_edges = _verify_pairs(
        spokes.select("hub", "node").distinct().toDF("a", "b"), node_texts, resemblance
    )

    clustered = _with_component(spokes, connected_components(hub_edges))
    split_buckets = (
        clustered.groupBy("bucket")
        .agg((F.min("component") < F.max("component")).alias("split"))
        .filter("split")
    )
    unresolved = (
        join_lookup(clustered, split_buckets, "bucket", "left_semi")
        .select("node", "component")
        .distinct()
    )
    missed_edges = _verify_pairs(
        find_candidate_pairs(unresolved.join(node_texts, "node"), resemblance),
        node_texts,
        resemblance,
    )
    return connected_components(hub_edges.union(missed_edges))


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(broadcast_if_few_rows(components), "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _verify_pairs(
    pairs: DataFrame, node_texts: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Return the ``pairs`` whose full shingle sets meet the Jaccard similarity threshold."""

    def compute_shingle_sets(texts: pa.Array) -> list[np.ndarray]:
        encoded = texts.dictionary_encode()
        distinct_sets = shingle_sets(encoded.dictionary, resemblance.shingle_words)
        return [distinct_sets[i] for i in encoded.indices.to_pylist()]

    def is_similar(left: np.ndarray, right: np.ndarray) -> bool:
        overlap = np.count_nonzero(
            right.take(np.searchsorted(right, left), mode="clip") == left
        )
        return 100 * overlap >= resemblance.min_percent * (
            len(left) + len(right) - overlap
        )

    def verify_batch(batch: pa.RecordBatch) -> dict:
        is_match = pa.array(
            map(
                is_similar,
                compute_shingle_sets(batch["text"]),
                compute_shingle_sets(batch["other"]),
            ),
            pa.bool_(),
        )
        return {"a": batch["a"].filter(is_match), "b": batch["b"].filter(is_match)}

    pair_texts = pairs.join(node_texts.toDF("a", "other"), "a").join(
        node_texts.toDF("b", "text"), "b"
    )
    return checkpoint(map_texts(pair_texts, verify_batch, "a bigint, b bigint"))

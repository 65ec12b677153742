"""Distributed connected components using recursive graph contraction."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareloom.llm.batches import Batches, mix64
from fareloom.session import checkpoint, ship_package


def connected_components(
    edges: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Return each ``node`` in ``edges`` (``a``, ``b``) with its ``component``, identified by one of its member nodes.

    ``edges`` should already be materialized. Each task runs union-find on an arbitrary partition of the edges, so
    high-degree nodes cause no skew. Each node is then assigned to its lowest-ranked root across all partitions, and the
    contracted graph of those roots is solved recursively. Roots are ranked by hash, so even a long chain shrinks by a
    constant factor per round.
    """
    ship_package(edges.sparkSession)
    n_partitions = max(1, -(-edges.count() // edges_per_task))
    partitioned_edges = edges.select("a", "b").repartition(n_partitions)
    forest = checkpoint(
        partitioned_edges.mapInArrow(
            _find_local_roots, "node bigint, root bigint, rank bigint"
        )
    )
    if n_partitions == 1:
        return forest.select("node", F.col("root").alias("component"))

    parents = checkpoint(
        forest.groupBy("node").agg(F.min_by("root", "rank").alias("parent"))
    )
    parent_edges = forest.join(parents.toDF("node", "a"), "node").join(
        parents.toDF("root", "b"), "root"
    )
    contracted = parent_edges.filter("a != b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    parent_components = connected_components(
        checkpoint(contracted.distinct()), edges_per_task
    ).toDF("parent", "top")
    component = F.coalesce("top", "parent").alias("component")
    return checkpoint(
        parents.join(parent_components, "parent", "left").select("node", component)
    )


def _find_local_roots(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Run vectorized union-find on one partition's edges.

    Links each root to its lowest-ranked adjacent root and compresses paths until no edge connects two trees.
    """
    columns = [[batch["a"].to_numpy(), batch["b"].to_numpy()] for batch in batches]
    endpoints = np.hstack([np.empty((2, 0), np.int64), *columns])
    ranks, unique_idx, inverse_idx = np.unique(
        mix64(endpoints.ravel().view(np.uint64)).view(np.int64), True, True
    )
    roots, (a, b) = np.arange(len(ranks)), inverse_idx.reshape(2, -1)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
        roots_differ = roots[a] != roots[b]
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
    nodes = endpoints.ravel()[unique_idx]
    yield pa.record_batch({"node": nodes, "root": nodes[roots], "rank": ranks[roots]})

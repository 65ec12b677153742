"""Prefix filtering: find candidate pairs across components using exact bounds on shingle overlap.

Shingles are ordered by ascending document frequency. Two sets that meet the similarity threshold must share a shingle
in their prefixes (Xiao et al., 2008). Boilerplate is frequent and sorts last, while shingles unique to an edit sort
first and match nothing, so neither shared passages nor large groups of loosely similar copies generate pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareloom.llm.batches import map_texts
from fareloom.llm.minhash import SimilarityConfig, shingle_sets
from fareloom.operators.keyed import join_lookup
from fareloom.session import checkpoint

_PARITY_WORDS = 16


def find_candidate_pairs(
    members: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Return cross-component candidate pairs ``a``, ``b`` from ``members`` (``node``, ``component``, ``text``).

    There are no false negatives: every cross-component pair that meets the threshold is included.
    """
    percent = resemblance.min_percent

    def meets_threshold(overlap: Column, total_size: Column) -> Column:
        return (100 + percent) * overlap >= percent * total_size

    prefixes = checkpoint(_extract_prefixes(members, resemblance))
    # The overlap is a larger fraction of a pair's smaller set, so its first shared shingle lies in a shorter prefix.
    in_short_prefix = meets_threshold(F.col("rest"), 2 * F.col("size"))
    stats = prefixes.filter(in_short_prefix).groupBy("shingle", "component")
    stats = stats.agg(F.count("*").alias("n"), F.min("size").alias("least"))
    main_component = F.max(F.struct("n", "component")).component.alias("main")
    prefixes = join_lookup(
        prefixes,
        stats.groupBy("shingle").agg(main_component, F.min("least").alias("least")),
        "shingle",
        "inner",
    )
    prefixes = checkpoint(
        prefixes.filter(meets_threshold(F.col("rest"), F.col("size") + F.col("least")))
    )

    # Join each shingle's largest component only with the other components, never with itself.
    in_main_component = F.col("component") == F.col("main")
    sides = F.explode(
        F.when(in_main_component, F.lit([False])).otherwise(F.lit([False, True]))
    )
    entry = F.struct("node", "component", "size", "rest", "parity")
    smaller = prefixes.filter(in_short_prefix).select(
        "shingle", in_main_component.alias("side"), entry.alias("x")
    )
    larger = prefixes.select("shingle", sides.alias("side"), entry.alias("y"))
    x, y = F.col("x"), F.col("y")
    total_size = x["size"] + y["size"]
    hamming_distance = F.expr(
        " + ".join(
            f"bit_count(x.parity[{i}] ^ y.parity[{i}])" for i in range(_PARITY_WORDS)
        )
    )
    return (
        smaller.join(larger, ["shingle", "side"])
        .filter(
            (x.component != y.component)
            & (x["size"] <= y["size"])
            & meets_threshold(F.least(x.rest, y.rest), total_size)
        )
        .filter(meets_threshold(total_size - hamming_distance, 2 * total_size))
        .select(
            F.least(x.node, y.node).alias("a"), F.greatest(x.node, y.node).alias("b")
        )
        .distinct()
    )


def _extract_prefixes(members: DataFrame, resemblance: SimilarityConfig) -> DataFrame:
    """Return each member's prefix shingles shared with another member. ``rest`` is the suffix length from each one."""

    def shingle_batch(batch: pa.RecordBatch) -> dict:
        sets = [
            hashes.view(np.int64)
            for hashes in shingle_sets(batch["text"], resemblance.shingle_words)
        ]
        return {
            "node": batch["node"],
            "component": batch["component"],
            "set": sets,
            "parity": list(map(_parity_bitmap, sets)),
        }

    schema = "node bigint, component bigint, set array<bigint>, parity array<bigint>"
    sets = checkpoint(map_texts(members, shingle_batch, schema))
    shingles = sets.select("node", F.explode("set").alias("shingle"))
    shared = join_lookup(
        shingles,
        shingles.groupBy("shingle").count().filter("count > 1"),
        "shingle",
        "inner",
    )
    suffix_length = (
        F.row_number()
        .over(Window.partitionBy("node").orderBy(F.desc("count"), "shingle"))
        .cast("bigint")
    )
    node_metadata = sets.select(
        "node", "component", F.size("set").cast("bigint").alias("size"), "parity"
    )
    ranked = shared.select("node", "shingle", suffix_length.alias("rest")).join(
        node_metadata, "node"
    )
    return ranked.filter(100 * F.col("rest") >= resemblance.min_percent * F.col("size"))


def _parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    """Build a bitmap in which each shingle flips one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
    """
    n_bits = 64 * _PARITY_WORDS
    return np.packbits(np.bincount(shingles % n_bits, minlength=n_bits) % 2).view(
        np.int64
    )

"""Mix sources to target weights using weighted sampling without replacement (Efraimidis and Spirakis, 2006).

Each source first contributes as many full epochs as fit into its target. To fill the remainder, each document draws an
exponential key divided by its quality weight, and documents are selected in key order until the budget is exhausted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareloom.functions.hashing import seeded_hash
from fareloom.functions.numeric import is_finite
from fareloom.llm.corpus import (
    replicate_rows,
    duplicate_row_salt,
    row_key,
    text_or_empty,
)
from fareloom.llm.expressions import count_characters, count_words
from fareloom.operators.keyed import broadcast_if_small
from fareloom.operators.ordered import scan_groups, sort_groups, sum_before, with_rank
from fareloom.schema import DEFAULT_SEED
from fareloom.session import checkpoint

SourceWeights = Mapping[str | None, float] | Sequence[float]

_MIN_QUALITY = 1e-6


def prose_quality_weight() -> Column:
    """Return a simple quality weight: the squared fraction of characters that are letters or whitespace."""
    text = text_or_empty()
    return F.pow(
        1 - F.try_divide(count_characters(text, r"^\p{L}\p{M}\s"), F.length(text)), 2
    )


def plan_mix(
    documents: DataFrame,
    weights: SourceWeights,
    quality: Column | None = None,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    ``weights`` is either a mapping by source, where unlisted sources get weight 0, or a sequence assigned round-robin
    to the sources in code point order, nulls last. The total target is ``budget`` times the corpus word count. Each
    source's target is capped at ``max_epochs`` times its size, and the excess is redistributed by weight. Documents
    are never split, so a source misses its target by at most half a document. ``quality`` defaults to
    ``prose_quality_weight``.

    Returns, per row: ``doc_id``, ``source``, ``size`` in words, ``source_size``, ``target``, ``copies``, ``taken``
    words and ``row_key``. A null source is treated as its own source. Null and empty texts have size 0 and appear in
    full epochs only. A null, non-finite or non-positive quality is treated as nearly 0. Duplicate rows are counted
    separately, null ids are allowed, and empty input returns no rows. The result is deterministic regardless of
    partitioning.
    """
    if budget < 0 or max_epochs < 1:
        raise ValueError(
            "the budget must not be negative, and at least one epoch must be allowed"
        )
    quality = (
        (prose_quality_weight() if quality is None else quality)
        .cast("double")
        .alias("quality")
    )
    doc_stats = documents.select(
        row_key("source"), "source", count_words(text_or_empty()).alias("size"), quality
    )
    doc_stats = checkpoint(
        doc_stats.withColumn(
            "source", F.struct(F.col("source").cast("string").alias("name"))
        )
    )
    sources = _with_weights(
        doc_stats.groupBy("source").agg(F.sum("size").alias("source_size")), weights
    )
    sources = broadcast_if_small(_with_targets(checkpoint(sources), budget, max_epochs))

    ranked = doc_stats.withColumns(
        {"key": _exponential_key(seed), "salt": duplicate_row_salt()}
    )
    ranked = sort_groups(ranked, ["source"], ["key", "row_key", "salt"])
    ranked = scan_groups(ranked, ["source"], before=sum_before("size")).join(
        sources, "source"
    )
    epochs = F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
    remainder = F.col("target") - epochs * F.col("source_size")
    in_partial_epoch = (F.col("size") > 0) & (
        F.col("before") + F.col("size") / 2 <= remainder
    )
    copies = (epochs + in_partial_epoch.cast("int")).cast("int")
    return ranked.select(
        "row_key.doc_id",
        F.col("source.name").alias("source"),
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
        "row_key",
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document, with all its columns, according to the ``plan_mix`` result for the same documents.

    Duplicate rows are indistinguishable, so each gets the rounded mean of their planned copy counts.
    """
    copy_counts = plan.groupBy("row_key").agg(F.round(F.avg("copies")).alias("copies"))
    return replicate_rows(documents, row_key("source"), copy_counts)


def _exponential_key(seed: int) -> Column:
    uniform = (F.shiftrightunsigned(seeded_hash(seed, "row_key"), 12) + 0.5) / 2.0**52
    return -F.log(uniform) / F.greatest(
        F.when(is_finite("quality"), F.col("quality")), F.lit(_MIN_QUALITY)
    )


def _with_weights(sources: DataFrame, weights: SourceWeights) -> DataFrame:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("give at least one weight, and none below 0")
    if isinstance(weights, Mapping):
        names = F.array(
            *[F.struct(F.lit(name).cast("string").alias("name")) for name in weights]
        )
        weight_index = F.array_position(names, F.col("source")) - 1
    else:
        sources = with_rank(sources, [], [F.col("source.name").asc_nulls_last()])
        weight_index = (F.col("rank") - 1) % len(values)
    weight = F.zeroifnull(F.get(F.lit(values), weight_index.cast("int")))
    return sources.select("source", "source_size", weight.alias("weight"))


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until uncapped sources absorb the excess."""
    cap = (F.col("source_size") * max_epochs).cast("double")
    level = 0.0
    while True:
        is_capped = (F.col("weight") > 0) & (F.col("weight") * level >= cap)
        remaining_budget = F.sum("source_size") * budget - F.zeroifnull(
            F.sum(F.when(is_capped, cap))
        )
        next_level = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn("target", F.least(cap, F.col("weight") * level))
        level = next_level

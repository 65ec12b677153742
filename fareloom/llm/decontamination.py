"""Benchmark decontamination using seed-and-extend alignment.

Documents are split into overlapping passages, and long benchmark items into overlapping pieces. Passages are joined
to pieces on shared word n-grams (*seeds*). Smith-Waterman alignment then scores each candidate pair, so copies are
detected despite word substitutions, deletions and insertions. Case and punctuation are ignored.

The corpus is scanned but not shuffled: the scan emits only seeds that pass a fixed-size Bloom filter, and only the
passages containing them are extracted. The benchmark can be of any size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareloom.llm.alignment import MATCH, align_pairs
from fareloom.llm.batches import map_texts, ragged_indices, run_starts, to_utf8_bytes
from fareloom.llm.corpus import ROW_KEY_TYPE, row_key, text_or_empty, exclude_rows
from fareloom.llm.words import Words, tokenize_alphanumeric
from fareloom.operators.keyed import broadcast_if_few_rows, join_lookup
from fareloom.session import checkpoint, materialize

_FILTER_BITS = 2**26


@dataclass(frozen=True)
class LeakSearchConfig:
    seed_words: int = 3
    piece_words: int = 64

    seed_skip: int = 1
    """Words a seed may skip, so a copy still matches when every third word is substituted, deleted or inserted."""

    rare_passages: int = 100
    """Seeds found in more passages than this are common, and are joined to pieces once per distinct set of common seeds.
    This is only an optimization. Common seeds are never discarded, or heavily duplicated leaks would go undetected.
    """

    min_seeds: int = 2
    """Minimum number of seeds a passage must share with a piece to be aligned, capped at the piece's seed count."""

    min_similarity: float = 0.5
    min_words: int = 6
    sure_words: int = 13
    """A leak must reach ``min_similarity`` times the score of an exact copy of its piece. This threshold is clamped
    between ``min_words`` and ``sure_words`` exact word matches. Items shorter than ``min_words`` must match in full.
    """

    @property
    def stride(self) -> int:
        """Words between passage starts. Passages are two strides long, so any span of one stride fits inside one."""
        return 2 * self.piece_words


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (``item_id``, ``text``) that leaked into it.

    Returns ``doc_id``, ``item_id``, the alignment's ``score``, its ``similarity`` (1 for an exact copy), its ``start``
    and ``end`` in the document (code points, end exclusive) and ``row_key``. Ties are broken by earliest position.

    Null texts, empty texts and items shorter than a seed never match. Duplicate rows in either input count once, and
    null ids are reported as null. The result is empty if either input is empty. Documents and items are not truncated.
    """
    texts = documents.select(row_key(), text_or_empty())
    items = benchmark.select(
        F.col("item_id").cast("bigint"), text_or_empty()
    ).distinct()
    pieces = map_texts(
        items,
        lambda batch: _split_into_pieces(batch, config),
        "item_id bigint, text string",
    )
    pieces = materialize(
        pieces.withColumn("piece", F.monotonically_increasing_id()), "pieces"
    )
    seeds = map_texts(
        pieces,
        lambda batch: _extract_piece_seeds(batch, config),
        "piece bigint, seed bigint",
    )
    seeds = checkpoint(seeds.distinct())
    hits = materialize(_find_seed_hits(texts, seeds, config), "seed-hits")

    candidates = checkpoint(_find_candidates(seeds, hits, config))
    pairs = candidates.join(
        _extract_passages(texts, candidates, config), ["row_key", "passage"]
    )
    pairs = pairs.join(pieces.withColumnRenamed("text", "pattern"), "piece")
    schema = f"row_key {ROW_KEY_TYPE}, item_id bigint, score bigint, similarity double, start bigint, end bigint"
    leaks = map_texts(pairs, lambda batch: _align_pairs(batch, config), schema, 2**18)

    rank_key = F.struct(
        "similarity", "score", (-F.col("start")).alias("earliness"), "start", "end"
    )
    best_matches = leaks.groupBy("row_key", "item_id").agg(
        F.max(rank_key).alias("best")
    )
    match_cols = [f"best.{name}" for name in ("score", "similarity", "start", "end")]
    return best_matches.select("row_key.doc_id", "item_id", *match_cols, "row_key")


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the best ``find_leaks`` match, if any, for each row."""
    rank_key = F.struct("similarity", "score", "item_id", "start", "end")
    leaks_by_row = find_leaks(documents, benchmark, config).groupBy("row_key")
    leaks_by_row = leaks_by_row.agg(
        F.count("*").alias("n_items"), F.max(rank_key).alias("closest")
    )
    return join_lookup(documents.select(row_key()), leaks_by_row, "row_key").select(
        "row_key.doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        F.zeroifnull("closest.similarity").alias("similarity"),
        "closest.item_id",
        "closest.start",
        "closest.end",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Drop rows in which ``find_leaks`` detects a leak, preserving all columns."""
    return exclude_rows(documents, row_key(), find_leaks(documents, benchmark, config))


def _find_seed_hits(
    texts: DataFrame, seeds: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Return each passage's distinct n-grams that pass a Bloom filter of the seeds.

    The filter allows a few false positives but no false negatives.
    """
    bit_idx = F.pmod("seed", F.lit(_FILTER_BITS))
    mask = F.expr("shiftleft(1L, int(pmod(seed, 64)))")
    bitmasks = (
        seeds.groupBy(F.shiftright(bit_idx, 6).alias("at"))
        .agg(F.bit_or(mask).alias("mask"))
        .toArrow()
    )
    bitset = np.zeros(_FILTER_BITS // 64, np.int64)
    bitset[bitmasks["at"].to_numpy()] = bitmasks["mask"].to_numpy()
    bitset_broadcast = texts.sparkSession.sparkContext.broadcast(bitset)

    def scan_batch(batch: pa.RecordBatch) -> dict:
        words = tokenize_alphanumeric(batch["text"])
        ngram_starts, ngrams = words.grams(config.seed_words, config.seed_skip)
        ngrams = ngrams.view(np.int64)
        hit_idx = np.flatnonzero(
            (
                bitset_broadcast.value[(ngrams & (_FILTER_BITS - 1)) >> 6]
                >> (ngrams & 63)
            )
            & 1
        )
        row_idx = words.owners[ngram_starts[hit_idx]]
        stride_idx = (ngram_starts[hit_idx] - words.offsets[row_idx]) // config.stride
        hits = np.stack(
            [
                np.tile(ngrams[hit_idx], 2),
                np.append(stride_idx, np.maximum(stride_idx - 1, 0)),
                np.tile(row_idx, 2),
            ]
        )
        hits = hits[:, np.lexsort(hits)]
        seed, passage, row_idx = hits.take(run_starts(*hits), axis=1)
        return {
            "row_key": batch["row_key"].take(row_idx),
            "passage": passage,
            "seed": seed,
        }

    return map_texts(
        texts, scan_batch, f"row_key {ROW_KEY_TYPE}, passage bigint, seed bigint"
    )


def _find_candidates(
    seeds: DataFrame, hits: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Pair each ``row_key`` and ``passage`` with every ``piece`` that shares enough seeds, whether rare or common."""
    n_required = F.least(
        F.count("*").over(Window.partitionBy("piece")), F.lit(config.min_seeds)
    )
    common_flags = hits.groupBy("seed").agg(
        (F.count("*") > config.rare_passages).alias("common")
    )
    seeds = checkpoint(
        join_lookup(
            seeds.withColumn("needed", n_required), common_flags, "seed", "inner"
        )
    )
    passage_sets, set_overlaps = _common_seed_sets(seeds.filter("common"), hits)
    matching_sets = set_overlaps.filter(F.col("n_common") >= F.col("needed")).select(
        "seed_set", "piece"
    )
    common_candidates = passage_sets.join(
        broadcast_if_few_rows(matching_sets), "seed_set"
    )

    pair_keys = ["row_key", "passage", "piece"]
    overlaps = hits.join(broadcast_if_few_rows(seeds.filter("not common")), "seed")
    overlaps = overlaps.groupBy(*pair_keys, "needed").agg(
        F.size(F.collect_set("seed")).alias("n_rare")
    )
    overlaps = overlaps.join(passage_sets, ["row_key", "passage"], "left").join(
        set_overlaps, ["seed_set", "piece", "needed"], "left"
    )
    n_missing = F.col("needed") - F.zeroifnull("n_common")
    return (
        overlaps.filter(n_missing.between(1, F.col("n_rare")))
        .select(pair_keys)
        .union(common_candidates.select(pair_keys))
    )


def _common_seed_sets(
    common_seeds: DataFrame, hits: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the ``seed_set`` of each passage with common seeds, and the overlap (``n_common``) per set and piece."""
    common_seeds = broadcast_if_few_rows(common_seeds)
    passage_seeds = hits.join(common_seeds, "seed", "left_semi").groupBy(
        "row_key", "passage"
    )
    passage_seeds = passage_seeds.agg(
        F.sort_array(F.collect_set("seed")).alias("seeds")
    )
    passage_sets = materialize(
        passage_seeds.withColumn("seed_set", F.xxhash64("seeds")), "seed-sets"
    )
    set_seeds = (
        passage_sets.select("seed_set", "seeds")
        .distinct()
        .select("seed_set", F.explode("seeds").alias("seed"))
    )
    set_overlaps = (
        set_seeds.join(common_seeds, "seed")
        .groupBy("seed_set", "piece", "needed")
        .agg(F.count("*").alias("n_common"))
    )
    return passage_sets.drop("seeds"), materialize(set_overlaps, "shared-seeds")


def _extract_passages(
    texts: DataFrame, candidates: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Extract the ``text`` of each candidate passage and its start offset (``origin``) in the document."""

    def extract_batch(batch: pa.RecordBatch) -> dict:
        row_idx, _ = ragged_indices(batch["passages"].value_lengths().to_numpy())
        passage_idx = batch["passages"].flatten().to_numpy()
        words = tokenize_alphanumeric(batch["text"])
        starts, excerpts = _extract_excerpts(
            batch["text"],
            words,
            row_idx,
            passage_idx * config.stride,
            2 * config.stride,
        )
        return {
            "row_key": batch["row_key"].take(row_idx),
            "passage": passage_idx,
            "origin": starts,
            "text": excerpts,
        }

    passages_by_row = checkpoint(
        candidates.groupBy("row_key").agg(F.collect_set("passage").alias("passages"))
    )
    candidate_texts = texts.join(
        broadcast_if_few_rows(passages_by_row.select("row_key")), "row_key", "left_semi"
    )
    schema = f"row_key {ROW_KEY_TYPE}, passage bigint, origin bigint, text string"
    return map_texts(
        candidate_texts.join(passages_by_row, "row_key"), extract_batch, schema
    )


def _split_into_pieces(batch: pa.RecordBatch, config: LeakSearchConfig) -> dict:
    """Split benchmark items into pieces with 50% overlap, aligning the last piece with the end of the item."""
    words = tokenize_alphanumeric(batch["text"])
    step = config.piece_words // 2
    lengths = np.diff(words.offsets)
    last_start = np.maximum(lengths - config.piece_words, 0)
    row_idx, piece_idx = ragged_indices(
        np.where(lengths >= config.seed_words, 1 - (-last_start // step), 0)
    )
    first_words = np.minimum(piece_idx * step, last_start[row_idx])
    _, excerpts = _extract_excerpts(
        batch["text"], words, row_idx, first_words, config.piece_words
    )
    return {"item_id": batch["item_id"].take(row_idx), "text": excerpts}


def _extract_piece_seeds(batch: pa.RecordBatch, config: LeakSearchConfig) -> dict:
    words = tokenize_alphanumeric(batch["text"])
    ngram_starts, ngrams = words.grams(config.seed_words, config.seed_skip)
    return {
        "piece": batch["piece"].take(words.owners[ngram_starts]),
        "seed": ngrams.view(np.int64),
    }


def _extract_excerpts(
    texts: pa.Array,
    words: Words,
    row_idx: np.ndarray,
    first_words: np.ndarray,
    n_words: int,
) -> tuple[np.ndarray, list[str]]:
    """Return the start offset and text of each excerpt of up to ``n_words`` words from word index ``first_words``."""
    first_words = words.offsets[row_idx] + first_words
    last_words = np.minimum(first_words + n_words, words.offsets[row_idx + 1]) - 1
    starts, ends = (
        offsets - words.text_starts[row_idx]
        for offsets in (words.starts[first_words], words.ends[last_words])
    )
    decoded = [text.decode(errors="replace") for text in to_utf8_bytes(texts)]
    return starts, [
        decoded[row][start:end] for row, start, end in zip(row_idx, starts, ends)
    ]


def _align_pairs(batch: pa.RecordBatch, config: LeakSearchConfig) -> dict:
    patterns = tokenize_alphanumeric(batch["pattern"])
    passages = tokenize_alphanumeric(batch["text"])
    scores, match_starts, match_ends = align_pairs(patterns, passages)
    lengths = np.diff(patterns.offsets)
    required_words = np.minimum(
        np.clip(config.min_similarity * lengths, config.min_words, config.sure_words),
        lengths,
    )
    leak_idx = np.flatnonzero(scores >= MATCH * required_words)
    char_shift = batch["origin"].to_numpy()[leak_idx] - passages.text_starts[leak_idx]
    word_offsets = passages.offsets[leak_idx]
    return {
        "row_key": batch["row_key"].take(leak_idx),
        "item_id": batch["item_id"].take(leak_idx),
        "score": scores[leak_idx],
        "similarity": scores[leak_idx] / (MATCH * lengths[leak_idx]),
        "start": passages.starts[word_offsets + match_starts[leak_idx]] + char_shift,
        "end": passages.ends[word_offsets + match_ends[leak_idx] - 1] + char_shift,
    }

"""Exact substring deduplication (Lee et al., 2022) with a sparse, distributed suffix array.

Sorting a suffix for every byte would shuffle about 100x the corpus size. Equal windows have equal anchors
(see ``anchors``), so it is enough to sort the suffixes that start in an anchor:

1. Count anchors by fingerprint. A window whose anchor occurs only once cannot be a duplicate.
2. For each remaining anchor, extract its *piece* (the bytes of all its windows) and shuffle it by fingerprint.
3. Within each task, deep-shallow sort the suffixes and the reversed text preceding them. Two windows are equal if
   their common prefixes are long enough in both directions. Equality is checked on bytes, never on hashes.
4. Join only the first occurrence of each window back to its document, and remove all other candidate windows.

Hot anchors are salted across tasks to handle skew, and an aggregation merges the first occurrences from each salt.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareloom.llm.anchors import Anchors, anchor_length, find_anchors
from fareloom.llm.batches import (
    build_list_array,
    map_groups,
    map_texts,
    counts_to_offsets,
    ragged_indices,
    run_starts,
)
from fareloom.llm.corpus import ROW_KEY_TYPE, row_key, text_or_empty
from fareloom.llm.suffix_sort import suffix_array
from fareloom.operators.keyed import join_lookup
from fareloom.session import configured, materialize, scratch_tables

_PIECES_SCHEMA = f"fingerprint bigint, n_salts int, row_key {ROW_KEY_TYPE}, first int, lead int, bytes binary"
_RUNS_SCHEMA = f"row_key {ROW_KEY_TYPE}, first int, last int, bytes binary"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, kept binary, removed array<struct<start: bigint, end: bigint>>"

# Maximum number of document keys per batch that are shuffled to the task counting their shared anchor.
_MAX_COLLECTED_DOC_KEYS = 16

# Counting anchors writes shuffle files far larger than its result. By default Spark keeps them until garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def remove_repeated_substrings(
    documents: DataFrame, window: int = 100, group_size: int = 1_000
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``window`` bytes that also occurs earlier.

    Occurrences are ordered by document id, then by offset. Substrings may overlap, never span documents, and are
    matched against the original input. About ``group_size`` pieces of the same anchor are sorted together.

    Returns, per input row: ``doc_id``, ``n_bytes``, the ``kept`` bytes and the maximal ``removed`` ranges (end
    exclusive). A removal may split a multi-byte character; use ``decode_utf8`` to get a valid string. Null text is
    treated as empty, and texts shorter than a window are unchanged. Rows with the same id and text count as one
    document and get the same result. Null ids sort last, and different texts with the same id are ordered by hash.
    Empty input returns no rows.
    """
    if window < 8 or group_size < 1:
        raise ValueError(
            "a window must have at least 8 bytes, and a group at least one piece"
        )
    texts = documents.select(row_key(), text_or_empty()).withColumn(
        "home", _doc_join_key()
    )
    with configured(documents.sparkSession, _SHUFFLE_CLEANUP_CONF), scratch_tables(
        documents.sparkSession
    ) as materialize_temp:
        anchors = materialize_temp(_find_repeated_anchors(texts, window))
        anchors_by_doc = materialize(
            _group_anchors_by_doc(anchors, group_size), "repeated-anchors"
        )
    with_anchors = texts.join(anchors_by_doc, "home", "left")

    pieces = map_texts(
        with_anchors, partial(_extract_pieces, window=window), _PIECES_SCHEMA, 4 * 2**20
    )
    salted = pieces.withColumn(
        "salt", F.pmod(F.hash("row_key", "first"), F.col("n_salts"))
    )
    runs = map_groups(
        salted,
        ["fingerprint", "salt"],
        partial(_find_first_occurrences, window=window),
        _RUNS_SCHEMA,
    )
    first_occurrences = _merge_salted_runs(runs, window).groupBy(
        _doc_join_key().alias("home")
    )
    first_occurrences = first_occurrences.agg(
        F.collect_list(F.struct("row_key.content", "first", "last")).alias("originals")
    )
    return map_texts(
        with_anchors.join(first_occurrences, "home", "left"),
        partial(_remove_batch_repeats, window=window),
        _RESULT_SCHEMA,
    )


def decode_utf8(data: Column | str) -> Column:
    """Decode bytes as UTF-8, replacing any character split by a removal with U+FFFD."""
    return F.make_valid_utf8(data)


def _doc_join_key() -> Column:
    """Return the key for joining results back to a document: its id, or its content hash if the id is null."""
    return F.coalesce("row_key.doc_id", "row_key.content")


def _has_many_doc_keys() -> Column:
    return F.array_size("homes") > _MAX_COLLECTED_DOC_KEYS


def _find_repeated_anchors(texts: DataFrame, window: int) -> DataFrame:
    """Return each repeated ``fingerprint`` with its count ``n`` and its document keys per batch (``homes``).

    Oversized key lists are counted in separate window partitions, and a placeholder row with null ``homes`` adds
    their count to the total. This avoids shuffling all the document keys of a hot anchor to a single task.
    """

    def count_anchors(batch: pa.RecordBatch) -> dict:
        """Pre-aggregate the batch to one row per fingerprint."""
        anchors = find_anchors(batch["text"], window)
        order = np.argsort(anchors.fingerprints, kind="stable")
        fingerprints = anchors.fingerprints[order]
        doc_indices = anchors.owners[order]
        starts = run_starts(fingerprints)
        doc_run_starts = run_starts(fingerprints, doc_indices)
        bounds = np.append(starts, len(order))
        offsets = np.searchsorted(doc_run_starts, bounds).astype(np.int32)
        doc_keys = pa.ListArray.from_arrays(
            offsets, batch["home"].take(doc_indices[doc_run_starts])
        )
        return {
            "fingerprint": fingerprints[starts],
            "n": np.diff(bounds),
            "homes": doc_keys,
        }

    schema = "fingerprint bigint, n bigint, homes array<bigint>"
    batch_counts = map_texts(
        texts.select("home", "text"), count_anchors, schema, 8 * 2**20
    )
    doc_keys = F.col("homes")
    with_placeholder = F.explode(
        F.when(_has_many_doc_keys(), F.array(doc_keys, F.lit(None))).otherwise(
            F.array(doc_keys)
        )
    )
    count_window = Window.partitionBy(
        "fingerprint", F.when(_has_many_doc_keys(), doc_keys[0])
    )
    return (
        batch_counts.withColumn("homes", with_placeholder)
        .withColumn("n", F.sum("n").over(count_window))
        .where("n > 1")
    )


def _group_anchors_by_doc(anchors: DataFrame, group_size: int) -> DataFrame:
    """Collect the ``repeated`` anchors and their salt counts for each document key (``home``)."""
    totals = anchors.where(F.isnull("homes")).select("fingerprint", "n").distinct()
    hot_anchors = join_lookup(
        anchors.where(_has_many_doc_keys()).drop("n"), totals, "fingerprint", "inner"
    )
    repeated = anchors.where(~_has_many_doc_keys()).unionByName(hot_anchors)
    salted = repeated.withColumn("n_salts", F.ceil(F.col("n") / group_size).cast("int"))
    by_doc = salted.withColumn("home", F.explode("homes")).groupBy("home")
    return by_doc.agg(
        F.collect_list(F.struct("fingerprint", "n_salts")).alias("repeated")
    )


def _merge_salted_runs(runs: DataFrame, window: int) -> DataFrame:
    """Deduplicate windows across salts, keeping the earliest. Only runs of salted anchors have ``bytes`` to compare."""
    is_unsalted = F.col("bytes").isNull()
    start = F.explode(
        F.when(is_unsalted, F.array("first")).otherwise(F.sequence("first", "last"))
    )
    occurrence = F.struct(
        F.col("row_key.doc_id").isNull().alias("unnumbered"),
        "row_key",
        F.col("start").alias("first"),
        F.when(is_unsalted, F.col("last")).otherwise(F.col("start")).alias("last"),
    )
    window_bytes = F.substring("bytes", F.col("start") - F.col("first") + 1, window)
    occurrences = runs.withColumn("start", start).select(
        window_bytes.alias("contested"), occurrence.alias("claim")
    )
    by_content = occurrences.groupBy(
        "contested", F.when(F.isnull("contested"), F.col("claim"))
    )
    return by_content.agg(F.min("claim").alias("earliest")).select("earliest.*")


def _find_candidate_anchors(
    batch: pa.RecordBatch, window: int
) -> tuple[Anchors, np.ndarray]:
    """Return the batch's anchors that are listed in ``repeated``, along with their salt counts."""
    anchors = find_anchors(batch["text"], window)
    repeated = batch["repeated"].flatten()
    fingerprints, first_indices = np.unique(
        repeated.field("fingerprint").to_numpy(), return_index=True
    )
    matches = pd.Index(fingerprints).get_indexer(anchors.fingerprints)
    return (
        anchors.take(matches >= 0),
        repeated.field("n_salts").to_numpy()[first_indices[matches[matches >= 0]]],
    )


def _corpus_order(row_keys: pa.StructArray, positions: np.ndarray) -> np.ndarray:
    ids = row_keys.field("doc_id")
    is_null_id = ids.is_null().to_numpy(zero_copy_only=False)
    return np.lexsort(
        (
            positions,
            row_keys.field("content").to_numpy(),
            ids.fill_null(0).to_numpy(),
            is_null_id,
        )
    )


def _extract_pieces(batch: pa.RecordBatch, window: int) -> dict:
    """Extract the batch's distinct pieces. Later duplicates hold no first occurrences, so they are not shuffled."""
    anchors, n_salts = _find_candidate_anchors(batch, window)
    order = _corpus_order(batch["row_key"].take(anchors.owners), anchors.positions)
    first_index_by_piece: dict[bytes, int] = {}
    for index, start, end in zip(
        order, anchors.firsts[order], anchors.lasts[order] + window
    ):
        first_index_by_piece.setdefault(anchors.data[start:end], index)
    first_indices = np.fromiter(
        first_index_by_piece.values(), np.int64, len(first_index_by_piece)
    )
    deduplicated = anchors.take(first_indices)
    return {
        "fingerprint": deduplicated.fingerprints,
        "n_salts": n_salts[first_indices],
        "row_key": batch["row_key"].take(deduplicated.owners),
        "first": deduplicated.firsts - deduplicated.text_starts[deduplicated.owners],
        "lead": deduplicated.positions - deduplicated.firsts,
        "bytes": list(first_index_by_piece),
    }


def _find_first_occurrences(batch: pa.RecordBatch, window: int) -> dict:
    """Return the runs of consecutive windows that are first occurrences within this batch of pieces."""
    batch = batch.take(_corpus_order(batch["row_key"], batch["first"].to_numpy()))
    pieces = batch["bytes"].to_pylist()
    offsets = counts_to_offsets([len(piece) for piece in pieces])
    n_windows = np.diff(offsets) - window + 1
    # Suffixes start at the anchor's midpoint, given here as an offset into the piece.
    midpoints = batch["lead"].to_numpy() + anchor_length(window) // 2
    width = -(-(window - anchor_length(window) // 2) // 8) * 8
    strings = sliding_window_view(
        np.frombuffer(b"".join([bytes(width), *pieces, bytes(width)]), np.uint8), width
    )
    reversed_prefixes = strings[offsets[:-1] + midpoints, ::-1] * (
        np.arange(width) < midpoints[:, None]
    )
    suffixes = strings[offsets[:-1] + midpoints + width] * (
        np.arange(width) < (np.diff(offsets) - midpoints)[:, None]
    )
    backward = suffix_array(reversed_prefixes)
    forward = suffix_array(suffixes)

    is_first = np.zeros((len(pieces), n_windows.max() + 2), np.int8)
    for prefix_len in range((midpoints - n_windows).min() + 1, midpoints.max() + 1):
        candidates = np.flatnonzero(
            (midpoints >= prefix_len) & (midpoints - prefix_len < n_windows)
        )
        class_ids = _prefix_classes(*backward, prefix_len) * (
            len(pieces) + 1
        ) + _prefix_classes(*forward, window - prefix_len)
        first_indices = candidates[~pd.Index(class_ids[candidates]).duplicated()]
        is_first[first_indices, midpoints[first_indices] - prefix_len + 1] = 1

    edges = np.diff(is_first)
    (piece_indices, starts), (_, ends) = np.nonzero(edges > 0), np.nonzero(edges < 0)
    piece_starts = batch["first"].to_numpy()[piece_indices]
    salted_mask = batch["n_salts"].to_numpy()[piece_indices] > 1
    return {
        "row_key": batch["row_key"].take(piece_indices),
        "first": piece_starts + starts,
        "last": piece_starts + ends - 1,
        "bytes": [
            pieces[index][start : end + window - 1] if is_salted else None
            for index, start, end, is_salted in zip(
                piece_indices.tolist(),
                starts.tolist(),
                ends.tolist(),
                salted_mask.tolist(),
            )
        ],
    }


def _prefix_classes(order: np.ndarray, lcp: np.ndarray, depth: int) -> np.ndarray:
    """Assign the same class id to the strings of a suffix array that share their first ``depth`` bytes."""
    classes = np.empty_like(order)
    classes[order] = np.cumsum(lcp < depth)
    return classes


def _remove_batch_repeats(batch: pa.RecordBatch, window: int) -> dict:
    anchors, _ = _find_candidate_anchors(batch, window)
    doc_indices, _ = ragged_indices(
        batch["originals"].value_lengths().fill_null(0).to_numpy()
    )
    content_hashes, firsts, lasts = (
        field.to_numpy() for field in batch["originals"].flatten().flatten()
    )
    is_same_doc = (
        content_hashes == batch["row_key"].field("content").to_numpy()[doc_indices]
    )
    doc_starts = anchors.text_starts[doc_indices[is_same_doc]]
    # Subtract first occurrences from the candidate windows, then expand the remaining duplicates to byte ranges.
    starts, ends = _find_covered_ranges(
        np.append(anchors.firsts, doc_starts + lasts[is_same_doc] + 1),
        np.append(anchors.lasts + 1, doc_starts + firsts[is_same_doc]),
    )
    starts, ends = _find_covered_ranges(starts, ends + window - 1)

    kept_starts = np.sort(np.append(anchors.text_starts[:-1], ends))
    kept_ends = np.sort(np.append(anchors.text_starts[1:] - 1, starts))
    parts = [
        anchors.data[start:end]
        for start, end in zip(kept_starts.tolist(), kept_ends.tolist())
    ]
    bounds = np.searchsorted(kept_starts, anchors.text_starts).tolist()
    doc_indices = np.searchsorted(anchors.text_starts, starts, "right") - 1
    doc_starts = anchors.text_starts[doc_indices]
    return {
        "doc_id": batch["row_key"].field("doc_id"),
        "n_bytes": np.diff(anchors.text_starts) - 1,
        "kept": [b"".join(parts[start:end]) for start, end in zip(bounds, bounds[1:])],
        "removed": build_list_array(
            doc_indices,
            batch.num_rows,
            start=starts - doc_starts,
            end=ends - doc_starts,
        ),
    }


def _find_covered_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximal ranges in which more intervals have started than ended."""
    points = np.union1d(starts, ends)
    n_started, n_ended = (
        np.searchsorted(np.sort(endpoints), points, "right")
        for endpoints in (starts, ends)
    )
    bounds = points[np.diff(n_started > n_ended, prepend=False)]
    return bounds[::2], bounds[1::2]

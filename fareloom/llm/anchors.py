"""Select a sparse set of text positions for suffix sorting using minimizers (Roberts et al., 2004).

A *window* is a substring of the minimum duplicate length. Its *anchor* (minimizer) is the k-gram in it with the
smallest hash. The anchor depends only on the window's bytes, so identical windows have the same anchor at the same
offset, and adjacent windows usually share an anchor.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from fareloom.llm.batches import (
    sliding_uint64_view,
    hash_ranges,
    counts_to_offsets,
    run_starts,
    to_utf8_bytes,
)

# Windows are hashed in chunks that fit in the CPU cache. A position within a chunk fits in the masked low bits.
_CHUNK_SIZE = 2**15
_POSITION_MASK = np.uint64(2**24 - 1)
_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def anchor_length(window: int) -> int:
    """Return a power of two up to a third of the window (minimum 8), balancing rarity against windows per anchor."""
    return 2 ** max(3, (window // 3).bit_length() - 1)


@dataclass(frozen=True)
class Anchors:
    """Anchors of the texts concatenated in ``data``. Each covers the windows that start in ``[firsts, lasts]``."""

    data: bytes
    text_starts: np.ndarray
    owners: np.ndarray
    positions: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray
    fingerprints: np.ndarray

    def take(self, indexer: np.ndarray) -> Anchors:
        field_names = ("owners", "positions", "firsts", "lasts", "fingerprints")
        return replace(
            self, **{name: getattr(self, name)[indexer] for name in field_names}
        )


def find_anchors(texts: pa.Array, window: int) -> Anchors:
    """Find anchors such that every window contained in a single text is covered by exactly one anchor."""
    encoded = to_utf8_bytes(texts)
    anchor_len = anchor_length(window)
    data = b" ".join([*encoded, bytes(window)])
    text_starts = counts_to_offsets([len(text) + 1 for text in encoded])
    n_windows = text_starts[-1]
    words = sliding_uint64_view(data)
    firsts, positions = [], []
    for start in range(0, n_windows, _CHUNK_SIZE):
        minimizers = _min_window_hashes(
            words[start : min(start + _CHUNK_SIZE, n_windows) + window - 8],
            window,
            anchor_len,
        )
        change_indices = run_starts(minimizers)
        firsts.append(change_indices + start)
        positions.append(
            (minimizers[change_indices] & _POSITION_MASK).astype(np.int64) + start
        )
    firsts = np.concatenate(firsts)
    positions = np.concatenate(positions)
    change_indices = run_starts(positions)
    firsts = firsts[change_indices]
    positions = positions[change_indices]

    text_indices = np.searchsorted(text_starts[:-1], positions, "right") - 1
    lasts = (
        np.minimum(
            np.append(firsts[1:], n_windows), text_starts[text_indices + 1] - window
        )
        - 1
    )
    firsts = np.maximum(firsts, text_starts[text_indices])
    fingerprints = hash_ranges(data, positions, positions + anchor_len).view(np.int64)
    return Anchors(
        data, text_starts, text_indices, positions, firsts, lasts, fingerprints
    ).take(firsts <= lasts)


def _min_window_hashes(words: np.ndarray, window: int, anchor_len: int) -> np.ndarray:
    """Return each window's minimum k-gram hash, with its position in the low bits. Ties resolve to the leftmost."""
    hashes, span = words * _MULTIPLIER, 8
    while span < anchor_len:
        hashes = ((hashes[:-span] >> 29) ^ hashes[:-span]) * _MULTIPLIER + hashes[span:]
        span *= 2
    minimizers = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while step := min(span, window - anchor_len + 1 - span):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        span += step
    return minimizers

"""Shingle sets and MinHash signatures, using one-permutation hashing with optimal densification.

Each shingle is hashed only once (Li, Owen and Zhang, 2012): the leading bits select a bin, and each bin keeps its
minimum hash. An empty bin probes the others in its own random order, which is fixed across documents, and copies the
value of the first non-empty bin (Shrivastava, 2017).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa

from fareloom.llm.batches import hash_windows, mix64
from fareloom.llm.words import tokenize_whitespace

N_BINS = 256
_BIN_EDGES = np.arange(N_BINS, dtype=np.uint64) << 56


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents are near-duplicates if the Jaccard similarity of their shingle sets is at least ``min_percent``."""

    shingle_words: int = 5
    min_percent: int = 80

    miss_rate: float = 1e-5
    """Maximum probability that a pair exactly at the threshold shares no band. Far lower for more similar pairs."""

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the threshold must be from 1 to 100 percent"
            )

    @property
    def band_width(self) -> int:
        """The largest LSH band width that satisfies ``miss_rate``. Wider bands produce fewer false positives."""

        def miss_probability(width: int) -> float:
            return (1 - (self.min_percent / 100) ** width) ** (N_BINS // width)

        return max(
            (
                width
                for width in range(1, N_BINS + 1)
                if miss_probability(width) <= self.miss_rate
            ),
            default=1,
        )


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes. A text with too few words forms a single shingle."""
    words = tokenize_whitespace(texts)
    ngram_hashes = hash_windows(words.hashes, shingle_words)
    sets = []
    for start, end in pairwise(words.offsets.tolist()):
        if end - start >= shingle_words:
            hashes = np.sort(ngram_hashes[start : end - shingle_words + 1])
            sets.append(hashes[np.append(True, hashes[1:] != hashes[:-1])])
        else:
            sets.append(hash_windows(words.hashes[start:end], max(1, end - start)))
    return sets


def signature(shingles: np.ndarray) -> np.ndarray:
    """Compute the MinHash signature (minimum hash per bin) of a sorted, non-empty shingle set."""
    bin_starts = np.searchsorted(shingles, _BIN_EDGES)
    non_empty = bin_starts < np.append(bin_starts[1:], len(shingles))
    probe_order, probe_ranks = _build_probe_tables()
    return shingles[
        bin_starts[probe_order[np.arange(N_BINS), probe_ranks[non_empty].min(axis=0)]]
    ]


def band_keys(signatures: np.ndarray, band_width: int) -> np.ndarray:
    """Compute one LSH bucket key per signature and band. Each band uses strided rather than adjacent bins."""
    n_bands = N_BINS // band_width
    keys = np.arange(n_bands, dtype=np.uint64)
    for row in range(band_width):
        keys = mix64(keys + signatures[:, row * n_bands : (row + 1) * n_bands])
    return keys


@cache
def _build_probe_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build each bin's probe order (itself first) and the inverse lookup from [probed bin, probing bin] to attempt."""
    random_keys = mix64(np.arange(1, N_BINS**2 + 1, dtype=np.uint64)).reshape(
        N_BINS, N_BINS
    )
    np.fill_diagonal(random_keys, 0)
    probe_order = np.argsort(random_keys)
    return probe_order, np.ascontiguousarray(np.argsort(probe_order).T, np.uint8)

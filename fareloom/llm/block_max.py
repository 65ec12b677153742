"""Exact top-k cosine search in a block-max inverted index (Ding and Suel, 2011)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from fareloom.llm.batches import counts_to_offsets, ragged_indices

# Cosine similarities are rounded to this many decimals so that floating-point error never breaks a tie.
_DECIMALS = 9


class SparseVectors(NamedTuple):
    """Sparse vectors in CSR layout.

    Vector ``i`` is the slice ``offsets[i]:offsets[i + 1]`` of ``terms`` and ``weights``. Weights must be non-negative.
    """

    offsets: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)


class BlockMaxIndex:
    """Posting lists split into blocks of consecutive examples, with each term's maximum weight per block.

    The maxima give an upper bound on a query's cosine similarity with any example in a block. Blocks are scored in
    descending order of upper bound, and the search stops at the first one that can't reach the current k-th best score.
    """

    def __init__(
        self, examples: SparseVectors, n_terms: int, block_size: int = 64
    ) -> None:
        example_idx, _ = ragged_indices(examples.sizes)
        self.block_size = block_size
        self.n_blocks = -(-len(examples.sizes) // block_size)
        cell_idx = examples.terms * self.n_blocks + example_idx // block_size
        order = np.argsort(cell_idx, kind="stable")
        self.places = (example_idx % block_size).astype(np.int16)[order]
        self.weights = examples.weights[order]
        self.cell_offsets = counts_to_offsets(
            np.bincount(cell_idx, minlength=n_terms * self.n_blocks)
        )
        self.maxima = np.zeros((n_terms, self.n_blocks))
        np.maximum.at(self.maxima.reshape(-1), cell_idx, examples.weights)

    def search(self, queries: SparseVectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and cosine similarities of each query's ``k`` nearest neighbours.

        Results are sorted by descending similarity, with ties broken by lowest index. Examples that share no term
        with the query are excluded. Short results are padded with index -1 and similarity 0.
        """
        nearest = np.full((len(queries.sizes), k), -1)
        cosines = np.zeros((len(queries.sizes), k))
        active = np.flatnonzero(queries.sizes)
        upper_bounds = np.add.reduceat(
            self.maxima[queries.terms] * queries.weights[:, None],
            queries.offsets[active],
        )
        for _ in range(self.n_blocks):
            max_bounds = upper_bounds.max(axis=1)
            can_improve = (max_bounds > 0) & (
                max_bounds + 10.0**-_DECIMALS >= cosines[active, -1]
            )
            active = active[can_improve]
            upper_bounds = upper_bounds[can_improve]
            if not len(active):
                break
            blocks = upper_bounds.argmax(axis=1)
            upper_bounds[np.arange(len(active)), blocks] = 0
            candidates = np.hstack(
                [
                    nearest[active],
                    blocks[:, None] * self.block_size + np.arange(self.block_size),
                ]
            )
            scores = np.hstack(
                [cosines[active], self._score_blocks(queries, active, blocks)]
            )
            top_k = np.lexsort((candidates, -scores))[:, :k]
            nearest[active], cosines[active] = (
                np.take_along_axis(values, top_k, 1) for values in (candidates, scores)
            )
        return nearest, cosines

    def _score_blocks(
        self, queries: SparseVectors, active: np.ndarray, blocks: np.ndarray
    ) -> np.ndarray:
        """Compute the cosine similarity of each active query with every example in its selected block."""
        query_idx, position = ragged_indices(queries.sizes[active])
        entry_idx = queries.offsets[active][query_idx] + position
        cell_idx = queries.terms[entry_idx] * self.n_blocks + blocks[query_idx]
        list_idx, position = ragged_indices(
            self.cell_offsets[cell_idx + 1] - self.cell_offsets[cell_idx]
        )
        posting_idx = self.cell_offsets[cell_idx][list_idx] + position
        products = queries.weights[entry_idx][list_idx] * self.weights[posting_idx]
        pair_idx = query_idx[list_idx] * self.block_size + self.places[posting_idx]
        dot_products = np.bincount(pair_idx, products, len(active) * self.block_size)
        return dot_products.reshape(len(active), self.block_size).round(_DECIMALS)

"""Vectorised Smith-Waterman local alignment for batches of word sequence pairs."""

from __future__ import annotations

import numpy as np

from fareloom.llm.words import Words

MATCH, MISMATCH, GAP = 2, -1, -1


def align_pairs(
    patterns: Words, texts: Words
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Align pattern ``i`` with text ``i``, returning the best score and its start and end word offsets in the text.

    The scoring matrices of all pairs are filled row by row. Each cell packs ``score * row_length + start_column``,
    so a single maximum selects both the score and its start. Horizontal gaps are handled with a cumulative maximum.
    """
    padded_patterns = _pad_sequences(patterns, 0)
    padded_texts = _pad_sequences(texts, 1)
    row_length = padded_texts.shape[1] + 1
    zero_score_row = np.arange(row_length, dtype=np.int64)
    gap_offsets = zero_score_row * row_length * -GAP
    row = np.tile(zero_score_row, (len(padded_texts), 1))
    best = row.copy()
    for words in padded_patterns.T:
        diagonal = row[:, :-1] + np.where(
            padded_texts == words[:, None], MATCH * row_length, MISMATCH * row_length
        )
        row = np.maximum(row + GAP * row_length, zero_score_row)
        np.maximum(row[:, 1:], diagonal, out=row[:, 1:])
        row = np.maximum.accumulate(row + gap_offsets, axis=1) - gap_offsets
        np.maximum(best, row, out=best)
    scores, starts = np.divmod(best.max(axis=1), row_length)
    return scores, starts, best.argmax(axis=1)


def _pad_sequences(words: Words, pad_value: int) -> np.ndarray:
    lengths = np.diff(words.offsets)
    matrix = np.full((words.n_texts, lengths.max()), pad_value, np.uint64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = words.hashes
    return matrix

"""Span-level language identification for mixed-language text.

Each word's script determines its candidate languages, which are scored using the word's character n-grams. The
Viterbi algorithm then finds the best label sequence, applying a penalty for each language switch.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareloom.llm.batches import (
    hash_windows,
    build_list_array,
    map_texts,
    counts_to_offsets,
    ragged_indices,
)
from fareloom.llm.corpus import document_id, text_or_empty
from fareloom.llm.words import N_CLASSES, Words, tokenize_alphabetic
from fareloom.session import checkpoint

UNDETERMINED = "und"

_NGRAM_LENGTHS = (1, 2, 3, 4)
_N_BUCKETS = 2**17
_BATCH_BYTES = 3 * 2**20
_MIN_SCRIPT_SHARE = 0.05
_UNSEEN_SHARE = 0.01

# Cap one word's penalty against a language that uses its script, so a proper name can't force a language switch.
_MAX_EVIDENCE = 6.0
_EXCLUDED_SCORE = -1e4

_COUNTS_SCHEMA = "lang string, counts array<struct<feature: bigint, n: bigint>>"
_LABELS_SCHEMA = "doc_id bigint, lang_pred string, score double, spans array<struct<start: bigint, end: bigint, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]

    log_rates: np.ndarray
    """Log relative frequencies, indexed by language and n-gram bucket."""

    candidates: np.ndarray
    """Boolean mask of each script's candidate languages, indexed by script and language."""

    def score(self, words: Words) -> np.ndarray:
        """Return log-likelihoods indexed by word and language, relative to each word's best language."""
        inverse_idx, unique_idx = _deduplicate_words(words.hashes)
        word_idx, buckets = _hash_char_ngrams(
            words, unique_idx, self.log_rates.shape[1]
        )
        sums = np.column_stack(
            [
                np.bincount(word_idx, rates[buckets], len(unique_idx))
                for rates in self.log_rates
            ]
        )
        is_candidate = self.candidates[words.classes[unique_idx]]
        # A word's n-grams overlap, so its evidence is counted roughly once per n-gram length. Divide to compensate.
        scores = np.where(is_candidate, sums / len(_NGRAM_LENGTHS), -np.inf)
        scores = np.maximum(scores - scores.max(axis=1, keepdims=True), -_MAX_EVIDENCE)
        return np.where(is_candidate, scores, _EXCLUDED_SCORE).astype(np.float32)[
            inverse_idx
        ]


def fit_languages(documents: DataFrame, max_cells: int = 2**22) -> LanguageModel:
    """Fit a model on the full ``text`` of each row with a non-null ``lang``, skipping languages with no letters.

    Counts are aggregated in Spark. Because the model is broadcast, n-grams are hashed into buckets, with the bucket
    count chosen to keep the model within ``max_cells`` values.
    """
    labelled = documents.where(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), text_or_empty()
    )
    batch_counts = map_texts(
        labelled, _count_features, _COUNTS_SCHEMA, _BATCH_BYTES
    ).select("lang", F.inline("counts"))
    counts = checkpoint(
        batch_counts.groupBy("lang", "feature").agg(F.sum("n").alias("n"))
    )
    n_languages = counts.select("lang").distinct().count()
    if n_languages * N_CLASSES > max_cells:
        raise ValueError(
            f"{n_languages} different values of lang don't fit a model of {max_cells} cells"
        )
    n_buckets = min(
        _N_BUCKETS, 2 ** ((max_cells // max(1, n_languages)).bit_length() - 1)
    )
    bucketed_feature = F.when(F.col("feature") < 0, F.col("feature")).otherwise(
        F.col("feature") % n_buckets
    )
    table = (
        counts.groupBy("lang", bucketed_feature.alias("feature"))
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )

    language_idx, languages = pd.factorize(table["lang"].to_pandas(), sort=True)
    totals = np.zeros((n_languages, N_CLASSES + n_buckets))
    totals[language_idx, table["feature"].to_numpy() + N_CLASSES] = table[
        "n"
    ].to_numpy()
    script_freqs, ngram_freqs = (
        part / part.sum(axis=1, keepdims=True)
        for part in np.hsplit(totals, [N_CLASSES])
    )
    candidates = script_freqs.T >= _MIN_SCRIPT_SHARE
    candidates[~candidates.any(axis=1)] = True
    return LanguageModel(
        list(languages),
        np.log(ngram_freqs + _UNSEEN_SHARE / n_buckets).astype(np.float32),
        candidates,
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, switch_penalty: float = 12.0
) -> DataFrame:
    """Identify the languages in each row, using only its full ``text``.

    Returns ``doc_id``, ``lang_pred`` (the language with the most letters, with ties broken by name), ``score`` and
    ``spans`` (``start``, ``end``, ``lang``; code points, end exclusive). The score is the predicted language's fraction
    of the letters, multiplied by its probability given the words assigned to it.

    Null texts and texts without letters are labelled ``und`` with score 0 and no spans, as are all texts if the model
    is empty. For a script that no language uses, every language is a candidate. Duplicate rows and null ids pass
    through, and empty input produces no rows.
    """
    model_broadcast = documents.sparkSession.sparkContext.broadcast(model)
    # Each batch holds one score per word and language, so use smaller batches when there are many languages.
    batch_bytes = 8 * _BATCH_BYTES // max(8, len(model.languages))
    texts = documents.select(document_id(), text_or_empty())
    return map_texts(
        texts,
        lambda batch: _label_batch(batch, model_broadcast.value, switch_penalty),
        _LABELS_SCHEMA,
        batch_bytes,
    )


def viterbi(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Decode multiple word sequences and return each span's first word index and label, in order.

    The forward pass is vectorized across sequences, sorted longest first. Backtracking keeps a label until its score
    is more than ``penalty`` below the best score, where switching from the best label is cheaper.
    """
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
    seq_starts = offsets[order]
    relative_scores = np.empty_like(scores)
    path_scores = np.zeros((len(order), scores.shape[1]), scores.dtype)
    for step, n_active in enumerate(
        np.searchsorted(-lengths[order], -np.arange(lengths.max())).tolist()
    ):
        word_idx = seq_starts[:n_active] + step
        path_scores = np.maximum(path_scores[:n_active], -penalty) + scores.take(
            word_idx, axis=0
        )
        path_scores -= path_scores.max(axis=1, keepdims=True)
        relative_scores[word_idx] = path_scores

    positions = np.arange(len(scores), dtype=np.int32)[:, None]
    last_switch = np.maximum.accumulate(
        np.where(relative_scores < -penalty, positions, -1)
    )
    last_words = offsets[order + 1] - 1
    starts = []
    labels = []
    while len(last_words):
        labels.append(relative_scores[last_words].argmax(axis=1))
        starts.append(np.maximum(last_switch[last_words, labels[-1]] + 1, seq_starts))
        has_more_spans = starts[-1] > seq_starts
        last_words = starts[-1][has_more_spans] - 1
        seq_starts = seq_starts[has_more_spans]
    starts = np.concatenate(starts)
    labels = np.concatenate(labels)
    return np.sort(starts), labels[np.argsort(starts)]


def _label_batch(batch: pa.RecordBatch, model: LanguageModel, penalty: float) -> dict:
    words = tokenize_alphabetic(batch["text"])
    n_rows = batch.num_rows
    if not (model.languages and len(words.starts)):
        return {
            "doc_id": batch["doc_id"],
            "lang_pred": [UNDETERMINED] * n_rows,
            "score": np.zeros(n_rows),
            "spans": [[]] * n_rows,
        }
    scores = model.score(words)
    first_words, labels = viterbi(scores, words.offsets, penalty)
    last_words = np.append(first_words[1:], len(scores)) - 1
    row_idx = words.owners[first_words]

    letter_counts, log_likelihoods = np.zeros((2, n_rows, len(model.languages)))
    np.add.at(
        letter_counts,
        (row_idx, labels),
        np.add.reduceat(words.ends - words.starts, first_words),
    )
    predictions = letter_counts.argmax(axis=1)
    is_predicted = labels == predictions[row_idx]
    np.add.at(
        log_likelihoods,
        row_idx[is_predicted],
        np.add.reduceat(scores, first_words, dtype=np.float64)[is_predicted],
    )
    probability = np.exp(
        log_likelihoods[np.arange(n_rows), predictions]
        - np.logaddexp.reduce(log_likelihoods, axis=1)
    )
    names = pa.array([*model.languages, UNDETERMINED])
    text_starts = words.text_starts[row_idx]
    return {
        "doc_id": batch["doc_id"],
        "lang_pred": names.take(
            np.where(letter_counts.any(axis=1), predictions, len(model.languages))
        ),
        "score": probability
        * letter_counts.max(axis=1)
        / np.maximum(letter_counts.sum(axis=1), 1),
        "spans": build_list_array(
            row_idx,
            n_rows,
            start=words.starts[first_words] - text_starts,
            end=words.ends[last_words] - text_starts,
            lang=names.take(labels),
        ),
    }


def _count_features(batch: pa.RecordBatch) -> dict:
    """Return one row of feature counts per language.

    Non-negative feature ids are n-gram buckets. Negative ids hold the letter count of each script.
    """
    encoded = batch["lang"].dictionary_encode()
    totals = []
    for language_idx in range(len(encoded.dictionary)):
        words = tokenize_alphabetic(
            batch["text"].filter(encoded.indices.to_numpy() == language_idx)
        )
        inverse_idx, unique_idx = _deduplicate_words(words.hashes)
        word_idx, buckets = _hash_char_ngrams(words, unique_idx, _N_BUCKETS)
        script_counts = np.bincount(words.classes, words.ends - words.starts, N_CLASSES)
        counts = np.concatenate(
            [
                script_counts,
                np.bincount(buckets, np.bincount(inverse_idx)[word_idx], _N_BUCKETS),
            ]
        ).astype(np.int64)
        nonzero_idx = np.flatnonzero(counts)
        totals.append(
            (
                np.full(len(nonzero_idx), language_idx),
                nonzero_idx - N_CLASSES,
                counts[nonzero_idx],
            )
        )
    row_idx, features, counts = map(np.concatenate, zip(*totals))
    return {
        "lang": encoded.dictionary,
        "counts": build_list_array(row_idx, len(totals), feature=features, n=counts),
    }


def _deduplicate_words(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's index among the distinct words, and the index of one occurrence of each distinct word."""
    inverse_idx, unique_hashes = pd.factorize(hashes)
    unique_idx = np.empty(len(unique_hashes), np.int64)
    unique_idx[inverse_idx] = np.arange(len(inverse_idx))
    return inverse_idx, unique_idx


def _hash_char_ngrams(
    words: Words, selected_idx: np.ndarray, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the character n-grams of the selected words, padding each word with a space on both sides.

    Returns each n-gram's word position within ``selected_idx`` and its hash bucket.
    """
    lengths = words.ends[selected_idx] - words.starts[selected_idx] + 2
    word_idx, char_idx = ragged_indices(lengths)
    padded = words.symbols[words.starts[selected_idx][word_idx] + char_idx - 1].astype(
        np.uint64
    )
    offsets = counts_to_offsets(lengths)
    padded[offsets[:-1]] = padded[offsets[1:] - 1] = ord(" ")
    remaining_chars = lengths[word_idx] - char_idx
    ngram_starts = [np.flatnonzero(remaining_chars >= n) for n in _NGRAM_LENGTHS]
    hashes = np.concatenate(
        [
            hash_windows(padded, n)[starts]
            for n, starts in zip(_NGRAM_LENGTHS, ngram_starts)
        ]
    )
    return word_idx[np.concatenate(ngram_starts)], hashes.view(np.int64) & (
        n_buckets - 1
    )

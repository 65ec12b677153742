"""k-nearest-neighbour toxicity scoring, with the nearest labelled examples returned as evidence.

Texts are TF-IDF vectors over *terms* (words and word stems) chosen by supervised feature selection. Without that
selection, a text's other words would outweigh a few insults and its neighbours would only match on topic. An extra
term holds the total word count, which separates mostly toxic texts from those with an isolated mention. Neighbours
are found by exact cosine similarity and combined by distance-weighted voting. Platt scaling, fitted on leave-one-out
votes, converts the vote into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareloom.llm.batches import (
    build_list_array,
    map_texts,
    counts_to_offsets,
    ragged_indices,
)
from fareloom.llm.block_max import BlockMaxIndex, SparseVectors
from fareloom.llm.corpus import document_id, text_or_empty
from fareloom.llm.expressions import total
from fareloom.llm.logistic import fit_logistic, logit, sigmoid
from fareloom.llm.minhash import shingle_sets
from fareloom.llm.words import Words, tokenize_alphanumeric
from fareloom.operators.sketches import uniform_sample
from fareloom.schema import DEFAULT_SEED
from fareloom.session import checkpoint, materialize

# Votes are weighted by cosine / (distance + _DISTANCE_SMOOTHING), so an exact match gets a large but finite weight.
_DISTANCE_SMOOTHING = 0.1

# Prefix lengths for language-independent stemming. Feature selection decides which lengths are useful.
_STEM_LETTERS = range(4, 9)

# Minimum odds ratio between toxic and clean examples for a term to be selected.
_MIN_ODDS_RATIO = 5

# The G-test is unreliable for terms that occur in fewer toxic examples than this.
_MIN_TOXIC_EXAMPLES = 3

# Expected number of non-toxic terms that pass the G-test by chance.
_EXPECTED_FALSE_POSITIVES = 0.25


@dataclass(frozen=True)
class Vocabulary:
    hashes: np.ndarray
    idf: np.ndarray

    @property
    def n_terms(self) -> int:
        return len(self.hashes) + 1

    def vectors(self, texts: pa.Array) -> SparseVectors:
        """Return L2-normalised (1 + ln tf) * idf vectors. Non-empty vectors end with an extra word-count term."""
        words = tokenize_alphanumeric(texts)
        text_indices, terms, counts = _term_counts(words, self.hashes)
        matched = np.unique(text_indices)
        ends = np.searchsorted(text_indices, matched, "right")
        text_indices = np.insert(text_indices, ends, matched)
        terms = np.insert(terms, ends, len(self.hashes))
        counts = np.insert(counts, ends, np.diff(words.offsets)[matched])
        weights = (1 + np.log(counts)) * np.append(self.idf, 1)[terms]
        norms = np.sqrt(np.bincount(text_indices, weights**2))
        return SparseVectors(
            np.searchsorted(text_indices, np.arange(len(texts) + 1)),
            terms,
            weights / norms[text_indices],
        )


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: Vocabulary
    index: BlockMaxIndex
    example_ids: np.ndarray
    example_labels: np.ndarray
    k: int

    background: float
    """The toxicity rate of examples with no vocabulary terms. Added to every text's vote as a prior of weight 1."""

    calibration: tuple[float, float] = (0.0, 1.0)

    def vote(self, neighbors: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        """Return the log-odds of the distance-weighted fraction of toxic votes for each text."""
        weights = cosines / (1 - cosines + _DISTANCE_SMOOTHING)
        labels = np.append(self.example_labels, 0)[neighbors]
        return logit(
            ((weights * labels).sum(axis=1) + self.background)
            / (weights.sum(axis=1) + 1)
        )


def fit_toxicity(
    documents_df: DataFrame,
    labels_df: DataFrame,
    k: int = 10,
    max_examples: int = 20_000,
    max_terms: int | None = None,
    min_terms: int = 20,
    seed: int = DEFAULT_SEED,
) -> ToxicityModel:
    """Fit a toxicity model on the documents labelled 0 or 1 in ``labels_df`` (``doc_id``, ``toxic``).

    The model is broadcast, so it uses at most ``max_examples`` labelled rows, sampled uniformly by a hash of the id.
    All statistically significant terms are kept, up to ``max_terms`` if set. If there are too few labels for any term
    to be significant, the top ``min_terms`` are used. Inverse document frequencies are computed over all documents.

    Null labels, null ids and labels without a matching document are ignored. An id is toxic if any of its labels is 1.
    Exact duplicates and most near-duplicates with the same label are deduplicated, so that a heavily duplicated page
    can't bias term selection. With no examples, every text scores 0.5.
    """
    valid_labels_df = labels_df.select(document_id(), F.col("toxic").cast("int")).where(
        "doc_id is not null and toxic in (0, 1)"
    )
    valid_labels_df = valid_labels_df.groupBy("doc_id").agg(
        F.max("toxic").alias("toxic")
    )
    texts_df = documents_df.select(document_id(), text_or_empty())
    labeled_df = texts_df.join(
        F.broadcast(
            uniform_sample(checkpoint(valid_labels_df), "doc_id", max_examples, seed)
        ),
        "doc_id",
    )
    examples_df = materialize(_deduplicate_examples(labeled_df), "examples")
    hashes = _select_terms(examples_df, min_terms, max_terms)
    model = _index_examples(
        examples_df,
        Vocabulary(hashes, _inverse_document_frequencies(texts_df, hashes)),
        k,
    )
    return replace(model, calibration=_calibrate(examples_df, model))


def score_toxicity(documents_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each row independently, using its full ``text``.

    Returns ``doc_id``, ``score`` (the probability of being toxic) and ``evidence``: the ``doc_id``, ``cosine`` and
    ``toxic`` label of the nearest examples, most similar first. A text with no vocabulary terms, such as a null or
    empty one, gets empty evidence and the background score. Duplicate rows and null ids are preserved, and an empty
    input returns no rows.
    """
    broadcast_model = documents_df.sparkSession.sparkContext.broadcast(model)
    schema = "doc_id bigint, score double, evidence array<struct<doc_id: bigint, cosine: double, toxic: int>>"
    return map_texts(
        documents_df.select(document_id(), text_or_empty()),
        lambda batch: _score_batch(batch, broadcast_model.value),
        schema,
    )


def _score_batch(batch: pa.RecordBatch, model: ToxicityModel) -> dict:
    neighbors, cosines = model.index.search(
        model.vocabulary.vectors(batch["text"]), model.k
    )
    intercept, slope = model.calibration
    matches = np.nonzero(cosines)
    ids = model.example_ids[neighbors[matches]]
    labels = model.example_labels[neighbors[matches]]
    return {
        "doc_id": batch["doc_id"],
        "score": sigmoid(intercept + slope * model.vote(neighbors, cosines)),
        "evidence": build_list_array(
            matches[0],
            batch.num_rows,
            doc_id=ids,
            cosine=cosines[matches],
            toxic=labels,
        ),
    }


def _deduplicate_examples(labeled_df: DataFrame) -> DataFrame:
    """Deduplicate by label and minimum shingle hash, keeping the row with the lowest ``doc_id``."""

    def add_min_shingle_hash(batch: pa.RecordBatch) -> dict:
        min_hashes = [
            shingles[:1].tobytes() for shingles in shingle_sets(batch["text"], 4)
        ]
        return {**dict(zip(batch.column_names, batch.columns)), "least": min_hashes}

    hashed_df = map_texts(
        labeled_df,
        add_min_shingle_hash,
        "doc_id bigint, text string, toxic int, least binary",
    )
    first_doc = F.min(F.struct("doc_id", "text")).alias("first")
    return hashed_df.groupBy("least", "toxic").agg(first_doc).select("first.*", "toxic")


def _hash_words_and_stems(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash each distinct word and its stems.

    Returns the distinct-word code of each token, followed by the word code and the hash of each term (a whole word or
    a stem). Terms are sorted by word code.
    """
    token_codes, unique_hashes = pd.factorize(words.hashes)
    token_indices = np.zeros(len(unique_hashes), np.int64)
    token_indices[token_codes] = np.arange(len(token_codes))
    starts = words.starts[token_indices]
    lengths = (words.ends - words.starts)[token_indices]
    word_codes, positions = ragged_indices(1 + np.searchsorted(_STEM_LETTERS, lengths))
    term_lengths = np.where(
        positions, np.take(_STEM_LETTERS, positions - 1), lengths[word_codes]
    )
    return (
        token_codes,
        word_codes,
        replace(
            words, starts=starts[word_codes], ends=starts[word_codes] + term_lengths
        ).hashes,
    )


def _term_counts(
    words: Words, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return text indices, term indices and counts for the terms in ``hashes``, sorted by text and term."""
    token_codes, word_codes, candidate_hashes = _hash_words_and_stems(words)
    terms = pd.Index(hashes).get_indexer(candidate_hashes)
    match_counts = np.bincount(word_codes[terms >= 0], minlength=len(word_codes))
    token_indices, positions = ragged_indices(match_counts[token_codes])
    matched_terms = terms[terms >= 0][
        counts_to_offsets(match_counts)[token_codes[token_indices]] + positions
    ]
    packed_keys, counts = np.unique(
        (words.owners[token_indices] << 32) + matched_terms, return_counts=True
    )
    return packed_keys >> 32, packed_keys & 0xFFFFFFFF, counts


def _select_terms(
    examples_df: DataFrame, min_terms: int, max_terms: int | None
) -> np.ndarray:
    """Select terms strongly associated with toxic examples, using a G-test corrected for multiple comparisons.

    Toxic terms from an underrepresented language may not reach significance alongside a dominant one. The test is
    therefore repeated on the toxic examples not yet covered by a selected term, until it finds no new terms.
    """
    clean_df = examples_df.where("toxic = 0")
    uncovered_df = examples_df.where("toxic = 1")
    n_clean, n_toxic = examples_df.agg(
        F.count_if(F.col("toxic") == 0), F.count_if(F.col("toxic") == 1)
    ).first()
    clean_counts_df = checkpoint(_document_frequencies(clean_df).toDF("term", "clean"))
    toxic_freq = F.col("toxic")
    clean_freq = F.col("clean")
    odds_ratio = (
        (toxic_freq + 0.5)
        * (n_clean - clean_freq + 0.5)
        / (clean_freq + 0.5)
        / (n_toxic - toxic_freq + 0.5)
    )
    # Rarer terms can't reach significance by chance, so they are excluded from the correction (Tarone, 1990).
    n_testable = clean_counts_df.where(clean_freq >= _MIN_TOXIC_EXAMPLES).count()
    critical_value = (
        NormalDist().inv_cdf(_EXPECTED_FALSE_POSITIVES / (n_testable + 1)) ** 2
    )

    selected = np.empty(0, np.uint64)
    while (max_terms is None or len(selected) < max_terms) and (
        n_uncovered := uncovered_df.count()
    ):
        counts_df = (
            _document_frequencies(uncovered_df)
            .toDF("term", "toxic")
            .join(clean_counts_df, "term", "left")
            .fillna(0)
        )
        g_stat = F.round(_g_statistic(toxic_freq, n_uncovered, clean_freq, n_clean), 6)
        ranked_df = counts_df.where(odds_ratio >= _MIN_ODDS_RATIO).orderBy(
            g_stat.desc(), "term"
        )
        significant = _collect_term_hashes(
            ranked_df.where(
                (g_stat >= critical_value) & (toxic_freq >= _MIN_TOXIC_EXAMPLES)
            )
        )
        if not len(significant):
            return (
                selected
                if len(selected)
                else _collect_term_hashes(ranked_df.limit(min_terms))[:max_terms]
            )
        selected = np.append(selected, significant)[:max_terms]
        uncovered_df = checkpoint(_exclude_examples_with_terms(uncovered_df, selected))
    return selected


def _collect_term_hashes(terms_df: DataFrame) -> np.ndarray:
    return terms_df.select("term").toArrow()["term"].to_numpy().view(np.uint64)


def _document_frequencies(examples_df: DataFrame) -> DataFrame:
    """Return each ``term`` with the number ``n`` of examples that contain it."""

    def count_batch(batch: pa.RecordBatch) -> dict:
        words = tokenize_alphanumeric(batch["text"])
        hashes = pd.unique(_hash_words_and_stems(words)[2])
        return {
            "term": hashes.view(np.int64),
            "n": np.bincount(_term_counts(words, hashes)[1]),
        }

    return (
        map_texts(examples_df, count_batch, "term bigint, n bigint", 2**21)
        .groupBy("term")
        .agg(F.sum("n").alias("n"))
    )


def _g_statistic(
    toxic_freq: Column, n_toxic: int, clean_freq: Column, n_clean: int
) -> Column:
    """Compute the G-test statistic from a term's document frequencies in the toxic and clean examples."""

    def sum_xlogx(*counts: Column | int) -> Column:
        return total(
            F.zeroifnull(F.lit(count) * F.log(F.lit(count))) for count in counts
        )

    n_total = n_toxic + n_clean
    cell_terms = sum_xlogx(
        toxic_freq, clean_freq, n_toxic - toxic_freq, n_clean - clean_freq, n_total
    )
    return 2 * (
        cell_terms
        - sum_xlogx(
            toxic_freq + clean_freq, n_total - toxic_freq - clean_freq, n_toxic, n_clean
        )
    )


def _exclude_examples_with_terms(
    examples_df: DataFrame, hashes: np.ndarray
) -> DataFrame:
    def drop_matched_texts(batch: pa.RecordBatch) -> dict:
        matched = _term_counts(tokenize_alphanumeric(batch["text"]), hashes)[0]
        return {
            "text": batch["text"].take(np.setdiff1d(np.arange(batch.num_rows), matched))
        }

    return map_texts(examples_df, drop_matched_texts, "text string")


def _inverse_document_frequencies(
    texts_df: DataFrame, hashes: np.ndarray
) -> np.ndarray:
    def count_batch(batch: pa.RecordBatch) -> dict:
        """Count documents per term. An extra index after the vocabulary holds the total document count."""
        frequencies = np.bincount(
            _term_counts(tokenize_alphanumeric(batch["text"]), hashes)[1],
            minlength=len(hashes),
        )
        return {
            "term": np.arange(len(hashes) + 1),
            "n": np.append(frequencies, batch.num_rows),
        }

    counts = (
        map_texts(texts_df, count_batch, "term bigint, n bigint")
        .groupBy("term")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    frequencies = np.bincount(
        counts["term"].to_numpy(), counts["n"].to_numpy(), len(hashes) + 1
    )
    return 1 + np.log((1 + frequencies[-1]) / (1 + frequencies[:-1]))


def _index_examples(
    examples_df: DataFrame, vocabulary: Vocabulary, k: int
) -> ToxicityModel:
    """Build an uncalibrated model with a block-max index of the examples.

    Sorting by highest-weighted term puts similar examples in the same blocks, which tightens the block bounds.
    """

    def vectorize_batch(batch: pa.RecordBatch) -> dict:
        vectors = vocabulary.vectors(batch["text"])
        text_indices = np.repeat(np.arange(batch.num_rows), vectors.sizes)
        entries = build_list_array(
            text_indices, batch.num_rows, weight=vectors.weights, term=vectors.terms
        )
        return {"doc_id": batch["doc_id"], "toxic": batch["toxic"], "entries": entries}

    schema = (
        "doc_id bigint, toxic int, entries array<struct<weight: double, term: bigint>>"
    )
    table = (
        map_texts(examples_df, vectorize_batch, schema)
        .withColumn("heaviest", F.array_max("entries").term)
        .toArrow()
    )
    unmatched_labels = table.filter(table["heaviest"].is_null())["toxic"].to_numpy()
    table = table.drop_null().sort_by(
        [("heaviest", "ascending"), ("doc_id", "ascending")]
    )
    entries = table["entries"].combine_chunks()
    weights, terms = (field.to_numpy() for field in entries.flatten().flatten())
    vectors = SparseVectors(
        counts_to_offsets(entries.value_lengths().to_numpy()), terms, weights
    )
    index = BlockMaxIndex(vectors, vocabulary.n_terms)
    prior = (unmatched_labels.sum() + 0.5) / (len(unmatched_labels) + 1)
    return ToxicityModel(
        vocabulary,
        index,
        table["doc_id"].to_numpy(),
        table["toxic"].to_numpy(),
        k,
        prior,
    )


def _calibrate(examples_df: DataFrame, model: ToxicityModel) -> tuple[float, float]:
    """Fit Platt scaling on leave-one-out votes and return the intercept and slope."""
    broadcast_model = examples_df.sparkSession.sparkContext.broadcast(model)

    def compute_leave_one_out_votes(batch: pa.RecordBatch) -> dict:
        local_model = broadcast_model.value
        neighbors, cosines = local_model.index.search(
            local_model.vocabulary.vectors(batch["text"]), local_model.k + 1
        )
        neighbor_mask = (
            np.append(local_model.example_ids, 0)[neighbors]
            != batch["doc_id"].to_numpy()[:, None]
        )
        neighbor_mask &= neighbor_mask.cumsum(axis=1) <= local_model.k
        return {
            "vote": local_model.vote(neighbors, cosines * neighbor_mask),
            "toxic": batch["toxic"],
        }

    table = map_texts(
        examples_df, compute_leave_one_out_votes, "vote double, toxic int"
    ).toArrow()
    votes, labels = (
        column.to_numpy()
        for column in table.sort_by(
            [("vote", "ascending"), ("toxic", "ascending")]
        ).columns
    )
    features = np.column_stack([np.ones(len(votes)), votes])
    return tuple(
        fit_logistic(
            features, labels, np.ones(len(votes)), np.array(model.calibration)
        ).tolist()
    )

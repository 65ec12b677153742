import math
import random

import numpy as np
import pyarrow as pa
import pytest

from fareloom.llm import queries
from fareloom.llm.batches import counts_to_offsets
from fareloom.llm.block_max import BlockMaxIndex, SparseVectors
from fareloom.llm.toxicity import fit_toxicity, score_toxicity
from fareloom.sources.tables import create_local_df
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.support import collect_dicts, read_stored_rows, collect_sorted_tuples

# These insults are made up for the test.
INSULTS = ["grulk", "snarf", "blort", "фуфел"]


def labels(spark, rows):
    return create_local_df(
        spark,
        [(*row, "extra") for row in rows],
        "doc_id bigint, toxic int, text string",
    )


def to_sparse_vectors(matrix: np.ndarray) -> SparseVectors:
    return SparseVectors(
        counts_to_offsets((matrix > 0).sum(axis=1)),
        np.nonzero(matrix)[1],
        matrix[matrix > 0],
    )


def random_unit_vectors(seed: int, n: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    matrix = rng.integers(1, 3, (n, 30)) * (rng.random((n, 30)) < 0.06)
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    rng = random.Random(0)
    return [
        (
            n,
            f"{generate_text(n, 150)} {'' if n % 4 else ' '.join(rng.choices(INSULTS, k=2))}",
        )
        for n in range(400)
    ]


@pytest.fixture(scope="module")
def model(spark, corpus):
    label_rows = [(n, int(n % 4 == 0)) for n in range(300)]
    label_rows += [(0, 0), (None, 1), (301, None), (7777, 1), (9000, 0), (9006, 0)]
    return fit_toxicity(
        documents(spark, corpus + make_edge_case_rows()),
        labels(spark, label_rows),
        min_terms=1,
    )


@pytest.mark.parametrize("k", [1, 7, 600])
def test_index_returns_exact_nearest_neighbours(k):
    examples = random_unit_vectors(1, 500)
    query_vectors = random_unit_vectors(2, 200)
    neighbours, cosines = BlockMaxIndex(
        to_sparse_vectors(examples), 30, block_size=16
    ).search(to_sparse_vectors(query_vectors), k)
    for actual, scores, all_scores in zip(
        neighbours, cosines, (query_vectors @ examples.T).round(9)
    ):
        expected = [
            example
            for example in np.argsort(-all_scores, kind="stable")[:k]
            if all_scores[example] > 0
        ]
        assert list(actual) == expected + [-1] * (k - len(expected))
        assert scores[: len(expected)] == pytest.approx(all_scores[expected])


def test_search_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    examples = np.array([[1.0, 0.0]] * 8 + [[0.6, 0.8]] * 80)
    index = BlockMaxIndex(to_sparse_vectors(examples), 2, block_size=8)
    scored_blocks = []
    original_score_blocks = index._score_blocks
    monkeypatch.setattr(
        index,
        "_score_blocks",
        lambda *args: scored_blocks.extend(args[2]) or original_score_blocks(*args),
    )
    index.search(to_sparse_vectors(examples[:1]), 5)
    assert scored_blocks == [0]


def test_scores_unlabelled_texts_with_neighbours_as_evidence(spark, corpus, model):
    for row in collect_dicts(score_toxicity(documents(spark, corpus[300:]), model)):
        if row["doc_id"] % 4:
            assert row["score"] < 0.05 and row["evidence"] == []
        else:
            assert row["score"] > 0.95 and len(row["evidence"]) == 10
            assert all(
                neighbour["doc_id"] < 300 and neighbour["toxic"] == 1
                for neighbour in row["evidence"]
            )


def test_document_frequencies_include_unlabelled_rows(corpus, model):
    *word_and_stem, _ = model.vocabulary.vectors(pa.array(["GRULK!"])).terms
    n_docs = len(corpus) + len(make_edge_case_rows())
    doc_freq = sum("grulk" in text for _, text in corpus)
    assert model.vocabulary.idf[word_and_stem] == pytest.approx(
        [1 + math.log((1 + n_docs) / (1 + doc_freq))] * 2
    )


def test_learns_inflected_insults_in_low_resource_language(spark, corpus):
    inflected = [
        (500 + n, f"{generate_text(n, 60, 'wo gra shi un')} wograq{suffix}")
        for n, suffix in enumerate("aeio")
    ]
    non_toxic = [
        (600 + n, generate_text(-n, 60, "wo gra shi un")) for n in range(1, 21)
    ]
    label_rows = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (500, 1),
        (501, 1),
        (502, 1),
    ]
    label_rows += [(doc_id, 0) for doc_id, _ in non_toxic[1:]]
    fitted_model = fit_toxicity(
        documents(spark, corpus + inflected + non_toxic), labels(spark, label_rows)
    )
    held_out_scores = dict(
        collect_sorted_tuples(
            score_toxicity(
                documents(spark, [inflected[3], non_toxic[0]]), fitted_model
            ),
            "doc_id",
            "score",
        )
    )
    assert held_out_scores[503] > 0.5 > held_out_scores[601]


def test_learns_large_vocabulary_including_low_resource_language(spark):
    # These insults are made up for the test. Each yields six terms: the word and five stems.
    insults = ["".join(random.Random(n).choices("cfghjqwxy", k=10)) for n in range(300)]
    toxic_texts = [" ".join(insults[n % 10 :: 10]) for n in range(300)] + ["фуфел"] * 3
    rows = [
        (n, " ".join(f"{word} {generate_text((n, word), 3)}" for word in text.split()))
        for n, text in enumerate(toxic_texts)
    ]
    rows += [(n, generate_text(n, 120)) for n in range(1000, 1300)]
    fitted_model = fit_toxicity(
        documents(spark, rows), labels(spark, [(n, int(n < 1000)) for n, _ in rows])
    )
    scored_rows = collect_dicts(
        score_toxicity(documents(spark, enumerate([*insults, "фуфел"])), fitted_model)
    )
    assert (
        sum(bool(row["evidence"]) and row["score"] > 0.5 for row in scored_rows) == 301
    )


def test_distinguishes_single_mention_from_repeated_insults(spark):
    rows = [
        (n, f"{generate_text(n, 150)} {'grulk ' * {0: 6, 1: 6, 2: 1}.get(n % 10, 0)}")
        for n in range(330)
    ]
    fitted_model = fit_toxicity(
        documents(spark, rows),
        labels(spark, [(n, int(n % 10 < 2)) for n in range(300)]),
    )
    scores = collect_sorted_tuples(
        score_toxicity(documents(spark, rows[300:]), fitted_model), "doc_id", "score"
    )
    assert all((score >= 0.5) == (doc_id % 10 < 2) for doc_id, score in scores)


def test_scores_edge_case_rows_and_detects_insult_at_end_of_long_text(spark, model):
    rows = [*make_edge_case_rows(), (1, f"{generate_text('book', 50_000)} snarf")]
    scored_rows = collect_dicts(score_toxicity(documents(spark, rows), model))
    assert len(scored_rows) == len(rows) and all(
        0 < row["score"] < 1 for row in scored_rows
    )
    assert [row["doc_id"] for row in scored_rows if row["score"] >= 0.5] == [1]


def test_fit_respects_max_examples_and_max_terms(spark, corpus):
    labels_df = labels(spark, [(n, int(n % 4 == 0)) for n in range(400)])
    capped_model = fit_toxicity(
        documents(spark, corpus), labels_df, max_examples=40, max_terms=3
    )
    assert (
        0 < len(capped_model.example_ids) <= 40
        and len(capped_model.vocabulary.hashes) == 3
    )


def test_empty_tables(spark, model):
    assert score_toxicity(documents(spark, []), model).count() == 0
    untrained_model = fit_toxicity(documents(spark, []), labels(spark, []))
    assert collect_sorted_tuples(
        score_toxicity(documents(spark, [(1, "words")]), untrained_model)
    ) == [(1, 0.5, [])]


def test_held_out_accuracy_and_calibration_on_sample_data(spark, medium_data):
    labels_by_id = {
        row["doc_id"]: row["toxic"] for row in read_stored_rows(medium_data, "labels")
    }
    held_out_rows = [
        row
        for row in collect_dicts(queries.toxicity_scores(spark, medium_data))
        if row["held_out"]
    ]
    scores, y_true = np.array(
        [
            (row["score"], labels_by_id[row["doc_id"]])
            for row in held_out_rows
            if row["doc_id"] in labels_by_id
        ]
    ).T
    assert np.mean((scores >= 0.5) == y_true) >= 0.93
    assert np.mean((scores - y_true) ** 2) < 0.6 * y_true.var()

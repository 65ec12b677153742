import random
from collections import Counter

import numpy as np
import pytest

from fareloom.llm import queries
from fareloom.llm.quality import count_text_features, drop_low_quality, evaluate_quality
from fareloom.llm.robust import MinimumCovarianceDeterminant, chi_square_quantile
from fareloom.sources.tables import create_local_df
from tests.llm.corpora import (
    WORD_PATTERN,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import collect_dicts, read_stored_rows, collect_sorted_tuples

BASE_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_counts(text: str) -> tuple:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_chi_square_quantiles():
    assert [
        chi_square_quantile(0.95, 1),
        chi_square_quantile(0.999, 6),
    ] == pytest.approx([3.841, 22.458], abs=1e-3)


def test_feature_counts_match_reference(spark):
    rng, fragments = random.Random(0), [*"abA   \n\x0b 😀#<", "ab", "\r\n", "&&"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(500)]
    texts += [
        "a a a",
        "a a a a",
        "a b c a b c",
        "x " * 50_000,
        *[row[1] for row in make_edge_case_rows()],
    ]
    counts_df = count_text_features(documents(spark, enumerate(texts)))
    assert collect_sorted_tuples(counts_df, "row_key.doc_id", *BASE_COUNTS) == [
        (doc_id, *reference_counts(text or "")) for doc_id, text in enumerate(texts)
    ]


def test_mcd_estimates_are_robust_to_large_outlier_cluster(spark, like_a_cluster):
    rng = np.random.default_rng(0)
    covariance = np.array([[1, 0.9], [0.9, 1]])
    clean = rng.multivariate_normal([5, -5], covariance, 4000)
    contaminated = rng.multivariate_normal([0, 0], covariance, 2000)
    contaminated[:600] = rng.normal([2.5, -2.5], 0.2, (600, 2))
    rows = [("clean", list(vector)) for vector in clean] + [
        ("tainted", list(vector)) for vector in contaminated
    ]
    vectors_df = create_local_df(
        spark, rows, "stratum string, vector array<double>"
    ).repartition(3)
    estimator = MinimumCovarianceDeterminant(floors=[0.01, 0.01])
    estimates_df = estimator.fit(vectors_df)
    estimates_by_stratum = {row["stratum"]: row for row in collect_dicts(estimates_df)}
    cholesky_factor = np.zeros((2, 2))
    cholesky_factor[np.tril_indices(2)] = estimates_by_stratum["clean"]["factor"]
    assert cholesky_factor @ cholesky_factor.T == pytest.approx(covariance, abs=0.2)
    assert estimates_by_stratum["tainted"]["centre"] == pytest.approx([0, 0], abs=0.15)

    scored_rows = collect_dicts(
        estimator.with_distance(vectors_df.join(estimates_df, "stratum"))
    )
    assert (
        sum(row["distance"] > 25 for row in scored_rows if row["stratum"] == "tainted")
        == 600
    )
    row = next(row for row in scored_rows if row["stratum"] == "clean")
    deviation = np.subtract(row["vector"], row["centre"])
    assert row["distance"] == pytest.approx(
        deviation @ np.linalg.inv(cholesky_factor @ cholesky_factor.T) @ deviation
    )


def test_outlier_detection_is_stratified_by_source(spark):
    def generate_table_text(seed: int) -> str:
        return generate_text(seed, 100).replace(" ", " | ")

    rows = [
        (doc_id, generate_text(doc_id, 60 + doc_id), "en", "web")
        for doc_id in range(100)
    ]
    rows += [
        (doc_id, generate_table_text(doc_id), "en", None) for doc_id in range(100, 160)
    ]
    rows += [
        (200, generate_table_text(200), "en", "web"),
        (201, generate_text(201, 100), "en", None),
        (202, generate_text(202, 100).upper()),
    ]
    rows += [
        (203, generate_table_text(203), "en", "tiny"),
        (204, generate_text(204, 100), "en", "tiny"),
    ]
    rows += [
        (205, generate_text(205, 50), None, None),
        (206, generate_text(206, 49)),
        (207, f"{generate_text(207, 40)} {generate_text(207, 40)}"),
    ]
    rows += [
        (doc_id, generate_table_text(0), "en", "web") for doc_id in range(300, 500)
    ]
    results = collect_dicts(evaluate_quality(documents(spark, rows)))
    assert {row["doc_id"] for row in results if row["base_failed"]} == {206, 207}
    assert {row["doc_id"] for row in results if row["kept"]} == {*range(160), 204, 205}


def test_filters_edge_case_rows_and_preserves_columns(spark):
    docs_df = documents(spark, make_edge_case_rows())
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert [doc_id for (doc_id,) in collect_sorted_tuples(filtered_df, "doc_id")] == [
        None,
        9004,
        9006,
        9006,
        9007,
        9007,
    ]


def test_handles_empty_input(spark):
    assert drop_low_quality(documents(spark, [])).count() == 0


def test_query_agrees_with_quality_labels_on_sample_data(spark, medium_data):
    true_labels = {
        row["doc_id"]: row["quality"] == 1
        for row in read_stored_rows(medium_data, "labels")
    }
    base_passed_rows = [
        row
        for row in collect_dicts(queries.quality_verdicts(spark, medium_data))
        if not row["base_failed"]
    ]
    confusion_matrix = Counter(
        (true_labels[row["doc_id"]], row["kept"])
        for row in base_passed_rows
        if row["doc_id"] in true_labels
    )
    assert confusion_matrix[True, False] <= 0.01 * confusion_matrix[True, True]
    assert confusion_matrix[False, True] <= 0.05 * confusion_matrix[False, False]

from itertools import product

import numpy as np
import pytest

from fareloom.llm import queries
from fareloom.llm.language import fit_languages, identify_languages, viterbi
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.support import collect_dicts, read_stored_rows, collect_sorted_tuples

SYLLABLES = {
    "en": "th er ing an wh ou",
    "de": "sch ung ei ch ü keit",
    "ru": "ст но ва ли пр",
    "zh": "的 一 是 了 我",
}


@pytest.fixture(scope="module")
def training_rows() -> list[tuple]:
    rows = [
        (doc_id, generate_text(doc_id, 300, SYLLABLES[lang]), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 3)
    ]
    return [
        *rows,
        (50, generate_text(0, 99), None),
        (51, None, "fr"),
        (52, "123", "fr"),
    ]


@pytest.fixture(scope="module")
def model(spark, training_rows):
    return fit_languages(documents(spark, training_rows))


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 0, 6, 7, 7, 12, 12])
    penalty = 1.0
    for _ in range(30):
        scores = rng.normal(size=(12, 3))
        starts, labels = viterbi(scores, offsets, penalty)
        decoded_path = np.repeat(labels, np.diff(starts, append=12))
        for start, end in zip(offsets, offsets[1:]):
            paths = np.array(list(product(range(3), repeat=end - start)), int)
            path_scores = scores[np.arange(start, end), paths].sum(axis=1) - penalty * (
                np.diff(paths) != 0
            ).sum(axis=1)
            assert list(decoded_path[start:end]) == list(paths[path_scores.argmax()])


def test_segments_multilingual_text_into_spans(spark, model):
    parts = [
        generate_text("mixed", n, SYLLABLES[lang])
        for lang, n in (("en", 40), ("de", 20), ("ru", 1), ("zh", 10))
    ]
    text = "😀 " + " ".join(parts)
    (row,) = collect_dicts(
        identify_languages(documents(spark, [(1, text, "de")]), model)
    )
    assert [span["lang"] for span in row["spans"]] == ["en", "de", "ru", "zh"]
    assert [text[span["start"] : span["end"]] for span in row["spans"]] == [
        part.rstrip(".") for part in parts
    ]
    assert row["lang_pred"] == "en" and 0.5 < row["score"] < 0.8


def test_switch_penalty_suppresses_single_word_span(spark, model):
    docs_df = documents(
        spark,
        [
            (
                1,
                f"{generate_text(1, 20, SYLLABLES['en'])} schungkeit {generate_text(2, 20, SYLLABLES['en'])}",
            )
        ],
    )
    assert [
        len(collect_dicts(identify_languages(docs_df, model, penalty))[0]["spans"])
        for penalty in (12, 1)
    ] == [1, 3]


def test_handles_edge_case_rows(spark, model):
    rows = [*make_edge_case_rows(), (1, "\u0301\u0301 ½ Ⅷ"), (2, "αβγ")]
    predictions = collect_dicts(identify_languages(documents(spark, rows), model))
    assert model.languages == sorted(SYLLABLES) and len(predictions) == len(rows)
    for row in predictions:
        if row["doc_id"] in (1, 9000, 9001, 9002, 9003):
            assert (row["lang_pred"], row["score"], row["spans"]) == ("und", 0, [])
        else:
            assert row["lang_pred"] in SYLLABLES and 0 < row["score"] <= 1


def test_model_size_respects_max_cells(spark, training_rows):
    small_model = fit_languages(
        documents(spark, training_rows, partitions=1), max_cells=5000
    )
    assert small_model.log_rates.size <= 5000
    predictions_df = identify_languages(
        documents(spark, training_rows[:4]), small_model
    )
    assert collect_sorted_tuples(predictions_df, "doc_id", "lang_pred") == list(
        enumerate(SYLLABLES)
    )


def test_handles_empty_input(spark, model):
    assert identify_languages(documents(spark, []), model).count() == 0
    untrained_predictions_df = identify_languages(
        documents(spark, [(1, "words")]), fit_languages(documents(spark, []))
    )
    assert collect_sorted_tuples(untrained_predictions_df, "lang_pred", "score") == [
        ("und", 0.0)
    ]


def test_held_out_accuracy_on_sample_data(spark, medium_data):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_stored_rows(medium_data, "documents")
    }
    held_out = [
        row
        for row in collect_dicts(queries.document_languages(spark, medium_data))
        if row["held_out"]
    ]
    assert len(held_out) == pytest.approx(len(true_labels) / 4, rel=0.2)
    assert (
        np.mean([row["lang_pred"] == true_labels[row["doc_id"]] for row in held_out])
        >= 0.97
    )

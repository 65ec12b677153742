import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from fareloom.llm import queries, queries_sql
from fareloom.llm.components import connected_components
from fareloom.llm.corpus import read_corpus_table
from fareloom.llm.minhash import SimilarityConfig, band_keys, shingle_sets, signature
from fareloom.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from fareloom.llm.prefix_filter import find_candidate_pairs
from fareloom.sources.tables import create_local_df
from tests.llm.corpora import (
    documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
    run_sql,
)
from tests.support import assert_same_rows, collect_dicts, collect_sorted_tuples

FOUR_WORD_SHINGLES = SimilarityConfig(shingle_words=4)


def make_near_duplicates(n: int) -> list[str]:
    """Generate edited and truncated copies of a page above and below the similarity threshold, omitting the original."""
    rng = random.Random(n)
    page = generate_text("page", 120)
    copies = [
        replace_words(page, rng.sample(range(120), rng.randint(1, 5)), rng.randrange(2))
        for _ in range(n)
    ]
    copies += [
        replace_words(copy, [rng.randrange(120)], "again") for copy in copies[: n // 3]
    ]
    return [" ".join(copy.split()[: rng.randint(105, 130)]) for copy in copies]


@pytest.mark.parametrize("size", [5, 40, 300, 5000])
def test_minhash_estimates_jaccard_and_similar_pairs_share_a_band(size):
    rng = np.random.default_rng(size)
    jaccard_estimates = []
    for _ in range(300):
        union = rng.integers(0, 2**64, size, np.uint64)
        signatures = np.array(
            [signature(np.sort(union)), signature(np.sort(union[: size * 4 // 5]))]
        )
        jaccard_estimates.append(np.mean(signatures[0] == signatures[1]))
        assert np.equal(*band_keys(signatures, SimilarityConfig().band_width)).any()
    assert np.mean(jaccard_estimates) == pytest.approx(0.8, abs=0.01)


def test_shingles_normalize_only_ascii_case_and_whitespace():
    texts = [
        "A b\tC\x0bd\ne",
        "a  b c d e ",
        "a b",
        "a b a b a b a b",
        "",
        "É",
        "é",
        "a\u00a0b",
    ]
    shingles = [set(hashes) for hashes in shingle_sets(pa.array(texts), 4)]
    assert [len(hashes) for hashes in shingles] == [2, 2, 1, 2, 0, 1, 1, 1]
    assert (
        shingles[0] == shingles[1]
        and shingles[5] != shingles[6]
        and shingles[2] != shingles[7]
    )


def test_connected_components_of_chain_and_star_across_partitions(spark):
    edges = (
        [(node, node + 1) for node in range(200)]
        + [(1000, node) for node in range(1001, 1100)]
        + [(-5, -6)]
    )
    nodes_by_component = {}
    for node, component in collect_sorted_tuples(
        connected_components(create_local_df(spark, edges, "a bigint, b bigint"), 40)
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == [
        [-6, -5],
        list(range(201)),
        list(range(1000, 1100)),
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_prefix_filter_finds_all_cross_component_matches_and_ignores_boilerplate(
    spark, like_a_cluster
):
    texts = make_near_duplicates(60) + [
        f"{generate_text('licence', 80)} {generate_text(seed, 30)}"
        for seed in range(40)
    ]
    rows = [(node, min(node, 50), text) for node, text in enumerate(texts[:80])]
    rows += [(node, node, text) for node, text in enumerate(texts[80:], 80)]
    members_df = create_local_df(
        spark, rows, "node bigint, component bigint, text string"
    )
    shingles = [set(hashes) for hashes in shingle_sets(pa.array(texts), 4)]
    cross_component_pairs = [
        (a, b) for a, b in combinations(range(len(rows)), 2) if rows[a][1] != rows[b][1]
    ]
    similar_pairs = {
        (a, b)
        for a, b in cross_component_pairs
        if 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b])
    }
    candidate_pairs = set(
        collect_sorted_tuples(find_candidate_pairs(members_df, FOUR_WORD_SHINGLES))
    )
    assert similar_pairs and similar_pairs <= candidate_pairs <= set(
        cross_component_pairs
    )
    assert len(candidate_pairs) <= 2 * len(similar_pairs) and all(
        b < 80 for _, b in candidate_pairs
    )


def test_clusters_match_all_pairs_reference(spark, like_a_cluster):
    words = generate_text("sliding", 400).split()
    texts = (
        make_near_duplicates(150)
        + [generate_text("copy", 50)] * 90
        + [" ".join(words[i : i + 100]) for i in range(0, 300, 10)]
    )
    texts += [
        "a b c d e f g",
        "a b c d e f g h",
        "p q r s t u",
        "p q r s t u v",
        "Hi there",
        "hi  THERE",
        "",
        "",
        None,
    ]
    ids = random.Random(0).sample(range(-100, 1000), len(texts))
    docs_df = documents(spark, zip(ids, texts))
    actual = collect_dicts(
        find_near_duplicates(docs_df, FOUR_WORD_SHINGLES).drop("row_key")
    )
    assert_same_rows(
        actual, run_sql(queries_sql.NEAR_DUPLICATE_CLASSES, documents=docs_df)
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    page = generate_text("page", 200)
    null_id_page = generate_text("orphan", 200)
    rows = [
        (3, page),
        (2, replace_words(page, [7])),
        (None, page),
        (None, null_id_page),
        (None, replace_words(null_id_page, [9])),
        *make_edge_case_rows(),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [
        doc_id for (doc_id,) in collect_sorted_tuples(deduplicated_df, "doc_id")
    ] == [None, None, 2, *range(9000, 9008), 9007]


def test_tie_break_for_same_id_and_text_is_independent_of_row_order(spark):
    rows = [(1, generate_text(1, 30), "en", source) for source in ("books", "web")]
    rows += [(2, generate_text(2, 30), "en", source) for source in ("web", "books")]
    deduplicated_df = drop_near_duplicates(documents(spark, rows, partitions=1))
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "source") == [
        (1, "books"),
        (2, "books"),
    ]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_query_matches_sql_reference_on_sample_data(spark, small_data):
    expected = run_sql(
        queries_sql.NEAR_DUPLICATE_CLASSES,
        documents=read_corpus_table(spark, small_data, "documents"),
    )
    assert_same_rows(
        collect_dicts(queries.near_duplicate_classes(spark, small_data)), expected
    )

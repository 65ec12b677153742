import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fareloom.llm import queries
from fareloom.llm.alignment import GAP, MATCH, MISMATCH, align_pairs
from fareloom.llm.decontamination import (
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from fareloom.llm.words import tokenize_alphanumeric
from fareloom.sources.tables import create_local_df
from tests.llm.corpora import (
    documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
)
from tests.support import collect_dicts, read_stored_rows, collect_sorted_tuples

ITEM = generate_text("item", 40)
LONG_ITEM = generate_text("long item", 500)


def benchmark(spark, rows: list[tuple]):
    return create_local_df(
        spark,
        [(*row, "extra") for row in rows],
        "item_id bigint, text string, piece string",
    )


def reference_score(pattern: list[str], text: list[str]) -> int:
    best_score, prev_row = 0, [0] * (len(text) + 1)
    for word in pattern:
        row = [0]
        for j, text_word in enumerate(text):
            row.append(
                max(
                    0,
                    prev_row[j] + (MATCH if word == text_word else MISMATCH),
                    prev_row[j + 1] + GAP,
                    row[j] + GAP,
                )
            )
        best_score, prev_row = max(best_score, *row), row
    return best_score


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(*[st.lists(st.sampled_from("abc"), min_size=1, max_size=12)] * 2),
        min_size=1,
        max_size=5,
    )
)
def test_alignment_matches_reference_smith_waterman(pairs):
    patterns, texts = (
        tokenize_alphanumeric(pa.array([" ".join(words) for words in side]))
        for side in zip(*pairs)
    )
    for (pattern, text), score, start, end in zip(pairs, *align_pairs(patterns, texts)):
        assert (
            score
            == reference_score(pattern, text)
            == reference_score(pattern, text[start:end])
        )


def test_finds_exact_edited_and_partial_copies_with_offsets(spark, like_a_cluster):
    words = ITEM.split()
    copies = {
        1: ITEM,
        2: ITEM.upper().replace(" ", " | "),
        3: replace_words(ITEM, range(3, 40, 4)),
        4: " ".join(
            words[:8] + words[10:20] + ["also", "this"] + words[20:31] + words[32:]
        ),
        5: " ".join(words[10:24]),
        6: " ".join(LONG_ITEM.split()[430:]),
        7: " ".join(words[:6]),
        8: " ".join(reversed(words)),
    }
    texts = {
        doc_id: f"😀 {generate_text(doc_id, 40 * doc_id)} {copy} {generate_text(-doc_id, 50)}"
        for doc_id, copy in copies.items()
    }
    texts[9] = f"{generate_text('book', 30_000)} {ITEM}"
    benchmark_df = benchmark(
        spark, [(1, ITEM), (2, LONG_ITEM), (3, generate_text(99, 30))]
    )
    leaks_df = find_leaks(documents(spark, texts.items()), benchmark_df)
    leaks_by_doc = {row["doc_id"]: row for row in collect_dicts(leaks_df)}
    assert {doc_id: row["item_id"] for doc_id, row in leaks_by_doc.items()} == {
        1: 1,
        2: 1,
        3: 1,
        4: 1,
        5: 1,
        6: 2,
        9: 1,
    }
    assert {
        doc_id for doc_id, row in leaks_by_doc.items() if row["similarity"] == 1
    } == {1, 2, 6, 9}
    assert all(
        texts[doc_id][leaks_by_doc[doc_id]["start"] : leaks_by_doc[doc_id]["end"]]
        == ITEM[:-1]
        for doc_id in (1, 9)
    )


@given(st.lists(st.lists(st.sampled_from("abc"), max_size=7), min_size=1, max_size=4))
@settings(deadline=None)
def test_seed_hashes_match_iff_words_match(texts):
    skip_grams = [
        (*text[i : i + 2], text[i + offset])
        for offset in (2, 3)
        for text in texts
        for i in range(len(text) - offset)
    ]
    _, hashes = tokenize_alphanumeric(
        pa.array([" ".join(text) for text in texts])
    ).grams(3, max_skip=1)
    assert (
        len(set(zip(skip_grams, hashes, strict=True)))
        == len(set(skip_grams))
        == len(set(hashes))
    )


def test_skip_grams_find_copies_without_shared_trigrams(spark):
    words = ITEM.split()
    copies = {
        1: replace_words(ITEM, range(2, 40, 3)),
        2: " ".join(word for i, word in enumerate(words) if i % 3 != 2),
        3: " ".join(
            f"{word} indeed" if i % 2 else word for i, word in enumerate(words)
        ),
        4: " ".join(sorted(words)),
    }
    docs_df = documents(
        spark,
        [
            (n, f"{generate_text(n, 100 * n)} {copy} {generate_text(-n, 50)}")
            for n, copy in copies.items()
        ],
    )
    benchmark_df = benchmark(spark, [(1, ITEM)])
    assert collect_sorted_tuples(find_leaks(docs_df, benchmark_df), "doc_id") == [
        (1,),
        (2,),
        (3,),
    ]
    assert find_leaks(docs_df, benchmark_df, LeakSearchConfig(seed_skip=0)).isEmpty()


def test_flags_frequent_item_at_any_offset(spark, like_a_cluster):
    phrase = " ".join(ITEM.split()[:5])
    rows = [
        (doc_id, f"{generate_text(doc_id, doc_id)} {phrase if doc_id % 3 else ITEM}")
        for doc_id in range(420)
    ]
    flagged_df = flag_contaminated(
        documents(spark, rows),
        benchmark(spark, [(1, ITEM)]),
        LeakSearchConfig(rare_passages=5),
    )
    assert collect_sorted_tuples(flagged_df, "doc_id", "contaminated") == [
        (doc_id, doc_id % 3 == 0) for doc_id in range(420)
    ]


def test_finds_edited_and_partial_copies_regardless_of_frequency(spark, like_a_cluster):
    # The benchmark items and their corrupted copies are synthetic.
    item = generate_text("quoted item", 59)
    copies = [
        replace_words(ITEM, range(2, 40, 3)),
        " ".join(item.split()[20:34]),
        " ".join(item.split()[20:25]),
    ]
    rows = [
        (n, f"{generate_text(n, n % 200)} {copies[n % 3]} {generate_text(-n - 1, 20)}")
        for n in range(1500)
    ]
    leaks_df = find_leaks(
        documents(spark, rows), benchmark(spark, [(0, ITEM), (1, item)])
    )
    assert collect_sorted_tuples(leaks_df, "doc_id", "item_id") == [
        (n, n % 3) for n in range(1500) if n % 3 < 2
    ]


def test_combines_rare_and_common_seed_matches(spark):
    # In this synthetic corrupted copy, only the first three and last three words form matching seeds.
    item = generate_text("two seeds", 50)
    copy = replace_words(item, [3, *range(4, 47, 2)])
    rows = [
        (0, copy),
        *[
            (n, f"{generate_text(n, 20)} {' '.join(item.split()[:3])}")
            for n in range(1, 150)
        ],
    ]
    assert collect_sorted_tuples(
        find_leaks(documents(spark, rows), benchmark(spark, [(1, item)])), "doc_id"
    ) == [(0,)]


def test_handles_edge_case_rows_in_documents_and_benchmark(spark):
    rows = [
        (1, ITEM),
        (1, ITEM),
        (None, ITEM),
        (2, "say it very softly now"),
        (3, "yes"),
    ]
    docs_df = documents(spark, rows + make_edge_case_rows())
    benchmark_df = benchmark(
        spark,
        [
            (None, ITEM),
            (None, ITEM),
            (2, None),
            (3, ""),
            (4, "yes"),
            (5, "It very softly."),
        ],
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_tuples(clean_df, "doc_id") == collect_sorted_tuples(
        documents(spark, [(3, "yes"), *make_edge_case_rows()]), "doc_id"
    )


def test_handles_empty_input(spark):
    assert (
        flag_contaminated(documents(spark, []), benchmark(spark, [(1, ITEM)])).count()
        == 0
    )
    assert (
        drop_contaminated(documents(spark, [(1, ITEM)]), benchmark(spark, [])).count()
        == 1
    )


def test_query_matches_substring_search_on_sample_data(spark, medium_data):
    def normalize_text(text: str) -> str:
        return "".join(filter(str.isalpha, text.lower()))

    items = [
        normalize_text(row["text"])
        for row in read_stored_rows(medium_data, "benchmark")
    ]
    texts = {
        row["doc_id"]: normalize_text(row["text"])
        for row in read_stored_rows(medium_data, "documents")
    }
    expected = sorted(
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    )
    assert (
        collect_sorted_tuples(
            queries.benchmark_leaks(spark, medium_data), "doc_id", "contaminated"
        )
        == expected
    )

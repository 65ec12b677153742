import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fareloom.llm import queries
from fareloom.llm.anchors import find_anchors
from fareloom.llm.repeats import decode_utf8, remove_repeated_substrings
from fareloom.llm.suffix_sort import suffix_array
from tests.llm.corpora import (
    documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
)
from tests.support import collect_dicts, read_stored_rows, collect_sorted_tuples


def remove_repeats_brute_force(rows: list[tuple], window: int) -> Counter:
    """Compute each row's ID, byte length, retained bytes and removed ranges by tracking all previously seen windows."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        {row[:2] for row in rows}, key=lambda row: (row[0] is None, row[0])
    ):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removal_mask[start : start + window] = b"x" * window
            seen.add(data[start : start + window])
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[doc_id, text] = (
            doc_id,
            len(data),
            retained_bytes,
            tuple(match.span() for match in re.finditer(b"x+", removal_mask)),
        )
    return Counter(results[row[:2]] for row in rows)


def remove_repeats_with_spark(spark, rows: list[tuple], **options) -> Counter:
    return Counter(
        (
            row["doc_id"],
            row["n_bytes"],
            row["kept"],
            tuple((span["start"], span["end"]) for span in row["removed"]),
        )
        for row in collect_dicts(
            remove_repeated_substrings(documents(spark, rows), **options)
        )
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.tuples(st.integers(0, 23), st.sampled_from([0, 1, 255])), max_size=3
        ),
        min_size=1,
    )
)
def test_deep_shallow_sorting_orders_strings_with_long_common_prefixes(edits):
    matrix = np.ones((len(edits), 24), np.uint8)
    for row, row_edits in zip(matrix, edits):
        for position, byte in row_edits:
            row[position] = byte
    order, lcp = suffix_array(matrix, shallow_depth=8)
    strings = [bytes(row) for row in matrix[order]]
    assert sorted(order) == list(range(len(edits))) and strings == sorted(strings)
    for previous, current, n in zip(strings, strings[1:], lcp[1:]):
        assert previous[:n] == current[:n] and (n == 24 or previous[n] != current[n])


@pytest.mark.parametrize("window", [8, 30, 100])
def test_equal_windows_have_equal_anchors(window):
    texts = [
        generate_text(1, 9000),
        "",
        generate_text(1, 40),
        "ab" * 300,
        "x" * window,
        "x" * (window - 1),
        generate_text(1, 9000)[777:],
    ]
    anchors = find_anchors(pa.array(texts), window)
    anchor_by_window = {}
    n_windows = 0
    runs = zip(anchors.positions, anchors.firsts, anchors.lasts, anchors.fingerprints)
    for position, first, last, fingerprint in runs:
        for start in range(first, last + 1):
            anchor = (position - start, fingerprint)
            assert (
                anchor_by_window.setdefault(
                    anchors.data[start : start + window], anchor
                )
                == anchor
            )
            n_windows += 1
    assert n_windows == sum(max(0, len(text) - window + 1) for text in texts)


def test_removes_repeats_at_length_threshold_within_and_across_documents(
    spark, like_a_cluster
):
    page = generate_text("page", 200)
    passage = generate_text("passage", 60)
    rows = [
        (5, page),
        (2, replace_words(page, [50, 120])),
        (7, page),
        (10, f"<{passage[:100]}>"),
        (11, f"({passage[:99]})"),
        (12, f"[{passage[:100]}]"),
        (13, passage[200:260]),
        (14, passage[260:320]),
        (15, f"{passage} and again {passage}"),
        (16, "ab" * 51),
        (None, page),
        (-1, "ü" + page[300:420]),
        *make_edge_case_rows(),
    ]
    actual = remove_repeats_with_spark(spark, rows)
    assert actual == remove_repeats_brute_force(rows, 100)
    assert {(12, 102, b"[]", ((1, 101),)), (16, 102, b"ab", ((2, 102),))} <= set(actual)


@pytest.mark.parametrize("window", [9, 100])
def test_salting_skewed_anchors_does_not_change_result(spark, like_a_cluster, window):
    rng = random.Random(window)
    boilerplate = generate_text("notice", 25)
    rows = [
        (
            n,
            generate_text(n % 50, 20)
            + boilerplate[: rng.randint(40, 170)]
            + generate_text(n % 7, 20),
        )
        for n in range(150)
    ]
    rows += [
        (200 + n, "".join(rng.choices(["a" * 30, "b", "\x00" * 20], k=40)))
        for n in range(30)
    ]
    rng.shuffle(rows)
    assert remove_repeats_with_spark(
        spark, rows, window=window, group_size=4
    ) == remove_repeats_brute_force(rows, window)


def test_decode_utf8_replaces_split_multibyte_character(spark):
    result_df = remove_repeated_substrings(
        documents(spark, [(1, "abcdefghé"), (2, "abcdefghè!")]), window=8
    )
    assert collect_sorted_tuples(result_df.select("doc_id", decode_utf8("kept"))) == [
        (1, "abcdefghé"),
        (2, "\ufffd!"),
    ]


def test_handles_empty_input(spark):
    assert remove_repeated_substrings(documents(spark, [])).count() == 0


def test_query_matches_brute_force_on_sample_data(spark, small_data):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_stored_rows(small_data, "documents")
    ]
    assert collect_sorted_tuples(
        queries.repeated_substrings(spark, small_data)
    ) == sorted(
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, retained_bytes, spans in remove_repeats_brute_force(
            rows, 100
        )
    )


def test_keeps_only_first_occurrence_when_duplicates_span_batches(
    spark, like_a_cluster
):
    passage = generate_text("passage", 40)
    original_df = documents(spark, [(0, passage)], 1)
    duplicates_df = documents(spark, [(n, passage) for n in range(1, 151)], 3)
    result_df = remove_repeated_substrings(
        duplicates_df.union(original_df), group_size=100
    )
    assert collect_sorted_tuples(result_df, "doc_id", "kept") == [
        (n, b"" if n else passage.encode()) for n in range(151)
    ]

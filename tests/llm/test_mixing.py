from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fareloom.llm import queries
from fareloom.llm.mixing import apply_mix, plan_mix
from tests.llm.corpora import (
    WORD_PATTERN,
    documents,
    largest_task_share,
    make_edge_case_rows,
    generate_text,
)
from tests.support import collect_dicts, read_stored_rows, collect_sorted_tuples


def group_by_source(plan_rows: list[dict]) -> dict[str | None, list[dict]]:
    rows_by_source = defaultdict(list)
    for row in plan_rows:
        rows_by_source[row["source"]].append(row)
    return rows_by_source


def assert_near_targets(plan_rows: list[dict]) -> None:
    for rows in group_by_source(plan_rows).values():
        sizes = [row["size"] for row in rows]
        copies = [row["copies"] for row in rows]
        assert rows[0]["source_size"] == sum(sizes)
        assert (
            abs(sum(row["taken"] for row in rows) - rows[0]["target"])
            <= max(sizes) / 2 + 1e-6
        )
        assert max(copies) <= 3 and max(copies) - min(copies) <= 1


def test_redistributes_excess_budget_until_no_source_exceeds_cap(spark, like_a_cluster):
    counts = {"B": 850, "a": 10, "é": 140, None: 200}
    sources = [source for source, n in counts.items() for _ in range(n)]
    docs_df = documents(
        spark,
        [
            (doc_id, generate_text(doc_id, 10), "en", source)
            for doc_id, source in enumerate(sources)
        ],
    )
    plan_rows = collect_dicts(plan_mix(docs_df, (1, 2, 3)))
    targets = {
        source: rows[0]["target"] for source, rows in group_by_source(plan_rows).items()
    }
    assert targets == pytest.approx({"B": 3750, "a": 300, "é": 4200, None: 3750})
    assert_near_targets(plan_rows)


def test_samples_documents_in_proportion_to_quality(spark):
    docs_df = documents(spark, [(doc_id, "one word more") for doc_id in range(20_000)])
    quality = F.lit([3.0, 1.0, float("nan"), None])[(F.col("doc_id") % 4).cast("int")]
    sampled_df = plan_mix(docs_df, [1], quality, budget=0.03).filter("copies = 1")
    sample_counts = Counter(
        doc_id % 4 for (doc_id,) in collect_sorted_tuples(sampled_df, "doc_id")
    )
    assert sample_counts.total() == 600 and set(sample_counts) == {0, 1}
    assert sample_counts[0] / 600 == pytest.approx(0.75, abs=0.05)


def test_replicates_edge_case_rows_as_planned_and_preserves_columns(spark):
    rows = make_edge_case_rows() + [
        (doc_id, generate_text(doc_id, 50), "en", ("news", None, "spam")[doc_id % 3])
        for doc_id in range(30)
    ]
    docs_df = documents(spark, rows)
    plan_df = plan_mix(docs_df, {"web": 1, "news": 1, None: 0.005}, budget=2.0)
    plan_rows = collect_dicts(plan_df)
    mixed_df = apply_mix(docs_df, plan_df)
    assert len(plan_rows) == len(rows) and mixed_df.columns == docs_df.columns
    assert_near_targets(plan_rows)
    assert {row["copies"] for row in group_by_source(plan_rows)["spam"]} == {0}
    actual_counts = Counter(
        doc_id for (doc_id,) in collect_sorted_tuples(mixed_df, "doc_id")
    )
    assert actual_counts == Counter(
        row["doc_id"] for row in plan_rows for _ in range(row["copies"])
    )


def test_handles_empty_input_and_empty_text(spark):
    assert plan_mix(documents(spark, []), [1]).count() == 0
    assert (
        collect_sorted_tuples(
            plan_mix(documents(spark, [(1, None), (2, "")]), [1]), "target", "taken"
        )
        == [(0.0, 0)] * 2
    )


def test_query_on_sample_data_is_independent_of_partitioning(
    spark, medium_data, request
):
    baseline = collect_sorted_tuples(queries.source_mix(spark, medium_data))
    request.getfixturevalue("like_a_cluster")
    plan_df = queries.source_mix(spark, medium_data)
    plan_rows = collect_dicts(plan_df)
    word_counts = {
        row["doc_id"]: len(WORD_PATTERN.findall(row["text"]))
        for row in read_stored_rows(medium_data, "documents")
    }
    assert (
        collect_sorted_tuples(plan_df) == baseline
        and {row["doc_id"]: row["size"] for row in plan_rows} == word_counts
    )
    assert sum(
        rows[0]["target"] for rows in group_by_source(plan_rows).values()
    ) == pytest.approx(sum(word_counts.values()))
    assert_near_targets(plan_rows)


def test_duplicate_rows_do_not_cause_partition_skew(spark, like_a_cluster):
    plan_df = plan_mix(
        documents(spark, [(1, "four words in all")] * 1600, partitions=8),
        [1],
        budget=1.25,
    )
    assert collect_sorted_tuples(plan_df, "copies") == [(1,)] * 1200 + [(2,)] * 400
    assert largest_task_share(plan_df) < 0.3

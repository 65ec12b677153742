from collections import Counter

import pytest

import corpus_pipeline
from fareloom.llm import robust
from fareloom.llm.corpus import CORPUS_SCHEMAS
from fareloom.operators import keyed
from fareloom.session import materialize
from fareloom.sources.tables import create_local_df
from tests.llm.corpora import (
    documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
)
from tests.support import collect_sorted_tuples


@pytest.fixture(params=["broadcast", "shuffled"])
def any_joins(request, monkeypatch):
    """Run with broadcast and shuffle joins, since decision and estimate tables are too large to broadcast at scale."""
    if request.param == "shuffled":
        request.getfixturevalue("like_a_cluster")
        for module in (keyed, robust):
            monkeypatch.setattr(module, "SMALL_TABLE_ROWS", 0)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path, any_joins):
    item = generate_text("item", 30)
    create_local_df(spark, [(1, item)], CORPUS_SCHEMAS["benchmark"]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    rows = [
        (doc_id, generate_text(doc_id, 200), "en", "web" if doc_id < 50 else "wiki")
        for doc_id in range(60)
    ]
    rows += [
        (100, generate_text(100, 200).replace(" ", "### ")),
        (101, replace_words(generate_text(1, 200), [70])),
        (102, generate_text(2, 200)),
    ]
    rows += [
        (
            103,
            f"{generate_text(103, 100)} {replace_words(item, [15])} {generate_text(104, 70)}",
        ),
        *make_edge_case_rows(),
    ]
    docs_df, ids_by_stage = documents(spark, rows), {}
    input_columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)), name)
        assert docs_df.columns == (
            input_columns if name != "sharding" else [*input_columns, "shard", "slot"]
        )
        ids_by_stage[name] = Counter(
            doc_id for (doc_id,) in collect_sorted_tuples(docs_df, "doc_id")
        )

    assert set(Counter(row[0] for row in rows) - ids_by_stage["quality_rules"]) == {
        100,
        9000,
        9001,
        9002,
        9003,
        9005,
    }
    assert ids_by_stage["quality_rules"] - ids_by_stage["near_dedup"] == Counter(
        [101, 102, 9006]
    )
    assert ids_by_stage["near_dedup"] - ids_by_stage["decontamination"] == Counter(
        [103]
    )
    assert set(ids_by_stage["source_mixing"]) <= set(ids_by_stage["decontamination"])
    assert all(ids_by_stage["source_mixing"][doc_id] == 3 for doc_id in range(50, 60))
    assert ids_by_stage["sharding"] == ids_by_stage["source_mixing"]
    assert (
        len(set(collect_sorted_tuples(docs_df, "shard", "slot")))
        == ids_by_stage["sharding"].total()
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    for name in ("documents", "benchmark"):
        create_local_df(spark, [], CORPUS_SCHEMAS[name]).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

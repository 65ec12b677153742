from bisect import bisect_left
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from fareloom.llm import queries
from fareloom.llm.sharding import HashRing, assign_shards, write_shards
from tests.llm.corpora import documents, largest_task_share, make_edge_case_rows
from tests.support import collect_dicts, read_stored_rows, collect_sorted_tuples

ROWS = [(i, f"text {i}") for i in range(3000)]


def assign_shards_sequentially(
    ring: HashRing, positions: dict[int, int]
) -> dict[int, int]:
    """Return the expected shard for each document ID.

    Keys are processed in ring order. A key whose shard is full probes the next node in the following round.
    """
    node_positions = [position for position, _ in ring.nodes]
    pending = sorted(
        (bisect_left(node_positions, pos) % len(node_positions), pos, doc_id)
        for doc_id, pos in positions.items()
    )
    remaining_capacity = ring.capacities(len(positions))
    shards = {}
    for hops in range(len(node_positions)):
        for node_index, _, doc_id in pending:
            shard = ring.nodes[(node_index + hops) % len(node_positions)][1]
            if remaining_capacity[shard]:
                shards[doc_id] = shard
                remaining_capacity[shard] -= 1
        pending = [key for key in pending if key[2] not in shards]
    return shards


def assert_balanced_and_contiguous(
    assignments: list[tuple], n_shards: int = 16
) -> None:
    shard_sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot) for shard in range(n_shards) for slot in range(shard_sizes[shard])
    ]
    assert (
        max(shard_sizes.values()) - min(shard_sizes[shard] for shard in range(n_shards))
        <= 1
    )


def test_skewed_key_overflows_to_next_shards_on_ring(spark, like_a_cluster):
    docs_df = documents(
        spark, [(doc_id, text if doc_id % 3 else "copy") for doc_id, text in ROWS]
    )
    sharded_df = assign_shards(docs_df)
    positions = dict(
        collect_sorted_tuples(docs_df.select("doc_id", F.xxhash64("text")))
    )
    assert dict(
        collect_sorted_tuples(sharded_df, "doc_id", "shard")
    ) == assign_shards_sequentially(HashRing(), positions)
    assert_balanced_and_contiguous(collect_sorted_tuples(sharded_df, "shard", "slot"))


def test_adding_a_shard_reassigns_few_rows(spark):
    docs_df = documents(spark, ROWS)
    before, after = (
        collect_sorted_tuples(
            assign_shards(docs_df, ring=HashRing(n)), "doc_id", "shard"
        )
        for n in (16, 17)
    )
    assert len(set(after) - set(before)) < 2 * len(ROWS) / 17


def test_slack_keeps_duplicate_texts_in_same_shard_at_distant_slots(spark):
    rows = [(i, f"text {i // 2}") for i in range(2000)]
    assignments = collect_sorted_tuples(
        assign_shards(documents(spark, rows), ring=HashRing(4, slack=0.5)),
        "doc_id",
        "shard",
        "slot",
    )
    assert all(
        a[1] == b[1] and abs(a[2] - b[2]) > 100
        for a, b in zip(assignments[::2], assignments[1::2])
    )


def test_edge_case_rows_keep_columns_and_get_unique_slots(spark):
    docs_df = documents(spark, make_edge_case_rows()).withColumn("shard", F.lit("old"))
    sharded_df = assign_shards(docs_df, ring=HashRing(3))
    assert sharded_df.columns == [*docs_df.columns, "slot"]
    assert collect_sorted_tuples(
        sharded_df.drop("shard", "slot")
    ) == collect_sorted_tuples(docs_df.drop("shard"))
    assert_balanced_and_contiguous(
        collect_sorted_tuples(sharded_df, "shard", "slot"), 3
    )


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(documents(spark, [])).count() == 0
    with pytest.raises(ValueError):
        HashRing(0)


def test_shards_are_written_in_slot_order(spark, tmp_path, like_a_cluster):
    write_shards(
        assign_shards(
            documents(spark, ROWS).select("doc_id", "text"), ring=HashRing(2)
        ),
        str(tmp_path / "out"),
    )
    files = sorted((tmp_path / "out" / "shard=1").glob("*.parquet"))
    assert [
        row["slot"]
        for file in files
        for row in read_stored_rows(file.parent, file.stem)
    ] == list(range(1500))


def test_query_on_sample_data_is_independent_of_partitioning(
    spark, medium_data, request
):
    baseline = collect_sorted_tuples(queries.document_shards(spark, medium_data))
    request.getfixturevalue("like_a_cluster")
    sharded_df = queries.document_shards(spark, medium_data)
    assert collect_sorted_tuples(sharded_df) == baseline
    assert_balanced_and_contiguous(collect_sorted_tuples(sharded_df, "shard", "slot"))
    expected_sizes = {
        row["doc_id"]: len(row["text"].encode()) + 1
        for row in read_stored_rows(medium_data, "documents")
    }
    assert {
        row["doc_id"]: row["size"] for row in collect_dicts(sharded_df)
    } == expected_sizes


def test_query_computes_size_and_checksum_from_sharded_output(
    spark, tmp_path, monkeypatch
):
    def shard_and_append_marker(df, key):
        assert df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        return assign_shards(df, key).withColumn("text", F.concat("text", F.lit("!")))

    monkeypatch.setattr(queries, "assign_shards", shard_and_append_marker)
    documents(spark, [(1, "é"), (2, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    sharded_df = queries.document_shards(spark, str(tmp_path))
    assert sharded_df.columns == [
        "doc_id",
        "size",
        "text_crc32",
        "law",
        "shard",
        "slot",
        "grown_shard",
    ]
    assert collect_sorted_tuples(sharded_df, "doc_id", "size", "text_crc32") == [
        (1, 4, crc32("é!".encode())),
        (2, 1, 0),
    ]


def test_ties_on_key_and_id_are_resolved_independently_of_input_order(spark):
    rows = [(None, "the same text", "en", f"source {i}") for i in range(40)]
    forward_df, reversed_df = (
        assign_shards(documents(spark, ordering, partitions=1))
        for ordering in (rows, rows[::-1])
    )
    assert collect_sorted_tuples(
        forward_df, "source", "shard", "slot"
    ) == collect_sorted_tuples(reversed_df, "source", "shard", "slot")


def test_duplicate_rows_do_not_cause_task_skew(spark, like_a_cluster):
    sharded_df = assign_shards(documents(spark, [(None, None)] * 1600, partitions=8))
    assert collect_sorted_tuples(sharded_df, "shard", "slot") == [
        (shard, slot) for shard in range(16) for slot in range(100)
    ]
    assert largest_task_share(sharded_df) < 0.3

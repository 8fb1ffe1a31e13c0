import hashlib
from collections import Counter

import pytest
from xxhash import xxh64_digest

from escapecast.llm.jobs import shard_documents
from escapecast.llm.sharding import (
    SLOTS,
    assign_shards,
    build_lookup_table,
    make_shard_names,
    write_shards,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import get_physical_plan, collect_sorted_rows, read_table_rows


def test_slots_are_distributed_evenly_or_by_weight():
    slot_counts = Counter(build_lookup_table(make_shard_names(100))).values()
    assert (
        len(slot_counts) == 100
        and sum(slot_counts) == SLOTS
        and max(slot_counts) - min(slot_counts) <= 1
    )
    assert Counter(build_lookup_table({"a": 3, "b": 1, "c": 0}, 101)) == {
        "a": 76,
        "b": 25,
    }


def test_assignment_matches_reference_maglev_hashing(spark):
    preferences, shard_by_slot = {}, {}
    for name in "abc":
        digest = hashlib.sha256(name.encode()).hexdigest()
        preferences[name] = [
            (int(digest[:32], 16) + rank * (int(digest[32:], 16) % 100 + 1)) % 101
            for rank in range(101)
        ]
    for name in ("abc" * 34)[:101]:
        shard_by_slot[
            [slot for slot in preferences[name] if slot not in shard_by_slot][0]
        ] = name
    slots = {
        n: int.from_bytes(xxh64_digest(str(n), seed=42), signed=True) % 101
        for n in range(500)
    }
    sharded_df = assign_shards(
        spark.range(500).toDF("doc_id"), ["c", "a", "b"], slots=101
    )
    assert sorted(sharded_df.collect()) == [
        (n, slot, shard_by_slot[slot]) for n, slot in slots.items()
    ]


def test_adding_a_shard_causes_near_minimal_reassignment():
    before = build_lookup_table(make_shard_names(50))
    after = build_lookup_table(make_shard_names(51)[::-1])
    assert sum(old != new for old, new in zip(before, after)) < 1.5 * SLOTS / 51


@pytest.mark.parametrize(
    ("shards", "slots"),
    [(["a"], 100), ([], 101), (make_shard_names(8), 7), (["a"], 2**31 - 1)],
)
def test_rejects_invalid_lookup_table_arguments(shards, slots):
    with pytest.raises(ValueError):
        build_lookup_table(shards, slots)


def test_edge_case_rows_are_sharded_by_key_without_shuffle_and_round_trip(
    spark, tmp_path
):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "long " * 500_000]),
        (1, ""),
        (None, "a"),
        (None, "b"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    sharded_df = assign_shards(docs, make_shard_names(5))
    assert (
        sharded_df.columns == docs.columns
        and "hashpartitioning" not in get_physical_plan(sharded_df)
    )
    assert collect_sorted_rows(sharded_df.drop("slot", "shard")) == collect_sorted_rows(
        docs.drop("slot", "shard")
    )
    assert len(set(collect_sorted_rows(sharded_df, "doc_id", "shard"))) == len(
        set(collect_sorted_rows(sharded_df, "doc_id"))
    )
    stored_df = write_shards(sharded_df, str(tmp_path / "shards"))
    assert collect_sorted_rows(
        stored_df, *[f"`{name}`" for name in sharded_df.columns]
    ) == collect_sorted_rows(sharded_df)


def test_job_writes_each_document_to_its_assigned_shard(spark, data_dir, tmp_path):
    stored_rows = shard_documents(spark, data_dir, str(tmp_path), 8).collect()
    shard_by_slot = build_lookup_table(make_shard_names(8))
    assert Counter(row.doc_id for row in stored_rows) == Counter(
        row["doc_id"] for row in read_table_rows(data_dir, "documents")
    )
    assert all(row.shard == shard_by_slot[row.slot] for row in stored_rows)
    assert len(list(tmp_path.glob("shards/shard=*"))) == 8
    assert (
        max(Counter(row.shard for row in stored_rows).values())
        < 1.3 * len(stored_rows) / 8
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        write_shards(
            assign_shards(documents(spark, []), ["a"]), str(tmp_path / "shards")
        ).collect()
        == []
    )

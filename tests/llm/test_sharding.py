from collections import Counter

import pytest
from pyspark.sql.functions import lit
from xxhash import xxh64_digest

from faultsift.llm import sharding
from faultsift.llm.queries import SHARDS, document_shards
from faultsift.llm.sharding import (
    TABLE_SLOTS,
    assign_shards,
    assign_slots,
    shard_names,
    write_shards,
)
from tests.helpers import get_physical_plan, collect_rows
from tests.llm.cases import (
    EDGE_CASE_DOCS,
    make_docs_df,
    count_retained_docs,
    row_counts,
)


def test_assigns_slots_round_robin_in_preference_order(monkeypatch):
    preferences = {
        "a": [3, 0, 4, 1, 5, 2, 6],
        "b": [0, 2, 4, 6, 1, 3, 5],
        "c": [3, 4, 5, 6, 0, 1, 2],
    }
    monkeypatch.setattr(
        sharding, "_preferences", lambda shard, slots: iter(preferences[shard])
    )
    assert assign_slots(["c", "a", "b"], 7) == list("babacca")


def test_slots_are_balanced_and_adding_a_shard_reassigns_few():
    before = assign_slots(shard_names(50))
    after = assign_slots(shard_names(51))
    assert set(Counter(before).values()) == {TABLE_SLOTS // 50, TABLE_SLOTS // 50 + 1}
    extra_reassignments = sum(
        old != new != "shard-00050" for old, new in zip(before, after)
    )
    assert extra_reassignments < 0.01 * TABLE_SLOTS


@pytest.mark.parametrize(
    ("shards", "slots"),
    [([], 7), (["a", "a"], 7), (["a"], 9), (list("abc"), 2), (["a"], 2**31 - 1)],
)
def test_rejects_invalid_shards_or_slot_count(shards, slots):
    with pytest.raises(ValueError):
        assign_slots(shards, slots)


def test_assigns_documents_to_shards_with_broadcast_join(spark, corpus, documents):
    sharded_df = document_shards(spark, corpus)
    shard_by_slot = assign_slots(shard_names(SHARDS))
    rows = collect_rows(sharded_df)
    assert Counter(row["text"] for row in rows) == Counter(
        row["text"] for row in documents
    )
    for row in rows:
        digest = xxh64_digest(row["doc_id"].to_bytes(8, "little", signed=True), 42)
        assert row["slot"] == int.from_bytes(digest, "big", signed=True) % TABLE_SLOTS
        assert row["shard"] == shard_by_slot[row["slot"]]
    plan = get_physical_plan(sharded_df)
    assert "BroadcastHashJoin" in plan
    assert not any(
        keyword in plan for keyword in ("hashpartitioning", "Python", "Arrow", "RDD")
    )


def test_preserves_edge_case_rows_and_colocates_equal_keys(spark, tmp_path):
    docs_df = make_docs_df(spark, EDGE_CASE_DOCS).withColumns(
        {"shard": lit(1), "slot": lit("x")}
    )
    sharded_df = assign_shards(
        docs_df, ["east", "west", "it's"], keys=["text"], slots=101
    )
    assert count_retained_docs(sharded_df.drop("slot", "shard")) == Counter(
        EDGE_CASE_DOCS
    )
    assignments = row_counts(sharded_df.select("text", "shard"))
    assert len(assignments) == len({text for _, text in EDGE_CASE_DOCS})

    write_shards(sharded_df.select("text", "shard"), str(tmp_path / "shards"))
    assert row_counts(spark.read.parquet(str(tmp_path / "shards"))) == assignments
    assert collect_rows(assign_shards(docs_df.limit(0), ["east"])) == []

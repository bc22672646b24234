"""Tests that the shard lookup table is balanced and stable, and that row assignments match it."""

from collections import Counter

import pytest

from docketry.llm.queries import SHARDS, read_corpus_table, sharded_documents
from docketry.llm.sharding import (
    ShardTable,
    assign_shards,
    find_rows_to_move,
    write_shards,
)
from tests.llm.samples import get_physical_plan, table

FIVE_SHARD_TABLE = ShardTable.of_equal_shards(5, slots=1009)


def test_shards_claim_preferred_free_slots_round_robin(monkeypatch):
    preferences = {
        "a": [3, 0, 4, 1, 5, 2, 6],
        "b": [0, 2, 4, 6, 1, 3, 5],
        "c": [3, 4, 5, 6, 0, 1, 2],
    }
    monkeypatch.setattr(
        ShardTable, "_preferences", lambda _, name: iter(preferences[name])
    )
    assert "".join(ShardTable({"c": 1, "a": 1, "b": 1}, slots=7).owners()) == "babacca"


def test_slots_are_allocated_by_weight():
    assert set(Counter(FIVE_SHARD_TABLE.owners()).values()) == {201, 202}
    assert Counter(ShardTable({"big": 3, "small": 1}, 401).owners()) == {
        "big": 301,
        "small": 100,
    }


@pytest.mark.parametrize(
    ("weights", "slots"),
    [({"a": 1}, 1000), ({"a": 1}, 2**31 - 1), ({}, 7), ({"a": 0}, 7), ({"a": 8}, 7)],
)
def test_rejects_invalid_shard_table(weights, slots):
    with pytest.raises(ValueError):
        ShardTable(weights, slots)


def test_adding_shard_causes_near_minimal_data_movement(spark):
    sharded_df = assign_shards(spark.range(6000), FIVE_SHARD_TABLE, "id")
    moved_rows = find_rows_to_move(
        sharded_df, ShardTable.of_equal_shards(6, slots=1009), "id"
    ).collect()
    target_counts = Counter(row.shard for row in moved_rows)
    assert 900 < target_counts["shard-00005"] < 1100
    assert len(moved_rows) < 1.15 * target_counts["shard-00005"]


def test_assigns_edge_case_rows_without_shuffle_or_python_udf(spark):
    rows = [
        (1, "", "x"),
        (1, "", "x"),
        (None, None),
        (None, "b", "y"),
        (-5, "z" * 10**6, "z"),
    ]
    docs = table(
        spark, "doc_id long, text string, Shard string, slot int, owner int", rows
    )
    sharded_df = assign_shards(docs, FIVE_SHARD_TABLE)
    assert sharded_df.columns == ["doc_id", "text", "owner", "slot", "shard"]
    assert "BroadcastHashJoin" in get_physical_plan(sharded_df)
    assert not any(
        node in get_physical_plan(sharded_df)
        for node in ("Exchange hash", "Python", "ExistingRDD")
    )
    actual = sharded_df.collect()
    owners = FIVE_SHARD_TABLE.owners()
    assert [row[:2] for row in actual] == [row[:2] for row in rows]
    assert all(row.shard == owners[row.slot] for row in actual)
    assert (actual[0].slot, actual[2].slot) == (actual[1].slot, actual[3].slot)


def test_hot_key_is_written_by_multiple_tasks(spark, configure, tmp_path):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k")
    skewed_df = spark.range(0, 9000, 1, 6).selectExpr(
        "IF(id % 3 = 0, 0, id) doc_id", "uuid() text"
    )
    files = write_shards(
        assign_shards(skewed_df, FIVE_SHARD_TABLE), str(tmp_path / "shards")
    ).collect()
    assert sum(file.n_rows for file in files) == 9000
    assert {file.shard for file in files} == set(FIVE_SHARD_TABLE.weights)
    assert max(file.n_rows for file in files) < 3000


def test_empty_input_writes_no_files(spark, tmp_path):
    sharded_df = assign_shards(table(spark, "doc_id long"), FIVE_SHARD_TABLE)
    assert write_shards(sharded_df, str(tmp_path / "shards")).collect() == []


def test_sharding_preserves_all_documents(spark, small_tables):
    docs = read_corpus_table(spark, small_tables, "documents").collect()
    actual = sharded_documents(spark, small_tables).collect()
    owners = ShardTable.of_equal_shards(SHARDS).owners()
    assert sorted(row[:-2] for row in actual) == sorted(map(tuple, docs))
    assert all(row.shard == owners[row.slot] for row in actual)

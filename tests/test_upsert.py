"""Tests for the conditional upsert operator and merges into stored tables."""

import re

import duckdb
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException, UnsupportedOperationException

from docketry.operators.upsert import MergeRule, Update, upsert, writing_rows
from docketry.plans.merging import ROW_CHANGE_TYPES, merge, merge_and_account
from docketry.schemas import INT, TEXT, TableSpec
from docketry.sources.table import Table
from docketry.warehouse import Warehouse
from tests.rows import (
    frame,
    nulls_first,
    get_physical_plan,
    collect_sorted_rows,
    write_parquet,
)
from tests.stopping import stopped_at

ITEMS = TableSpec(
    "items", {"id": TEXT, "version": INT, "born": INT, "shelf": INT}, ("shelf",)
)
RULE = MergeRule.replacing(
    ITEMS.columns, ["id"], version="version", insert_only=["born"]
)
TWO_UPDATE_RULE = MergeRule(
    ["id"], [*RULE.updates, Update("offered.born < 1", {"born": "-1"})]
)


@pytest.mark.parametrize(
    ("stored", "offered", "action"),
    [
        (5, 4, "keep"),
        (5, 5, "keep"),
        (5, 6, "update"),
        (5, None, "keep"),
        (None, 1, "update"),
        (None, None, "keep"),
    ],
)
def test_upsert_updates_only_when_source_version_is_newer(
    spark, stored, offered, action
):
    target_row = ("a", stored, 1, 1)
    source_row = ("a", offered, 2, 2)
    merged_df = upsert(
        frame(spark, ITEMS, [target_row]), frame(spark, ITEMS, [source_row]), RULE
    )
    assert collect_sorted_rows(merged_df) == [
        (*(("a", offered, 1, 2) if action == "update" else target_row), action)
    ]


def test_upsert_inserts_unmatched_source_rows_and_keeps_target_rows(spark):
    target_df = frame(spark, ITEMS, [("old", 1, 1, 1), (None, 1, 1, 1)])
    source_df = frame(
        spark, ITEMS, [("new", None, 2, 2), (None, 9, 2, 2), (None, 9, 2, 2)]
    )
    assert collect_sorted_rows(upsert(target_df, source_df, RULE), "id", "action") == [
        (None, "insert"),
        (None, "insert"),
        (None, "keep"),
        ("new", "insert"),
        ("old", "keep"),
    ]


def test_changed_rows_include_previous_values(spark):
    target_df = frame(spark, ITEMS, [("a", 1, 1, 7), ("b", 5, 1, 7)])
    source_df = frame(spark, ITEMS, [("a", 2, 2, 8), ("b", 2, 2, 8), ("c", 2, 2, 8)])
    changes_df = writing_rows(target_df, source_df, RULE, previous=["shelf"])
    assert collect_sorted_rows(changes_df, "id", "is_insert", "old_shelf") == [
        ("a", False, 7),
        ("c", True, None),
    ]


_NULLABLE_SMALL_INTS = st.none() | st.integers(0, 2)
_ITEM = st.tuples(
    st.none() | st.sampled_from("abcdefg"),
    _NULLABLE_SMALL_INTS,
    _NULLABLE_SMALL_INTS,
    _NULLABLE_SMALL_INTS,
)


@pytest.mark.parametrize("rule", [RULE, TWO_UPDATE_RULE])
@given(
    st.lists(_ITEM, min_size=8),
    st.lists(_ITEM, min_size=5, unique_by=lambda row: row[0]),
)
def test_upsert_matches_duckdb_merge(spark, rule, target_rows, source_rows):
    connection = duckdb.connect()
    for table_name, rows in (("items", target_rows), ("batch", source_rows)):
        connection.sql(f"CREATE TABLE {table_name} ({ITEMS.schema.toDDL()})")
        connection.executemany(f"INSERT INTO {table_name} VALUES (?, ?, ?, ?)", rows)
    connection.sql(rule.statement("items", "batch", ITEMS.columns))
    merged_df = upsert(
        frame(spark, ITEMS, target_rows), frame(spark, ITEMS, source_rows), rule
    )
    expected = sorted(connection.sql("FROM items").fetchall(), key=nulls_first)
    assert collect_sorted_rows(merged_df, *ITEMS.columns) == expected


def test_merge_statement_resolves_in_spark_but_is_unsupported_on_parquet(
    spark, tmp_path
):
    items_df = frame(spark, ITEMS, [("a", 1, 1, 1)])
    items_df.write.saveAsTable("plain_items", path=str(tmp_path / "items"))
    with pytest.raises(UnsupportedOperationException, match="MERGE INTO"):
        spark.sql(
            RULE.statement("plain_items", "{batch}", ITEMS.columns), batch=items_df
        )


TARGET_ROWS = [
    ("stays", 1, 0, 1),
    ("moves", 1, 0, 2),
    ("changes", 1, 0, 3),
    ("beside", 1, 0, 3),
]
SOURCE_ROWS = [
    ("stays", 1, 9, 5),
    ("moves", 2, 9, None),
    ("changes", 2, 9, 3),
    ("new", 1, 9, 1),
]
MERGED_ROWS = [
    ("beside", 1, 0, 3),
    ("changes", 2, 0, 3),
    ("moves", 2, 0, None),
    ("new", 1, 9, 1),
    ("stays", 1, 0, 1),
]


@pytest.fixture
def items(spark, warehouse):
    merge(warehouse.table(ITEMS), frame(spark, ITEMS, TARGET_ROWS), RULE)
    return warehouse.table(ITEMS)


@pytest.mark.parametrize("broadcast_keys", [0, 100])
def test_only_partitions_with_updates_are_rewritten(
    spark, items, monkeypatch, broadcast_keys
):
    monkeypatch.setattr("docketry.operators.lookup.BROADCAST_KEYS", broadcast_keys)
    files_before = set(items.read().inputFiles())
    untouched_files = set(items.read([(1,)]).inputFiles())
    change_counts_df = merge_and_account(
        items, frame(spark, ITEMS, SOURCE_ROWS), RULE
    ).select("shelf", *ROW_CHANGE_TYPES)
    assert collect_sorted_rows(items.read()) == MERGED_ROWS
    assert files_before & set(items.read().inputFiles()) == untouched_files
    assert items.read([(2,)]).isEmpty()
    assert collect_sorted_rows(change_counts_df) == [
        (None, 0, 0, 1, 0),
        (1, 1, 0, 0, 0),
        (2, 0, 0, 0, 1),
        (3, 0, 1, 0, 0),
    ]


@pytest.mark.parametrize("just_after", [False, True])
def test_interrupted_merge_does_not_lose_or_duplicate_rows(
    spark, warehouse, items, just_after
):
    source_df = frame(spark, ITEMS, SOURCE_ROWS)
    with stopped_at(ITEMS.name, just_after=just_after):
        merge(items, source_df, RULE)
    assert collect_sorted_rows(warehouse.read(ITEMS)) == (
        MERGED_ROWS if just_after else sorted(TARGET_ROWS)
    )
    merge(warehouse.table(ITEMS), source_df, RULE)
    assert collect_sorted_rows(warehouse.read(ITEMS)) == MERGED_ROWS


@pytest.mark.parametrize("merger", [merge, merge_and_account])
def test_merge_fails_on_duplicate_source_key(spark, warehouse, items, merger):
    with pytest.raises(SparkRuntimeException, match="have the key {stays}"):
        merger(items, frame(spark, ITEMS, [*SOURCE_ROWS, SOURCE_ROWS[0]]), RULE)
    assert collect_sorted_rows(warehouse.read(ITEMS)) == sorted(TARGET_ROWS)


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("partition_by", [(), ("shelf",)])
def test_merge_checks_version_per_row_for_duplicate_target_keys(
    spark, warehouse, partition_by
):
    table = warehouse.table(TableSpec("items", ITEMS.types, partition_by))
    table.overwrite(
        frame(spark, ITEMS, [("a", 1, 1, 1), ("a", 2, 2, 2), ("a", 9, 3, 2)])
    )
    merge(table, frame(spark, ITEMS, [("a", 5, 0, 7)]), RULE)
    assert collect_sorted_rows(table.read()) == [
        ("a", 5, 1, 7),
        ("a", 5, 2, 7),
        ("a", 9, 3, 2),
    ]


@given(
    st.lists(_ITEM, min_size=8),
    st.lists(_ITEM, min_size=4, unique_by=lambda row: row[0]),
    st.sampled_from([(), ("shelf",)]),
)
def test_merge_matches_upsert_with_null_and_duplicate_keys(
    spark, target, source, partition_by
):
    target = frame(spark, ITEMS, target)
    source = frame(
        spark, ITEMS, [*source, (None, 1, 1, 1), (None, 1, 1, 1), (None, 2, 2, None)]
    )
    table = Warehouse.trial(spark, "").table(
        TableSpec("items", ITEMS.types, partition_by)
    )
    table.overwrite(target)
    merge(table, source, TWO_UPDATE_RULE)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        upsert(target, source, TWO_UPDATE_RULE), *ITEMS.columns
    )


def test_merge_does_not_shuffle_unchanged_rows_of_adopted_table_by_key(
    spark, warehouse, tmp_path, monkeypatch
):
    plans, original_write = [], Table._write

    def capture_plan_and_write(table, rows):
        plans.append(get_physical_plan(rows))
        return original_write(table, rows)

    monkeypatch.setattr(Table, "_write", capture_plan_and_write)
    table = warehouse.table(ITEMS)
    table.adopt(write_parquet(tmp_path / "old.parquet", ITEMS, TARGET_ROWS))
    merge(table, frame(spark, ITEMS, SOURCE_ROWS), RULE)
    assert collect_sorted_rows(table.read()) == MERGED_ROWS
    unchanged_rows_plan = re.search(r"Union(.*?)FileScan", plans[0], re.DOTALL)[1]
    assert "LeftAnti" in unchanged_rows_plan and "Exchange" not in unchanged_rows_plan


def test_noop_merge_only_records_progress(spark, items):
    files_before = items.read().inputFiles()
    merge(items, frame(spark, ITEMS, TARGET_ROWS), RULE, {"batch": 2})
    assert (items.read().inputFiles(), items.unused_folders()) == (files_before, [])
    assert items.progress == {"batch": 2}

"""Tests for table storage: atomic writes, compaction, catalog views and scratch space."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from docketry.plans.compaction import compact, summarize_partitions
from docketry.schemas import CURATED, INT, LONG, TableSpec
from docketry.scratch import checkpointed, get_shared_folder, staged, stored
from docketry.warehouse import Warehouse
from tests.rows import (
    LOAD_TIMESTAMPS,
    STORED_AT,
    curated_case,
    frame,
    get_physical_plan,
    collect_sorted_rows,
    write_parquet,
)
from tests.stopping import stopped_at

ITEMS = TableSpec("items", {"id": LONG, "shelf": INT}, ("shelf",))
ROWS = [(1, None), (2, 7), (3, 8)]


@pytest.fixture
def items(spark, warehouse):
    table = warehouse.table(ITEMS)
    table.overwrite(frame(spark, ITEMS, ROWS))
    return table


def test_create_if_absent_creates_empty_table(warehouse):
    assert not warehouse.table(ITEMS).exists
    warehouse.table(ITEMS).create_if_absent()
    assert warehouse.table(ITEMS).exists
    assert (warehouse.read(ITEMS).schema, warehouse.read(ITEMS).count()) == (
        ITEMS.schema,
        0,
    )


def test_table_can_be_overwritten_from_itself(warehouse, items):
    original_df = items.read()
    items.overwrite(original_df.selectExpr("id", "shelf + 1 AS shelf"))
    assert collect_sorted_rows(warehouse.read(ITEMS)) == [(1, None), (2, 8), (3, 9)]
    assert (
        collect_sorted_rows(original_df)
        == collect_sorted_rows(warehouse.table(ITEMS, version=1).read())
        == ROWS
    )


def test_filters_prune_partitions(items):
    assert "PartitionFilters: [isnotnull(shelf" in get_physical_plan(
        items.read().where("shelf = 7")
    )


def test_rows_and_progress_commit_atomically(spark, warehouse, items):
    with stopped_at(ITEMS.name):
        items.append(frame(spark, ITEMS, [(4, 7)]), {"load": 1})
    assert (
        collect_sorted_rows(warehouse.read(ITEMS)),
        warehouse.table(ITEMS).progress,
    ) == (ROWS, {})
    items.append(frame(spark, ITEMS, [(4, 7)]), {"load": 1})
    assert (warehouse.read(ITEMS).count(), warehouse.table(ITEMS).progress) == (
        4,
        {"load": 1},
    )


def test_stale_writer_is_rejected_after_concurrent_commit(spark, warehouse, items):
    warehouse.table(ITEMS).append(frame(spark, ITEMS, [(4, 7)]))
    with pytest.raises(FileExistsError):
        items.overwrite(frame(spark, ITEMS, []))
    assert warehouse.read(ITEMS).count() == 4


def test_unused_folders_contain_exactly_the_unreferenced_files(spark, warehouse, items):
    items.overwrite(items.read())
    items.replace([(7,)], frame(spark, ITEMS, [(2, 8)]))
    unused_files = {
        file.resolve()
        for f in items.unused_folders()
        for file in Path(f).rglob("*.parquet")
    }
    all_files = {file.resolve() for file in Path(items.data.path).rglob("*.parquet")}
    assert {f"file://{file}" for file in all_files - unused_files} == set(
        items.read().inputFiles()
    )


def test_adopted_files_are_never_modified(spark, warehouse, tmp_path):
    source_path = Path(write_parquet(tmp_path / "items.parquet", ITEMS, ROWS))
    original_bytes = source_path.read_bytes()
    table = warehouse.table(ITEMS)
    table.adopt(str(source_path))
    with pytest.raises(ValueError, match="as a whole"):
        table.append(frame(spark, ITEMS, [(4, 7)]))
    table.overwrite(table.read().where("id > 1"))
    assert (collect_sorted_rows(table.read()), source_path.read_bytes()) == (
        ROWS[1:],
        original_bytes,
    )


def test_trial_does_not_modify_source_warehouse(spark, warehouse, items):
    trial = Warehouse.trial(spark, warehouse.folder.path, ITEMS)
    trial.table(ITEMS).append(frame(spark, ITEMS, [(4, 7)]))
    assert (trial.read(ITEMS).count(), collect_sorted_rows(warehouse.read(ITEMS))) == (
        4,
        ROWS,
    )


def test_compaction_merges_small_files_and_splits_large_partitions(
    spark, warehouse, items
):
    items.replace(
        (), spark.range(10, 910, numPartitions=9).selectExpr("id", "7 AS shelf")
    )
    items.append(frame(spark, ITEMS, [(4, None)]))
    original_rows = collect_sorted_rows(items.read())
    untouched_files = items.read([(8,)]).inputFiles()
    with stopped_at(ITEMS.name):
        compact(items)
    assert collect_sorted_rows(warehouse.read(ITEMS)) == original_rows

    assert compact(items, small_rows=200, target_rows=400) == 2
    assert items.file_counts() == {(None,): 1, (7,): 3, (8,): 1}
    assert (collect_sorted_rows(items.read()), items.read([(8,)]).inputFiles()) == (
        original_rows,
        untouched_files,
    )
    assert compact(items, small_rows=200, target_rows=400) == 0


def test_published_catalog_view_reflects_table_changes(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "Ann's tables"), schema="shelves")
    table = warehouse.table(ITEMS)
    operations = (
        table.create_if_absent,
        lambda: table.overwrite(frame(spark, ITEMS, ROWS)),
        lambda: table.replace([(7,)], frame(spark, ITEMS, [(2, None)])),
    )
    for operation in operations:
        operation()
        warehouse.publish(ITEMS)
        assert spark.table("shelves.items").dtypes == table.read().dtypes
        assert collect_sorted_rows(
            spark.sql("SELECT * FROM shelves.items")
        ) == collect_sorted_rows(table.read())


def test_scratch_data_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert checkpointed(spark.range(3)).count() == 3
    assert str(checkpoint_dir) in spark.sparkContext.getCheckpointDir()
    with staged(spark.range(3)) as staged_df:
        staging_dir = Path(staged_df.inputFiles()[0].removeprefix("file://")).parent
        assert staging_dir.parent == checkpoint_dir
    assert not staging_dir.exists()


@pytest.mark.parametrize("keep", [checkpointed, stored])
def test_materialized_results_survive_executor_loss(spark, keep):
    nondeterministic_df = spark.range(100).selectExpr(
        "reflect('java.util.UUID', 'randomUUID') AS value"
    )
    materialized_df = keep(nondeterministic_df.repartition(3, "value"))
    original_rows = collect_sorted_rows(materialized_df)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert collect_sorted_rows(materialized_df) == original_rows


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_compaction_changes_only_file_counts_in_partition_summary(spark, warehouse):
    table = warehouse.table(CURATED)
    for case in (curated_case("B"), curated_case("A", modified_ts=LOAD_TIMESTAMPS[0])):
        table.append(frame(spark, CURATED, [case]))
    table.append(frame(spark, CURATED, [curated_case("C", charge_date=None)]))
    undated = (None, None, 1, "C", "C", STORED_AT)
    january = (2024, 1, 2, "A", "B", LOAD_TIMESTAMPS[0])
    assert collect_sorted_rows(summarize_partitions(table)) == [
        (*undated, 1),
        (*january, 2),
    ]
    compact(table)
    assert collect_sorted_rows(summarize_partitions(table)) == [
        (*undated, 1),
        (*january, 1),
    ]

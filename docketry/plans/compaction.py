"""Compact the small files left by repeated loads into fewer, larger files."""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.schemas import TableSpec
from docketry.session import run_concurrently
from docketry.sources.table import Partition, Table, build_partition_predicate
from docketry.warehouse import Warehouse

SMALL_FILE_ROWS = 100_000
TARGET_FILE_ROWS = 2_000_000


def compact(
    table: Table,
    *,
    small_rows: int = SMALL_FILE_ROWS,
    target_rows: int = TARGET_FILE_ROWS,
) -> int:
    """Compact partitions averaging under ``small_rows`` rows per file and return their count.

    Each new file holds up to about ``target_rows`` rows. The data is unchanged, other partitions
    are skipped, and readers see the old files until the new ones are fully written.
    """
    file_counts = table.file_counts()
    multi_file_partitions = {
        partition for partition, count in file_counts.items() if count > 1
    }
    if not multi_file_partitions:
        return 0
    row_counts = (
        table.read(multi_file_partitions)
        .groupBy(*table.layout.partition_by)
        .count()
        .collect()
    )
    target_file_counts = {
        tuple(partition): max(math.ceil(row_count / target_rows), 1)
        for *partition, row_count in row_counts
        if row_count < small_rows * file_counts[tuple(partition)]
    }
    if target_file_counts:
        table.replace(
            target_file_counts, _repartition_for_compaction(table, target_file_counts)
        )
    return len(target_file_counts)


def compact_tables(warehouse: Warehouse, *specs: TableSpec) -> None:
    """Compact multiple tables concurrently."""
    run_concurrently(
        warehouse.spark, *(partial(compact, warehouse.table(spec)) for spec in specs)
    )


def summarize_partitions(table: Table) -> DataFrame:
    """Return each partition's row count, case ID range, latest ``modified_ts`` and file count."""
    partition_cols = table.layout.partition_by
    file_stats_df = (
        table.read()
        .groupBy(*partition_cols, F.input_file_name())
        .agg(
            F.count("*").alias("row_count"),
            F.min("case_id").alias("least_case_id"),
            F.max("case_id").alias("greatest_case_id"),
            F.max("modified_ts").alias("newest_modified_ts"),
        )
    )
    return file_stats_df.groupBy(*partition_cols).agg(
        F.sum("row_count").alias("row_count"),
        F.min("least_case_id").alias("least_case_id"),
        F.max("greatest_case_id").alias("greatest_case_id"),
        F.max("newest_modified_ts").alias("newest_modified_ts"),
        F.count("*").alias("file_count"),
    )


def _repartition_for_compaction(
    table: Table, target_file_counts: Mapping[Partition, int]
) -> DataFrame:
    """Repartition rows so that each table partition produces at most its target file count."""
    when_clauses = " ".join(
        f"WHEN {build_partition_predicate(table.layout, [partition])} THEN {count}"
        for partition, count in target_file_counts.items()
        if count > 1
    )
    # Hash the source file and row index so that file assignment is even and stable across retries.
    position_hash = "xxhash64(_metadata.file_name, _metadata.row_index)"
    file_index = (
        f"pmod({position_hash}, CASE {when_clauses} ELSE 1 END)"
        if when_clauses
        else "0"
    )
    # A partition's output files get consecutive task IDs, so no two of them share a task.
    num_tasks = sum(target_file_counts.values())
    first_task_id = F.pmod(
        F.hash(F.struct(*table.layout.partition_by)), F.lit(num_tasks)
    )
    task_id = (first_task_id + F.expr(file_index)).cast("int")
    df = table.read_to_rewrite(target_file_counts).withColumn("task", task_id)
    return df.repartitionById(num_tasks, "task")

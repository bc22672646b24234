"""Upsert and replace table rows with minimal shuffling and rewriting.

A key can move between partitions, so matching scans all partitions but reads only the required
columns. Only partitions containing a changed row are rewritten; inserts into other partitions are
appended as new files. If there are few enough changes for :func:`prefilter_by_keys`, unaffected
rows in the rewritten partitions are copied without being shuffled by key.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from docketry.operators.lookup import (
    estimated_bytes,
    lookup,
    prefilter_by_keys,
    filter_by_keys,
)
from docketry.operators.skew import find_hot_keys
from docketry.operators.upsert import MergeRule, upsert, writing_rows
from docketry.scratch import checkpointed, staged
from docketry.sources.table import Partition, Progress, Table

# Table progress entry naming a key column that may contain duplicates.
DUPLICATE_KEY = "repeated_key"

# Below this average size, compact files during the rewrite to avoid writing them a second time.
SMALL_FILE_BYTES = 2 * 1024 * 1024
# If the next merge rewrites the files anyway, compaction is only worth the shuffle below this size.
TINY_FILE_BYTES = 128 * 1024

ROW_CHANGE_TYPES = ("inserted", "updated_in_place", "moved_in", "moved_out")


@dataclass(frozen=True)
class MergeHints:
    """Optimization hints that reduce shuffling without affecting the merge result.

    Attributes:
        offered_count: Source row count. Set it if the source is cheap to reread and much smaller
            than the target, so that unmatched target rows are filtered out before the shuffle.
        more_follow: Another merge follows immediately, so defer small-file compaction to it.
    """

    offered_count: int | None = None
    more_follow: bool = False


NO_HINTS = MergeHints()


def merge(
    table: Table,
    offered: DataFrame,
    rule: MergeRule,
    progress: Progress | None = None,
    hints: MergeHints = NO_HINTS,
) -> None:
    """Upsert the source rows in ``offered`` using ``rule``, or overwrite the table if empty."""
    if table.is_empty:
        table.overwrite(offered, progress)
        return
    with pending_merge(table, offered, rule, hints) as pending:
        pending.write(pending.offered_rows(), progress)


@dataclass(frozen=True)
class PendingMerge:
    """A merge whose changes have been computed by :func:`writing_rows` but not yet written."""

    table: Table
    rule: MergeRule
    writing: DataFrame
    offered_columns: Sequence[str]
    hints: MergeHints

    @cached_property
    def _counts(self) -> list[Row]:
        """Pending change counts, grouped by ``is_insert`` and the target row's partition."""
        old_partition_cols = [f"old_{name}" for name in self.table.layout.partition_by]
        return self.writing.groupBy("is_insert", *old_partition_cols).count().collect()

    def offered_rows(self) -> DataFrame:
        """Return the source rows that result in an insert or update."""
        inserts, updates = (
            self.writing.where(condition).select(*self.offered_columns)
            for condition in ("is_insert", "NOT is_insert")
        )
        # Deduplicate updates: a source row appears once for each target row with the same key.
        return inserts.union(updates.distinct())

    def among(self, rows: DataFrame) -> DataFrame:
        """Filter ``rows`` to the changed keys. Use when the source had only a subset of columns."""
        key_count = sum(count for *_, count in self._counts)
        return filter_by_keys(rows, self.writing.select(*self.rule.keys), key_count)

    def write(self, changes: DataFrame, progress: Progress | None = None) -> None:
        """Upsert the full rows in ``changes``. No files are written if no changes are pending."""
        if not self._counts:
            self.table.record(progress)
            return
        update_counts = {
            tuple(partition): count
            for is_insert, *partition, count in self._counts
            if not is_insert
        }
        updated_keys = self.writing.where("NOT is_insert").select(*self.rule.keys)
        rewrite = _PartitionRewrite(self.table, update_counts, self.hints.more_follow)
        affected, unaffected = prefilter_by_keys(
            rewrite.rows, updated_keys, sum(update_counts.values())
        )
        rewrite.finish(
            unaffected, upsert(affected, changes, self.rule).drop("action"), progress
        )


@contextmanager
def pending_merge(
    table: Table, offered: DataFrame, rule: MergeRule, hints: MergeHints = NO_HINTS
) -> Iterator[PendingMerge]:
    """Stage the inserts and updates. ``offered`` needs only the key and merge condition columns."""
    target = table.read_to_rewrite()
    if DUPLICATE_KEY in table.progress:
        rule = replace(rule, hot=find_hot_keys(target, table.progress[DUPLICATE_KEY]))
    if hints.offered_count is not None:
        # Cast to the target types: keys are compared by hash, and hashes depend on the data type.
        source_keys = offered.select(
            *(F.col(key).cast(target.schema[key].dataType) for key in rule.keys)
        )
        target, _ = prefilter_by_keys(target, source_keys, hints.offered_count)
    with staged(
        writing_rows(target, offered, rule, table.layout.partition_by)
    ) as changes:
        yield PendingMerge(table, rule, changes, offered.columns, hints)


def replace_rows_by_key(
    table: Table, key: Column, keys: DataFrame, rows: DataFrame | None = None
) -> None:
    """Delete rows whose ``key`` is in ``keys`` and insert ``rows`` in a single write."""
    keys = keys.toDF("swapped_key")

    def prefilter(target: DataFrame) -> tuple[DataFrame, DataFrame]:
        return prefilter_by_keys(target.withColumn("swapped_key", key), keys)

    rows_to_delete = lookup(prefilter(table.read())[0], keys, keys.columns, "left_semi")
    partition_counts = (
        rows_to_delete.groupBy(*table.layout.partition_by)
        .count()
        .where("count > 0")
        .collect()
    )
    if not partition_counts and (rows is None or rows.isEmpty()):
        return
    rewrite = _PartitionRewrite(
        table, {tuple(partition) for *partition, _ in partition_counts}
    )
    candidates, unaffected = prefilter(rewrite.rows)
    rows_to_write = lookup(candidates, keys, keys.columns, "left_anti")
    if rows is not None:
        rows_to_write = rows_to_write.unionByName(rows, allowMissingColumns=True)
    rewrite.finish(unaffected, rows_to_write)


class _PartitionRewrite:
    """Rewrite selected partitions. Adopted files are unpartitioned, so all must be rewritten."""

    def __init__(
        self,
        table: Table,
        partitions: Collection[Partition],
        defer_compaction: bool = False,
    ):
        self.table = table
        files_per_partition = table.file_counts()
        needs_partitioning = table.is_adopted and bool(table.layout.partition_by)
        self.partitions = files_per_partition if needs_partitioning else partitions
        self.rows = table.read_to_rewrite(self.partitions)
        file_count = sum(
            files_per_partition[partition] for partition in self.partitions
        )
        min_file_bytes = TINY_FILE_BYTES if defer_compaction else SMALL_FILE_BYTES
        self.repacks = (
            needs_partitioning
            or estimated_bytes(self.rows) < min_file_bytes * file_count
        )

    def finish(
        self,
        unaffected: DataFrame,
        changed: DataFrame,
        progress: Progress | None = None,
    ) -> None:
        if self.repacks:
            rows = self.table.balanced(unaffected.unionByName(changed))
        else:
            rows = unaffected.unionByName(self.table.balanced(changed))
        self.table.replace(self.partitions, rows, progress)


def merge_and_account(table: Table, offered: DataFrame, rule: MergeRule) -> DataFrame:
    """Merge and return per-partition row counts: before, after and by ``ROW_CHANGE_TYPES``."""
    partition_cols = table.layout.partition_by
    counts_before = (
        table.read().groupBy(*partition_cols).agg(F.count("*").alias("rows_before"))
    )
    with pending_merge(table, offered, rule) as pending:
        change_counts = checkpointed(
            _count_partition_changes(pending.writing, partition_cols)
        )
        pending.write(pending.offered_rows())
    counts_after = (
        table.read().groupBy(*partition_cols).agg(F.count("*").alias("rows_after"))
    )
    count_cols = ("rows_before", *ROW_CHANGE_TYPES, "rows_after")
    return (
        counts_before.unionByName(change_counts, allowMissingColumns=True)
        .unionByName(counts_after, allowMissingColumns=True)
        .groupBy(*partition_cols)
        .agg(*(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_cols))
        .withColumn("is_touched", F.greatest(*ROW_CHANGE_TYPES) > 0)
    )


def _count_partition_changes(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    same_partition = (
        " AND ".join(f"{name} <=> old_{name}" for name in columns) or "true"
    )
    change_type = f"CASE WHEN is_insert THEN 'inserted' WHEN {same_partition} THEN 'updated_in_place' END"
    incoming = changes.selectExpr(
        *columns, f"coalesce({change_type}, 'moved_in') AS flow"
    )
    outgoing = changes.where(f"NOT is_insert AND NOT ({same_partition})").selectExpr(
        *(f"old_{name}" for name in columns), "'moved_out'"
    )
    count_exprs = [
        F.expr(f"count_if(flow = '{name}') AS {name}") for name in ROW_CHANGE_TYPES
    ]
    return incoming.union(outgoing).groupBy(*columns).agg(*count_exprs)

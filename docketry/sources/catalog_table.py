"""A standard catalog table, created and read by other tools, used as a sink for docketry's jobs.

The table is only accessed by name and written through Spark's built-in inserts. New data is fully
computed before the table is modified, but unlike a warehouse table, writes are not atomic: Spark
replaces partitions one at a time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.schemas import TableSpec
from docketry.scratch import staging_folder
from docketry.sources.table import Partition, Progress, build_partition_predicate


class CatalogTable:
    """The subset of the :class:`~docketry.sources.table.Table` API used by curated and star jobs.

    Columns may be in any order, and extra columns are preserved on rewrite. Job progress is not
    persisted, so this class is not suitable for replays or streaming.
    """

    is_adopted = False
    version = 0

    def __init__(self, spark: SparkSession, name: str, layout: TableSpec):
        self.spark = spark
        self.name = name
        self.layout = layout

    @property
    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    @property
    def is_empty(self) -> bool:
        return self.read().isEmpty()

    @property
    def progress(self) -> Progress:
        return {}

    def record(self, progress: Progress | None) -> None:
        """No-op: catalog tables do not store job progress."""

    def file_counts(self) -> Counter[Partition]:
        files = (
            self.read()
            .select(*self.layout.partition_by, F.input_file_name())
            .distinct()
        )
        counts = files.groupBy(*self.layout.partition_by).count().collect()
        return +Counter({tuple(partition): count for *partition, count in counts})

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        return self.read_to_rewrite(partitions).select(*self.layout.columns)

    def read_to_rewrite(
        self, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        if not self.exists:
            return self.spark.range(0).select().to(self.layout.schema)
        df = self.spark.table(self.name)
        return (
            df
            if partitions is None
            else df.where(build_partition_predicate(self.layout, partitions))
        )

    def create_if_absent(self) -> None:
        """Create the table and its catalog schema if they do not exist."""
        if self.exists:
            return
        if schema_name := self.name.rpartition(".")[0]:
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema_name}")
        self.read().write.saveAsTable(
            self.name, partitionBy=list(self.layout.partition_by)
        )

    def balanced(self, df: DataFrame) -> DataFrame:
        """Return ``df`` unchanged, since every write is already rebalanced on insert."""
        return df

    def overwrite(self, df: DataFrame, progress: Progress | None = None) -> None:
        self.replace(self.file_counts(), df, progress)

    def append(self, df: DataFrame, progress: Progress | None = None) -> None:
        self.replace((), df, progress)

    def replace(
        self,
        partitions: Collection[Partition],
        df: DataFrame,
        progress: Progress | None = None,
    ) -> None:
        """Replace the rows in ``partitions`` with ``df``, which may be derived from this table."""
        self.create_if_absent()
        df = df.to(self.spark.table(self.name).schema)
        columns = self.spark.catalog.listColumns(self.name)
        partition_cols = tuple(column.name for column in columns if column.isPartition)
        if not partitions:
            df.hint("rebalance", *partition_cols).write.insertInto(self.name)
            return
        # The overwrite mode is session-scoped; use a new session to avoid affecting other jobs.
        write_session = self.spark.newSession()
        is_dynamic = bool(partition_cols) and partition_cols == self.layout.partition_by
        mode = "dynamic" if is_dynamic else "static"
        write_session.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
        replace_predicate = build_partition_predicate(self.layout, partitions)
        retained_df = self.read_to_rewrite().where(f"({replace_predicate}) IS NOT TRUE")
        with staging_folder(self.spark) as staging:
            df.write.parquet(staging.path, mode="append")
            written_partitions = set(partitions)
            if is_dynamic:
                staged_df = self.spark.read.schema(df.schema).parquet(staging.path)
                written_partitions = set(
                    map(tuple, staged_df.select(*partition_cols).distinct().collect())
                )
                retained_df = retained_df.where(
                    build_partition_predicate(self.layout, written_partitions)
                )
            retained_df.write.parquet(staging.path, mode="append")
            output_df = write_session.read.schema(df.schema).parquet(staging.path)
            output_df.hint("rebalance", *partition_cols).write.insertInto(
                self.name, overwrite=True
            )
        for stale_partition in set(partitions) - written_partitions:
            self._drop(stale_partition)
        self.spark.catalog.refreshTable(self.name)

    def _drop(self, partition: Partition) -> None:
        """Drop a stale partition; dynamic overwrite skips partitions that receive no rows."""
        values = zip(self.layout.partition_by, partition, strict=True)
        partition_spec = ", ".join(
            f"{name} = {'NULL' if value is None else value}" for name, value in values
        )
        self.spark.sql(
            f"ALTER TABLE {self.name} DROP IF EXISTS PARTITION ({partition_spec})"
        )

"""A Parquet sink with atomic commits.

Spark cannot replace a plain Parquet table atomically, and dynamic partition overwrite leaves a
stale partition in place when it receives no rows. Each write therefore goes to a new folder and
becomes visible only once a small snapshot file references it::

    <table>/data/write=<id>/charge_year=2024/charge_month=5/part-....parquet
    <table>/snapshots/0000000007.json

A run that stops before committing leaves the table unchanged. Files are never modified or deleted,
so a DataFrame stays valid across later commits, and a lost task can always be recomputed.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections import Counter
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame

from docketry.schemas import TableSpec
from docketry.sources.folder import Folder

# Integer partition column values; () for an unpartitioned table.
Partition = tuple[int | None, ...]
Progress = Mapping[str, Any]

_NULL_VALUE = "__HIVE_DEFAULT_PARTITION__"
# High enough that table partitions rarely share a bucket; AQE then coalesces or splits buckets.
_WRITE_BUCKETS = 1024


@dataclass(frozen=True)
class WriteEntry:
    """Metadata for one write folder.

    ``files`` maps each live partition folder to its file count. ``replaced`` lists the partition
    folders superseded by later writes.
    """

    name: str
    files: dict[str, int]
    replaced: list[str] = field(default_factory=list)

    @property
    def partitions(self) -> dict[Partition, int]:
        return {_parse_partition(folder): count for folder, count in self.files.items()}

    def keeping(self, partitions: Collection[Partition]) -> WriteEntry:
        files = {
            name: count
            for name, count in self.files.items()
            if _parse_partition(name) in partitions
        }
        return WriteEntry(
            self.name, files, sorted({*self.replaced, *self.files}.difference(files))
        )


@dataclass(frozen=True)
class Snapshot:
    """The state of a table at one version. Version 0 means the table does not exist yet."""

    version: int = 0
    writes: list[WriteEntry] = field(default_factory=list)
    adopted: str | None = None
    progress: dict[str, Any] = field(default_factory=dict)


class Table:
    """A table opened at its latest snapshot or at an earlier ``version``.

    Writes accept a ``progress`` mapping that is committed atomically with the data. Jobs use it to
    track which loads or micro-batches the table contains. If another writer has committed since
    the table was opened, a write raises ``FileExistsError`` and has no effect.
    """

    def __init__(self, folder: Folder, layout: TableSpec, version: int | None = None):
        self.spark = folder.spark
        self.layout = layout
        self.data = folder / "data"
        self._snapshots = folder / "snapshots"
        self.snapshot = self._open(version)

    @property
    def version(self) -> int:
        return self.snapshot.version

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def is_empty(self) -> bool:
        """Whether the table has no files."""
        return not self.file_counts()

    @property
    def progress(self) -> Progress:
        return self.snapshot.progress

    @property
    def is_adopted(self) -> bool:
        """Whether the table still uses adopted files, which do not support partition overwrites."""
        return self.snapshot.adopted is not None

    def file_counts(self) -> Counter[Partition]:
        """Return the file count per partition. Adopted data counts as one file in ``()``."""
        counts = Counter({(): 1} if self.is_adopted else {})
        for write in self.snapshot.writes:
            counts.update(write.partitions)
        return counts

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the table or the given partitions; a missing table yields an empty DataFrame."""
        return self._read(self.layout, partitions)

    def read_to_rewrite(
        self, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but include the layout's passthrough columns."""
        return self._read(self.layout.as_stored, partitions)

    def _read(
        self, layout: TableSpec, partitions: Collection[Partition] | None
    ) -> DataFrame:
        selected_partitions = self.file_counts() if partitions is None else partitions
        paths = (
            [self.snapshot.adopted]
            if self.is_adopted and () in selected_partitions
            else []
        )
        for write in self.snapshot.writes:
            pruned, folder = write.keeping(selected_partitions), self.data / write.name
            paths += (
                [(folder / f).path for f in pruned.files]
                if pruned.replaced
                else [folder.path]
            )
        if not paths:
            return self.spark.range(0).select().to(layout.schema)
        reader = self.spark.read.schema(layout.schema)
        if layout.partition_by and not self.is_adopted:
            reader = reader.option("basePath", self.data.path)
        return reader.parquet(*paths).selectExpr(*layout.columns)

    def adopt(self, parquet_path: str) -> None:
        """Initialize the table from existing Parquet files, which are never copied or modified."""
        if self.exists:
            raise FileExistsError(f"The table {self.layout.name} exists already")
        self._point_at([], Folder(self.spark, parquet_path).qualified_path())

    def create_if_absent(self) -> None:
        if not self.exists:
            self._point_at([])

    def record(self, progress: Progress | None) -> None:
        """Commit job progress without changing any data."""
        if progress:
            self._point_at(self.snapshot.writes, self.snapshot.adopted, progress)

    def overwrite(self, df: DataFrame, progress: Progress | None = None) -> None:
        """Replace all rows with ``df``, which may be derived from this table."""
        self.replace(self.file_counts(), self.balanced(df), progress)

    def append(self, df: DataFrame, progress: Progress | None = None) -> None:
        """Append ``df`` as new files."""
        self.replace((), self.balanced(df), progress)

    def replace(
        self,
        partitions: Collection[Partition],
        df: DataFrame,
        progress: Progress | None = None,
    ) -> None:
        """Replace ``partitions`` with ``df``, which is written without repartitioning."""
        retained_partitions = set(self.file_counts()).difference(partitions)
        adopted_path = self.snapshot.adopted if () in retained_partitions else None
        if adopted_path and self.layout.partition_by:
            raise ValueError(
                f"The adopted {self.layout.name} can only be overwritten as a whole"
            )
        writes = [
            *(write.keeping(retained_partitions) for write in self.snapshot.writes),
            self._write(df),
        ]
        self._point_at(
            [write for write in writes if write.files], adopted_path, progress
        )

    def balanced(self, df: DataFrame) -> DataFrame:
        """Rebalance so a small partition produces one file and a large one is split across tasks."""
        partition_cols = self.layout.partition_by
        return (
            df.hint("rebalance", _WRITE_BUCKETS, *partition_cols)
            if partition_cols
            else df
        )

    def unused_folders(self) -> list[str]:
        """List the data folders this snapshot does not use, for a retention job to delete.

        The list includes in-progress writes and folders that readers of older snapshots may need.
        """
        live_writes = {write.name: write for write in self.snapshot.writes}
        unused = [
            name for name in self.data.names("write=*") if name not in live_writes
        ]
        unused += [
            f"{name}/{folder}"
            for name, write in live_writes.items()
            for folder in write.replaced
        ]
        return [(self.data / name).path for name in unused]

    def _write(self, df: DataFrame) -> WriteEntry:
        name = f"write=w{uuid.uuid4().hex}"
        path = (self.data / name).path
        writer = df.to(self.layout.as_stored.schema).write
        writer.parquet(path, partitionBy=list(self.layout.partition_by))
        files = self.spark.read.schema(self.layout.schema).parquet(path).inputFiles()
        file_counts = Counter(
            posixpath.dirname(file.rpartition(f"/{name}/")[2]) for file in files
        )
        return WriteEntry(name, dict(file_counts))

    def _open(self, version: int | None) -> Snapshot:
        name = (
            f"{version:010d}.json"
            if version
            else self._snapshots.last_name("[0-9]*.json")
        )
        if name is None or version == 0:
            return Snapshot()
        metadata = json.loads(self._snapshots.read_text(name))
        return Snapshot(
            **{
                **metadata,
                "writes": [WriteEntry(**write) for write in metadata["writes"]],
            }
        )

    def _point_at(
        self,
        writes: list[WriteEntry],
        adopted_path: str | None = None,
        progress: Progress | None = None,
    ) -> None:
        version = self.version + 1
        snapshot = Snapshot(
            version, writes, adopted_path, {**self.progress, **(progress or {})}
        )
        self._snapshots.publish_text(
            f"{version:010d}.json", json.dumps(asdict(snapshot))
        )
        self.snapshot = snapshot


def _parse_partition(folder: str) -> Partition:
    values = [segment.partition("=")[2] for segment in folder.split("/") if segment]
    return tuple(None if value == _NULL_VALUE else int(value) for value in values)


def build_partition_predicate(
    layout: TableSpec, partitions: Collection[Partition]
) -> str:
    """Build a SQL predicate that matches rows in the given partitions."""
    predicates = (
        " AND ".join(
            f"{column} IS NULL" if value is None else f"{column} = {value}"
            for column, value in zip(layout.partition_by, partition)
        )
        for partition in partitions
    )
    return (
        " OR ".join(f"({predicate or 'true'})" for predicate in predicates) or "false"
    )

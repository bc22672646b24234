"""Read input tables from a folder containing a Parquet file or folder named after each table."""

from __future__ import annotations

from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from docketry.operators.facts import Members, Star
from docketry.schemas import DIMENSIONS, FACTS, SOURCE_LINES, Dimension, TableSpec
from docketry.sources.folder import ALL_FILES_OPTIONS, Folder, escape_glob
from docketry.sources.landing import LandingZone
from docketry.sources.table import Table


def parquet_path(folder: str, layout: TableSpec) -> str:
    return f"{folder}/{layout.name}.parquet"


def read_table(spark: SparkSession, folder: str, layout: TableSpec) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, or the table of that name if ``folder`` is a warehouse.

    In a warehouse, source lines are read from the latest delivery.
    """
    table = Table(Folder(spark, folder) / layout.name, layout)
    if table.exists:
        return table.read()
    landing = LandingZone(Folder(spark, folder) / "landing")
    if layout == SOURCE_LINES and landing.newest_number:
        return landing.source_lines()
    return spark.read.schema(layout.schema).parquet(parquet_path(folder, layout))


def read_tables(
    spark: SparkSession, folder: str, *layouts: TableSpec
) -> list[DataFrame]:
    return [read_table(spark, folder, layout) for layout in layouts]


def read_members(spark: SparkSession, folder: str, *dimensions: Dimension) -> Members:
    """Read the members of the given dimensions (default: all four)."""
    return {
        dim: read_table(spark, folder, dim.layout) for dim in dimensions or DIMENSIONS
    }


def read_star(spark: SparkSession, folder: str, *dimensions: Dimension) -> Star:
    return Star(
        read_table(spark, folder, FACTS), read_members(spark, folder, *dimensions)
    )


def stream_table(
    spark: SparkSession, folder: str, layout: TableSpec, files_per_batch: int = 10_000
) -> DataFrame:
    """Read the same table as :func:`read_table`, as a stream of appended files.

    Rows that a warehouse only rewrites are not emitted again. Raises if the table does not exist.
    """
    reader = spark.readStream.schema(layout.schema)
    reader = reader.options(maxFilesPerTrigger=files_per_batch, **ALL_FILES_OPTIONS)
    root = Folder(spark, folder)
    if Table(root / layout.name, layout).exists:
        patterns = _get_append_globs(root / layout.name, layout)
    elif root.last_name(f"{layout.name}.parquet"):
        patterns = [_single_file_glob(parquet_path(folder, layout))]
    else:
        raise FileNotFoundError(f"{folder} has no table {layout.name}")
    return reduce(DataFrame.union, map(reader.parquet, patterns))


def _get_append_globs(folder: Folder, layout: TableSpec) -> list[str]:
    """Return glob patterns for a table's adopted files and append-only writes."""
    if layout.partition_by:
        raise ValueError(
            f"{layout.name} is merged into, not appended to, so it cannot be streamed"
        )
    history = [
        Table(folder, layout, version)
        for version in range(Table(folder, layout).version + 1)
    ]
    append_writes = {
        current.snapshot.writes[-1].name
        for previous, current in pairwise(history)
        if current.snapshot.writes
        and current.snapshot.writes[:-1] == previous.snapshot.writes
        and current.is_adopted == previous.is_adopted
    }
    adopted_globs = (
        [_single_file_glob(history[1].snapshot.adopted)]
        if history[1].is_adopted
        else []
    )
    return [
        *adopted_globs,
        f"{history[1].data.path}/{{{','.join(sorted(append_writes) or ['none'])}}}",
    ]


def _single_file_glob(path: str) -> str:
    """Return a glob matching only ``path``, since file streams reject a plain single-file path."""
    parent, _, name = path.rpartition("/")
    return f"{parent}/{{{escape_glob(name)}}}"

"""Helpers for running Python on executors. Rows are sent as Arrow and decoded in small batches."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, chain, starmap
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from docketry.llm.columns import columns_except
from docketry.scratch import create_scratch_folder

_PACKAGE_DIR = Path(__file__).parents[1]
_ARCHIVE_NAME = "docketry-workers.zip"
_SHIP_PACKAGE_LOCK = threading.Lock()
_ROWS_PER_BATCH = 128
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 1024 * 1024


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to executors and cap the Arrow batch size unless it is already configured.

    By default a batch holds thousands of texts, and several copies of it are kept off-heap.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Make docketry importable on all executors, including those added later."""
    sc = spark.sparkContext
    with _SHIP_PACKAGE_LOCK:
        if any(name.endswith(_ARCHIVE_NAME) for name in sc.listFiles):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    str(module.relative_to(_PACKAGE_DIR.parent)), module.read_bytes()
                )
        folder = create_scratch_folder(spark, "code")
        folder.publish_bytes(_ARCHIVE_NAME, buffer.getvalue())
        sc.addPyFile(f"{folder.qualified_path()}/{_ARCHIVE_NAME}")


def with_computed_columns(
    df: DataFrame,
    func: Callable[..., tuple],
    inputs: Sequence[Column],
    output_schema: str,
) -> DataFrame:
    """Add the columns in ``output_schema`` by applying ``func`` to each row's ``inputs``.

    Only the input columns are sent to Python. Existing columns with an output's name are replaced.
    """
    prepare_workers(df.sparkSession)
    schema = StructType.fromDDL(output_schema)
    arrow_type = to_arrow_type(schema)

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from _to_arrow_arrays(
                starmap(func, columns_to_rows(batch.flatten())), arrow_type
            )

    computed = F.arrow_udf(compute, schema)(F.struct(*inputs))
    # Use inline() to block predicate pushdown, which would evaluate the UDF a second time.
    return df.select(*columns_except(df, schema.names), F.inline(F.array(computed)))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    output_schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches, producing batches of ``output_schema``."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(func, output_schema)


def map_rows(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    output_schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's row iterator, producing rows of ``output_schema``."""
    arrow_type = to_arrow_type(StructType.fromDDL(output_schema))

    def map_partition(batches):
        return map(
            pa.RecordBatch.from_struct_array,
            _to_arrow_arrays(func(iter_batch_rows(batches)), arrow_type),
        )

    return map_batches(df, map_partition, output_schema)


def iter_batch_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(columns_to_rows(batch.columns) for batch in batches)


def columns_to_rows(columns: Sequence[pa.Array]) -> Iterator[tuple]:
    """Yield the rows of the given Arrow columns as tuples of Python values."""
    for start in range(0, len(columns[0]), _ROWS_PER_BATCH):
        values = [
            column.slice(start, _ROWS_PER_BATCH).to_pylist() for column in columns
        ]
        yield from zip(*values, strict=True)


def _to_arrow_arrays(
    values: Iterable[Any], arrow_type: pa.DataType
) -> Iterator[pa.Array]:
    return (pa.array(batch, arrow_type) for batch in batched(values, _ROWS_PER_BATCH))

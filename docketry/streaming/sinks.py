"""Streaming sinks that write to a warehouse with exactly-once semantics."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from docketry.schemas import TableSpec
from docketry.sources.folder import Folder
from docketry.sources.table import Progress, Table
from docketry.warehouse import Warehouse

CHECKPOINTS = "checkpoints"

# Writes a micro-batch to a table and records the progress in the same commit.
BatchWriter = Callable[[Table, DataFrame, Progress], object]


def stream_into_table(
    warehouse: Warehouse,
    spec: TableSpec,
    stream_df: DataFrame,
    write_batch: BatchWriter,
    output_mode: str = "append",
) -> None:
    """Call ``write_batch`` on each micro-batch that is not already committed to the table.

    On restart Spark replays the last batch, which may or may not have been committed.
    A stream that has lost its checkpoint would reprocess all rows, so it fails instead.
    """
    checkpoint = _get_checkpoint_folder(warehouse, spec.name)

    def write_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(checkpoint.read_text("metadata"))["id"]
        table = warehouse.table(spec)
        if table.progress.get("query_id", query_id) != query_id:
            raise RuntimeError(
                f"{spec.name} was fed from a checkpoint that no longer exists"
            )
        if batch_id > table.progress.get("batch_id", -1):
            write_batch(table, batch_df, {"query_id": query_id, "batch_id": batch_id})
        else:
            # Streaming state only advances if the batch is evaluated, so force a no-op write.
            batch_df.write.format("noop").mode("append").save()

    _run_to_completion(
        stream_df.writeStream.outputMode(output_mode).foreachBatch(write_idempotently),
        checkpoint,
    )


def stream_into_files(
    warehouse: Warehouse, name: str, stream_df: DataFrame
) -> DataFrame:
    """Append the stream to the Parquet folder ``name`` and return the folder's full contents."""
    path = (warehouse.folder / name).path
    _run_to_completion(
        stream_df.writeStream.format("parquet").option("path", path),
        _get_checkpoint_folder(warehouse, name),
    )
    return warehouse.spark.read.schema(stream_df.schema).parquet(path)


def _get_checkpoint_folder(warehouse: Warehouse, name: str) -> Folder:
    return warehouse.folder / CHECKPOINTS / name


def _run_to_completion(writer: DataStreamWriter, checkpoint: Folder) -> None:
    query = (
        writer.option("checkpointLocation", checkpoint.path)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()

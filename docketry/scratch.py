"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from docketry.sources.folder import Folder


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder shared by the whole cluster"
            )
        folder = tempfile.mkdtemp(prefix="docketry-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, label: str) -> Folder:
    """Create a scratch folder in shared storage that is deleted when the application exits."""
    folder = _generate_unique_folder(spark, label)
    folder.create_for_this_run()
    return folder


def _generate_unique_folder(spark: SparkSession, label: str) -> Folder:
    return (
        Folder(spark, get_shared_folder(spark)) / f"docketry-{label}-{uuid.uuid4().hex}"
    )


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate lineage. Use for results that are reused."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a scratch Parquet table. Use for join inputs.

    Unlike a checkpoint, the table has size statistics that the optimizer can use to plan joins.
    """
    return _materialize_to_parquet(
        rows, create_scratch_folder(rows.sparkSession, "stored")
    )


@contextmanager
def staged(rows: DataFrame, partition_by: Sequence[str] = ()) -> Iterator[DataFrame]:
    """Materialize ``rows`` to a staging table that is deleted when the context exits."""
    with staging_folder(rows.sparkSession) as folder:
        yield _materialize_to_parquet(rows, folder, partition_by)


@contextmanager
def staging_folder(spark: SparkSession) -> Iterator[Folder]:
    """Yield a new staging folder in shared storage that is deleted when the context exits."""
    folder = _generate_unique_folder(spark, "staged")
    with folder.temporary():
        yield folder


def _materialize_to_parquet(
    rows: DataFrame, folder: Folder, partition_by: Sequence[str] = ()
) -> DataFrame:
    rows.write.parquet(folder.path, mode="append", partitionBy=list(partition_by))
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)

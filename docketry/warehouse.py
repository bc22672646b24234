"""The warehouse: a root folder for the landing zone, tables and streaming checkpoints."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from docketry.logs import log
from docketry.operators.facts import Members
from docketry.schemas import DIMENSIONS, TableSpec
from docketry.scratch import create_scratch_folder
from docketry.session import run_concurrently
from docketry.sources.catalog import create_schema, publish_view
from docketry.sources.dataset import parquet_path
from docketry.sources.folder import Folder
from docketry.sources.landing import LandingZone
from docketry.sources.table import Table

PREVIEW_ROWS = 20


class Warehouse:
    """The tables under ``root``. If ``schema`` is set, jobs also publish them to the Spark catalog."""

    def __init__(self, spark: SparkSession, root: str, schema: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, root)
        self.schema = schema
        self.landing = LandingZone(self.folder / "landing")

    @classmethod
    def trial(
        cls,
        spark: SparkSession,
        source: str,
        *specs: TableSpec,
        schema: str | None = None,
    ) -> Warehouse:
        """Create a warehouse in the shared scratch folder, seeded with tables from ``source``.

        ``source`` is a warehouse or a folder of Parquet tables. Jobs can run in the new
        warehouse without modifying ``source``.
        """
        warehouse = cls(spark, create_scratch_folder(spark, "trial").path, schema)
        for spec in specs:
            source_table = cls(spark, source).table(spec)
            if source_table.exists:
                warehouse.table(spec).overwrite(source_table.read_to_rewrite())
            else:
                warehouse.table(spec).adopt(parquet_path(source, spec))
        return warehouse

    def table(self, spec: TableSpec, version: int | None = None) -> Table:
        return Table(self.folder / spec.name, spec, version)

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def members(self) -> Members:
        """Return a DataFrame for each of the four keyed dimensions."""
        return {dimension: self.read(dimension.layout) for dimension in DIMENSIONS}

    def report(self, name: str, df: DataFrame, level: int = logging.INFO) -> None:
        """Write the full report to the table ``name``, overwriting the previous one.

        If the report is not empty, log its path, row count and a preview of its first rows.
        """
        table = self.table(_table_spec_from_schema(name, df.schema))
        table.overwrite(df.hint("rebalance"), {"columns": df.schema.jsonValue()})
        if log.isEnabledFor(level) and (row_count := table.read().count()):
            preview_rows = table.read().orderBy(*df.columns).take(PREVIEW_ROWS)
            preview = "\n".join(
                " | ".join(map(str, row)) for row in [df.columns, *preview_rows]
            )
            path = (table.data / table.snapshot.writes[0].name).path
            log.log(
                level,
                "%s has %d rows in %s. It begins:\n%s",
                name,
                row_count,
                path,
                preview,
            )

    def read_report(self, name: str) -> DataFrame:
        """Return all rows of the latest :meth:`report` written as ``name``."""
        schema_json = self.table(TableSpec(name, {})).progress.get("columns")
        if schema_json is None:
            raise FileNotFoundError(f"{self.folder.path} has no report {name}")
        return self.read(
            _table_spec_from_schema(name, StructType.fromJson(schema_json))
        )

    def publish(self, *specs: TableSpec) -> None:
        """Publish each table's current snapshot as the catalog view ``<schema>.<name>``."""
        if self.schema is None:
            return
        create_schema(self.schema, self.folder / "catalog")
        publish_tasks = [
            partial(publish_view, self.schema, self.table(spec)) for spec in specs
        ]
        run_concurrently(self.spark, *publish_tasks)


def _table_spec_from_schema(name: str, schema: StructType) -> TableSpec:
    return TableSpec(name, {field.name: field.dataType for field in schema})

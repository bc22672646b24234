"""Run the curation and star schema jobs on catalog tables and summarize each table's changes."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.plans.curation import DEFAULT_CURATION, CurationOptions, curate_delivery
from docketry.plans.star import DEFAULT_STAR_OPTIONS, StarOptions, refresh_star
from docketry.schemas import CURATED, STAR_TABLES, TableSpec
from docketry.scratch import stored
from docketry.session import run_concurrently
from docketry.sources.catalog_table import CatalogTable
from docketry.sources.table import Table
from docketry.warehouse import Warehouse

CATALOG_TABLES = (CURATED, *STAR_TABLES)


def build_catalog_names(
    curated_schema: str, star_schema: str, **overrides: str
) -> dict[str, str]:
    """Return each table's qualified name, applying overrides such as ``fact_cases="facts"``."""
    schemas = {
        CURATED.name: curated_schema,
        **{spec.name: star_schema for spec in STAR_TABLES},
    }
    if unknown_tables := overrides.keys() - schemas.keys():
        raise ValueError(f"There are no tables {sorted(unknown_tables)} to rename")
    return {
        name: f"{schema}.{overrides.get(name, name)}"
        for name, schema in schemas.items()
    }


class CatalogWarehouse(Warehouse):
    """A warehouse that uses the catalog for tables in ``names`` and ``root`` for all other data."""

    def __init__(self, spark: SparkSession, root: str, names: Mapping[str, str]):
        super().__init__(spark, root)
        self.names = names

    def table(
        self, spec: TableSpec, version: int | None = None
    ) -> Table | CatalogTable:
        if spec.name in self.names:
            return CatalogTable(self.spark, self.names[spec.name], spec)
        return super().table(spec, version)


def refresh_catalog(
    warehouse: CatalogWarehouse,
    run_ts: datetime,
    curation_options: CurationOptions = DEFAULT_CURATION,
    star_options: StarOptions = DEFAULT_STAR_OPTIONS,
) -> DataFrame:
    """Merge the latest landed files, refresh the star schema, and return a change summary.

    For each of the seven tables, the summary has ``rows_before``, ``rows_after``,
    ``changed_rows`` (existing rows that were modified) and, for dimensions, ``greatest_key``.
    All metrics are computed by reading the tables by name.
    """

    def snapshot_row_hashes(spec: TableSpec) -> DataFrame:
        return stored(_compute_row_hashes(warehouse, spec))

    snapshots = run_concurrently(
        warehouse.spark,
        *(partial(snapshot_row_hashes, spec) for spec in CATALOG_TABLES),
    )
    curate_delivery(warehouse, run_ts, curation_options)
    refresh_star(warehouse, run_ts, star_options)
    summaries = (
        _summarize_table_changes(spec, before_df, _compute_row_hashes(warehouse, spec))
        for spec, before_df in zip(CATALOG_TABLES, snapshots, strict=True)
    )
    warehouse.report("catalog_account", reduce(DataFrame.union, summaries))
    return warehouse.read_report("catalog_account")


def _compute_row_hashes(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    """Return each row's ``key`` (its first column) and a ``hash`` sensitive to null positions."""
    row_hash = F.xxhash64(*spec.columns, *map(F.isnull, spec.columns))
    return warehouse.read(spec).select(spec.columns[0], row_hash).toDF("key", "hash")


def _summarize_table_changes(
    spec: TableSpec, before_df: DataFrame, after_df: DataFrame
) -> DataFrame:
    union_df = before_df.toDF("key", "old").unionByName(
        after_df.toDF("key", "new"), allowMissingColumns=True
    )
    key_stats_df = union_df.groupBy("key").agg(
        F.expr("count(old) AS rows_before"),
        F.expr("count(new) AS rows_after"),
        F.expr("max(old) != max(new) AS is_changed"),
    )
    return key_stats_df.selectExpr(
        f"'{spec.name}' AS table_name",
        "coalesce(sum(rows_before), 0) AS rows_before",
        "coalesce(sum(rows_after), 0) AS rows_after",
        "count_if(is_changed) AS changed_rows",
        f"bigint({'NULL' if 'case_id' in spec.columns else 'max(key)'}) AS greatest_key",
    )

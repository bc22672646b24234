"""Landing job: copy files for the regions in the manifest into the warehouse, unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.sources.manifest import collect_folder_names, get_manifest_folders
from docketry.warehouse import Warehouse


def land_regions(
    warehouse: Warehouse, manifest: DataFrame, source_lines: DataFrame
) -> None:
    """Land the listed regions' files as the latest delivery, skipping regions with no files."""
    warehouse.landing.land(
        source_lines.where(F.col("source_folder").isin(collect_folder_names(manifest)))
    )


def landing_report(
    warehouse: Warehouse, manifest: DataFrame, source: DataFrame
) -> DataFrame:
    """Return each folder's status (landed, missing or unlisted) and landing zone size metrics.

    ``source`` must have a ``source_folder`` column listing the folders that contain files.
    """
    manifest_folders = get_manifest_folders(manifest).withColumn(
        "is_listed", F.lit(True)
    )
    source_folders = (
        source.select("source_folder").distinct().withColumn("has_files", F.lit(True))
    )
    status_expr = """CASE WHEN count(is_listed) = 0 THEN 'unlisted'
                     WHEN count(has_files) = 0 THEN 'missing'
                     ELSE 'landed' END AS status"""
    size_exprs = [
        f"coalesce(sum({metric}), 0) AS {metric}" for metric in warehouse.landing.SIZES
    ]
    return (
        manifest_folders.unionByName(source_folders, allowMissingColumns=True)
        .unionByName(warehouse.landing.inventory(), allowMissingColumns=True)
        .groupBy("source_folder")
        .agg(F.expr(status_expr), *map(F.expr, size_exprs))
    )

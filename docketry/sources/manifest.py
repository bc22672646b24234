"""The manifest: a JSON array with one ``{"region": "<folder>"}`` entry per region to fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the manifest as one ``source_folder`` row per entry.

    A manifest that is not valid JSON raises an error instead of reading as an empty list.
    """
    entries = spark.read.json(
        path, schema="region string", multiLine=True, mode="FAILFAST"
    )
    return entries.withColumnRenamed("region", "source_folder")


def write_manifest(manifest: DataFrame, path: str) -> None:
    """Write a list of regions as a manifest to the new folder ``path``."""
    entries = "collect_list(named_struct('region', source_folder))"
    options = "map('pretty', 'true', 'ignoreNullFields', 'false')"
    manifest.selectExpr(f"to_json({entries}, {options})").write.text(path)


def get_manifest_folders(manifest: DataFrame) -> DataFrame:
    """Return the distinct, non-null folders listed in the manifest."""
    return manifest.select("source_folder").dropna().distinct()


def collect_folder_names(manifest: DataFrame) -> list[str]:
    """Collect :func:`get_manifest_folders` into a sorted list for building input paths."""
    return sorted(row.source_folder for row in get_manifest_folders(manifest).collect())

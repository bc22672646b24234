"""Entry points that run jobs and individual steps against the tables in a folder.

The input folder is never modified. Jobs that write use a trial warehouse seeded from the
folder's tables, and the query returns the job's output from that warehouse.
"""

from __future__ import annotations

import logging
import uuid
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from docketry.operators.calendar import get_date_span
from docketry.operators.conform import clean_cases, conform, with_charge_month
from docketry.operators.dedup import get_latest_cases
from docketry.operators.facts import build_facts
from docketry.operators.upsert import upsert
from docketry.plans import curation, export, members, quarantine, repairs, replay, star
from docketry.plans.catalog_run import (
    CatalogWarehouse,
    build_catalog_names,
    refresh_catalog,
)
from docketry.plans.full_run import files_to_star
from docketry.plans.landing import land_regions, landing_report
from docketry.plans.merging import merge_and_account
from docketry.plans.raw_history import add_delivery_to_history, audit_history
from docketry.plans.retention import purge_expired
from docketry.plans.withdrawal import (
    find_deliveries_with_invalid_dates,
    withdraw_deliveries,
)
from docketry.schemas import (
    DIM_DATE,
    CASE_FIELDS,
    CHARGE_MONTH_COLUMNS,
    CURATED,
    DEMOGRAPHIC,
    FACTS,
    KEYED_STAR_TABLES,
    MANIFEST,
    OFFENCE,
    OUTCOME,
    RAW_CASES,
    REJECTED_FILES,
    REGION,
    SOURCE_LINES,
    Dimension,
    TableSpec,
)
from docketry.session import run_concurrently
from docketry.sources.catalog import create_schema
from docketry.sources.dataset import read_members, read_star, read_table, read_tables
from docketry.sources.manifest import read_manifest, write_manifest
from docketry.sources.records import (
    mark_headers,
    parse_records_by_header,
    parse_records_by_position,
)
from docketry.warehouse import Warehouse

# Use a fixed timestamp so that trial runs are comparable.
RUN_TS = datetime(2026, 2, 1, 2, 0)
RETENTION_CUT_OFF = datetime(2022, 1, 1)
TRIAL_SCHEMA = "docketry_trial"


def land_regional_files(spark: SparkSession, folder: str) -> DataFrame:
    """Land files for the regions in the manifest and return a per-folder landing report."""
    warehouse = Warehouse.trial(spark, folder)
    manifest = _write_json_manifest(warehouse, folder)
    lines = read_table(spark, folder, SOURCE_LINES)
    land_regions(warehouse, manifest, lines)
    return landing_report(warehouse, manifest, lines)


def scan_landed_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the listed regions' files by column position into text records with source metadata."""
    warehouse = Warehouse.trial(spark, folder)
    land_regions(warehouse, *read_tables(spark, folder, MANIFEST, SOURCE_LINES))
    lines = warehouse.landing.lines()
    curation.report_unexpected_headers(warehouse, lines)
    return parse_records_by_position(lines)


def scan_csv_by_header(spark: SparkSession, folder: str) -> DataFrame:
    """Parse all files by header name into text records and report files with unknown schemas."""
    parsed = parse_records_by_header(
        mark_headers(read_table(spark, folder, SOURCE_LINES))
    )
    Warehouse.trial(spark, folder).report(
        REJECTED_FILES.name, parsed.refused_files, logging.WARNING
    )
    return parsed.records


def conform_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Clean every raw row and cast its fields to their target types."""
    cases = with_charge_month(conform(read_table(spark, folder, RAW_CASES)))
    return cases.select(*CASE_FIELDS, *CHARGE_MONTH_COLUMNS, "source_folder", "load_ts")


def latest_case_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest cleaned version of each case and the number of rows it supersedes."""
    return _read_latest_cases(spark, folder).selectExpr(
        *CASE_FIELDS, "row_count - 1 AS superseded_rows"
    )


def guarded_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the curated table after an upsert of all fields, with each row's merge action."""
    source = curation.to_curated_rows(_read_latest_cases(spark, folder), RUN_TS)
    return upsert(
        read_table(spark, folder, CURATED), source, curation.UPDATE_ALL_FIELDS
    )


def raw_to_curated_first_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the curated table after an initial load of the source files."""
    return _curate_files(Warehouse.trial(spark, folder), folder)


def raw_to_curated_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the source files into the existing curated table and return the result."""
    return _curate_files(Warehouse.trial(spark, folder, CURATED), folder)


def raw_to_curated_without_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the curated row counts after an initial load without deduplication."""
    raw = read_table(spark, folder, RAW_CASES)
    options = curation.CurationOptions(dedup=False)
    review = curation.curate(Warehouse.trial(spark, folder), raw, RUN_TS, options)
    return review.withColumnRenamed("case_count", "row_count")


def ambiguous_merge_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the IDs that cause loads to be rejected when merged without deduplication."""
    warehouse = Warehouse.trial(spark, folder, CURATED)
    return replay.replay_without_dedup(warehouse, read_table(spark, folder, RAW_CASES))


def merge_touched_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all raw rows, rewriting only affected partitions, and return per-partition metrics."""
    table = Warehouse.trial(spark, folder).table(CURATED)
    table.overwrite(read_table(spark, folder, CURATED))
    source = curation.to_curated_rows(_read_latest_cases(spark, folder), RUN_TS)
    return merge_and_account(table, source, curation.CURATED_RULE)


def date_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Build the date dimension covering the date range of the curated cases."""
    warehouse = Warehouse.trial(spark, folder)
    star.rebuild_date_dimension(warehouse, read_table(spark, folder, CURATED))
    return warehouse.read(DIM_DATE)


def append_demographic_members(spark: SparkSession, folder: str) -> DataFrame:
    """Return the demographic dimension after appending new combinations from the curated cases."""
    return _append_dimension_members(spark, folder, DEMOGRAPHIC)


def append_label_members(spark: SparkSession, folder: str) -> DataFrame:
    """Return the offence, outcome and region dimensions after appending new labels."""

    def update_dimension(dimension: Dimension) -> DataFrame:
        return _append_dimension_members(spark, folder, dimension).selectExpr(
            f"'{dimension.name}' AS dimension_name",
            f"{dimension.key} AS member_key",
            f"{dimension.labels[0]} AS member_label",
            "is_new",
        )

    tasks = [
        partial(update_dimension, dimension) for dimension in (OFFENCE, OUTCOME, REGION)
    ]
    return reduce(DataFrame.union, run_concurrently(spark, *tasks))


def assign_case_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Assign surrogate keys to cases in the fact table, then to the remaining curated cases."""
    table = Warehouse.trial(spark, folder).table(members.CASE_KEYS)
    for run_no, cases in enumerate(read_tables(spark, folder, FACTS, CURATED), start=1):
        members.append_case_keys(table, cases, run_no)
    return table.read()


def fact_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Build facts from curated cases and existing dimensions. Unmatched labels get a null key."""
    cases = read_table(spark, folder, CURATED)
    return build_facts(cases, read_members(spark, folder), get_date_span(cases), RUN_TS)


def curated_to_star_first_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build a new star schema from the curated table and return the fact table."""
    warehouse = Warehouse.trial(spark, folder, CURATED, schema=TRIAL_SCHEMA)
    star.refresh_star(warehouse, RUN_TS)
    return warehouse.read(FACTS)


def curated_to_star_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the existing star schema from the curated table and return the fact table."""
    warehouse = Warehouse.trial(spark, folder, CURATED, *KEYED_STAR_TABLES)
    star.refresh_star(warehouse, RUN_TS)
    return warehouse.read(FACTS)


def regional_files_to_star(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline (land, merge and refresh) and return the fact table."""
    warehouse = Warehouse.trial(spark, folder, CURATED, *KEYED_STAR_TABLES)
    manifest = _write_json_manifest(warehouse, folder)
    lines = read_table(spark, folder, SOURCE_LINES)
    files_to_star(warehouse, manifest, lines, RUN_TS, keep_history=False)
    return warehouse.read(FACTS)


def replay_loads_to_curated(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the raw loads sequentially and return the curated table."""
    warehouse = Warehouse.trial(spark, folder, CURATED)
    replay.replay_to_curated(warehouse, read_table(spark, folder, RAW_CASES))
    return warehouse.read(CURATED)


def replay_loads_to_star(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the raw loads, refreshing the star schema after each, and return the fact table."""
    warehouse = Warehouse.trial(spark, folder, CURATED, *KEYED_STAR_TABLES)
    replay.replay_to_star(warehouse, read_table(spark, folder, RAW_CASES))
    return warehouse.read(FACTS)


def quarantine_raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw rows that fail validation, with their quarantine reasons."""
    warehouse = Warehouse.trial(spark, folder)
    quarantine.quarantine_invalid_rows(warehouse, read_table(spark, folder, RAW_CASES))
    return warehouse.read(quarantine.QUARANTINED)


def stale_ethnicity_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Repair stale ethnicity values from the latest raw rows and return the corrections."""
    warehouse = Warehouse.trial(spark, folder, CURATED)
    return repairs.repair_ethnicities(
        warehouse, read_table(spark, folder, RAW_CASES), RUN_TS
    )


def fact_key_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Repair dimension keys in facts that a refresh would skip and return the corrections."""
    return repairs.repair_fact_keys(
        Warehouse.trial(spark, folder, CURATED, *KEYED_STAR_TABLES), RUN_TS
    )


def star_flat_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the star schema as one denormalized row of labels and dates per case."""
    warehouse = Warehouse.trial(spark, folder)
    export.export_star(warehouse, read_star(spark, folder))
    return warehouse.read(export.EXPORT)


def landed_files_to_raw_history(spark: SparkSession, folder: str) -> DataFrame:
    """Add the listed regions' files as a new load, then audit and return the raw history."""
    warehouse = Warehouse.trial(spark, folder, RAW_CASES)
    manifest = _write_json_manifest(warehouse, folder)
    lines = read_table(spark, folder, SOURCE_LINES)
    land_regions(warehouse, manifest, lines)
    add_delivery_to_history(warehouse, RUN_TS)
    audit_history(warehouse)
    return warehouse.read(RAW_CASES.as_stored)


def refresh_catalog_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the tables into two catalog schemas, merge and refresh them, and report the changes."""
    trial_warehouse = Warehouse.trial(spark, folder)
    schemas = [
        f"{TRIAL_SCHEMA}_{layer}_{uuid.uuid4().hex}" for layer in ("curated", "star")
    ]
    for schema in schemas:
        create_schema(schema, trial_warehouse.folder / schema)
    warehouse = CatalogWarehouse(
        spark, trial_warehouse.folder.path, build_catalog_names(*schemas)
    )

    def copy_to_catalog(spec: TableSpec) -> None:
        df = read_table(spark, folder, spec).hint("rebalance", *spec.partition_by)
        df.write.saveAsTable(
            warehouse.names[spec.name], partitionBy=list(spec.partition_by)
        )

    run_concurrently(
        spark,
        lambda: warehouse.landing.land(read_table(spark, folder, SOURCE_LINES)),
        *(partial(copy_to_catalog, spec) for spec in (CURATED, *KEYED_STAR_TABLES)),
    )
    return refresh_catalog(warehouse, RUN_TS)


def withdraw_bad_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Replay loads, withdraw deliveries with invalid charge dates, and return the changed cases."""
    warehouse = Warehouse.trial(spark, folder, CURATED)
    raw = read_table(spark, folder, RAW_CASES)
    replay.replay_to_curated(warehouse, raw)
    return withdraw_deliveries(warehouse, raw, find_deliveries_with_invalid_dates(raw))


def purge_expired_cases(
    spark: SparkSession, folder: str, cut_off: datetime = RETENTION_CUT_OFF
) -> DataFrame:
    """Purge closed cases past the retention cut-off and return the deleted row counts per case."""
    return purge_expired(
        Warehouse.trial(spark, folder, RAW_CASES, CURATED, FACTS), cut_off
    )


def _write_json_manifest(warehouse: Warehouse, folder: str) -> DataFrame:
    """Write the folder's region list to the warehouse as the run's manifest and read it back."""
    path = (warehouse.folder / "manifest").path
    write_manifest(read_table(warehouse.spark, folder, MANIFEST), path)
    return read_manifest(warehouse.spark, path)


def _read_latest_cases(spark: SparkSession, folder: str) -> DataFrame:
    return get_latest_cases(clean_cases(read_table(spark, folder, RAW_CASES)))


def _curate_files(warehouse: Warehouse, folder: str) -> DataFrame:
    warehouse.landing.land(read_table(warehouse.spark, folder, SOURCE_LINES))
    curation.curate_delivery(warehouse, RUN_TS)
    return warehouse.read(CURATED)


def _append_dimension_members(
    spark: SparkSession, folder: str, dimension: Dimension
) -> DataFrame:
    table = Warehouse.trial(spark, folder, dimension.layout).table(dimension.layout)
    previous_max_key = members.append_members(
        table, read_table(spark, folder, CURATED), dimension
    )
    return members.flag_new_members(table, dimension, previous_max_key)

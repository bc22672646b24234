"""Entry points that run the data quality checks on the tables in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docketry.operators.conform import find_hot_case_ids
from docketry.plans.curation import CURATED_RULE
from docketry.quality import (
    consistency,
    deliveries,
    files,
    ids,
    merges,
    spellings,
    versions,
)
from docketry.schemas import CURATED, FACTS, MANIFEST, OFFENCE, RAW_CASES, SOURCE_LINES
from docketry.sources.dataset import read_star, read_table, read_tables
from docketry.sources.records import mark_headers


def validate_source_files(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each source file's header and count lines that are blank or have the wrong field count."""
    return files.file_shapes(mark_headers(read_table(spark, folder, SOURCE_LINES)))


def raw_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count blank, distinct and unparseable values per delivery and field."""
    return deliveries.profile_fields(read_table(spark, folder, RAW_CASES))


def unreadable_date_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each delivery's unparseable date and timestamp patterns, with an example of each."""
    return deliveries.profile_unparseable_dates(read_table(spark, folder, RAW_CASES))


def delivery_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Report row counts and data freshness per region and load, including missing deliveries."""
    return deliveries.compute_freshness(
        *read_tables(spark, folder, RAW_CASES, MANIFEST)
    )


def load_label_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure label drift since each region's previous delivery; a spike indicates a bad export."""
    return deliveries.compute_label_drift(read_table(spark, folder, RAW_CASES))


def folder_region_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Return region names that do not match their source folder."""
    return deliveries.find_region_mismatches(read_table(spark, folder, RAW_CASES))


def conflicting_case_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return cases with conflicting content for the same source timestamp."""
    return versions.find_version_conflicts(read_table(spark, folder, RAW_CASES))


def late_arriving_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in each delivery that arrived after a newer version of their case."""
    raw = read_table(spark, folder, RAW_CASES)
    return versions.count_late_arriving_rows(raw, find_hot_case_ids(raw))


def upsert_dry_run(spark: SparkSession, folder: str) -> DataFrame:
    """Return the action an upsert of the raw rows would take per case, with the compared timestamps."""
    return merges.dry_run_merge(*read_tables(spark, folder, RAW_CASES, CURATED))


def curated_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the old and new values of the fields that merging the raw rows would update."""
    return merges.build_change_feed(
        *read_tables(spark, folder, RAW_CASES, CURATED), CURATED_RULE
    )


def load_audit_log(spark: SparkSession, folder: str) -> DataFrame:
    """Count rejected, superseded, inserted, updated and ignored rows per load."""
    return merges.build_audit_log(*read_tables(spark, folder, RAW_CASES, CURATED))


def near_duplicate_case_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return near-duplicate IDs that would be stored as separate cases."""
    return ids.find_near_duplicate_ids(*read_tables(spark, folder, RAW_CASES, CURATED))


def undelivered_open_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Return unresolved curated cases that the offices have stopped sending."""
    return ids.undelivered_open_cases(*read_tables(spark, folder, RAW_CASES, CURATED))


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate which case IDs and offences occur in at least 1% of the raw rows."""
    return ids.find_frequent_values(
        read_table(spark, folder, RAW_CASES), ["case_id", "offence_type"]
    )


def label_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Return curated labels that differ only in letter case, whitespace or underscores."""
    fields = ["region_name", "offence_type", "age_group", "outcome"]
    return spellings.find_spelling_variants(read_table(spark, folder, CURATED), fields)


def offence_spelling_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Map each raw offence spelling to its canonical spelling."""
    return spellings.cluster_offence_spellings(read_table(spark, folder, RAW_CASES))


def offence_member_merges(spark: SparkSession, folder: str) -> DataFrame:
    """Map misspelled members of the offence dimension to their suggested canonical members."""
    return spellings.suggest_offence_merges(read_star(spark, folder, OFFENCE))


def case_date_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return curated cases with missing or inconsistent dates."""
    return consistency.find_date_violations(read_table(spark, folder, CURATED))


def curated_fact_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Return cases that are out of sync between the curated and fact tables."""
    return consistency.find_curated_fact_mismatches(
        *read_tables(spark, folder, CURATED, FACTS)
    )


def star_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Count null keys, dangling keys and unused members for each surrogate-key dimension."""
    return consistency.check_referential_integrity(read_star(spark, folder))

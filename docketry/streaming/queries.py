"""Queries that run the streaming jobs over all available data in a folder of tables.

Each query runs its job in a trial warehouse and returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docketry.plans.members import get_max_key, flag_new_members
from docketry.schemas import CURATED, OFFENCE, RAW_CASES, SOURCE_LINES
from docketry.sources.dataset import read_members, read_table, stream_table
from docketry.streaming import activity, curated, ingest, star
from docketry.warehouse import Warehouse


def stream_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned rows of the source files, ingesting each file once as it lands."""
    warehouse = Warehouse.trial(spark, folder)
    warehouse.landing.land(read_table(spark, folder, SOURCE_LINES))
    return ingest.clean_landed_files(warehouse)


def stream_drop_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated raw records."""
    return ingest.drop_repeats(
        Warehouse.trial(spark, folder), _stream_raw_cases(spark, folder)
    )


def stream_curated_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the raw stream into the curated table and return the table."""
    warehouse = Warehouse.trial(spark, folder, CURATED)
    curated.upsert_stream(warehouse, _stream_raw_cases(spark, folder))
    return warehouse.read(CURATED)


def stream_daily_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Count raw rows by region folder and modification date."""
    return activity.count_daily_updates(
        Warehouse.trial(spark, folder), _stream_raw_cases(spark, folder)
    )


def stream_case_milestones(spark: SparkSession, folder: str) -> DataFrame:
    """Return each case's first-seen, first-resolved and last-modified times and reopened flag."""
    return activity.track_milestones(
        Warehouse.trial(spark, folder), _stream_raw_cases(spark, folder)
    )


def stream_fact_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up stored dimension keys for the raw rows and flag rows with a missing member."""
    warehouse = Warehouse.trial(spark, folder)
    return star.stream_keyed_rows(
        warehouse, _stream_raw_cases(spark, folder), read_members(spark, folder)
    )


def stream_dimension_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return the offence dimension after appending new members from the raw stream."""
    warehouse = Warehouse.trial(spark, folder, OFFENCE.layout)
    initial_max_key = get_max_key(warehouse.table(OFFENCE.layout), OFFENCE)
    star.stream_dimension_members(warehouse, _stream_raw_cases(spark, folder), OFFENCE)
    members_df = flag_new_members(
        warehouse.table(OFFENCE.layout), OFFENCE, initial_max_key
    )
    return members_df.select("offence_type", "offence_key", "is_new")


def _stream_raw_cases(spark: SparkSession, folder: str) -> DataFrame:
    return stream_table(spark, folder, RAW_CASES)

"""Retention enforcement: purge expired cases from the raw, curated and fact tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.functions.dates import strict_stamp, time_literal
from docketry.operators.lookup import prefilter_by_keys
from docketry.plans.compaction import compact_tables
from docketry.plans.merging import replace_rows_by_key
from docketry.schemas import (
    CURATED,
    DATE,
    FACTS,
    LONG,
    RAW_CASES,
    SOURCE_MODIFIED_TS,
    TEXT,
    TableSpec,
)
from docketry.scratch import stored
from docketry.session import run_concurrently
from docketry.warehouse import Warehouse

PURGED = TableSpec(
    "purged_cases",
    {"case_id": TEXT, "resolution_date": DATE, "raw_rows": LONG, "fact_rows": LONG},
)


def find_expired_cases(
    curated: DataFrame, raw: DataFrame, facts: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return cases resolved and last modified before ``cutoff``, with raw and fact row counts.

    A case is retained while the raw history has a newer version of it than the curated table.
    """
    last_activity = F.greatest(
        F.col("resolution_date").cast("timestamp_ntz"), SOURCE_MODIFIED_TS
    )
    closed_cases = curated.select(
        "case_id", "resolution_date", SOURCE_MODIFIED_TS
    ).dropna()
    closed_cases = stored(closed_cases.where(last_activity < time_literal(cutoff)))

    def aggregate_by_case(df: DataFrame, *aggregates: Column) -> DataFrame:
        candidates, _ = prefilter_by_keys(df, closed_cases.select("case_id"))
        return candidates.groupBy("case_id").agg(*aggregates)

    raw_stats = aggregate_by_case(
        raw.withColumn("case_id", F.trim("case_id")),
        F.count("*").alias("raw_rows"),
        F.max(strict_stamp(SOURCE_MODIFIED_TS)).alias("newest_stamp"),
    )
    return (
        closed_cases.join(raw_stats, "case_id", "left")
        .join(
            aggregate_by_case(facts, F.count("*").alias("fact_rows")), "case_id", "left"
        )
        .where(f"newest_stamp IS NULL OR newest_stamp <= {SOURCE_MODIFIED_TS}")
        .fillna({"raw_rows": 0, "fact_rows": 0})
        .select(*PURGED.columns)
    )


def purge_expired(warehouse: Warehouse, cutoff: datetime) -> DataFrame:
    """Delete the cases found by :func:`find_expired_cases` from all three tables and return them.

    The case list is persisted before any table changes, so an interrupted purge resumes from it.
    Deleted rows remain on disk until the tables' unreferenced folders are removed.
    """
    purged_table = warehouse.table(PURGED)
    pending_cutoff = purged_table.progress.get("unfinished")
    if pending_cutoff:
        _apply_pending_purge(warehouse)
    if pending_cutoff != cutoff.isoformat():
        expired = find_expired_cases(
            *map(warehouse.read, (CURATED, RAW_CASES, FACTS)), cutoff
        )
        warehouse.table(PURGED).overwrite(expired, {"unfinished": cutoff.isoformat()})
        _apply_pending_purge(warehouse)
    return warehouse.read(PURGED)


def _apply_pending_purge(warehouse: Warehouse) -> None:
    case_ids = warehouse.read(PURGED).select("case_id")
    run_concurrently(
        warehouse.spark,
        lambda: replace_rows_by_key(
            warehouse.table(RAW_CASES), F.trim("case_id"), case_ids
        ),
        lambda: replace_rows_by_key(
            warehouse.table(CURATED), F.col("case_id"), case_ids
        ),
        lambda: replace_rows_by_key(warehouse.table(FACTS), F.col("case_id"), case_ids),
    )
    compact_tables(warehouse, RAW_CASES, CURATED, FACTS)
    warehouse.publish(RAW_CASES, CURATED, FACTS)
    warehouse.table(PURGED).record({"unfinished": None})

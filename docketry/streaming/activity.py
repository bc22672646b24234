"""Streaming aggregations: daily update counts and per-case milestones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions.dates import strict_date, strict_stamp
from docketry.functions.evaluation import prevent_inlining
from docketry.functions.text import is_blank
from docketry.operators.conform import clean_cases
from docketry.operators.upsert import MergeRule
from docketry.plans.merging import merge
from docketry.schemas import DATE, LONG, SOURCE_MODIFIED_TS, TEXT, TIMESTAMP, TableSpec
from docketry.sources.table import Progress, Table
from docketry.streaming.sinks import stream_into_table
from docketry.warehouse import Warehouse

DAILY_UPDATES = TableSpec(
    "daily_updates",
    {
        "source_folder": TEXT,
        "stamp_date": DATE,
        "row_count": LONG,
        "resolved_rows": LONG,
        "last_load_ts": TIMESTAMP,
    },
)
MILESTONES = TableSpec(
    "case_milestones",
    {
        "case_id": TEXT,
        "row_count": LONG,
        **dict.fromkeys(
            ("first_ts", "last_ts", "first_resolved_ts", "last_open_ts"), TIMESTAMP
        ),
    },
)

_DAILY_MERGE_RULE = MergeRule.replacing(
    DAILY_UPDATES.columns, ["source_folder", "stamp_date"]
)


def count_daily_updates(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Update and return row counts per source folder and source modification date.

    The state store holds one row per folder and date, so rows count toward their event date no
    matter how late they arrive.
    """

    def upsert_batch(table: Table, batch_df: DataFrame, progress: Progress) -> None:
        merge(table, batch_df, _DAILY_MERGE_RULE, progress)

    counts = (
        raw.withColumn(
            "stamp_date",
            prevent_inlining(strict_stamp(SOURCE_MODIFIED_TS).cast("date")),
        )
        .where("stamp_date IS NOT NULL")
        .groupBy("source_folder", "stamp_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count(strict_date("resolution_date")).alias("resolved_rows"),
            F.max("load_ts").alias("last_load_ts"),
        )
    )
    stream_into_table(
        warehouse, DAILY_UPDATES, counts, upsert_batch, output_mode="update"
    )
    return warehouse.read(DAILY_UPDATES)


def track_milestones(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Update and return each case's first-seen, first-resolved and last-modified timestamps.

    A case was reopened if an open version is newer than its first resolved one. All milestones are
    sum, min or max aggregates, so each micro-batch only appends one partial aggregate per case it
    contains. These are merged on read, and permanently by :func:`compact_milestones`.
    """

    def append_batch(table: Table, batch_df: DataFrame, progress: Progress) -> None:
        table.append(_aggregate_milestones(batch_df), progress)

    flagged_df = raw.withColumn("is_open", is_blank("resolution_date"))
    versions = clean_cases(
        flagged_df, "case_id", SOURCE_MODIFIED_TS, "resolution_date", "is_open"
    ).selectExpr(
        "case_id",
        "1L AS row_count",
        f"{SOURCE_MODIFIED_TS} AS first_ts",
        f"{SOURCE_MODIFIED_TS} AS last_ts",
        f"IF(resolution_date IS NULL, NULL, {SOURCE_MODIFIED_TS}) AS first_resolved_ts",
        f"IF(is_open, {SOURCE_MODIFIED_TS}, NULL) AS last_open_ts",
    )
    stream_into_table(warehouse, MILESTONES, versions, append_batch)
    was_reopened = "coalesce(last_open_ts > first_resolved_ts, false) AS was_reopened"
    return _aggregate_milestones(warehouse.read(MILESTONES)).selectExpr(
        "* EXCEPT (last_open_ts)", was_reopened
    )


def compact_milestones(warehouse: Warehouse) -> None:
    """Compact the milestones table to one row per case if it contains multiple writes."""
    table = warehouse.table(MILESTONES)
    if len(table.snapshot.writes) > 1:
        table.overwrite(_aggregate_milestones(table.read()))


def _aggregate_milestones(milestones: DataFrame) -> DataFrame:
    return milestones.groupBy("case_id").agg(
        F.sum("row_count").alias("row_count"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.min("first_resolved_ts").alias("first_resolved_ts"),
        F.max("last_open_ts").alias("last_open_ts"),
    )

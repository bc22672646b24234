"""Read-only analysis of the effects of merging raw rows into the curated table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketry.operators.conform import clean_cases, conform
from docketry.operators.dedup import get_latest_cases
from docketry.operators.upsert import MergeRule, is_newer, writing_rows
from docketry.schemas import CASE_CONTENT_FIELDS, SOURCE_MODIFIED_TS


def dry_run_merge(raw: DataFrame, curated: DataFrame) -> DataFrame:
    """Return the upsert action and the source and target timestamps for each case in either table."""
    source = (
        clean_cases(raw, "case_id", SOURCE_MODIFIED_TS)
        .groupBy("case_id")
        .agg(F.max(SOURCE_MODIFIED_TS).alias("batch_ts"), F.lit(True).alias("in_batch"))
    )
    target = curated.selectExpr(
        "case_id", f"{SOURCE_MODIFIED_TS} AS stored_ts", "true AS is_stored"
    )
    action_sql = f"""CASE WHEN is_stored IS NULL THEN 'insert'
                      WHEN in_batch IS NULL THEN 'absent'
                      WHEN batch_ts IS NULL THEN 'no_stamp'
                      WHEN {is_newer("batch_ts", "stored_ts")} THEN 'update'
                      WHEN batch_ts = stored_ts THEN 'unchanged'
                      ELSE 'stale' END AS action"""
    joined = target.join(source, "case_id", "full")
    return joined.selectExpr("case_id", action_sql, "batch_ts", "stored_ts")


def build_change_feed(raw: DataFrame, curated: DataFrame, rule: MergeRule) -> DataFrame:
    """Return the old and new values, as strings, of each field a merge with ``rule`` would change."""
    updatable_fields = [name for name in CASE_CONTENT_FIELDS if rule.can_change(name)]
    upserts = writing_rows(
        curated, get_latest_cases(clean_cases(raw)), rule, previous=updatable_fields
    )
    stack_args = ", ".join(
        f"'{name}', string(old_{name}), string({name})" for name in updatable_fields
    )
    stack_sql = f"stack({len(updatable_fields)}, {stack_args}) AS (field_name, old_value, new_value)"
    return (
        upserts.where("NOT is_insert")
        .selectExpr("case_id", stack_sql, SOURCE_MODIFIED_TS)
        .where("old_value IS DISTINCT FROM new_value")
    )


def build_audit_log(raw: DataFrame, curated: DataFrame) -> DataFrame:
    """Count each load's rows by merge action, assuming the loads are merged in order.

    Each load is compared against the maximum of the case's curated timestamp and its timestamps
    in earlier loads, so a running maximum avoids replaying the merges.
    """
    source = (
        conform(raw.select("case_id", "load_ts", SOURCE_MODIFIED_TS))
        .groupBy("case_id", "load_ts")
        .agg(
            F.max(SOURCE_MODIFIED_TS).alias(SOURCE_MODIFIED_TS),
            F.count("*").alias("row_count"),
        )
    )
    # Treat the existing rows as inserts from an initial load with a null load timestamp.
    target = curated.selectExpr(
        "case_id", "NULL AS load_ts", SOURCE_MODIFIED_TS, "1 AS row_count"
    )
    preceding_window = (
        Window.partitionBy("case_id")
        .orderBy("load_ts")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    action_sql = f"""CASE WHEN case_id IS NULL THEN 'rejected'
                    WHEN earlier_offers = 0 THEN 'inserted'
                    WHEN {is_newer(SOURCE_MODIFIED_TS, "current_ts")} THEN 'updated'
                    ELSE 'ignored' END"""
    load_stats = (
        source.union(target)
        .withColumns(
            {
                "earlier_offers": F.count("*").over(preceding_window),
                "current_ts": F.max(SOURCE_MODIFIED_TS).over(preceding_window),
            }
        )
        .withColumn("fate", F.expr(action_sql))
        .groupBy("load_ts")
        .agg(
            F.expr("sum(row_count) AS rows_read"),
            F.expr("sum(IF(fate = 'rejected', row_count, 0)) AS rejected"),
            F.expr("sum(IF(fate = 'rejected', 0, row_count - 1)) AS superseded"),
            F.expr("count_if(fate = 'inserted') AS inserted"),
            F.expr("count_if(fate = 'updated') AS updated"),
            F.expr("count_if(fate = 'ignored') AS ignored"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per load.
    table_rows = F.sum("inserted").over(Window.orderBy("load_ts"))
    return load_stats.withColumn("table_rows", table_rows).where("load_ts IS NOT NULL")

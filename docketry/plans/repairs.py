"""Repair values skipped by the merge's version check, preserving source and creation timestamps."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions.dates import time_literal
from docketry.operators.conform import get_timestamped_cases
from docketry.operators.dedup import latest_per_key
from docketry.operators.facts import Members, with_member_keys
from docketry.operators.upsert import MergeRule
from docketry.plans.merging import merge
from docketry.schemas import CURATED, DIMENSIONS, FACTS, MEMBER_KEYS, SOURCE_MODIFIED_TS
from docketry.scratch import checkpointed
from docketry.sources.table import Table
from docketry.warehouse import Warehouse


def find_stale_ethnicities(raw: DataFrame, curated: DataFrame) -> DataFrame:
    """Find curated cases whose latest raw version has a different ethnicity and is not older."""
    latest = latest_per_key(
        get_timestamped_cases(raw, "ethnicity"),
        ["case_id"],
        [SOURCE_MODIFIED_TS, "ethnicity"],
    )
    existing = curated.selectExpr(
        "case_id", "ethnicity AS old_ethnicity", f"{SOURCE_MODIFIED_TS} AS stored_ts"
    )
    return (
        existing.join(latest, "case_id")
        .where(
            f"old_ethnicity != ethnicity AND (stored_ts IS NULL OR stored_ts <= {SOURCE_MODIFIED_TS})"
        )
        .selectExpr(
            "case_id", "old_ethnicity", "ethnicity AS new_ethnicity", SOURCE_MODIFIED_TS
        )
    )


def repair_ethnicities(
    warehouse: Warehouse, raw: DataFrame, run_ts: datetime
) -> DataFrame:
    """Update the curated rows found by :func:`find_stale_ethnicities` and return the changes."""
    table = warehouse.table(CURATED)
    corrections = checkpointed(find_stale_ethnicities(raw, table.read()))
    _apply_corrections(
        table, corrections.selectExpr("case_id", "new_ethnicity AS ethnicity"), run_ts
    )
    warehouse.publish(CURATED)
    return corrections


def find_incorrect_fact_keys(
    facts: DataFrame, curated: DataFrame, members: Members
) -> DataFrame:
    """Find facts that match their curated case's source timestamp but not its dimension keys.

    Returns the expected keys alongside the existing ones, which are prefixed with ``old_``.
    """
    old_key_exprs = [f"{key} AS old_{key}" for key in MEMBER_KEYS]
    expected = with_member_keys(curated, members).select(
        "case_id", SOURCE_MODIFIED_TS, *MEMBER_KEYS
    )
    return (
        expected.join(
            facts.selectExpr(
                "case_id", f"{SOURCE_MODIFIED_TS} AS fact_ts", *old_key_exprs
            ),
            "case_id",
        )
        .where(f"{SOURCE_MODIFIED_TS} <=> fact_ts")
        .where(" OR ".join(f"{key} IS DISTINCT FROM old_{key}" for key in MEMBER_KEYS))
        .drop(SOURCE_MODIFIED_TS, "fact_ts")
    )


def repair_fact_keys(warehouse: Warehouse, run_ts: datetime) -> DataFrame:
    """Fix the facts found by :func:`find_incorrect_fact_keys`; return one row per changed key."""
    table = warehouse.table(FACTS)
    curated = warehouse.read(CURATED)
    corrections = checkpointed(
        find_incorrect_fact_keys(table.read(), curated, warehouse.members())
    )
    _apply_corrections(table, corrections.select("case_id", *MEMBER_KEYS), run_ts)
    warehouse.publish(FACTS)
    stack_args = ", ".join(
        f"'{dim.name}', old_{dim.key}, {dim.key}" for dim in DIMENSIONS
    )
    unpivot_expr = F.expr(
        f"stack({len(DIMENSIONS)}, {stack_args}) AS (dimension_name, old_key, new_key)"
    )
    return corrections.select("case_id", unpivot_expr).where(
        "old_key IS DISTINCT FROM new_key"
    )


def _apply_corrections(table: Table, corrections: DataFrame, run_ts: datetime) -> None:
    source = corrections.withColumn("modified_ts", time_literal(run_ts))
    merge(table, source, MergeRule.replacing(source.columns, ["case_id"]))

"""Checks for issues that affect merges: near-duplicate IDs, hot keys and undelivered open cases."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketry.functions.text import folded_id
from docketry.operators.conform import clean_cases
from docketry.operators.lookup import lookup
from docketry.operators.skew import task_group
from docketry.schemas import SOURCE_MODIFIED_TS
from docketry.scratch import checkpointed, stored


def find_near_duplicate_ids(raw: DataFrame, curated: DataFrame) -> DataFrame:
    """Return IDs that differ from another ID only in letter case or whitespace."""
    case_ids = checkpointed(
        curated.selectExpr("case_id", "true AS is_stored")
        .union(clean_cases(raw, "case_id").selectExpr("case_id", "false"))
        .groupBy("case_id")
        .agg(
            F.expr("bool_or(is_stored) AS is_stored"),
            F.expr("count_if(NOT is_stored) AS raw_rows"),
        )
        .withColumn("folded_id", folded_id("case_id"))
    )
    collisions = stored(
        case_ids.groupBy("folded_id")
        .agg(F.count("*").alias("variant_count"))
        .where("variant_count > 1 AND folded_id != ''")
    )
    near_duplicates = lookup(case_ids, collisions, ["folded_id"], "inner")
    return near_duplicates.select(
        "case_id", "folded_id", "variant_count", "is_stored", "raw_rows"
    )


def undelivered_open_cases(raw: DataFrame, curated: DataFrame) -> DataFrame:
    """Return unresolved curated cases missing from ``raw``, which merges would never close."""
    delivered_ids = clean_cases(raw, "case_id").distinct()
    undelivered = curated.where("resolution_date IS NULL").join(
        delivered_ids, "case_id", "left_anti"
    )
    return undelivered.select(
        "case_id", "region_name", "charge_date", SOURCE_MODIFIED_TS
    )


def find_frequent_values(
    raw: DataFrame, fields: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Find each field's trimmed values with a relative frequency of at least ``min_support``.

    Uses approximate top-k sketches. Values below half the threshold are never reported, and the
    error in ``row_estimate`` is less than a quarter of the threshold.
    """
    sketch_size = math.ceil(16 / min_support)
    sketches = [
        F.expr(f"approx_top_k(trim({name}), {sketch_size}, {sketch_size}) AS {name}")
        for name in fields
    ]
    return (
        raw.groupBy(task_group())
        .agg(F.count("*").alias("group_rows"), *sketches)
        .unpivot(["group_rows"], list(fields), "field_name", "top")
        .withColumn(
            "all_rows", F.sum("group_rows").over(Window.partitionBy("field_name"))
        )
        .selectExpr("field_name", "all_rows", "inline(top) AS (field_value, rows)")
        .where("field_value IS NOT NULL")
        .groupBy("field_name", "field_value", "all_rows")
        .agg(F.sum("rows").alias("row_estimate"))
        .where(F.col("row_estimate") >= F.col("all_rows") * (0.75 * min_support))
        .drop("all_rows")
    )

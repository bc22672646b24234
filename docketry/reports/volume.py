"""Distinct case volumes delivered by the regional offices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.operators.conform import clean_cases
from docketry.operators.skew import task_group

# A sketch keeps 2**13 hashes: it is exact up to that many cases, with a 1.1% standard error above.
_SKETCH_BITS = 13


def estimate_distinct_cases(raw_cases: DataFrame) -> DataFrame:
    """Count rows and estimate distinct cases per folder and load; null keys mark subtotals.

    Rows are sketched once per delivery, and subtotals are unions of those sketches. Theta
    sketches are used because their estimate depends only on the set of IDs, not on input order.
    """
    # Hash the IDs first because sketches ignore empty strings.
    sketch = F.theta_sketch_agg(F.xxhash64("case_id"), _SKETCH_BITS)
    delivery_sketches = (
        clean_cases(raw_cases, "source_folder", "load_ts", "case_id")
        .groupBy("source_folder", "load_ts", task_group())
        .agg(F.count("*").alias("row_count"), sketch.alias("cases"))
    )
    estimate = F.theta_sketch_estimate(F.theta_union_agg("cases", _SKETCH_BITS))
    return delivery_sketches.cube("source_folder", "load_ts").agg(
        F.sum("row_count").alias("row_count"), estimate.alias("case_estimate")
    )

"""Outcome comparisons across demographic groups and regions.

Only resolved cases with a matching member in every joined dimension are included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketry.operators.facts import Star
from docketry.operators.series import fill_gaps
from docketry.schemas import DEMOGRAPHIC, OFFENCE, OUTCOME, REGION
from docketry.scratch import checkpointed

_IS_RESOLVED = "resolution_date_key IS NOT NULL"


def compute_demographic_outcome_mix(star: Star) -> DataFrame:
    """Compare outcome shares in each age group, gender and ethnicity with the overall shares."""
    counts = (
        star.where(_IS_RESOLVED)
        .case_counts(DEMOGRAPHIC, OUTCOME, how="inner")
        .unpivot(
            ["outcome", "case_count"],
            list(DEMOGRAPHIC.labels),
            "field_name",
            "field_value",
        )
        .groupBy("field_name", "field_value", "outcome")
        .agg(F.sum("case_count").alias("case_count"))
    )
    total_cases = F.sum("case_count")
    totals = {
        "all_cases": total_cases.over(Window.partitionBy("field_name")),
        "value_cases": total_cases.over(
            Window.partitionBy("field_name", "field_value")
        ),
        "outcome_cases": total_cases.over(Window.partitionBy("field_name", "outcome")),
    }
    return counts.withColumns(totals).selectExpr(
        *counts.columns,
        "case_count / value_cases AS outcome_share",
        "(case_count / value_cases) / (outcome_cases / all_cases) AS share_ratio",
    )


def compute_offence_adjusted_outcomes(star: Star) -> DataFrame:
    """Compare each region's outcome counts with those expected from overall per-offence rates."""
    resolved = star.where(_IS_RESOLVED)
    counts = checkpointed(resolved.case_counts(REGION, OFFENCE, OUTCOME, how="inner"))
    offence_total = F.sum("cases").over(Window.partitionBy("offence_type"))
    rates = (
        counts.groupBy("offence_type", "outcome")
        .agg(F.sum("case_count").alias("cases"))
        .select(
            "offence_type", "outcome", (F.col("cases") / offence_total).alias("rate")
        )
    )
    expected = (
        counts.groupBy("region_name", "offence_type")
        .agg(F.sum("case_count").alias("cases"))
        .join(rates, "offence_type")
        .selectExpr(
            "region_name", "outcome", "0 AS observed", "cases * rate AS expected"
        )
    )
    totals = checkpointed(
        expected.union(counts.selectExpr("region_name", "outcome", "case_count", "0"))
        .groupBy("region_name", "outcome")
        .agg(F.sum("observed").alias("observed"), F.sum("expected").alias("expected"))
    )
    dense_totals = fill_gaps(
        totals, "region_name", "outcome", totals.agg(F.collect_set("outcome"))
    )
    return dense_totals.withColumn(
        "observed_ratio", F.try_divide("observed", "expected")
    )

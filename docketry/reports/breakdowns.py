"""Case counts from the star schema, broken down by dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketry.operators.facts import Star
from docketry.schemas import DEMOGRAPHIC, OFFENCE, OUTCOME, REGION


def build_case_rollup(star: Star) -> DataFrame:
    """Count total and resolved cases by region, offence, outcome and charge year."""
    counts = star.facts.groupBy(
        REGION.key, OFFENCE.key, OUTCOME.key, "charge_year"
    ).agg(F.count("*").alias("cases"), F.count("resolution_date_key").alias("resolved"))
    return (
        star.labelled(counts, REGION, OFFENCE, OUTCOME)
        .groupBy("region_name", "offence_type", "outcome", "charge_year")
        .agg(
            F.sum("cases").alias("case_count"),
            F.sum("resolved").alias("resolved_count"),
        )
    )


def cube(star: Star) -> DataFrame:
    """Count cases by region, outcome, gender and charge year, including all subtotals.

    ``totalled`` is the grouping ID, with a bit set for each rolled-up attribute, from 8 for region
    down to 1 for year. It distinguishes subtotals from groups with a null label.
    """
    attributes = ("region_name", "outcome", "gender", "charge_year")
    base_counts = star.case_counts(REGION, OUTCOME, DEMOGRAPHIC, by=["charge_year"])
    return (
        base_counts.groupBy(*attributes)
        .agg(F.sum("case_count").alias("case_count"))
        .cube(*attributes)
        .agg(
            F.grouping_id().cast("int").alias("totalled"),
            F.sum("case_count").alias("case_count"),
        )
        .select("totalled", *attributes, "case_count")
    )


def get_top_offences(star: Star, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` offences per region and year, with their share of that group's cases."""
    counts = (
        star.where("charge_year IS NOT NULL")
        .case_counts(REGION, OFFENCE, by=["charge_year"], how="inner")
        .groupBy("region_name", "charge_year", "offence_type")
        .agg(F.sum("case_count").alias("case_count"))
    )
    window = Window.partitionBy("region_name", "charge_year")
    rank = F.row_number().over(window.orderBy(F.desc("case_count"), "offence_type"))
    share = F.col("case_count") / F.sum("case_count").over(window)
    return (
        counts.withColumns({"place": rank, "case_share": share})
        .where(f"place <= {top_n}")
        .select(
            "region_name",
            "charge_year",
            "place",
            "offence_type",
            "case_count",
            "case_share",
        )
    )

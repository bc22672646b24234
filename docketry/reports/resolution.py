"""Charge-to-resolution time reports. Cases resolved before their charge date are excluded."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketry.functions.dates import date_literal, month_key

_DATES_IN_ORDER = "charge_date <= coalesce(resolution_date, charge_date)"
# The rank error of an approximate quantile is roughly the case count divided by this value.
_SKETCH_ACCURACY = 1000


def add_resolution_days(cases: DataFrame) -> DataFrame:
    """Add the resolution time as ``days``, which is null for missing or out-of-order dates."""
    days_sql = "IF(resolution_date >= charge_date, datediff(resolution_date, charge_date), NULL)"
    return cases.withColumn("days", F.expr(days_sql))


def compute_exact_percentiles(cases: DataFrame) -> DataFrame:
    """Compute the mean, median, p90 and maximum days to resolution per region and resolution year.

    Percentiles are computed from a histogram of whole days, which is exact and stays small.
    """
    histogram = (
        add_resolution_days(cases)
        .where("days IS NOT NULL")
        .groupBy(
            "region_name", F.year("resolution_date").alias("resolution_year"), "days"
        )
        .agg(F.count("*").alias("cases"))
    )
    return histogram.groupBy("region_name", "resolution_year").agg(
        F.expr("sum(cases) AS case_count"),
        F.expr("sum(days * cases) / sum(cases) AS mean_days"),
        F.expr("percentile(days, 0.5, cases) AS median_days"),
        F.expr("percentile(days, 0.9, cases) AS p90_days"),
        F.expr("max(days) AS max_days"),
    )


def compute_approx_percentiles(cases: DataFrame) -> DataFrame:
    """Estimate the median, p90 and p99 days to resolution per offence type."""
    quantiles = F.percentile_approx("days", [0.5, 0.9, 0.99], _SKETCH_ACCURACY)
    return (
        add_resolution_days(cases)
        .where("days IS NOT NULL")
        .groupBy("offence_type")
        .agg(F.count("*").alias("case_count"), quantiles.alias("days"))
        .selectExpr(
            "*", "days[0] AS p50_days", "days[1] AS p90_days", "days[2] AS p99_days"
        )
        .drop("days")
    )


def compute_cohort_resolution_rates(
    cases: DataFrame, as_of: date, horizons: Sequence[int] = (30, 90, 180, 365)
) -> DataFrame:
    """Compute the share of each charge-month cohort resolved within each horizon, in days.

    A horizon is reported only if it has elapsed for the entire cohort by ``as_of``.
    """
    resolved_counts_sql = ", ".join(
        f"{days}, count_if(days <= {days})" for days in horizons
    )
    return (
        add_resolution_days(cases.where(_DATES_IN_ORDER))
        .groupBy(F.last_day("charge_date").alias("month_end"))
        .agg(
            F.count("*").alias("case_count"),
            F.expr(f"map({resolved_counts_sql}) AS resolved"),
        )
        .selectExpr("*", "explode(resolved) AS (within_days, resolved_count)")
        .where(F.date_add("month_end", "within_days") <= date_literal(as_of))
        .select(
            month_key("month_end").alias("month_year_key"),
            "within_days",
            "case_count",
            "resolved_count",
            F.expr("resolved_count / case_count AS resolved_share"),
        )
    )


def compute_survival_curve(cases: DataFrame, as_of: date) -> DataFrame:
    """Compute each region's Kaplan-Meier survival curve (``still_open`` by ``elapsed_days``).

    Cases open on ``as_of`` are right-censored: they count as at risk up to that date.
    """
    duration_counts = (
        cases.withColumn("today", date_literal(as_of))
        .where(f"charge_date <= today AND {_DATES_IN_ORDER}")
        .withColumn(
            "elapsed_days",
            F.expr("datediff(least(resolution_date, today), charge_date)"),
        )
        .groupBy("region_name", "elapsed_days")
        .agg(
            F.expr("count(*) AS leaving"),
            F.expr("count_if(resolution_date <= today) AS resolved_count"),
        )
    )
    region_window = Window.partitionBy("region_name")
    survival_probability = F.product(F.expr("1 - resolved_count / at_risk"))
    return (
        duration_counts.withColumn(
            "at_risk",
            F.sum("leaving").over(region_window.orderBy(F.desc("elapsed_days"))),
        )
        .where("resolved_count > 0")
        .withColumn(
            "still_open",
            survival_probability.over(region_window.orderBy("elapsed_days")),
        )
        .select(
            "region_name", "elapsed_days", "at_risk", "resolved_count", "still_open"
        )
    )

"""Open caseload and case ageing reports. Open status is determined by dates, not by outcome."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketry.functions.dates import date_literal
from docketry.operators.series import fill_gaps
from docketry.scratch import checkpointed

# Maps each age band to its inclusive upper bound in days.
AGE_BANDS = {"0-30": 30, "31-90": 90, "91-180": 180, "181-365": 365}
OLDEST_BAND = "366+"


def count_daily_open_cases(cases: DataFrame) -> DataFrame:
    """Count end-of-day open cases per region, from the first to the last charge date.

    Each case contributes +1 on its charge date and -1 on its resolution date. The open count is
    the running total of these events, which avoids exploding each case into one row per day.
    """
    close_date_sql = "IF(resolution_date < charge_date, charge_date, resolution_date)"
    events_sql = f"stack(2, charge_date, 1, 0, {close_date_sql}, 0, 1) AS (calendar_date, charged, closed)"
    counts = checkpointed(
        cases.where("charge_date IS NOT NULL")
        .selectExpr("region_name", events_sql)
        .groupBy("region_name", "calendar_date")
        .agg(
            F.sum("charged").alias("charged_cases"),
            F.sum("closed").alias("closed_cases"),
        )
    )
    date_spine = counts.where("charged_cases > 0").selectExpr(
        "sequence(min(calendar_date), max(calendar_date))"
    )
    cumulative_window = Window.partitionBy("region_name").orderBy("calendar_date")
    open_cases = (
        F.expr("sum(charged_cases - closed_cases)")
        .over(cumulative_window)
        .alias("open_cases")
    )
    daily_counts = fill_gaps(counts, "region_name", "calendar_date", date_spine)
    return daily_counts.select(
        "region_name", "calendar_date", open_cases, "charged_cases"
    )


def compute_case_ageing(cases: DataFrame, as_of: date) -> DataFrame:
    """Count cases open on ``as_of`` by region and age band, and find the oldest in each group."""
    band_clauses = " ".join(
        f"WHEN age <= {max_days} THEN '{band}'" for band, max_days in AGE_BANDS.items()
    )
    return (
        cases.withColumn("today", date_literal(as_of))
        .where(
            "charge_date <= today AND (resolution_date IS NULL OR resolution_date > today)"
        )
        .withColumn("age", F.datediff("today", "charge_date"))
        .groupBy(
            "region_name",
            F.expr(f"CASE {band_clauses} ELSE '{OLDEST_BAND}' END AS age_band"),
        )
        .agg(
            F.expr("count(*) AS case_count"),
            F.expr("max(age) AS oldest_days"),
            F.expr("min(struct(charge_date, case_id)).case_id AS oldest_case_id"),
        )
    )

"""Charge and resolution trends. Cases with an unknown region are grouped under a null region."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketry.functions.dates import day_of_key, month_key
from docketry.functions.evaluation import prevent_inlining
from docketry.operators.calendar import build_calendar, get_date_span, with_calendar
from docketry.operators.facts import Star
from docketry.operators.series import fill_gaps
from docketry.schemas import CHARGE_MONTH_COLUMNS, REGION
from docketry.scratch import checkpointed


def compute_monthly_flow(star: Star) -> DataFrame:
    """Compute charges, resolutions and backlog per region and month.

    Covers the first to the last charge month. Cases with no charge date, or resolved before it,
    are excluded.
    """
    events_sql = (
        "stack(2, charge_date, 1, 0, resolution_date, 0, 1) AS (day, charged, resolved)"
    )
    counts_by_key = (
        star.facts.withColumn(
            "charge_date", prevent_inlining(day_of_key("charge_date_key"))
        )
        .withColumn(
            "resolution_date", prevent_inlining(day_of_key("resolution_date_key"))
        )
        .where("charge_date <= coalesce(resolution_date, charge_date)")
        .selectExpr(REGION.key, events_sql)
        .groupBy(REGION.key, F.trunc("day", "month").alias("month"))
        .agg(F.sum("charged").alias("charged"), F.sum("resolved").alias("resolved"))
    )
    counts = checkpointed(star.labelled(counts_by_key, REGION))
    month_spine = counts.where("charged > 0").selectExpr(
        "sequence(min(month), max(month), INTERVAL 1 MONTH)"
    )
    cumulative_window = Window.partitionBy("region_name").orderBy("month")
    return fill_gaps(counts, "region_name", "month", month_spine).select(
        "region_name",
        month_key("month").alias("month_year_key"),
        "charged",
        "resolved",
        F.expr("sum(charged - resolved)").over(cumulative_window).alias("backlog"),
    )


def compute_weekly_charges(star: Star, window_weeks: int = 4) -> DataFrame:
    """Count charges per region and ISO week, with a moving average over complete windows only."""
    week_start = F.trunc(day_of_key("charge_date_key"), "week")
    counts = checkpointed(
        star.case_counts(REGION, by=["charge_date_key"]).select(
            "region_name", week_start.alias("week_start"), "case_count"
        )
    ).where("week_start IS NOT NULL")
    week_spine = counts.selectExpr(
        "sequence(min(week_start), max(week_start), INTERVAL 7 DAY)"
    )
    rolling_window = Window.partitionBy("region_name").orderBy("week_start")
    rolling_window = rolling_window.rowsBetween(1 - window_weeks, Window.currentRow)
    is_complete = F.count("*").over(rolling_window) == window_weeks
    return fill_gaps(counts, "region_name", "week_start", week_spine).select(
        "region_name",
        "week_start",
        F.expr("extract(YEAROFWEEK FROM week_start) AS iso_year"),
        F.weekofyear("week_start").alias("week_of_year"),
        "case_count",
        F.when(is_complete, F.avg("case_count").over(rolling_window)).alias(
            "moving_average"
        ),
    )


def compute_year_over_year(star: Star) -> DataFrame:
    """Count monthly charges per region, with year-over-year growth and year-to-date totals."""
    yoy_window = Window.partitionBy("region_name", "charge_month").orderBy(
        "charge_year"
    )
    ytd_window = Window.partitionBy("region_name", "charge_year").orderBy(
        "charge_month"
    )
    return (
        star.where("charge_year IS NOT NULL AND charge_month IS NOT NULL")
        .case_counts(REGION, by=CHARGE_MONTH_COLUMNS)
        .repartition("region_name")
        .groupBy("region_name", *CHARGE_MONTH_COLUMNS)
        .agg(F.sum("case_count").alias("case_count"))
        .withColumn(
            "prior_count", F.sum("case_count").over(yoy_window.rangeBetween(-1, -1))
        )
        .fillna({"prior_count": 0})
        .withColumn(
            "growth", F.expr("try_divide(case_count - prior_count, prior_count)")
        )
        .withColumn("year_to_date", F.sum("case_count").over(ytd_window))
    )


def count_by_charge_and_resolution_quarter(facts: DataFrame) -> DataFrame:
    """Count cases by charge quarter and resolution quarter, which is null for open cases.

    Facts are aggregated by both date keys, then joined to a role-playing date dimension that
    spans those keys. Invalid date keys are treated as null.
    """
    roles = ("charge", "resolution")
    counts = checkpointed(
        facts.groupBy(*(f"{role}_date_key" for role in roles)).count()
    )
    parsed_dates = F.explode(
        F.array(*(day_of_key(f"{role}_date_key") for role in roles))
    )
    dim_date = build_calendar(
        facts.sparkSession,
        get_date_span(counts.select(parsed_dates.alias("day")), "day", "day"),
    )
    for role in roles:
        counts = with_calendar(
            counts, dim_date, role, ["calendar_year", "calendar_quarter"]
        )
    quarter_total = F.sum("case_count").over(
        Window.partitionBy("charge_year", "charge_quarter")
    )
    return (
        counts.groupBy(
            F.col("charge_calendar_year").alias("charge_year"),
            F.col("charge_calendar_quarter").alias("charge_quarter"),
            F.col("resolution_calendar_year").alias("resolution_year"),
            F.col("resolution_calendar_quarter").alias("resolution_quarter"),
        )
        .agg(F.sum("count").alias("case_count"))
        .withColumn("case_share", F.col("case_count") / quarter_total)
    )

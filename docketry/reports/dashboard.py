"""Caseload dashboard measures, computed from the star schema overall and per slicer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketry.functions.dates import day_of_key
from docketry.operators.facts import Star
from docketry.schemas import CHARGE_MONTH_COLUMNS, DIMENSIONS, MEMBER_KEYS

# Maps each slicer to its SQL expression. A null value means a missing dimension member or date.
SLICERS = {
    "all": "'All cases'",
    **{label: label for dimension in DIMENSIONS for label in dimension.labels},
    "charge_year": "string(charge_year)",
    "charge_quarter": "concat(charge_year, '-Q', (charge_month + 2) div 3)",
    "charge_month": "concat(charge_year, '-', lpad(charge_month, 2, '0'))",
}


def compute_measures(star: Star) -> DataFrame:
    """Compute case counts, shares and resolution metrics per ``slicer`` and ``slice``.

    Every slicer covers all cases. Mean resolution time excludes cases resolved before their
    charge date.
    """
    resolution_days = F.datediff(
        day_of_key("resolution_date_key"), day_of_key("charge_date_key")
    )
    grain_clauses = " ".join(
        f"WHEN grouping({key}) = 0 THEN '{key}'" for key in MEMBER_KEYS
    )
    aggregates = (
        star.facts.withColumn("days", resolution_days)
        .groupingSets(
            [*([key] for key in MEMBER_KEYS), CHARGE_MONTH_COLUMNS],
            *MEMBER_KEYS,
            *CHARGE_MONTH_COLUMNS,
        )
        .agg(
            F.expr(f"CASE {grain_clauses} ELSE 'month' END AS grain"),
            F.expr("count(*) AS cases"),
            F.expr("count(resolution_date_key) AS resolved"),
            F.expr("count_if(days >= 0) AS timed"),
            F.expr("sum(greatest(days, 0)) AS days"),
        )
    )
    stack_args = ", ".join(
        f"'{name}', {expr}, '{_get_slicer_grain(name)}'"
        for name, expr in SLICERS.items()
    )
    total_cases = F.sum("case_count").over(Window.partitionBy("slicer"))
    return (
        star.labelled(aggregates, *DIMENSIONS)
        .selectExpr(
            "*", f"stack({len(SLICERS)}, {stack_args}) AS (slicer, slice, slicer_grain)"
        )
        .where("slicer_grain = grain")
        .groupBy("slicer", "slice")
        .agg(
            F.expr("sum(cases) AS case_count"),
            F.expr("sum(cases - resolved) AS open_count"),
            F.expr("sum(resolved) AS resolved_count"),
            F.expr("sum(resolved) / sum(cases) AS resolved_share"),
            F.expr("try_divide(sum(days), sum(timed)) AS mean_days_to_resolve"),
        )
        .withColumn("case_share", F.col("case_count") / total_cases)
    )


def _get_slicer_grain(slicer: str) -> str:
    """Return the grain of the grouping set that provides the slicer's aggregates."""
    return next(
        (dimension.key for dimension in DIMENSIONS if slicer in dimension.labels),
        "month",
    )

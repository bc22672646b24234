"""Forecast a year of monthly charges for each region.

Regional monthly counts are too noisy to estimate seasonality, so the forecast is top-down: monthly
totals are forecast from the trend and seasonality of all prior years, then allocated to regions.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Weight of a month relative to the same month one year later.
YEARLY_DECAY = 0.9
# Leading months are outliers until the series first reaches this fraction of a typical month.
_OUTLIER_RATIO = 0.2


def count_monthly_charges(cases_df: DataFrame) -> DataFrame:
    """Count ``cases`` by non-empty region name and the ``year`` and ``month`` of charge."""
    year_month = [
        F.year("charge_date").alias("year"),
        F.month("charge_date").alias("month"),
    ]
    valid_df = cases_df.where("charge_date IS NOT NULL AND region_name != ''")
    return valid_df.groupBy("region_name", *year_month).agg(F.count("*").alias("cases"))


def forecast_year(charges_df: DataFrame, year: int) -> DataFrame:
    """Return 12 months of ``forecast_count`` for each region with charges before ``year``."""
    history_df = charges_df.where(f"year < {year}")
    # Cast to decimal so that sums do not depend on row order.
    decayed_cases = F.expr(
        f"CAST(cases * pow({YEARLY_DECAY}, {year} - year) AS decimal(28, 12))"
    )
    by_month = history_df.groupBy(F.expr(f"({year} - year) * 12 - month AS age"))
    totals = by_month.agg(
        F.sum("cases").alias("cases"), F.sum(decayed_cases).alias("faded")
    ).collect()
    cases_by_lag = {row.age: row.cases for row in totals}
    history = [
        cases_by_lag.get(lag, 0) for lag in range(max(cases_by_lag, default=-1), -1, -1)
    ]
    decayed_total = float(sum(row.faded for row in totals))
    last_year_total = sum(history[-12:])
    shares_df = history_df.groupBy("region_name").agg(
        (F.sum(decayed_cases).cast("double") / (decayed_total or 1)).alias("usual"),
        F.expr(
            f"sum(IF(year = {year - 1}, cases, 0)) / {last_year_total or 1} AS recent"
        ),
    )
    # Move a region's share towards last year's only as far as the change exceeds sampling noise.
    variance = f"greatest(recent, usual) / {last_year_total or 1}"
    recent_weight = f"greatest(1 - try_divide({variance}, pow(recent - usual, 2)), 0)"
    return shares_df.select(
        "region_name",
        F.expr(f"usual + {recent_weight} * (recent - usual) AS share"),
        F.posexplode(F.lit(forecast_next_twelve_months(history))).alias(
            "months_ahead", "total"
        ),
    ).selectExpr(
        "region_name", "months_ahead + 1 AS month", "share * total AS forecast_count"
    )


def forecast_next_twelve_months(history: Sequence[int]) -> list[float]:
    """Forecast the next 12 months as growth-adjusted weighted means of each calendar month.

    All months contribute, but weights decay with age and leading outliers get almost no weight.
    """
    if not any(history):
        return [0.0] * 12
    typical_count = sum(count**2 for count in history) / sum(history)
    ramp_weights = [
        min(peak / (_OUTLIER_RATIO * typical_count), 1) ** 4
        for peak in accumulate(history, max)
    ]
    counts, ramp_weights = list(reversed(history)), ramp_weights[::-1]

    def weighted_sum(values: Sequence[float], lags: range, decay: float) -> float:
        return sum(
            ramp_weights[lag] * decay ** (lag // 12) * values[lag] for lag in lags
        )

    base_lags = range(12, len(counts))
    base_total, next_total = (
        weighted_sum(series, base_lags, YEARLY_DECAY)
        for series in (counts, [0] * 12 + counts)
    )
    # Add a pseudocount of up to 1 to both totals so a few outliers are not mistaken for a trend.
    pseudocount = max(1 - base_total, 0)
    growth = (next_total + pseudocount) / (base_total + pseudocount)
    forecast = []
    for lag in range(11, -1, -1):
        seasonal_lags = range(lag, len(counts), 12) or range(len(counts))
        weighted_cases = weighted_sum(
            counts, seasonal_lags, YEARLY_DECAY * min(growth, 1)
        )
        total_weight = weighted_sum(
            [1] * len(counts), seasonal_lags, YEARLY_DECAY / max(growth, 1)
        )
        forecast.append(growth * weighted_cases / total_weight)
    return forecast

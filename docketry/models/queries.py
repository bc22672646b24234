"""Backtests that train on a folder's older cases and compare predictions with held-out actuals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from docketry.models.charges import forecast_year, count_monthly_charges
from docketry.models.duration import DurationModel
from docketry.models.outcome import OutcomeModel
from docketry.reports.resolution import add_resolution_days
from docketry.schemas import CURATED
from docketry.scratch import checkpointed
from docketry.sources.dataset import read_table

# Cases charged before this date have had time to be resolved and form the training set.
HELD_OUT_FROM = date(2023, 1, 1)
FORECAST_YEAR = 2024


def predict_resolution_days(
    spark: SparkSession, folder: str, held_out_from: date = HELD_OUT_FROM
) -> DataFrame:
    """Return the predicted and actual days to resolution for each held-out case."""
    train_df, test_df = _split_by_charge_date(
        read_table(spark, folder, CURATED), held_out_from
    )
    predictions_df = add_resolution_days(DurationModel.fit(train_df).predict(test_df))
    return predictions_df.selectExpr("case_id", "predicted_days", "days AS actual_days")


def predict_case_outcome(
    spark: SparkSession, folder: str, held_out_from: date = HELD_OUT_FROM
) -> DataFrame:
    """Return the predicted and actual outcome for each held-out case."""
    train_df, test_df = _split_by_charge_date(
        read_table(spark, folder, CURATED), held_out_from
    )
    actual = "IF(resolution_date IS NULL, NULL, outcome) AS actual_outcome"
    predictions_df = OutcomeModel.fit(train_df).predict(test_df)
    return predictions_df.selectExpr(
        "case_id", "predicted_outcome", "probability", actual
    )


def forecast_monthly_charges(
    spark: SparkSession, folder: str, year: int = FORECAST_YEAR
) -> DataFrame:
    """Return the forecast and actual charge counts for each region and month of ``year``."""
    charges_df = checkpointed(count_monthly_charges(read_table(spark, folder, CURATED)))
    actuals_df = charges_df.where(f"year = {year}")
    return (
        forecast_year(charges_df, year)
        .join(actuals_df, ["region_name", "month"], "left")
        .selectExpr(
            "region_name",
            f"{year} * 100 + month AS month_year_key",
            "forecast_count",
            "coalesce(cases, 0) AS actual_count",
        )
    )


def _split_by_charge_date(
    cases: DataFrame, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    return cases.where(f"charge_date < DATE '{cutoff}'"), cases.where(
        f"charge_date >= DATE '{cutoff}'"
    )

"""Short summary reports displayed when a job completes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.schemas import CHARGE_MONTH_COLUMNS, Dimension


def count_curated_cases(cases: DataFrame) -> DataFrame:
    """Count cases by region and charge month, sorted by those columns."""
    return _count_cases_by(cases, "region_name", *CHARGE_MONTH_COLUMNS)


def count_facts_by_month(facts: DataFrame) -> DataFrame:
    """Count fact rows by charge month, oldest first."""
    return _count_cases_by(facts, *CHARGE_MONTH_COLUMNS)


def preview_members(
    members: DataFrame, dimension: Dimension, limit: int = 20
) -> DataFrame:
    return members.orderBy(dimension.key).limit(limit)


def _count_cases_by(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count("*").alias("case_count")).orderBy(*keys)

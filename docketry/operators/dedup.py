"""Deduplication operators for removing superseded and duplicate rows.

These use aggregations rather than windows or joins. Partial aggregation means each task shuffles
only one row per key, so a heavily skewed key costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.schemas import CASE_CONTENT_FIELDS, SOURCE_MODIFIED_TS


def latest_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Return the maximum ``order_cols`` tuple for each key, plus any extra ``aggregates``.

    Columns are compared left to right, and nulls sort lowest. Other columns are dropped, so the
    result does not depend on input order. The output is partitioned and sorted by key, so merging
    it into a table does not shuffle it again.
    """
    versions_df = df.withColumn("latest", F.struct(*order_cols))
    latest_df = versions_df.groupBy(*key_cols).agg(
        F.max("latest").alias("latest"), *aggregates
    )
    return latest_df.select("*", "latest.*").drop("latest")


def get_latest_cases(cases_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the latest version of each cleaned case by timestamp, with its ``row_count``.

    Ties are broken by the greatest field values. With ``group_cols``, one version is kept per
    case and group.
    """
    order_cols = [SOURCE_MODIFIED_TS, *CASE_CONTENT_FIELDS]
    return latest_per_key(
        cases_df, ["case_id", *group_cols], order_cols, F.count("*").alias("row_count")
    )


def distinct_except(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct rows of ``df`` not in ``existing_df``, using null-safe equality."""
    columns = df.columns
    union_df = existing_df.selectExpr(*columns, "true AS is_known").union(
        df.selectExpr("*", "false")
    )
    flagged_df = union_df.groupBy(*columns).agg(F.bool_or("is_known").alias("is_known"))
    return flagged_df.where("NOT is_known").drop("is_known")

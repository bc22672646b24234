"""Checks for conflicting and late-arriving case versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketry.operators.conform import get_timestamped_cases
from docketry.operators.skew import HotKeys
from docketry.schemas import (
    CASE_CONTENT_FIELDS,
    CASE_FIELDS,
    DELIVERY_COLUMNS,
    SOURCE_MODIFIED_TS,
)


def find_version_conflicts(raw: DataFrame) -> DataFrame:
    """Return the case ID and source timestamp pairs that have conflicting content after cleaning.

    When ``is_newest`` is true, the tie-breaker alone determines which version is curated.
    """
    variants = (
        get_timestamped_cases(raw, *CASE_CONTENT_FIELDS).groupBy(*CASE_FIELDS).count()
    )
    conflicts = (
        variants.groupBy("case_id", SOURCE_MODIFIED_TS)
        .agg(F.count("*").alias("variant_count"), F.sum("count").alias("row_count"))
        .where("variant_count > 1")
    )
    latest_per_case = (
        get_timestamped_cases(raw)
        .groupBy("case_id")
        .agg(F.max(SOURCE_MODIFIED_TS).alias(SOURCE_MODIFIED_TS))
    )
    # Including the timestamp in the join key spreads a hot case ID's conflicts across tasks.
    flagged_latest = latest_per_case.withColumn("is_newest", F.lit(True))
    return conflicts.join(
        flagged_latest, ["case_id", SOURCE_MODIFIED_TS], "left"
    ).fillna({"is_newest": False})


def count_late_arriving_rows(raw: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Count late-arriving and resent rows per delivery.

    Each row is compared with its case's high-water mark, the latest source timestamp across all
    earlier loads: older rows are late and equal ones are resent. Cases in ``hot_keys`` are salted
    across tasks, and their latest timestamp per load is replicated to every salt as an extra row
    with a null source folder.
    """
    cases = get_timestamped_cases(raw, *DELIVERY_COLUMNS)
    latest_per_load = (
        cases.where(hot_keys.is_hot)
        .groupBy("case_id", "load_ts")
        .agg(F.max(SOURCE_MODIFIED_TS).alias(SOURCE_MODIFIED_TS))
    )
    # Only a load's first row is preceded solely by earlier loads, so it sets the load's high-water mark.
    arrival_window = Window.partitionBy("case_id", "salt").orderBy("load_ts")
    preceding_window = arrival_window.rowsBetween(Window.unboundedPreceding, -1)
    with_high_water_mark = (
        hot_keys.salted(cases)
        .unionByName(hot_keys.replicated(latest_per_load), allowMissingColumns=True)
        .withColumn("newest_before", F.max(SOURCE_MODIFIED_TS).over(preceding_window))
        .withColumn(
            "opens_load", F.lag("load_ts").over(arrival_window) != F.col("load_ts")
        )
        .withColumn(
            "mark",
            F.max(F.expr("IF(opens_load, newest_before, NULL)")).over(arrival_window),
        )
    )
    minutes_behind = f"IF({SOURCE_MODIFIED_TS} < mark, (mark - {SOURCE_MODIFIED_TS}) div INTERVAL 1 MINUTE, NULL)"
    return (
        with_high_water_mark.where("source_folder IS NOT NULL")
        .groupBy(*DELIVERY_COLUMNS)
        .agg(
            F.expr("count(*) AS stamped_rows"),
            F.expr(f"count_if({SOURCE_MODIFIED_TS} < mark) AS late_rows"),
            F.expr(f"count_if({SOURCE_MODIFIED_TS} = mark) AS resent_rows"),
            F.expr(f"max({minutes_behind}) AS max_minutes_behind"),
        )
    )

"""Data quality metrics per delivery (the rows from one region's folder in one load)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketry.functions.dates import strict_date, strict_stamp
from docketry.functions.text import trim_to_null, shape
from docketry.operators.conform import conform, is_unparseable
from docketry.operators.fields import value_counts
from docketry.schemas import (
    CASE_FIELDS,
    DELIVERY_COLUMNS,
    SOURCE_MODIFIED_TS,
    TIME_FIELDS,
)
from docketry.scratch import checkpointed
from docketry.sources.manifest import get_manifest_folders

DRIFT_FIELDS = ("offence_type", "age_group", "gender", "ethnicity", "outcome")


def profile_fields(raw: DataFrame) -> DataFrame:
    """Compute blank, distinct and unparseable counts and maximum length per delivery and field."""
    value_stats = (
        raw.unpivot(list(DELIVERY_COLUMNS), list(CASE_FIELDS), "field_name", "text")
        .groupBy(
            *DELIVERY_COLUMNS, "field_name", F.expr("nullif(trim(text), '') AS value")
        )
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count_if(text != trim(text)) AS padded_rows"),
            F.expr("max(octet_length(text)) AS most_bytes"),
        )
    )
    # Parse each distinct value once. Padded occurrences of a valid value still count as unparseable.
    is_parseable = F.when(
        F.col("field_name") == SOURCE_MODIFIED_TS, strict_stamp("value").isNotNull()
    ).when(
        F.col("field_name").isin("charge_date", "resolution_date"),
        strict_date("value").isNotNull(),
    )
    unparseable_rows = (
        "CASE is_readable WHEN true THEN padded_rows WHEN false THEN row_count END"
    )
    padding = "most_bytes - coalesce(octet_length(value), 0)"
    return (
        value_stats.withColumn("is_readable", is_parseable)
        .groupBy(*DELIVERY_COLUMNS, "field_name")
        .agg(
            F.expr("sum(row_count) AS row_count"),
            F.expr("sum(IF(value IS NULL, row_count, 0)) AS blank_count"),
            F.expr("count(value) AS distinct_count"),
            F.expr(
                f"coalesce(sum(IF(value IS NULL, 0, {unparseable_rows})), 0) AS unreadable_count"
            ),
            F.expr(f"max(coalesce(length(value), 0) + {padding}) AS max_length"),
        )
    )


def profile_unparseable_dates(raw: DataFrame) -> DataFrame:
    """Count unparseable dates and timestamps by delivery, field and format pattern.

    Cleaning converts these values to null. Many values with the same pattern, such as 9999-99-99,
    indicate that an office has changed its format.
    """
    unparseable_values = [
        F.when(is_unparseable(name), F.col(name)).alias(name) for name in TIME_FIELDS
    ]
    return (
        value_counts(
            raw.select(*DELIVERY_COLUMNS, *unparseable_values),
            TIME_FIELDS,
            per=DELIVERY_COLUMNS,
        )
        .groupBy(*DELIVERY_COLUMNS, "field_name", shape("field_value").alias("shape"))
        .agg(
            F.sum("row_count").alias("row_count"), F.min("field_value").alias("example")
        )
        .where("example IS NOT NULL")
    )


def compute_freshness(raw: DataFrame, manifest: DataFrame) -> DataFrame:
    """Compute the row count, latest source timestamp and lag for every load and known folder.

    Timestamps after the load time are invalid, so they are counted separately and excluded from
    the freshness calculation.
    """
    delivery_stats = checkpointed(
        conform(raw.select(*DELIVERY_COLUMNS, SOURCE_MODIFIED_TS))
        .groupBy(*DELIVERY_COLUMNS)
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr(f"count_if({SOURCE_MODIFIED_TS} > load_ts) AS future_rows"),
            F.expr(
                f"max({SOURCE_MODIFIED_TS}) FILTER (WHERE {SOURCE_MODIFIED_TS} <= load_ts) AS newest_ts"
            ),
        )
    )
    folders = (
        get_manifest_folders(manifest)
        .selectExpr("source_folder", "true AS is_listed")
        .union(delivery_stats.selectExpr("source_folder", "false"))
        .groupBy("source_folder")
        .agg(F.bool_or("is_listed").alias("is_listed"))
    )
    expected = folders.withColumn(
        "loads", delivery_stats.agg(F.collect_set("load_ts")).scalar()
    )
    return (
        expected.selectExpr("explode(loads) AS load_ts", "source_folder", "is_listed")
        .join(delivery_stats, list(DELIVERY_COLUMNS), "left")
        .fillna(0, ["row_count", "future_rows"])
        .withColumn(
            "lag_minutes", F.expr("bigint((load_ts - newest_ts) div INTERVAL 1 MINUTE)")
        )
    )


def compute_label_drift(raw: DataFrame) -> DataFrame:
    """Measure each categorical field's distribution drift since the folder's previous delivery.

    ``distance`` is the total variation distance: 0 for identical distributions, 1 for disjoint
    ones. Increases and decreases in relative frequency balance out, so it equals the sum of the
    increases alone, and values absent from the current delivery need no rows.
    """
    counts = checkpointed(
        value_counts(raw, DRIFT_FIELDS, per=DELIVERY_COLUMNS)
        .groupBy(
            *DELIVERY_COLUMNS,
            "field_name",
            F.expr("coalesce(lower(trim(field_value)), '') AS value"),
        )
        .agg(F.sum("row_count").alias("row_count"))
    )
    folder_window = Window.partitionBy("source_folder", "field_name").orderBy("load_ts")
    totals = (
        counts.groupBy(*DELIVERY_COLUMNS, "field_name")
        .agg(F.sum("row_count").alias("total"))
        .withColumn("previous_load_ts", F.lag("load_ts").over(folder_window))
        .withColumn("previous_total", F.lag("total").over(folder_window))
        .where("previous_load_ts IS NOT NULL")
    )
    value_window = Window.partitionBy("source_folder", "field_name", "value").orderBy(
        "load_ts"
    )
    frequency_increase = (
        "greatest(row_count / total - previous_rows / previous_total, 0)"
    )
    return (
        counts.withColumn(
            "last_seen", F.lag(F.struct("load_ts", "row_count")).over(value_window)
        )
        .join(totals, [*DELIVERY_COLUMNS, "field_name"])
        .withColumn(
            "previous_rows",
            F.expr("IF(last_seen.load_ts = previous_load_ts, last_seen.row_count, 0)"),
        )
        .groupBy("source_folder", "load_ts", "field_name", "previous_load_ts")
        .agg(
            F.expr(f"least(sum({frequency_increase}), 1) AS distance"),
            F.expr("count_if(previous_rows = 0) AS new_values"),
        )
    )


def find_region_mismatches(raw: DataFrame) -> DataFrame:
    """Return region names that do not match their source folder, with their frequencies."""
    matches_folder = "replace(lower(region_name), '_', ' ') <=> replace(lower(source_folder), '_', ' ')"
    folder_counts = raw.groupBy("source_folder").agg(F.count("*").alias("folder_rows"))
    return (
        raw.withColumn("region_name", F.initcap(trim_to_null("region_name")))
        .where(~F.expr(matches_folder))
        .groupBy("source_folder", "region_name")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count(DISTINCT trim(case_id)) AS case_count"),
        )
        .join(folder_counts, "source_folder")
        .withColumn("folder_share", F.col("row_count") / F.col("folder_rows"))
        .drop("folder_rows")
    )

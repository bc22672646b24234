"""Export the star schema as a denormalized table for reporting tools that cannot join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions.dates import day_of_key
from docketry.operators.facts import Star
from docketry.schemas import DIMENSIONS, INT, TYPED_FIELDS, TableSpec
from docketry.warehouse import Warehouse

EXPORT = TableSpec(
    "case_export",
    {**TYPED_FIELDS, "days_to_resolve": INT, "charge_year": INT},
    ("charge_year",),
)


def denormalize_cases(star: Star) -> DataFrame:
    """Return one row per fact with keys resolved to labels and dates, or null if unmatched."""
    denormalized = star.labelled(star.facts, *DIMENSIONS).withColumns(
        {
            "charge_date": day_of_key("charge_date_key"),
            "resolution_date": day_of_key("resolution_date_key"),
        }
    )
    days_to_resolve = F.datediff("resolution_date", "charge_date")
    return denormalized.withColumn("days_to_resolve", days_to_resolve).select(
        *EXPORT.columns
    )


def export_star(warehouse: Warehouse, star: Star) -> None:
    """Overwrite the export with :func:`denormalize_cases` output, partitioned by charge year."""
    warehouse.table(EXPORT).overwrite(denormalize_cases(star))
    warehouse.publish(EXPORT)

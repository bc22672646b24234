"""Streaming loads for the star schema: fact key lookups and new dimension members."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions.dates import date_key
from docketry.operators.conform import clean_cases, conform
from docketry.operators.facts import Members, with_member_keys
from docketry.plans.members import append_members
from docketry.schemas import SOURCE_MODIFIED_TS, Dimension
from docketry.sources.table import Progress, Table
from docketry.streaming.sinks import stream_into_files, stream_into_table
from docketry.warehouse import Warehouse


def lookup_dimension_keys(raw: DataFrame, members: Members) -> DataFrame:
    """Replace labels and dates with dimension keys; set ``needs_member`` if a label is unknown."""
    needs_member = " OR ".join(
        _missing_member_predicate(dimension) for dimension in members
    )
    return with_member_keys(clean_cases(raw), members).select(
        "case_id",
        *(dimension.key for dimension in members),
        date_key("charge_date").alias("charge_date_key"),
        date_key("resolution_date").alias("resolution_date_key"),
        SOURCE_MODIFIED_TS,
        "load_ts",
        F.expr(needs_member).alias("needs_member"),
    )


def stream_keyed_rows(
    warehouse: Warehouse, raw: DataFrame, members: Members
) -> DataFrame:
    """Append :func:`lookup_dimension_keys` output to ``keyed_rows`` and return all rows so far."""
    return stream_into_files(
        warehouse, "keyed_rows", lookup_dimension_keys(raw, members)
    )


def stream_dimension_members(
    warehouse: Warehouse, raw: DataFrame, dimension: Dimension
) -> None:
    """Append each micro-batch's new members. Replays are idempotent: existing members are skipped."""

    def append_batch(table: Table, batch_df: DataFrame, _: Progress) -> None:
        append_members(table, batch_df, dimension)

    labels_df = conform(raw.select(*dimension.labels))
    stream_into_table(warehouse, dimension.layout, labels_df, append_batch)
    warehouse.publish(dimension.layout)


def _missing_member_predicate(dimension: Dimension) -> str:
    non_blank_conditions = [
        f"coalesce({name}, '') != ''"
        for name in dimension.labels
        if dimension.skip_blank
    ]
    return f"({' AND '.join([f'{dimension.key} IS NULL', *non_blank_conditions])})"

"""Streaming ingestion: parse landed files into typed rows and deduplicate records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions.dates import month_key, strict_stamp
from docketry.operators.conform import clean_cases, without_id
from docketry.operators.dedup import distinct_except
from docketry.operators.lookup import filter_by_keys
from docketry.schemas import (
    CASE_FIELDS,
    INT,
    LONG,
    SOURCE_MODIFIED_TS,
    TEXT_FIELDS,
    TableSpec,
)
from docketry.scratch import staged
from docketry.session import run_concurrently
from docketry.sources.records import parse_records_by_position
from docketry.sources.table import Progress, Table
from docketry.streaming.sinks import stream_into_files, stream_into_table
from docketry.warehouse import Warehouse

DISTINCT_RECORDS = TableSpec(
    "distinct_records",
    {**TEXT_FIELDS, "record_hash": LONG, "stamp_month": INT},
    ("stamp_month",),
)


def clean_landed_files(warehouse: Warehouse) -> DataFrame:
    """Clean the files that landed since the last call and return all typed rows so far.

    Valid rows are appended to ``typed_lines`` and rows with a null ID to ``rejected_lines``.
    Landing an unchanged file again adds no rows.
    """
    records_df = parse_records_by_position(warehouse.landing.line_stream())
    typed_df, _ = run_concurrently(
        warehouse.spark,
        lambda: stream_into_files(warehouse, "typed_lines", clean_cases(records_df)),
        lambda: stream_into_files(warehouse, "rejected_lines", without_id(records_df)),
    )
    return typed_df


def drop_repeats(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Deduplicate the stream against the output table, append new records and return the table.

    Duplicates can arrive arbitrarily late, so the full history is needed. The output table serves
    as that state: a state store would duplicate the data and shuffle all copies of a record to
    one task. Duplicates share a source timestamp, so each micro-batch reads only the hashes in its
    own month partitions and compares full records only where a hash matches.
    """

    def append_new_records(
        table: Table, batch_df: DataFrame, progress: Progress
    ) -> None:
        records_df = batch_df.distinct().withColumns(
            {
                "record_hash": F.xxhash64(*CASE_FIELDS),
                "stamp_month": month_key(strict_stamp(SOURCE_MODIFIED_TS)),
            }
        )
        if table.is_empty:
            table.append(records_df, progress)
            return
        with (
            staged(records_df) as incoming_df,
            staged(
                _find_records_with_matching_hash(table, incoming_df).select(
                    "record_hash", "stamp_month"
                )
            ) as matches_df,
        ):
            table.append(
                distinct_except(
                    incoming_df, _find_records_with_matching_hash(table, matches_df)
                ),
                progress,
            )

    stream_into_table(
        warehouse, DISTINCT_RECORDS, raw.select(*CASE_FIELDS), append_new_records
    )
    return warehouse.read(DISTINCT_RECORDS).select(*CASE_FIELDS)


def _find_records_with_matching_hash(table: Table, records_df: DataFrame) -> DataFrame:
    """Return stored records whose hash is in ``records_df``, reading only its month partitions."""
    partition_counts = {
        (month,): row_count
        for month, row_count in records_df.groupBy("stamp_month").count().collect()
    }
    return filter_by_keys(
        table.read(partition_counts),
        records_df.select("record_hash"),
        sum(partition_counts.values()),
    )

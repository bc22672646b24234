"""Curation job: transform raw text records into one clean, current row per case."""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation

from docketry.functions.dates import is_in_timestamps, time_literal
from docketry.logs import log
from docketry.operators.ambiguity import get_unambiguous_writes
from docketry.operators.conform import (
    conform,
    conform_and_count,
    with_audit_timestamps,
    with_charge_month,
    filter_non_null_ids,
    without_id,
)
from docketry.operators.dedup import get_latest_cases
from docketry.operators.upsert import MergeRule
from docketry.plans.compaction import compact
from docketry.plans.merging import DUPLICATE_KEY, merge
from docketry.reports.reviews import count_curated_cases
from docketry.schemas import (
    CASE_FIELDS,
    CURATED,
    UNEXPECTED_HEADERS,
    REJECTED,
    SOURCE_MODIFIED_TS,
)
from docketry.session import run_concurrently
from docketry.sources.records import find_unexpected_headers, parse_records_by_position
from docketry.sources.table import Progress
from docketry.warehouse import Warehouse

# A newer version overwrites a case but preserves the ethnicity it was first inserted with.
CURATED_RULE = MergeRule.replacing(
    CURATED.columns,
    ["case_id"],
    version=SOURCE_MODIFIED_TS,
    insert_only=("ethnicity", "created_ts"),
)
UPDATE_ALL_FIELDS = MergeRule.replacing(
    CURATED.columns,
    ["case_id"],
    version=SOURCE_MODIFIED_TS,
    insert_only=("created_ts",),
)


@dataclass(frozen=True)
class CurationOptions:
    """Options for the curation job.

    Attributes:
        dedup: Keep only the latest version of each case in the batch. If disabled, the initial
            load stores every version, and later loads are rejected if multiple rows would write
            the same case.
        update_ethnicity: Allow a newer version to update ethnicity like any other field.
        keep_null_ids: Store records with a null ID instead of quarantining them. They never
            match an existing row, so every run inserts them again.
        count_unreadable: Log the number of unparseable dates and timestamps set to null.
    """

    dedup: bool = True
    update_ethnicity: bool = False
    keep_null_ids: bool = False
    count_unreadable: bool = False


DEFAULT_CURATION = CurationOptions()


def curate_delivery(
    warehouse: Warehouse, run_ts: datetime, options: CurationOptions = DEFAULT_CURATION
) -> DataFrame:
    """Run :func:`curate` on the latest landed files and report unexpected headers.

    As in a replay, the ``run_ts`` load is recorded in the table's progress so that it can be
    withdrawn later.
    """
    lines = warehouse.landing.lines()
    table = warehouse.table(CURATED)
    load_id = run_ts.isoformat()
    progress = {load_id: table.progress.get(load_id, table.version + 1)}
    _, review = run_concurrently(
        warehouse.spark,
        lambda: report_unexpected_headers(warehouse, lines),
        lambda: curate(
            warehouse, parse_records_by_position(lines), run_ts, options, progress
        ),
    )
    return review


def curate(
    warehouse: Warehouse,
    records: DataFrame,
    run_ts: datetime,
    options: CurationOptions = DEFAULT_CURATION,
    progress: Progress | None = None,
) -> DataFrame:
    """Clean ``records``, create or merge into the curated table, and return its case counts."""
    table = warehouse.table(CURATED)
    raw_cases = records.select(*CASE_FIELDS)
    observation = Observation()
    cases = (
        conform_and_count(raw_cases, observation)
        if options.count_unreadable
        else conform(raw_cases)
    )
    if not options.keep_null_ids:
        cases = filter_non_null_ids(cases)
    progress = dict(progress or {})
    if options.dedup:
        cases = get_latest_cases(cases)
    elif table.exists:
        cases = get_unambiguous_writes(cases, table.read())
    else:
        progress[DUPLICATE_KEY] = "case_id"

    rule = UPDATE_ALL_FIELDS if options.update_ethnicity else CURATED_RULE
    write_tasks = [lambda: merge(table, to_curated_rows(cases, run_ts), rule, progress)]
    if not options.keep_null_ids:
        records_with_load_ts = records.withColumn("load_ts", time_literal(run_ts))
        write_tasks.append(
            lambda: quarantine_rejected_records(
                warehouse, records_with_load_ts, [run_ts]
            )
        )
    run_concurrently(warehouse.spark, *write_tasks)
    compact(table)
    warehouse.publish(CURATED)

    if options.count_unreadable:
        log.info("Cleaning counted %s", observation.get)
    review = count_curated_cases(table.read())
    warehouse.report("curated_review", review)
    return review


def to_curated_rows(cases: DataFrame, run_ts: datetime) -> DataFrame:
    """Project cleaned cases to the curated schema, with ``run_ts`` as the audit timestamps."""
    return with_audit_timestamps(with_charge_month(cases), run_ts).select(
        *CURATED.columns
    )


def quarantine_rejected_records(
    warehouse: Warehouse, raw: DataFrame, load_timestamps: Collection[datetime]
) -> None:
    """Append records with a null ID from the given loads to the rejected table.

    Rerunning a load, with the same or different files, appends only records not already stored.
    """
    if not load_timestamps:
        return
    table = warehouse.table(REJECTED)
    rejected = (
        without_id(raw)
        .where(is_in_timestamps("load_ts", load_timestamps))
        .to(REJECTED.schema)
    )
    if processed_loads := [
        ts for ts in load_timestamps if ts.isoformat() in table.progress
    ]:
        rejected = rejected.exceptAll(
            table.read().where(is_in_timestamps("load_ts", processed_loads))
        )
    table.append(
        rejected.hint("rebalance"), {ts.isoformat(): True for ts in load_timestamps}
    )


def report_unexpected_headers(warehouse: Warehouse, lines: DataFrame) -> None:
    """Report files with an unexpected header, since their fields may be parsed incorrectly."""
    warehouse.report(
        UNEXPECTED_HEADERS.name, find_unexpected_headers(lines), logging.WARNING
    )

"""Raw history: every landed record, uncleaned, with its load, file and line number for lineage."""

from __future__ import annotations

from datetime import datetime

from docketry.functions.dates import is_in_timestamps, time_literal
from docketry.operators.conform import find_hot_case_ids
from docketry.quality.deliveries import profile_fields
from docketry.quality.files import file_shapes
from docketry.reports.history import build_case_history
from docketry.schemas import RAW_CASES
from docketry.session import run_concurrently
from docketry.sources.records import parse_records_by_position
from docketry.warehouse import Warehouse


def add_delivery_to_history(warehouse: Warehouse, run_ts: datetime) -> None:
    """Store the latest delivery as load ``run_ts``, replacing any rows with that load timestamp.

    A new load is a single append, and rerunning it is a no-op. The history is rewritten only when
    a different delivery replaces a load. A failure between the rewrite and the append leaves that
    load missing, but never partial or duplicated.
    """
    table = warehouse.table(RAW_CASES)
    load_id = run_ts.isoformat()
    delivery_no = warehouse.landing.newest_number
    if table.progress.get(load_id) == delivery_no:
        return
    records = parse_records_by_position(warehouse.landing.numbered_lines(), "line_no")
    is_current_load = is_in_timestamps("load_ts", [run_ts])
    if not table.read().where(is_current_load).isEmpty():
        table.overwrite(
            table.read_to_rewrite().where(~is_current_load), {load_id: None}
        )
    table.append(
        records.withColumn("load_ts", time_literal(run_ts)), {load_id: delivery_no}
    )


def audit_history(warehouse: Warehouse) -> None:
    """Report the latest files' structure, plus field profiles and case versions for all loads."""
    raw = warehouse.read(RAW_CASES)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.report("file_shapes", file_shapes(warehouse.landing.lines())),
        lambda: warehouse.report("raw_profile", profile_fields(raw)),
        lambda: warehouse.report(
            "case_history", build_case_history(raw, find_hot_case_ids(raw))
        ),
    )

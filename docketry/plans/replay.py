"""Replay a backlog of loads in chronological order.

Each table records a load, along with the curated table version it produced, in the same commit
as the load's rows. An interrupted replay therefore resumes at exactly the stage and load that
did not finish.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions.dates import is_in_timestamps, time_literal
from docketry.operators.ambiguity import find_ambiguous_keys
from docketry.operators.conform import clean_cases
from docketry.operators.dedup import get_latest_cases
from docketry.operators.skew import find_hot_keys
from docketry.plans import curation, star
from docketry.plans.compaction import compact
from docketry.plans.merging import MergeHints, merge
from docketry.schemas import CURATED, FACTS, SOURCE_MODIFIED_TS
from docketry.scratch import checkpointed, staged
from docketry.session import run_pipelined
from docketry.warehouse import Warehouse


def get_load_timestamps(raw: DataFrame) -> list[datetime]:
    """Return the distinct load timestamps in ascending order."""
    return sorted(row.load_ts for row in raw.select("load_ts").distinct().collect())


def replay_to_curated(warehouse: Warehouse, raw: DataFrame) -> None:
    """Merge each pending load into the curated table, using its timestamp as the run timestamp."""
    load_timestamps = get_load_timestamps(raw)
    with _pending_load_merger(warehouse, raw, load_timestamps) as merge_cases:
        for load_ts in load_timestamps:
            merge_cases(load_ts)


def replay_to_star(warehouse: Warehouse, raw: DataFrame) -> None:
    """Like :func:`replay_to_curated`, but refresh the star schema after every load.

    Each refresh reads the curated snapshot for its own load, so it can run concurrently with the
    next merge. Once the star schema is up to date, refreshes are incremental and process only
    the cases written by their load.
    """
    load_timestamps = get_load_timestamps(raw)

    def update_dimensions(load_ts: datetime) -> None:
        if load_ts.isoformat() not in warehouse.table(FACTS).progress:
            _, _, changed = _get_curated_state_after_load(
                warehouse, load_timestamps, load_ts
            )
            star.update_dimensions(warehouse, changed)

    def merge_facts(load_ts: datetime) -> None:
        if load_ts.isoformat() not in warehouse.table(FACTS).progress:
            version, cases, changed = _get_curated_state_after_load(
                warehouse, load_timestamps, load_ts
            )
            date_span = star.rebuild_date_dimension(warehouse, cases)
            hints = MergeHints(
                None if changed is cases else changed.count(),
                load_ts != load_timestamps[-1],
            )
            star.merge_facts(
                warehouse,
                changed,
                date_span,
                load_ts,
                {load_ts.isoformat(): version},
                hints,
            )

    with _pending_load_merger(warehouse, raw, load_timestamps) as merge_cases:
        run_pipelined(
            warehouse.spark,
            load_timestamps,
            merge_cases,
            update_dimensions,
            merge_facts,
        )
    star.finalize_star(warehouse)


def replay_without_dedup(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Merge loads without deduplication, rejecting any with ambiguous merge keys.

    All loads are validated against the table's state before the replay. Rejected loads are skipped.
    Returns the IDs that multiple rows in the same load would insert or update.
    """
    cases = clean_cases(raw, "case_id", SOURCE_MODIFIED_TS, "load_ts")
    hot_keys = find_hot_keys(cases, "case_id")
    ambiguous_keys = checkpointed(
        find_ambiguous_keys(cases, warehouse.read(CURATED), hot_keys, per=["load_ts"])
    )
    rejected_loads = get_load_timestamps(ambiguous_keys)
    warehouse.report(
        "refused_loads", ambiguous_keys.groupBy("load_ts").count(), logging.WARNING
    )
    options = curation.CurationOptions(dedup=False)
    for load_ts in get_load_timestamps(raw):
        if load_ts not in rejected_loads:
            curation.curate(
                warehouse,
                raw.where(is_in_timestamps("load_ts", [load_ts])),
                load_ts,
                options,
            )
    return ambiguous_keys


@contextmanager
def _pending_load_merger(
    warehouse: Warehouse, raw: DataFrame, load_timestamps: Sequence[datetime]
) -> Iterator[Callable[[datetime], None]]:
    """Yield a function that merges a load if it is pending, then compact the table on exit.

    All pending loads are cleaned and deduplicated in one pass, so each merge reads only the
    latest case versions in its own load instead of scanning the whole backlog.
    """
    table = warehouse.table(CURATED)
    pending_loads = [
        ts for ts in load_timestamps if ts.isoformat() not in table.progress
    ]
    curation.quarantine_rejected_records(warehouse, raw, pending_loads)
    latest_cases = get_latest_cases(
        clean_cases(raw.where(is_in_timestamps("load_ts", pending_loads))), ["load_ts"]
    )
    load_no = (
        F.array_position(F.array(*map(time_literal, pending_loads)), F.col("load_ts"))
        - 1
    )
    numbered = latest_cases.withColumn("load_no", load_no).drop("load_ts", "row_count")

    with staged(numbered, partition_by=["load_no"]) as backlog:

        def merge_cases(load_ts: datetime) -> None:
            if load_ts in pending_loads:
                cases = backlog.where(F.col("load_no") == pending_loads.index(load_ts))
                progress = {load_ts.isoformat(): table.version + 1}
                hints = MergeHints(cases.count(), load_ts != pending_loads[-1])
                merge(
                    table,
                    curation.to_curated_rows(cases, load_ts),
                    curation.CURATED_RULE,
                    progress,
                    hints,
                )

        yield merge_cases
    compact(table)
    warehouse.publish(CURATED)


def _get_curated_state_after_load(
    warehouse: Warehouse, load_timestamps: Sequence[datetime], load_ts: datetime
) -> tuple[int, DataFrame, DataFrame]:
    """Return a load's curated version, its snapshot, and the cases the star schema may lack."""
    version_by_load = warehouse.table(CURATED).progress
    version = version_by_load[load_ts.isoformat()]
    cases = warehouse.table(CURATED, version).read()
    prior_versions = {
        version_by_load[ts.isoformat()] for ts in load_timestamps if ts < load_ts
    }
    if version - 1 in prior_versions:
        return version, cases, cases.where(is_in_timestamps("modified_ts", [load_ts]))
    return version, cases, cases

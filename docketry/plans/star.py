"""Star schema job: build five dimensions and the fact table from the curated table."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from docketry.operators.calendar import DateSpan, build_calendar, get_date_span
from docketry.operators.dimensions import fill_blank_labels
from docketry.operators.facts import build_facts
from docketry.operators.upsert import MergeRule
from docketry.plans.compaction import compact_tables
from docketry.plans.members import append_members
from docketry.plans.merging import NO_HINTS, MergeHints, pending_merge
from docketry.reports.reviews import count_facts_by_month, preview_members
from docketry.schemas import (
    DIM_DATE,
    CURATED,
    DEMOGRAPHIC,
    DIMENSIONS,
    FACTS,
    SOURCE_MODIFIED_TS,
    STAR_TABLES,
)
from docketry.session import run_concurrently
from docketry.sources.table import Progress
from docketry.warehouse import Warehouse

# A fact is updated only when its source timestamp advances, even if its dimension keys are stale.
FACT_MERGE_RULE = MergeRule.replacing(
    FACTS.columns, ["case_id"], version=SOURCE_MODIFIED_TS, insert_only=("created_ts",)
)


@dataclass(frozen=True)
class StarOptions:
    """Star schema job options. Both replace null keys, which some reporting tools handle poorly.

    Attributes:
        unknown_member: Label of the dimension member used for a blank offence or region.
        cover_early_resolutions: Extend the calendar back to resolutions before the first charge.
    """

    unknown_member: str | None = None
    cover_early_resolutions: bool = False


DEFAULT_STAR_OPTIONS = StarOptions()


def refresh_star(
    warehouse: Warehouse,
    run_ts: datetime,
    options: StarOptions = DEFAULT_STAR_OPTIONS,
    cases: DataFrame | None = None,
) -> None:
    """Build or update the star schema, then compact it and emit the review reports.

    Reads the curated table unless ``cases`` is provided, for example from a catalog table.
    Dimensions are written before facts, so no fact references a missing member. If the job is
    interrupted in between, the next run reuses the existing members without duplicating them.
    """
    if cases is None:
        curated = warehouse.table(CURATED)
        if not curated.exists:
            raise FileNotFoundError(f"{warehouse.folder.path} has no curated table yet")
        cases = curated.read()
    if options.unknown_member:
        cases = fill_blank_labels(cases, options.unknown_member, DIMENSIONS)
    span, _ = run_concurrently(
        warehouse.spark,
        lambda: rebuild_date_dimension(warehouse, cases, options),
        lambda: update_dimensions(warehouse, cases),
    )
    merge_facts(warehouse, cases, span, run_ts)
    finalize_star(warehouse)


def rebuild_date_dimension(
    warehouse: Warehouse, cases: DataFrame, options: StarOptions = DEFAULT_STAR_OPTIONS
) -> DateSpan:
    """Overwrite the date dimension to cover the date range of ``cases`` and return that range."""
    span = get_date_span(cases, cover_early_ends=options.cover_early_resolutions)
    warehouse.table(DIM_DATE).overwrite(build_calendar(warehouse.spark, span))
    return span


def update_dimensions(warehouse: Warehouse, cases: DataFrame) -> None:
    """Append new members from ``cases`` to the four surrogate-key dimensions."""
    append_tasks = [
        partial(append_members, warehouse.table(dim.layout), cases, dim)
        for dim in DIMENSIONS
    ]
    run_concurrently(warehouse.spark, *append_tasks)


def merge_facts(
    warehouse: Warehouse,
    cases: DataFrame,
    span: DateSpan,
    run_ts: datetime,
    progress: Progress | None = None,
    hints: MergeHints = NO_HINTS,
) -> None:
    """Upsert ``cases`` into the fact table, looking up their keys in the stored dimensions.

    Change detection uses only IDs and timestamps, so keys are resolved only for new or changed cases.
    """
    table = warehouse.table(FACTS)
    to_facts = partial(
        build_facts, members=warehouse.members(), span=span, run_ts=run_ts
    )
    if table.is_empty:
        table.overwrite(to_facts(cases), progress)
        return
    with pending_merge(
        table, cases.select("case_id", SOURCE_MODIFIED_TS), FACT_MERGE_RULE, hints
    ) as pending:
        pending.write(to_facts(pending.among(cases)), progress)


def finalize_star(warehouse: Warehouse) -> None:
    """Compact and publish all six tables, and emit the review reports."""

    def finalize_dimensions() -> None:
        compact_tables(warehouse, *(spec for spec in STAR_TABLES if spec != FACTS))
        members = warehouse.read(DEMOGRAPHIC.layout)
        warehouse.report("member_review", preview_members(members, DEMOGRAPHIC))

    def finalize_facts() -> None:
        compact_tables(warehouse, FACTS)
        warehouse.report("fact_review", count_facts_by_month(warehouse.read(FACTS)))

    run_concurrently(warehouse.spark, finalize_dimensions, finalize_facts)
    warehouse.publish(*STAR_TABLES)

"""End-to-end pipeline from regional source files to the star schema."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from docketry.plans.curation import DEFAULT_CURATION, CurationOptions, curate_delivery
from docketry.plans.landing import land_regions
from docketry.plans.raw_history import add_delivery_to_history
from docketry.plans.star import DEFAULT_STAR_OPTIONS, StarOptions, refresh_star
from docketry.session import run_concurrently
from docketry.warehouse import Warehouse


def files_to_star(
    warehouse: Warehouse,
    manifest: DataFrame,
    source_lines: DataFrame,
    run_ts: datetime,
    curation_options: CurationOptions = DEFAULT_CURATION,
    star_options: StarOptions = DEFAULT_STAR_OPTIONS,
    keep_history: bool = True,
) -> None:
    """Land the listed regions' files, merge into the curated table and refresh the star schema.

    If ``keep_history`` is set, the records are also added to the raw history as load ``run_ts``.
    A failed stage stops all downstream stages. Every stage is idempotent, so to recover from a
    failure, rerun the pipeline with the same ``run_ts``.
    """
    land_regions(warehouse, manifest, source_lines)
    tasks = [lambda: curate_delivery(warehouse, run_ts, curation_options)]
    if keep_history:
        tasks.append(lambda: add_delivery_to_history(warehouse, run_ts))
    run_concurrently(warehouse.spark, *tasks)
    refresh_star(warehouse, run_ts, star_options)

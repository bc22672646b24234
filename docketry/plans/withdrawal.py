"""Roll back bad deliveries from the curated table, which a merge cannot do.

A delivery is the raw rows from one source folder in one load. Cases in a withdrawn delivery are
recomputed as if the loads had been merged in order without it. Other cases are filtered out
before cleaning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions.dates import reverse_time_order_sql, strict_date
from docketry.functions.text import is_blank
from docketry.operators.conform import clean_cases, with_charge_month
from docketry.operators.dedup import distinct_except, get_latest_cases, latest_per_key
from docketry.operators.lookup import lookup, filter_by_keys
from docketry.plans.compaction import compact
from docketry.plans.merging import replace_rows_by_key
from docketry.plans.replay import get_load_timestamps
from docketry.schemas import (
    CURATED,
    DELIVERY_COLUMNS,
    SOURCE_MODIFIED_TS,
    TEXT,
    TIMESTAMP,
    TableSpec,
)
from docketry.scratch import stored
from docketry.warehouse import Warehouse

WITHDRAWN = TableSpec(
    "withdrawn_deliveries", {"load_ts": TIMESTAMP, "source_folder": TEXT}
)

_FIELDS = [name for name in CURATED.columns if name != "case_id"]
_INSERT_ONLY_FIELDS = ("ethnicity", "created_ts")


def find_deliveries_with_invalid_dates(
    raw: DataFrame, threshold: float = 0.25
) -> DataFrame:
    """Return deliveries whose fraction of rows with an unparseable charge date exceeds ``threshold``."""
    is_invalid = ~is_blank("charge_date") & strict_date("charge_date").isNull()
    flagged = raw.groupBy(*DELIVERY_COLUMNS).agg(
        (F.count_if(is_invalid) > threshold * F.count("*")).alias("bad")
    )
    return flagged.where("bad").drop("bad")


def withdraw_deliveries(
    warehouse: Warehouse,
    raw: DataFrame,
    deliveries: DataFrame,
    baseline: DataFrame | None = None,
) -> DataFrame:
    """Record ``deliveries`` as withdrawn, correct the curated table and return the changes.

    Each changed case has an ``action`` of ``restored`` (with its corrected row) or ``removed``.
    ``baseline`` is the curated snapshot from before the loads in ``raw``. It can be omitted if
    those loads were recorded by a run or replay. Raw rows are retained, and the table update is
    atomic and idempotent.
    """
    table = warehouse.table(CURATED)
    withdrawal_log = warehouse.table(WITHDRAWN)
    baseline = (
        _read_curated_before_loads(warehouse, raw) if baseline is None else baseline
    )
    withdrawal_log.append(
        distinct_except(deliveries.select(*WITHDRAWN.columns), withdrawal_log.read())
    )
    withdrawn, remaining = (
        lookup(raw, withdrawal_log.read(), DELIVERY_COLUMNS, how)
        for how in ("left_semi", "left_anti")
    )
    affected_ids = stored(clean_cases(withdrawn, "case_id").distinct())
    remaining = filter_by_keys(
        remaining.withColumn("case_id", F.trim("case_id")), affected_ids
    )
    corrected = _compute_curated_after_loads(
        filter_by_keys(baseline, affected_ids), remaining
    )
    changes = stored(_diff_cases(filter_by_keys(table.read(), affected_ids), corrected))
    restored = changes.where("action = 'restored'").drop("action")
    replace_rows_by_key(table, F.col("case_id"), changes.select("case_id"), restored)
    compact(table)
    warehouse.publish(CURATED)
    return changes


def _read_curated_before_loads(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    table = warehouse.table(CURATED)
    versions = [
        table.progress.get(load_ts.isoformat()) for load_ts in get_load_timestamps(raw)
    ]
    if None in versions:
        raise ValueError(
            "Not all loads are on record, so name the table that they started from"
        )
    return warehouse.table(CURATED, min(versions, default=table.version + 1) - 1).read()


def _compute_curated_after_loads(baseline: DataFrame, raw: DataFrame) -> DataFrame:
    """Compute the result of merging the loads sequentially, using two aggregations.

    Keeps the version with the latest source timestamp, breaking ties by earliest arrival.
    """
    versions = with_charge_month(
        get_latest_cases(clean_cases(raw), ["load_ts"])
    ).selectExpr(
        "*",
        "load_ts AS created_ts",
        "load_ts AS modified_ts",
        f"{reverse_time_order_sql('load_ts')} AS earliness",
    )
    baseline_versions = baseline.select(
        *CURATED.columns, F.lit(2**63 - 1).alias("earliness")
    )
    order_by = [
        SOURCE_MODIFIED_TS,
        "earliness",
        *(name for name in _FIELDS if name != SOURCE_MODIFIED_TS),
    ]
    first_version = F.max(F.struct("earliness", *_INSERT_ONLY_FIELDS)).alias("first")
    versions = baseline_versions.union(versions.select(*baseline_versions.columns))
    cases = latest_per_key(versions, ["case_id"], order_by, first_version)
    insert_only_columns = {name: F.col(f"first.{name}") for name in _INSERT_ONLY_FIELDS}
    return cases.withColumns(insert_only_columns).select(*CURATED.columns)


def _diff_cases(current: DataFrame, corrected: DataFrame) -> DataFrame:
    old = current.select("case_id", F.struct(*_FIELDS).alias("old"))
    new = corrected.select("case_id", F.struct(*_FIELDS).alias("new"))
    changed = old.join(new, "case_id", "full").where("old IS DISTINCT FROM new")
    return changed.selectExpr(
        "case_id", "nvl2(new, 'restored', 'removed') AS action", "new.*"
    )

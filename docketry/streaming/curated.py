"""Streaming upserts of raw rows into the curated table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions.dates import reverse_time_order_sql
from docketry.operators.conform import clean_cases, with_charge_month, without_id
from docketry.operators.dedup import latest_per_key
from docketry.operators.upsert import MergeRule, Update, is_newer
from docketry.plans.merging import merge
from docketry.schemas import (
    CASE_CONTENT_FIELDS,
    CASE_FIELDS,
    CHARGE_MONTH_COLUMNS,
    CURATED,
    REJECTED,
    SOURCE_MODIFIED_TS,
)
from docketry.session import run_concurrently
from docketry.sources.table import Progress, Table
from docketry.streaming.sinks import stream_into_table
from docketry.warehouse import Warehouse


def upsert_stream(warehouse: Warehouse, raw: DataFrame) -> None:
    """Upsert streamed rows into the curated table; rows with a null ID go to the rejected table.

    The row with the latest source timestamp overwrites every field. Ties prefer a row stored
    before the stream, then the earliest load, then the greatest field values.
    """

    def upsert_batch(table: Table, batch_df: DataFrame, progress: Progress) -> None:
        merge(table, _deduplicate_batch(batch_df), _build_stream_merge_rule(), progress)

    def append_rejected(table: Table, batch_df: DataFrame, progress: Progress) -> None:
        table.append(batch_df.hint("rebalance"), progress)

    cases_df = clean_cases(raw, *CASE_FIELDS, "load_ts")
    run_concurrently(
        warehouse.spark,
        lambda: stream_into_table(warehouse, CURATED, cases_df, upsert_batch),
        lambda: stream_into_table(
            warehouse, REJECTED, without_id(raw), append_rejected
        ),
    )
    warehouse.publish(CURATED)


def _deduplicate_batch(cases_df: DataFrame) -> DataFrame:
    """Return the latest row per case in a micro-batch, with the columns needed for insertion."""
    ranked_df = cases_df.withColumn(
        "earliness", F.expr(reverse_time_order_sql("load_ts"))
    )
    order_columns = [SOURCE_MODIFIED_TS, "earliness", *CASE_CONTENT_FIELDS, "load_ts"]
    latest_df = latest_per_key(
        ranked_df, ["case_id"], order_columns, F.min("load_ts").alias("created_ts")
    )
    return with_charge_month(latest_df).selectExpr(
        "* EXCEPT (earliness, load_ts)",
        "load_ts AS modified_ts",
        "load_ts AS streamed_ts",
        "true AS is_streamed_case",
    )


def _build_stream_merge_rule() -> MergeRule:
    def build_sort_key(alias: str) -> str:
        content_columns = ", ".join(f"{alias}.{name}" for name in CASE_CONTENT_FIELDS)
        return f"struct({alias}.{SOURCE_MODIFIED_TS}, {reverse_time_order_sql(f'{alias}.modified_ts')}, {content_columns})"

    source_is_newer = is_newer(
        f"offered.{SOURCE_MODIFIED_TS}", f"stored.{SOURCE_MODIFIED_TS}"
    )
    target_is_streamed = "stored.streamed_ts = stored.modified_ts"
    should_replace = f"IF({target_is_streamed}, {build_sort_key('offered')} > {build_sort_key('stored')}, {source_is_newer})"
    update_columns = (
        *CASE_CONTENT_FIELDS,
        SOURCE_MODIFIED_TS,
        *CHARGE_MONTH_COLUMNS,
        "modified_ts",
        "streamed_ts",
    )
    assignments = {name: f"offered.{name}" for name in update_columns}
    # A row that does not replace the target can still move created_ts back to an earlier load.
    created_earlier = (
        "stored.is_streamed_case AND offered.created_ts < stored.created_ts"
    )
    created_ts_assignment = {
        "created_ts": f"IF({created_earlier}, offered.created_ts, stored.created_ts)"
    }
    updates = [
        Update(should_replace, assignments | created_ts_assignment),
        Update(created_earlier, created_ts_assignment),
    ]
    return MergeRule(["case_id"], updates)

"""Collapse each key's version history into runs of unchanged state (gaps and islands)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketry.operators.skew import HotKeys
from docketry.scratch import checkpointed


def compute_state_runs(
    versions_df: DataFrame, hot_keys: HotKeys, time_col: str, state_cols: Sequence[str]
) -> DataFrame:
    """Return one row per run of consecutive equal ``state_cols`` values for each ``hot_keys.key``.

    Keys and timestamps must not be null. If states share a timestamp, the greatest is used. The
    output has the key, a 1-based ``run_no``, and the structs ``run`` and ``next_run``, each with
    ``start`` and ``state`` fields. ``next_run`` is null for a key's last run.

    Non-hot keys need one shuffle. Hot keys are partitioned by day and their daily runs are then
    merged, so no task has to process more than one day of a hot key's history as a group.
    """
    key_col = hot_keys.key
    states_df = versions_df.selectExpr(
        key_col, f"{time_col} AS start", f"struct({', '.join(state_cols)}) AS state"
    )
    runs_df = _compute_runs_per_group(
        states_df.where(~hot_keys.is_hot).repartition(key_col), [key_col]
    )
    if not hot_keys.values:
        return runs_df
    hot_states_df = states_df.where(hot_keys.is_hot).withColumn(
        "day", F.to_date("start")
    )
    return runs_df.unionByName(
        _merge_daily_runs(
            checkpointed(_compute_runs_per_group(hot_states_df, [key_col, "day"])),
            key_col,
        )
    )


def _compute_runs_per_group(
    states_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy("start")
    run_starts_df = (
        states_df.groupBy(*group_cols, "start")
        .agg(F.max("state").alias("state"))
        .withColumn("state_before", F.lag("state").over(window))
        .where("state IS DISTINCT FROM state_before")
        .withColumn("run", F.struct("start", "state"))
    )
    return run_starts_df.withColumns(
        {"run_no": F.row_number().over(window), "next_run": F.lead("run").over(window)}
    ).select(*group_cols, "run_no", "run", "next_run")


def _merge_daily_runs(daily_runs_df: DataFrame, key_col: str) -> DataFrame:
    """Merge runs across day boundaries using one summary row per key and day."""
    day_window = Window.partitionBy(key_col).orderBy("day")
    # Sort descending to avoid an unbounded following frame, which Spark recomputes for every row.
    reverse_day_window = Window.partitionBy(key_col).orderBy(F.desc("day"))
    daily_summary_df = (
        daily_runs_df.groupBy(key_col, "day")
        .agg(
            F.expr("count(*) AS runs"),
            F.expr("min(run) AS first_run"),
            F.expr("min(next_run) AS second_run"),
            F.expr("max(run) AS last_run"),
        )
        .withColumn("state_before", F.lag("last_run.state").over(day_window))
        .withColumn("carries_on", F.expr("first_run.state <=> state_before"))
    )
    cumulative_runs = F.expr("sum(runs - int(carries_on))").over(day_window)
    first_new_run = F.last(
        F.expr("IF(carries_on, second_run, first_run)"), ignorenulls=True
    )
    boundaries_df = daily_summary_df.select(
        key_col,
        "day",
        "carries_on",
        (cumulative_runs - F.col("runs")).alias("offset"),
        first_new_run.over(
            reverse_day_window.rowsBetween(Window.unboundedPreceding, -1)
        ).alias("later"),
    )
    return (
        daily_runs_df.join(boundaries_df, [key_col, "day"])
        .where("run_no > 1 OR NOT carries_on")
        .selectExpr(
            key_col,
            "int(offset + run_no) AS run_no",
            "run",
            "coalesce(next_run, later) AS next_run",
        )
    )

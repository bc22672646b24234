"""Change history reports built from raw case versions, which the upsert does not retain."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketry.functions.dates import month_key
from docketry.operators.conform import clean_cases, get_timestamped_cases
from docketry.operators.dedup import latest_per_key
from docketry.operators.runs import compute_state_runs
from docketry.operators.series import fill_gaps
from docketry.operators.skew import HotKeys
from docketry.operators.upsert import is_newer
from docketry.schemas import SOURCE_MODIFIED_TS
from docketry.scratch import checkpointed

TRACKED_FIELDS = ("region_name", "offence_type", "outcome")


def build_case_history(raw_cases: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Build an SCD Type 2 history of each case's ``TRACKED_FIELDS``; ``valid_to`` is exclusive."""
    runs = compute_state_runs(
        get_timestamped_cases(raw_cases, *TRACKED_FIELDS),
        hot_keys,
        SOURCE_MODIFIED_TS,
        TRACKED_FIELDS,
    )
    return runs.selectExpr(
        "case_id",
        "run_no AS version_no",
        "run.state.*",
        "run.start AS valid_from",
        "next_run.start AS valid_to",
        "next_run IS NULL AS is_current",
    )


def compute_outcome_transitions(raw_cases: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Count transitions between outcomes, with the mean days spent in the previous outcome."""
    runs = compute_state_runs(
        get_timestamped_cases(raw_cases, "outcome"),
        hot_keys,
        SOURCE_MODIFIED_TS,
        ["outcome"],
    )
    transitions = runs.where("next_run IS NOT NULL").selectExpr(
        "case_id",
        "run.state.outcome AS from_outcome",
        "next_run.state.outcome AS to_outcome",
        "(next_run.start - run.start) div INTERVAL 1 MINUTE AS minutes",
    )
    return transitions.groupBy("from_outcome", "to_outcome").agg(
        F.expr("count(*) AS transition_count"),
        F.expr("count(DISTINCT case_id) AS case_count"),
        F.expr("avg(minutes) / (24 * 60) AS mean_days"),
    )


def count_month_end_outcomes(raw_cases: DataFrame, year: int) -> DataFrame:
    """Count cases by their outcome as of each month end in ``year``.

    Cases are deduplicated to the latest version per month, with earlier years treated as January.
    This reduces even a hot case ID to at most twelve rows before the window sort.
    """
    versions = (
        get_timestamped_cases(raw_cases, "outcome")
        .withColumn("day", F.col(SOURCE_MODIFIED_TS).cast("date"))
        .where(f"day <= make_date({year}, 12, 31)")
        .withColumn("month", F.expr(f"month(greatest(day, make_date({year}, 1, 1)))"))
    )
    next_month = F.lead("month", default=13).over(
        Window.partitionBy("case_id").orderBy("month")
    )
    interval_counts = (
        latest_per_key(versions, ["case_id", "month"], [SOURCE_MODIFIED_TS, "outcome"])
        .withColumn("next_month", next_month)
        .groupBy("outcome", "month", "next_month")
        .count()
    )
    return (
        interval_counts.withColumn(
            "month", F.expr("explode(sequence(month, next_month - 1))")
        )
        .groupBy(
            F.expr(f"last_day(make_date({year}, month, 1)) AS month_end"), "outcome"
        )
        .agg(F.sum("count").alias("case_count"))
    )


def compute_charge_revisions(raw_cases: DataFrame) -> DataFrame:
    """Compute each charge month's case count after every load, and the change from the prior load.

    When a load contains a new case or a newer version, it adds 1 to that version's charge month
    and subtracts 1 from the previous version's, if any. Counts are running totals of these deltas.
    """
    cases = clean_cases(
        raw_cases, "case_id", "load_ts", SOURCE_MODIFIED_TS, "charge_date"
    )
    case_window = Window.partitionBy("case_id").orderBy("load_ts")
    prior_window = case_window.rowsBetween(Window.unboundedPreceding, -1)
    revisions = checkpointed(
        latest_per_key(
            cases, ["case_id", "load_ts"], [SOURCE_MODIFIED_TS, "charge_date"]
        )
        .withColumns(
            {
                "earlier_loads": F.count("*").over(prior_window),
                "former_ts": F.max(SOURCE_MODIFIED_TS).over(prior_window),
            }
        )
        .where(f"earlier_loads = 0 OR {is_newer(SOURCE_MODIFIED_TS, 'former_ts')}")
        .withColumn("month", month_key("charge_date"))
        .withColumn("former_month", F.lag("month").over(case_window))
        .selectExpr(
            "load_ts", "stack(2, month, 1, former_month, -1) AS (month_year_key, move)"
        )
        .where("month_year_key IS NOT NULL")
        .groupBy("month_year_key", "load_ts")
        .agg(F.sum("move").alias("revision"))
    )
    all_loads = raw_cases.select("load_ts").distinct().agg(F.collect_list("load_ts"))
    cumulative_window = Window.partitionBy("month_year_key").orderBy("load_ts")
    return (
        fill_gaps(revisions, "month_year_key", "load_ts", all_loads)
        .withColumn("case_count", F.sum("revision").over(cumulative_window))
        .where("case_count > 0 OR revision != 0")
        .select("load_ts", "month_year_key", "case_count", "revision")
    )

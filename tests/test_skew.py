"""Tests that joins, row numbering and state runs stay correct and balanced under key skew."""

from dataclasses import replace
from datetime import datetime, timedelta
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql import functions as F

from docketry.operators.lookup import lookup, prefilter_by_keys
from docketry.operators.numbering import numbered_in_order
from docketry.operators.runs import compute_state_runs
from docketry.operators.skew import HotKeys, find_hot_keys
from docketry.operators.upsert import MergeRule, upsert
from tests.rows import frame, get_physical_plan, collect_sorted_rows


def make_skewed_df(spark, num_rows: int):
    """Build a DataFrame where half the rows have the key 'hot' and the rest have unique keys."""
    return spark.range(num_rows).selectExpr(
        "id", "IF(id % 2 = 0, 'hot', string(id)) AS key"
    )


def largest_task_share(df) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_hot_keys_are_detected_and_salted_evenly(spark):
    df = make_skewed_df(spark, 200_000)
    hot_keys = find_hot_keys(df, "key")
    assert hot_keys.values == ("hot",)
    assert largest_task_share(hot_keys.salted(df).repartition(8, "key", "salt")) < 0.2


def test_each_salted_row_joins_exactly_one_replica(spark):
    hot_keys = HotKeys("key", ("hot",))
    df = make_skewed_df(spark, 1000)
    replicated_df = hot_keys.replicated(df.select("key").distinct())
    assert collect_sorted_rows(
        hot_keys.salted(df).join(replicated_df, ["key", "salt"]), "id"
    ) == collect_sorted_rows(df, "id")


@pytest.mark.parametrize(
    "extra", ["map(1, id)", "array(struct(map(1, id)))", "parse_json('{}')"]
)
def test_salting_handles_unhashable_columns(spark, extra):
    salted_df = HotKeys("key", ("hot",)).salted(
        make_skewed_df(spark, 4000).withColumn("extra", F.expr(extra))
    )
    assert largest_task_share(salted_df.repartition(8, "key", "salt")) < 0.25


def test_lookup_broadcasts_small_table(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    lookup_df = frame(spark, "key string, label string", [("hot", "x")])
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup(make_skewed_df(spark, 10), lookup_df, ["key"])
    )


@pytest.mark.usefixtures("as_if_huge")
def test_large_table_lookup_distributes_hot_key_across_partitions(spark):
    lookup_df = frame(spark, "key string, label string", [("hot", "x"), ("1", "y")])
    joined_df = lookup(make_skewed_df(spark, 40_000), lookup_df, ["key"])
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert collect_sorted_rows(joined_df.groupBy("label").count()) == [
        (None, 19_999),
        ("x", 20_000),
        ("y", 1),
    ]
    assert largest_task_share(joined_df) < 0.35


@pytest.mark.parametrize(("limit", "suspects"), [(2, 6), (1, 10)])
def test_prefilter_respects_broadcast_key_limit(spark, monkeypatch, limit, suspects):
    monkeypatch.setattr("docketry.operators.lookup.BROADCAST_KEYS", limit)
    df = make_skewed_df(spark, 10)
    candidates_df, unmatched_df = prefilter_by_keys(
        df, frame(spark, "key string", [("hot",), ("3",)])
    )
    assert candidates_df.count() == suspects
    assert collect_sorted_rows(
        candidates_df.union(unmatched_df)
    ) == collect_sorted_rows(df)
    assert "hashpartitioning" not in get_physical_plan(unmatched_df)


@pytest.mark.usefixtures("as_if_huge")
def test_upsert_distributes_hot_key_updates_across_partitions(spark):
    rule = replace(
        MergeRule.replacing(["id"], ["key"]), hot=HotKeys("key", ("hot", "1"))
    )
    source_df = frame(
        spark, "id long, key string", [(-1, key) for key in ("hot", "1", "new", None)]
    )
    merged_df = upsert(make_skewed_df(spark, 40_000), source_df, rule)
    expected_counts = [("insert", 2), ("keep", 19_999), ("update", 20_001)]
    assert collect_sorted_rows(merged_df.groupBy("action").count()) == expected_counts
    assert largest_task_share(merged_df) < 0.35


def test_row_numbers_are_contiguous_across_partitions_after_task_retry(spark):
    @F.udf("long")
    def fail_on_first_attempt(value):
        if value == 7 and TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for the test")
        return value

    unordered_df = spark.range(50_000).select(
        fail_on_first_attempt(F.expr("id * 7919 % 50000")).alias("n")
    )
    with numbered_in_order(unordered_df, ["n"], "place") as numbered:
        assert numbered.count == numbered.rows.where("place = n + 1").count() == 50_000
        assert largest_task_share(numbered.rows) < 0.35


_VERSION = st.tuples(
    st.sampled_from("ab"), st.integers(0, 16), st.sampled_from([None, "", "x"])
)


@given(st.lists(_VERSION, min_size=12, max_size=40))
def test_state_runs_match_with_and_without_daily_bucketing(spark, versions):
    start = datetime(2025, 1, 1)
    rows = [
        (key, start + timedelta(hours=8 * step), state) for key, step, state in versions
    ]
    expected = []
    for key in "ab":
        history = sorted((time, s is not None, s) for k, time, s in rows if k == key)
        states = {time: state for time, _, state in history}
        runs = [
            next(run) for _, run in groupby(states.items(), key=lambda item: item[1])
        ]
        end_times = [time for time, _ in runs[1:]] + [None]
        expected += [
            (key, run_no, *run, end)
            for run_no, (run, end) in enumerate(zip(runs, end_times), 1)
        ]

    versions = frame(spark, "key string, time timestamp_ntz, label string", rows)
    for hot_values in (("a",), ("b",)):
        runs_df = compute_state_runs(
            versions, HotKeys("key", hot_values), "time", ["label"]
        )
        columns = ("key", "run_no", "run.start", "run.state.label", "next_run.start")
        assert collect_sorted_rows(runs_df, *columns) == expected

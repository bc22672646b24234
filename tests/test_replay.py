"""Tests for replaying a backlog of loads."""

import re

import pytest

from docketry.plans import merging
from docketry.plans.replay import (
    replay_to_curated,
    replay_to_star,
    replay_without_dedup,
)
from docketry.schemas import (
    CURATED,
    FACTS,
    KEYED_STAR_TABLES,
    OFFENCE,
    RAW_CASES,
    REJECTED,
)
from docketry.session import run_pipelined
from docketry.sources.dataset import read_table
from docketry.sources.table import Table
from docketry.specifications import load_specifications
from docketry.warehouse import Warehouse
from tests.comparison import assert_matches_sql
from tests.rows import (
    LOAD_TIMESTAMPS,
    frame,
    get_physical_plan,
    raw_case,
    collect_sorted_rows,
)
from tests.stopping import stopped_at


def test_replay_resumes_from_first_uncommitted_load(spark, warehouse):
    cases = [
        raw_case("A", outcome=str(n), load_ts=load_ts)
        for n, load_ts in enumerate(LOAD_TIMESTAMPS)
    ]
    raw_df = frame(
        spark,
        RAW_CASES,
        [*cases, raw_case(None), raw_case("B", load_ts=LOAD_TIMESTAMPS[2])],
    )
    with stopped_at(CURATED.name, change_no=2):
        replay_to_curated(warehouse, raw_df)
    assert list(warehouse.table(CURATED).progress) == [LOAD_TIMESTAMPS[0].isoformat()]

    replay_to_curated(warehouse, raw_df)
    final_snapshot = warehouse.table(CURATED).snapshot
    assert final_snapshot.progress == {
        load_ts.isoformat(): n for n, load_ts in enumerate(LOAD_TIMESTAMPS, start=1)
    }
    replay_to_curated(warehouse, raw_df)
    assert warehouse.table(CURATED).snapshot == final_snapshot
    assert collect_sorted_rows(
        warehouse.read(CURATED), "case_id", "outcome", "modified_ts"
    ) == [
        ("A", "0", LOAD_TIMESTAMPS[0]),
        ("B", "Open", LOAD_TIMESTAMPS[2]),
    ]
    assert warehouse.read(REJECTED).count() == 1


def test_facts_are_correct_after_interruption_in_each_stage(spark, odd_tables):
    warehouse = Warehouse.trial(spark, odd_tables, CURATED, *KEYED_STAR_TABLES)
    raw_df = read_table(spark, odd_tables, RAW_CASES)
    for table in (OFFENCE.layout, CURATED, FACTS):
        with stopped_at(table.name):
            replay_to_star(warehouse, raw_df)
    replay_to_star(warehouse, raw_df)
    assert_matches_sql(
        warehouse.read(FACTS), load_specifications()["replay_loads_to_star"], odd_tables
    )


def test_replay_excludes_unchanged_cases_from_intermediate_shuffles(
    spark, warehouse, monkeypatch
):
    target_counts = []
    original_writing_rows = merging.writing_rows
    original_write = Table._write
    shuffles_unchanged_rows = {CURATED.name: [], FACTS.name: []}

    def spy_writing_rows(target_df, *args):
        target_counts.append(target_df.count())
        return original_writing_rows(target_df, *args)

    def spy_write(table, df):
        if table.layout.name in shuffles_unchanged_rows and "LeftAnti" in (
            plan := get_physical_plan(df)
        ):
            plan_above_anti_join = re.match(r"(.*?)LeftAnti", plan, re.DOTALL)[1]
            shuffles_unchanged_rows[table.layout.name].append(
                "Exchange" in plan_above_anti_join
            )
        return original_write(table, df)

    monkeypatch.setattr(merging, "writing_rows", spy_writing_rows)
    monkeypatch.setattr(merging, "TINY_FILE_BYTES", 0)
    monkeypatch.setattr(Table, "_write", spy_write)
    cases = [raw_case(case_id, load_ts=LOAD_TIMESTAMPS[0]) for case_id in "BCDEF"] + [
        raw_case("A", source_modified_ts=f"0{day}/06/2024 10:00", load_ts=load_ts)
        for day, load_ts in enumerate(LOAD_TIMESTAMPS[:3], start=1)
    ]
    replay_to_star(warehouse, frame(spark, RAW_CASES, cases))
    assert target_counts == [1, 1, 1, 1]
    assert shuffles_unchanged_rows == {
        CURATED.name: [False, True],
        FACTS.name: [False, True],
    }
    expected = [
        ("A", LOAD_TIMESTAMPS[2]),
        *((case_id, LOAD_TIMESTAMPS[0]) for case_id in "BCDEF"),
    ]
    assert (
        collect_sorted_rows(warehouse.read(FACTS), "case_id", "modified_ts") == expected
    )


def test_replay_without_dedup_rejects_only_ambiguous_load(spark, warehouse):
    raw_rows = [
        raw_case("A"),
        raw_case("A"),
        raw_case("B"),
        raw_case("C", load_ts=LOAD_TIMESTAMPS[1]),
    ]
    ambiguous_df = replay_without_dedup(warehouse, frame(spark, RAW_CASES, raw_rows))
    assert collect_sorted_rows(ambiguous_df) == [
        (LOAD_TIMESTAMPS[0], "A", "double_insert", 2, 2)
    ]
    assert collect_sorted_rows(warehouse.read(CURATED), "case_id") == [("C",)]


def test_pipelined_stages_preserve_order_and_stop_on_error(spark):
    calls = []

    def run_second_stage(item):
        if item == "b":
            raise ValueError(item)
        calls.append(f"second {item}")

    with pytest.raises(ValueError, match="b"):
        run_pipelined(
            spark, "abcd", lambda item: calls.append(f"first {item}"), run_second_stage
        )
    assert (calls[0], set(calls[1:3]), calls[3:]) == (
        "first a",
        {"first b", "second a"},
        ["first c"],
    )

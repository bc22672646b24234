"""Tests for the physical plan properties that determine cost at scale."""

import re

import pytest

from docketry.cli import get_named_queries
from docketry.sources.csv_files import read_source_lines
from docketry.sources.landing import partition_into_blocks
from tests.rows import HEADER, get_physical_plan

QUERIES = get_named_queries()


@pytest.fixture
def plan(spark, small_tables, configure):
    """Return a function that gets a named query's physical plan with auto-broadcast disabled."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.maxMetadataStringLength", "1000")
    return lambda name: get_physical_plan(QUERIES[name](spark, small_tables))


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize(
    ("name", "count"),
    [
        ("conform_cases", 0),
        ("case_date_violations", 0),
        ("first_demographic_members", 0),
        ("latest_case_versions", 1),
        ("validate_source_files", 1),
        ("resolution_cohorts", 1),
        ("guarded_upsert", 2),
        ("upsert_dry_run", 2),
        ("curated_change_feed", 2),
        ("undelivered_open_cases", 2),
    ],
)
def test_no_table_is_shuffled_more_than_once(plan, name, count):
    assert count_shuffles(plan(name)) == count


def test_versions_are_partially_aggregated_before_shuffle(plan):
    assert "partial_max" in plan("latest_case_versions").partition("Exchange")[2]


def test_dedup_key_check_and_merge_share_one_post_shuffle_sort(plan):
    source_plan = plan("guarded_upsert").partition("FileScan")[2]
    assert source_plan.partition("Exchange")[0].count("Sort [") == 1


def test_sample_limit_is_applied_before_shuffle(plan):
    assert re.search(
        r"WindowGroupLimit .* 20, Partial", plan("stratified_audit_sample")
    )


def test_facts_are_aggregated_before_dimension_joins(plan):
    pre_join_plan = plan("star_rollup").rpartition("BroadcastHashJoin")[2]
    assert "partial_count" in pre_join_plan
    assert "case_id" not in pre_join_plan


def test_scans_use_predicate_pushdown_and_column_pruning(plan):
    physical_plan = plan("undelivered_open_cases")
    assert "PushedFilters: [IsNull(resolution_date)]" in physical_plan
    assert "ReadSchema: struct<case_id:string>" in physical_plan


def test_files_are_landed_without_a_shuffle(spark, tmp_path):
    (tmp_path / "Oskerby").mkdir()
    (tmp_path / "Oskerby" / "cases.csv").write_text(HEADER)
    assert (
        count_shuffles(
            get_physical_plan(
                partition_into_blocks(read_source_lines(spark, str(tmp_path)))
            )
        )
        == 0
    )

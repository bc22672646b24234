"""Tests that sketches and samples stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter
from statistics import fmean

import pytest

from docketry.quality.ids import find_frequent_values
from docketry.quality.queries import approx_hot_keys
from docketry.reports import queries
from docketry.reports.sampling import stratified_sample
from docketry.reports.volume import estimate_distinct_cases
from docketry.schemas import CURATED, RAW_CASES
from docketry.sources.dataset import read_table
from tests.comparison import connect_duckdb
from tests.rows import collect_sorted_rows

with_large_and_edge_case_tables = pytest.mark.parametrize(
    "tables", ["large", "odd"], indirect=True
)


@with_large_and_edge_case_tables
def test_distinct_case_estimates_are_within_five_percent(spark, tables):
    sql = """SELECT (source_folder, load_ts), (count(*), count(DISTINCT trim(case_id, ' ')))
             FROM raw_cases WHERE case_id IS NOT NULL GROUP BY CUBE (source_folder, load_ts)"""
    exact_counts = dict(connect_duckdb(tables).sql(sql).fetchall())
    estimates = queries.approx_distinct_cases(spark, tables).collect()
    assert len(estimates) == len(exact_counts)
    for row in estimates:
        row_count, case_count = exact_counts[row.source_folder, row.load_ts]
        assert row.row_count == row_count
        assert row.case_estimate == pytest.approx(case_count, rel=0.05)


def test_distinct_case_estimates_ignore_duplicates_and_row_order(spark, large_tables):
    raw_df = read_table(spark, large_tables, RAW_CASES)
    expected_df = estimate_distinct_cases(raw_df)
    actual_df = estimate_distinct_cases(raw_df.union(raw_df).repartition(5))
    assert collect_sorted_rows(expected_df.drop("row_count")) == collect_sorted_rows(
        actual_df.drop("row_count")
    )


@with_large_and_edge_case_tables
def test_percentile_rank_error_is_within_one_percent(spark, tables):
    sql = """SELECT offence_type, list_sort(list(resolution_date - charge_date))
             FROM curated_cases WHERE resolution_date >= charge_date GROUP BY ALL"""
    durations = dict(connect_duckdb(tables).sql(sql).fetchall())
    estimates = queries.approx_resolution_percentiles(spark, tables).collect()
    assert len(estimates) == len(durations)
    for offence, case_count, *quantiles in estimates:
        days = durations[offence]
        assert (case_count, quantiles) == (len(days), sorted(quantiles))
        for p, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in days
            assert bisect_left(days, value) <= (p + 0.01) * case_count + 1
            assert bisect_right(days, value) >= (p - 0.01) * case_count - 1


@with_large_and_edge_case_tables
@pytest.mark.parametrize("field", ["case_id", "offence_type"])
def test_hot_keys_include_all_frequent_values_and_exclude_rare_values(
    spark, tables, field
):
    sql = f"SELECT trim({field}, ' '), count(*) FROM raw_cases GROUP BY ALL"
    exact_counts = dict(connect_duckdb(tables).sql(sql).fetchall())
    total = sum(exact_counts.values())
    hot_keys = collect_sorted_rows(approx_hot_keys(spark, tables))
    estimates = {value: estimate for name, value, estimate in hot_keys if name == field}
    assert set(estimates) >= {
        value for value, n in exact_counts.items() if n >= 0.01 * total
    } - {None}
    for value, estimate in estimates.items():
        assert value is not None and exact_counts[value] >= 0.005 * total
        assert estimate == pytest.approx(exact_counts[value], abs=0.005 * total)


def test_value_at_frequency_threshold_is_found_regardless_of_partitioning(spark):
    value_expr = """CASE WHEN id % 100 = 0 THEN 'everywhere' WHEN id < 4100 THEN 'together'
                    WHEN id % 210 = 1 THEN 'too rare' ELSE string(id) END AS value"""
    df = spark.range(400_000, numPartitions=70).selectExpr(
        value_expr, "string(NULL) AS nothing"
    )
    frequent_df = find_frequent_values(df, ["value", "nothing"])
    assert collect_sorted_rows(frequent_df, "field_value") == [
        ("everywhere",),
        ("together",),
    ]


@with_large_and_edge_case_tables
def test_sample_draws_up_to_twenty_cases_uniformly_per_stratum(spark, tables):
    sql = """SELECT case_id, (region_name, charge_year), count(*) OVER stratum,
                    row_number() OVER (stratum ORDER BY case_id)
             FROM curated_cases WINDOW stratum AS (PARTITION BY region_name, charge_year)"""
    cases = {
        case_id: rest for case_id, *rest in connect_duckdb(tables).sql(sql).fetchall()
    }
    sample = queries.stratified_audit_sample(spark, tables).collect()
    sample_sizes = Counter(
        cases[case_id][0] for case_id in {row.case_id for row in sample}
    )
    assert sample_sizes == {
        stratum: min(size, 20) for stratum, size, _ in cases.values()
    }
    assert sample_sizes.total() == len(sample)
    for row in sample:
        stratum, size, _ = cases[row.case_id]
        assert row[1:] == (*stratum, size, size / sample_sizes[stratum])
    relative_ranks = [
        (rank - 0.5) / size for _, size, rank in (cases[row.case_id] for row in sample)
    ]
    assert fmean(relative_ranks) == pytest.approx(0.5, abs=0.05)


def test_sample_depends_on_seed_but_not_row_order(spark, small_tables):
    cases_df = read_table(spark, small_tables, CURATED)
    sample = collect_sorted_rows(stratified_sample(cases_df, ["gender"]))
    assert (
        collect_sorted_rows(stratified_sample(cases_df.repartition(5), ["gender"]))
        == sample
    )
    assert (
        collect_sorted_rows(stratified_sample(cases_df, ["gender"], seed=1)) != sample
    )

"""Tests for time series and star schema reports against hand-computed results."""

from datetime import date

import pytest

from docketry.reports import queries
from docketry.schemas import (
    CURATED,
    DEMOGRAPHIC,
    FACTS,
    OFFENCE,
    OUTCOME,
    RAW_CASES,
    REGION,
)
from tests.rows import (
    LOAD_TIMESTAMPS,
    curated_case,
    raw_case,
    collect_sorted_rows,
    write_parquet,
)


def make_fact(
    charge_date_key: int, resolution_date_key: int | None, region: int = 1
) -> dict:
    return {
        "case_id": str(charge_date_key),
        "demographic_key": 1,
        "offence_key": 1,
        "outcome_key": 2 if resolution_date_key else 1,
        "region_key": region,
        "charge_date_key": charge_date_key,
        "resolution_date_key": resolution_date_key,
        "charge_year": charge_date_key // 10000,
        "charge_month": charge_date_key // 100 % 100,
    }


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    """Write a dataset with four facts in Oskerby and one in an unknown region.

    One case is resolved years after the rest.
    """
    correction = {
        "charge_date": "10/02/2024",
        "outcome": "Convicted",
        "load_ts": LOAD_TIMESTAMPS[1],
    }
    tables = {
        FACTS: [
            make_fact(20230110, 20230120),
            make_fact(20231227, 20240106),
            make_fact(20240102, None),
            make_fact(20240116, 20270115),
            make_fact(20240117, None, region=9),
        ],
        CURATED: [curated_case("A")],
        REGION.layout: [(1, "Oskerby")],
        OFFENCE.layout: [(1, "Theft")],
        OUTCOME.layout: [(1, "Open"), (2, "Convicted")],
        DEMOGRAPHIC.layout: [(1, "25-34", "Female", "Ardenish")],
        RAW_CASES: [
            raw_case("A"),
            raw_case("B"),
            raw_case("A", source_modified_ts="30/04/2025 23:59", **correction),
            raw_case("B", source_modified_ts="01/01/2025 09:00", **correction),
        ],
    }
    path = tmp_path_factory.mktemp("star")
    for spec, rows in tables.items():
        write_parquet(path / f"{spec.name}.parquet", spec, rows)
    return str(path)


def test_resolution_after_curated_date_range_is_not_counted_as_open(spark, folder):
    assert collect_sorted_rows(
        queries.charge_to_resolution_quarters(spark, folder)
    ) == [
        (2023, 1, 2023, 1, 1, 1),
        (2023, 4, 2024, 1, 1, 1),
        (2024, 1, None, None, 2, 2 / 3),
        (2024, 1, 2027, 1, 1, 1 / 3),
    ]


def test_semantic_model_report_measures(spark, folder):
    slices = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(queries.semantic_model_report(spark, folder))
    }
    assert slices["all", "All cases"] == (5, 2, 3, 0.6, (10 + 10 + 1095) / 3, 1)
    assert slices["charge_year", "2023"] == (2, 0, 2, 1, 10, 0.4)
    assert slices["region_name", None] == (1, 1, 0, 0, None, 0.2)


def test_cube_distinguishes_null_region_from_total(spark, folder):
    cube_df = queries.caseload_cube(spark, folder)
    assert collect_sorted_rows(cube_df.where("totalled IN (7, 10, 15)")) == [
        (7, None, None, None, None, 1),
        (7, "Oskerby", None, None, None, 4),
        (10, None, "Convicted", None, 2023, 2),
        (10, None, "Convicted", None, 2024, 1),
        (10, None, "Open", None, 2024, 2),
        (15, None, None, None, None, 5),
    ]


def test_backlog_includes_months_without_cases(spark, folder):
    flow = collect_sorted_rows(
        queries.monthly_case_flow(spark, folder).where("region_name = 'Oskerby'")
    )
    empty_months = [(202302 + n, 0, 0, 0) for n in range(10)]
    expected = [(202301, 1, 1, 0), *empty_months, (202312, 1, 0, 1), (202401, 2, 1, 2)]
    assert [row[1:] for row in flow] == expected


def test_weekly_moving_average_spans_year_boundary(spark, folder):
    weeks = collect_sorted_rows(
        queries.weekly_charge_trend(spark, folder).where("region_name = 'Oskerby'")
    )
    assert [row[-1] for row in weeks[:5]] == [None, None, None, 0.25, 0]
    assert [row[1:] for row in weeks[-4:]] == [
        (date(2023, 12, 25), 2023, 52, 1, 0.25),
        (date(2024, 1, 1), 2024, 1, 1, 0.5),
        (date(2024, 1, 8), 2024, 2, 0, 0.5),
        (date(2024, 1, 15), 2024, 3, 1, 0.75),
    ]


def test_year_over_year_growth_compares_same_month_and_region(spark, folder):
    assert collect_sorted_rows(queries.year_over_year_charges(spark, folder)) == [
        (None, 2024, 1, 1, 0, None, 1),
        ("Oskerby", 2023, 1, 1, 0, None, 1),
        ("Oskerby", 2023, 12, 1, 0, None, 2),
        ("Oskerby", 2024, 1, 2, 1, 1.0, 2),
    ]


def test_correction_revises_both_months_and_stale_row_is_ignored(spark, folder):
    assert collect_sorted_rows(queries.charge_count_revisions(spark, folder)) == [
        (LOAD_TIMESTAMPS[0], 202401, 2, 2),
        (LOAD_TIMESTAMPS[1], 202401, 1, -1),
        (LOAD_TIMESTAMPS[1], 202402, 1, 1),
    ]


def test_month_end_snapshot_includes_last_minute(spark, folder):
    snapshots = collect_sorted_rows(
        queries.outcomes_at_month_ends(spark, folder).where("month(month_end) <= 4")
    )
    assert [(month_end.month, *rest) for month_end, *rest in snapshots] == [
        (1, "Convicted", 1),
        (2, "Open", 2),
        (3, "Open", 2),
        (4, "Convicted", 1),
        (4, "Open", 1),
    ]

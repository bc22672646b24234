"""Tests for reports on small datasets with hand-calculated expected results."""

from datetime import date, datetime, timedelta

import pytest

from docketry.operators.facts import Star
from docketry.operators.skew import HotKeys
from docketry.quality import deliveries, merges, versions
from docketry.reports import caseload, history, outcomes, resolution
from docketry.schemas import CURATED, FACTS, OFFENCE, OUTCOME, RAW_CASES, REGION
from tests.rows import (
    LOAD_TIMESTAMPS,
    curated_case,
    frame,
    raw_case,
    collect_sorted_rows,
)

NEW_YEAR = date(2024, 1, 1)
with_and_without_hot_keys = pytest.mark.parametrize(
    "hot", [HotKeys("case_id", ids) for ids in [(), ("A",)]]
)


def make_cases_from_intervals(spark, *intervals: tuple[int, int | None]):
    """Build curated cases from (charge, resolution) day offsets relative to NEW_YEAR."""

    def offset_to_date(offset):
        return None if offset is None else NEW_YEAR + timedelta(offset)

    rows = [
        curated_case(
            str(n),
            charge_date=offset_to_date(start),
            resolution_date=offset_to_date(end),
        )
        for n, (start, end) in enumerate(intervals)
    ]
    return frame(spark, CURATED, rows)


def version(day: int, outcome: str | None = None, load: int = 0) -> dict:
    """Build a raw record for case A, last modified on the given day of January 2025."""
    modified_ts = f"{day:02d}/01/2025 00:00"
    return raw_case(
        "A",
        source_modified_ts=modified_ts,
        outcome=outcome,
        load_ts=LOAD_TIMESTAMPS[load],
    )


def test_case_is_open_from_charge_date_until_day_before_resolution(spark):
    daily_df = caseload.count_daily_open_cases(
        make_cases_from_intervals(spark, (0, 2), (0, 0), (1, -5), (3, None))
    )
    assert [row[2:] for row in collect_sorted_rows(daily_df)] == [
        (1, 2),
        (1, 1),
        (0, 0),
        (1, 1),
    ]


def test_age_bands_include_both_bounds(spark):
    cases_df = make_cases_from_intervals(
        spark, (0, None), (-30, 1), (-30, None), (-31, None), (-400, 0)
    )
    bands_df = caseload.compute_case_ageing(cases_df, NEW_YEAR).drop("region_name")
    assert collect_sorted_rows(bands_df) == [
        ("0-30", 3, 30, "1"),
        ("31-90", 1, 31, "3"),
    ]


def test_percentiles_interpolate_between_adjacent_values(spark):
    cases_df = make_cases_from_intervals(
        spark, (0, 0), (0, 10), (0, 10), (0, 50), (0, -1), (0, None)
    )
    [row] = collect_sorted_rows(resolution.compute_exact_percentiles(cases_df))
    assert row[2:] == pytest.approx((4, 17.5, 10, 38, 50))


def test_survival_curve_right_censors_open_cases(spark):
    cases_df = make_cases_from_intervals(spark, (0, 2), (0, 8), (0, 30), (5, None))
    curve_df = resolution.compute_survival_curve(
        cases_df, NEW_YEAR + timedelta(10)
    ).drop("region_name")
    assert collect_sorted_rows(curve_df) == [(2, 4, 1, 0.75), (8, 2, 1, 0.375)]


def test_adjusted_outcomes_control_for_regional_offence_mix(spark):
    offence_mix = [(1, 1), (1, 1), (1, 2), (2, 2)]
    facts = [
        {
            "region_key": region,
            "offence_key": offence,
            "outcome_key": offence,
            "resolution_date_key": 1,
        }
        for region, offence in offence_mix
    ]
    dimensions = {
        dim: frame(spark, dim.layout, [(1, "x"), (2, "y")])
        for dim in (REGION, OFFENCE, OUTCOME)
    }
    assert collect_sorted_rows(
        outcomes.compute_offence_adjusted_outcomes(
            Star(frame(spark, FACTS, facts), dimensions)
        )
    ) == [
        ("x", "x", 2, 2, 1),
        ("x", "y", 1, 1, 1),
        ("y", "x", 0, 0, None),
        ("y", "y", 1, 1, 1),
    ]


@with_and_without_hot_keys
def test_reopened_case_starts_new_version(spark, hot):
    raw_df = frame(
        spark, RAW_CASES, [version(9), version(1), version(2), version(5, "Withdrawn")]
    )
    history_df = history.build_case_history(raw_df, hot)
    assert collect_sorted_rows(history_df, "version_no", "outcome", "valid_to") == [
        (1, "Open", datetime(2025, 1, 5)),
        (2, "Withdrawn", datetime(2025, 1, 9)),
        (3, "Open", None),
    ]


@with_and_without_hot_keys
def test_late_arrivals_are_detected_against_earlier_loads_only(spark, hot):
    rows = [
        version(1),
        version(5),
        version(4, load=1),
        version(5, load=1),
        version(9, load=1),
    ]
    late_counts_df = versions.count_late_arriving_rows(
        frame(spark, RAW_CASES, rows), hot
    )
    assert [row[2:] for row in collect_sorted_rows(late_counts_df)] == [
        (2, 0, 0, None),
        (3, 1, 1, 24 * 60),
    ]


def test_audit_log_accounts_for_every_row(spark):
    rows = [version(5), version(1), raw_case(None), raw_case("B"), version(5, load=1)]
    curated_df = frame(spark, CURATED, [curated_case("B")])
    audit_df = merges.build_audit_log(frame(spark, RAW_CASES, rows), curated_df)
    assert collect_sorted_rows(audit_df) == [
        (LOAD_TIMESTAMPS[0], 4, 1, 1, 1, 1, 0, 2),
        (LOAD_TIMESTAMPS[1], 1, 0, 0, 0, 0, 1, 2),
    ]


def test_drift_is_measured_against_previous_received_delivery(spark):
    rows = [
        version(1, "a"),
        version(1, "b"),
        version(1, " A", 2),
        *[version(1, "c", 2)] * 3,
    ]
    drift_df = deliveries.compute_label_drift(frame(spark, RAW_CASES, rows)).where(
        "distance > 0"
    )
    assert collect_sorted_rows(drift_df) == [
        ("Oskerby", LOAD_TIMESTAMPS[2], "outcome", LOAD_TIMESTAMPS[0], 0.75, 1)
    ]

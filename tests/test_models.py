"""Tests that evaluate the models against simple baselines on held-out cases."""

import math
from collections import Counter, defaultdict
from datetime import date
from statistics import fmean, median

import pyarrow.parquet as pq
import pytest

from docketry.models import queries
from docketry.models.charges import forecast_next_twelve_months
from docketry.models.outcome import OutcomeModel
from docketry.schemas import CURATED
from tests.rows import (
    collect_by_case_id,
    curated_case,
    frame,
    collect_sorted_rows,
    write_parquet,
)

with_training_tables = pytest.mark.parametrize(
    "tables", ["medium", "large"], indirect=True
)


def split_cases(
    tables: str, cutoff_date: date = queries.HELD_OUT_FROM
) -> tuple[list[dict], list[dict]]:
    rows = pq.read_table(f"{tables}/{CURATED.name}.parquet").to_pylist()
    dated_cases = [case for case in rows if case["charge_date"]]
    train = [case for case in dated_cases if case["charge_date"] < cutoff_date]
    return train, [case for case in dated_cases if case["charge_date"] >= cutoff_date]


def days_of(case: dict) -> int | None:
    has_valid_dates = (
        case["resolution_date"] and case["resolution_date"] >= case["charge_date"]
    )
    return (
        (case["resolution_date"] - case["charge_date"]).days
        if has_valid_dates
        else None
    )


def outcome_of(case: dict) -> str | None:
    return case["outcome"] if case["resolution_date"] else None


def commonest(labels: list[str]) -> str:
    return min(Counter(labels).items(), key=lambda item: (-item[1], item[0]))[0]


def fit_baseline(cases: list[dict], label_fn, agg_fn) -> dict:
    """Aggregate labels per offence, falling back to the overall aggregate for unseen offences."""
    labelled = [case for case in cases if label_fn(case) is not None]
    labels_by_offence = defaultdict(list)
    for case in labelled:
        labels_by_offence[case["offence_type"]].append(label_fn(case))
    fallback = agg_fn([label_fn(case) for case in labelled])
    baselines = {
        name: agg_fn(labels)
        for name, labels in labels_by_offence.items()
        if name is not None
    }
    return defaultdict(lambda: fallback, baselines)


@with_training_tables
def test_duration_mae_is_comparable_to_offence_median_baseline(spark, tables):
    train, holdout = split_cases(tables)
    predictions = collect_by_case_id(queries.predict_resolution_days(spark, tables))
    medians = fit_baseline(train, days_of, median)
    labelled = [case for case in holdout if days_of(case) is not None]
    mae = fmean(
        abs(predictions[c["case_id"]].predicted_days - days_of(c)) for c in labelled
    )
    assert mae <= 1.05 * fmean(
        abs(medians[c["offence_type"]] - days_of(c)) for c in labelled
    )


@with_training_tables
def test_outcome_accuracy_is_comparable_to_offence_mode_baseline(spark, tables):
    train, holdout = split_cases(tables)
    predictions = collect_by_case_id(queries.predict_case_outcome(spark, tables))
    modes = fit_baseline(train, outcome_of, commonest)
    labelled = [case for case in holdout if outcome_of(case) is not None]
    accuracy = fmean(
        predictions[c["case_id"]].predicted_outcome == c["outcome"] for c in labelled
    )
    assert (
        accuracy
        >= fmean(modes[c["offence_type"]] == c["outcome"] for c in labelled) - 0.03
    )
    confidence = fmean(predictions[case["case_id"]].probability for case in labelled)
    assert confidence == pytest.approx(accuracy, abs=0.05)


@with_training_tables
def test_forecast_outperforms_seasonal_naive_baseline(spark, tables):
    train, holdout = split_cases(tables, date(2024, 1, 1))
    counts = Counter(
        (c["region_name"], int(f"{c['charge_date']:%Y%m}")) for c in train + holdout
    )
    forecast = collect_sorted_rows(queries.forecast_monthly_charges(spark, tables))
    assert all(actual == counts[region, month] for region, month, _, actual in forecast)
    model_error = sum(abs(predicted - actual) for _, _, predicted, actual in forecast)
    baseline_error = sum(
        abs(counts[region, month - 100] - n) for region, month, _, n in forecast
    )
    assert model_error <= 0.95 * baseline_error


def test_edge_case_data_yields_valid_predictions_for_all_cases_and_regions(
    spark, odd_tables
):
    train, holdout = split_cases(odd_tables)
    durations = collect_by_case_id(queries.predict_resolution_days(spark, odd_tables))
    outcomes = collect_by_case_id(queries.predict_case_outcome(spark, odd_tables))
    assert set(durations) == set(outcomes) == {case["case_id"] for case in holdout}
    for case in holdout:
        duration = durations[case["case_id"]]
        outcome = outcomes[case["case_id"]]
        assert (duration.actual_days, outcome.actual_outcome) == (
            days_of(case),
            outcome_of(case),
        )
        assert 0 <= duration.predicted_days < math.inf and 0 <= outcome.probability <= 1
        assert outcome.predicted_outcome in set(map(outcome_of, train)) - {None}

    regions = {
        case["region_name"] for case in split_cases(odd_tables, date(2024, 1, 1))[0]
    }
    expected_keys = [
        (region, 202401 + n)
        for region in sorted(regions - {None, ""})
        for n in range(12)
    ]
    forecast = collect_sorted_rows(queries.forecast_monthly_charges(spark, odd_tables))
    assert [row[:2] for row in forecast] == expected_keys
    assert all(0 <= predicted < math.inf for _, _, predicted, _ in forecast)


@pytest.mark.parametrize(
    ("query", "held_out_from"),
    [
        (queries.predict_resolution_days, queries.HELD_OUT_FROM),
        (queries.predict_case_outcome, queries.HELD_OUT_FROM),
        (queries.forecast_monthly_charges, date(2024, 1, 1)),
    ],
)
def test_predictions_ignore_future_data_demographics_and_row_order(
    spark, small_tables, tmp_path, query, held_out_from
):
    train, holdout = split_cases(small_tables, held_out_from)
    overrides = {
        "charge_date": date(2024, 6, 1),
        "resolution_date": date(2030, 1, 1),
        "outcome": "?",
    }
    cases = (
        train
        + [case | overrides for case in holdout]
        + [curated_case("X", charge_date=None)]
    )
    masked_demographics = dict.fromkeys(("age_group", "gender", "ethnicity"), "Unknown")
    perturbed_cases = [case | masked_demographics for case in reversed(cases)]
    write_parquet(tmp_path / f"{CURATED.name}.parquet", CURATED, perturbed_cases)
    before = collect_sorted_rows(query(spark, small_tables))
    after = collect_sorted_rows(query(spark, str(tmp_path)))
    assert [row[:-1] for row in before] == [row[:-1] for row in after]


def test_forecast_extrapolates_trend_and_seasonality():
    seasonal_counts = [100, 200] * 6
    history = (
        [0] * 11 + [1] + seasonal_counts + [2 * count for count in seasonal_counts]
    )
    assert forecast_next_twelve_months(history) == pytest.approx(
        [4 * count for count in seasonal_counts]
    )
    assert forecast_next_twelve_months([0] * 48) == [0] * 12


def test_forecast_includes_old_history(spark, tmp_path):
    charge_dates = [
        date(year, month, 1) for year in range(2015, 2020) for month in range(1, 13)
    ] * 10
    cases = [
        curated_case(str(n), charge_date=day) for n, day in enumerate(charge_dates)
    ]
    write_parquet(tmp_path / f"{CURATED.name}.parquet", CURATED, cases)
    forecast = collect_sorted_rows(
        queries.forecast_monthly_charges(spark, str(tmp_path)), "forecast_count"
    )
    assert all(0.5 < count < 10 for (count,) in forecast)


@pytest.mark.parametrize("growth", [0.5, 1, 3])
def test_forecast_is_robust_to_extremely_old_outlier(growth):
    monthly_counts = [round(400 * growth**year) for year in range(3) for _ in range(12)]
    forecast = forecast_next_twelve_months([1] + [0] * 24_000 + monthly_counts)
    assert forecast == pytest.approx([400 * growth**3] * 12, rel=0.01)


def test_outcome_model_stores_only_observed_combinations(spark):
    def make_resolved_case(offence, outcome, region="Oskerby"):
        labels = {"offence_type": offence, "outcome": outcome, "region_name": region}
        return curated_case(
            f"{offence} {region}", resolution_date=date(2024, 2, 1), **labels
        )

    train = [
        make_resolved_case(f"offence {n}", f"outcome {n}") for n in [*range(200), 7]
    ] * 2
    model = OutcomeModel.fit(frame(spark, CURATED, train))
    assert (model.pairs.count(), model.lifts.count()) == (200, 200)
    scoring_rows = [
        make_resolved_case(o, "?", r)
        for o in ("offence 3", "unseen")
        for r in ("Oskerby", None)
    ]
    scored_df = model.predict(frame(spark, CURATED, scoring_rows))
    predictions = collect_sorted_rows(scored_df, "predicted_outcome", "probability")
    assert [outcome for outcome, _ in predictions] == ["outcome 3"] * 2 + [
        "outcome 7"
    ] * 2
    assert [prob for _, prob in predictions] == pytest.approx(
        [0.95] * 2 + [0.01] * 2, abs=0.005
    )

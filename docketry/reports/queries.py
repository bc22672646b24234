"""Report entry points that read their input tables from a dataset folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from docketry.operators.conform import find_hot_case_ids
from docketry.reports import (
    breakdowns,
    caseload,
    dashboard,
    history,
    outcomes,
    resolution,
    reviews,
    sampling,
    trends,
    volume,
)
from docketry.schemas import (
    CURATED,
    DEMOGRAPHIC,
    FACTS,
    OFFENCE,
    OUTCOME,
    RAW_CASES,
    REGION,
)
from docketry.sources.dataset import read_star, read_table

# End of the last closed reporting year; later deliveries belong to the following year.
YEAR_END = date(2024, 12, 31)


def curated_review_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count curated cases by region and charge month."""
    return reviews.count_curated_cases(read_table(spark, folder, CURATED))


def fact_review_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count fact rows by charge month."""
    return reviews.count_facts_by_month(read_table(spark, folder, FACTS))


def first_demographic_members(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first 20 demographic dimension members, ordered by surrogate key."""
    return reviews.preview_members(
        read_table(spark, folder, DEMOGRAPHIC.layout), DEMOGRAPHIC
    )


def daily_open_caseload(spark: SparkSession, folder: str) -> DataFrame:
    """Count open cases per region at the end of each day."""
    return caseload.count_daily_open_cases(read_table(spark, folder, CURATED))


def open_case_ageing(
    spark: SparkSession, folder: str, as_of: date = YEAR_END
) -> DataFrame:
    """Count open cases by region and age band."""
    return caseload.compute_case_ageing(read_table(spark, folder, CURATED), as_of)


def resolution_time_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact mean, median and p90 days to resolution by region and year."""
    return resolution.compute_exact_percentiles(read_table(spark, folder, CURATED))


def approx_resolution_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median, p90 and p99 days to resolution per offence type."""
    return resolution.compute_approx_percentiles(read_table(spark, folder, CURATED))


def resolution_cohorts(
    spark: SparkSession, folder: str, as_of: date = YEAR_END
) -> DataFrame:
    """Compute the share of each charge-month cohort resolved within 30, 90, 180 and 365 days."""
    return resolution.compute_cohort_resolution_rates(
        read_table(spark, folder, CURATED), as_of
    )


def resolution_survival_curve(
    spark: SparkSession, folder: str, as_of: date = YEAR_END
) -> DataFrame:
    """Estimate the probability that a case is still unresolved, by region and elapsed days."""
    return resolution.compute_survival_curve(read_table(spark, folder, CURATED), as_of)


def stratified_audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic sample of up to 20 cases per region and charge year."""
    cases = read_table(spark, folder, CURATED)
    return sampling.stratified_sample(cases, ["region_name", "charge_year"])


def case_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build an SCD Type 2 history of each case's region, offence and outcome."""
    raw_cases = read_table(spark, folder, RAW_CASES)
    return history.build_case_history(raw_cases, find_hot_case_ids(raw_cases))


def outcome_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Count transitions between outcomes, with the mean days spent in the previous outcome."""
    raw_cases = read_table(spark, folder, RAW_CASES)
    return history.compute_outcome_transitions(raw_cases, find_hot_case_ids(raw_cases))


def outcomes_at_month_ends(
    spark: SparkSession, folder: str, year: int = YEAR_END.year + 1
) -> DataFrame:
    """Count cases by their outcome as of each month end in ``year``."""
    return history.count_month_end_outcomes(read_table(spark, folder, RAW_CASES), year)


def charge_count_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Track how late-arriving and corrected cases change monthly charge counts across loads."""
    return history.compute_charge_revisions(read_table(spark, folder, RAW_CASES))


def approx_distinct_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct case counts per region and load, with subtotals."""
    return volume.estimate_distinct_cases(read_table(spark, folder, RAW_CASES))


def star_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate case facts by region, offence, outcome and charge year."""
    return breakdowns.build_case_rollup(
        read_star(spark, folder, REGION, OFFENCE, OUTCOME)
    )


def caseload_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Build a cube of case facts over region, outcome, gender and charge year."""
    return breakdowns.cube(read_star(spark, folder, REGION, OUTCOME, DEMOGRAPHIC))


def top_offences_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most frequently charged offences per region and year."""
    return breakdowns.get_top_offences(read_star(spark, folder, REGION, OFFENCE))


def outcome_mix_by_demographic(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the outcome mix of each age group, gender and ethnicity with the overall mix."""
    return outcomes.compute_demographic_outcome_mix(
        read_star(spark, folder, DEMOGRAPHIC, OUTCOME)
    )


def offence_adjusted_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each region's observed outcomes with those expected from its offence mix."""
    return outcomes.compute_offence_adjusted_outcomes(
        read_star(spark, folder, REGION, OFFENCE, OUTCOME)
    )


def monthly_case_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Compute charges, resolutions and the running backlog per region and month."""
    return trends.compute_monthly_flow(read_star(spark, folder, REGION))


def weekly_charge_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Count charges per region and ISO week, with a four-week moving average."""
    return trends.compute_weekly_charges(read_star(spark, folder, REGION))


def year_over_year_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Count monthly charges per region, with year-over-year growth and year-to-date totals."""
    return trends.compute_year_over_year(read_star(spark, folder, REGION))


def charge_to_resolution_quarters(spark: SparkSession, folder: str) -> DataFrame:
    """Count cases by charge quarter and resolution quarter, including open cases."""
    return trends.count_by_charge_and_resolution_quarter(
        read_table(spark, folder, FACTS)
    )


def semantic_model_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the dashboard measures overall and for each slicer value."""
    return dashboard.compute_measures(read_star(spark, folder))

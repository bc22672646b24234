"""Clean raw string records and cast them to their target types."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from docketry.functions.dates import strict_date, strict_stamp, time_literal
from docketry.functions.evaluation import prevent_inlining
from docketry.functions.text import is_blank, label
from docketry.operators.skew import HotKeys, find_hot_keys
from docketry.schemas import SOURCE_MODIFIED_TS, TIME_FIELDS

Rule = Callable[[str], Column]

# Cleaning rule for each source column, including default labels for missing values.
CASE_RULES: Mapping[str, Rule] = {
    "case_id": F.trim,
    "region_name": partial(label, title=True),
    "offence_type": label,
    "age_group": partial(label, default="Unknown"),
    "gender": partial(label, default="Unknown", title=True),
    "ethnicity": partial(label, default="Unknown", title=True),
    "charge_date": strict_date,
    "resolution_date": strict_date,
    "outcome": partial(label, default="Open"),
    "source_modified_ts": strict_stamp,
}


def conform(raw_df: DataFrame, rules: Mapping[str, Rule] = CASE_RULES) -> DataFrame:
    """Apply the cleaning ``rules`` to the matching columns in a single projection."""
    cleaned_cols = {name: rules[name](name) for name in raw_df.columns if name in rules}
    return raw_df.withColumns(cleaned_cols)


def conform_and_count(raw_df: DataFrame, observation: Observation) -> DataFrame:
    """Apply :func:`conform` and collect data quality metrics in the same pass.

    After the first action, ``observation`` holds the counts ``records``, ``without_id`` and
    ``unreadable_<field>`` (parse failures for each date and timestamp column).
    """
    presence_flags = {f"has_{name}": ~is_blank(name) for name in TIME_FIELDS}
    metrics = [
        "count(*) AS records",
        "count_if(case_id IS NULL) AS without_id",
        *(
            f"count_if(has_{name} AND {name} IS NULL) AS unreadable_{name}"
            for name in TIME_FIELDS
        ),
    ]
    cases_df = conform(raw_df.withColumns(presence_flags))
    return cases_df.observe(observation, *map(F.expr, metrics)).drop(*presence_flags)


def is_unparseable(col_name: str) -> Column:
    """Return whether a raw date or timestamp is non-blank but fails to parse."""
    return ~is_blank(col_name) & CASE_RULES[col_name](col_name).isNull()


def filter_non_null_ids(df: DataFrame) -> DataFrame:
    """Return records with a non-null ``case_id``. An empty string counts as a valid ID."""
    return df.where("case_id IS NOT NULL")


def without_id(df: DataFrame) -> DataFrame:
    """Return records with a null ``case_id``, the complement of :func:`filter_non_null_ids`."""
    return df.where("case_id IS NULL")


def clean_cases(raw_df: DataFrame, *columns: str) -> DataFrame:
    """Return cleaned records with a non-null ID, selecting only ``columns`` if any are given."""
    return conform(filter_non_null_ids(raw_df.select(*columns) if columns else raw_df))


def get_timestamped_cases(raw_df: DataFrame, *columns: str) -> DataFrame:
    """Return the cleaned ID, timestamp and ``columns`` of rows with an ID and a valid timestamp."""
    parsed_ts = prevent_inlining(strict_stamp(SOURCE_MODIFIED_TS)).alias(
        SOURCE_MODIFIED_TS
    )
    valid_df = (
        filter_non_null_ids(raw_df)
        .select("case_id", parsed_ts, *columns)
        .where(f"{SOURCE_MODIFIED_TS} IS NOT NULL")
    )
    return conform(
        valid_df,
        {name: rule for name, rule in CASE_RULES.items() if name != SOURCE_MODIFIED_TS},
    )


def find_hot_case_ids(raw_df: DataFrame) -> HotKeys:
    """Find hot keys among the cleaned case IDs, such as the offices' catch-all ID."""
    return find_hot_keys(clean_cases(raw_df, "case_id"), "case_id")


def with_charge_month(cases_df: DataFrame) -> DataFrame:
    """Add the year and month partition columns, which are null if ``charge_date`` is null."""
    return cases_df.withColumns(
        {"charge_year": F.year("charge_date"), "charge_month": F.month("charge_date")}
    )


def with_audit_timestamps(df: DataFrame, run_ts: datetime) -> DataFrame:
    """Set ``created_ts`` and ``modified_ts`` to ``run_ts``, as for newly inserted rows."""
    return df.withColumns(
        dict.fromkeys(("created_ts", "modified_ts"), time_literal(run_ts))
    )

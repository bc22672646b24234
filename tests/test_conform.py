"""Tests for cleaning raw records and deduplicating them to the latest version."""

from datetime import date, datetime

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Observation
from pyspark.sql import functions as F

from docketry.operators.conform import (
    clean_cases,
    conform,
    conform_and_count,
    get_timestamped_cases,
)
from docketry.operators.dedup import distinct_except, get_latest_cases, latest_per_key
from docketry.schemas import CASE_FIELDS, RAW_CASES
from tests.rows import (
    collect_by_case_id,
    frame,
    nulls_first,
    raw_case,
    collect_sorted_rows,
)


def test_conform_applies_cleaning_rule_to_each_field(spark):
    labels = [" a-1 ", " SOUTH east", " theft ", " 65+", "MALE", "ōvren "]
    record = (*labels, "29/02/2024", "01/03/2024", " open ", "01/03/2024 23:59")
    assert collect_sorted_rows(
        conform(frame(spark, RAW_CASES, [record])), *CASE_FIELDS
    ) == [
        (
            *("a-1", "South East", "theft", "65+", "Male", "Ōvren"),
            *(
                date(2024, 2, 29),
                date(2024, 3, 1),
                "open",
                datetime(2024, 3, 1, 23, 59),
            ),
        )
    ]


def test_only_demographics_and_outcome_have_defaults(spark):
    cases_df = conform(frame(spark, RAW_CASES, [(None,) * 10, ("  ",) * 10]))
    defaults = ("Unknown", "Unknown", "Unknown", None, None, "Open", None)
    assert collect_sorted_rows(cases_df, *CASE_FIELDS) == [
        (None, None, None, *defaults),
        ("", "", "", *defaults),
    ]


def test_conform_accepts_custom_rules(spark):
    df = frame(spark, "code string, note string", [("ab", " x ")])
    assert collect_sorted_rows(conform(df, {"code": F.upper, "absent": F.trim})) == [
        ("AB", " x ")
    ]


def test_observation_counts_null_ids_and_parse_failures(spark):
    raw_rows = [raw_case(None), raw_case("A", charge_date="N/A", resolution_date=" ")]
    observation = Observation()
    cases_df = conform_and_count(frame(spark, RAW_CASES, raw_rows), observation)
    assert collect_sorted_rows(cases_df) == collect_sorted_rows(
        conform(frame(spark, RAW_CASES, raw_rows))
    )
    assert observation.get == {
        "records": 2,
        "without_id": 1,
        "unreadable_charge_date": 1,
        "unreadable_resolution_date": 0,
        "unreadable_source_modified_ts": 0,
    }


def test_timestamped_cases_require_id_and_valid_timestamp(spark):
    raw_rows = [
        raw_case(None),
        raw_case("  "),
        raw_case("A", source_modified_ts="01/02/2025"),
    ]
    assert collect_sorted_rows(
        get_timestamped_cases(frame(spark, RAW_CASES, raw_rows))
    ) == [("", datetime(2025, 2, 1, 9))]


def test_latest_version_takes_all_fields_from_one_row(spark):
    raw_rows = [
        raw_case("A", offence_type="Zoning", source_modified_ts=None),
        raw_case("A", offence_type="Zoning", source_modified_ts="31/01/2025 09:00"),
        raw_case("A", offence_type="Arson", outcome="Withdrawn"),
        raw_case(" A", offence_type="Theft", outcome="Acquitted"),
        raw_case("a", source_modified_ts=None),
    ]
    latest = collect_by_case_id(
        get_latest_cases(clean_cases(frame(spark, RAW_CASES, raw_rows)))
    )
    assert (latest["A"].offence_type, latest["A"].outcome) == ("Theft", "Acquitted")
    assert (latest["A"].row_count, latest["a"].row_count) == (4, 1)


_NULLABLE_SMALL_INTS = st.none() | st.integers(0, 2)


@given(
    st.lists(
        st.tuples(_NULLABLE_SMALL_INTS, _NULLABLE_SMALL_INTS, _NULLABLE_SMALL_INTS),
        min_size=10,
        max_size=30,
    )
)
def test_latest_per_key_keeps_last_row_in_sort_order(spark, rows):
    expected = {row[0]: row for row in sorted(rows, key=nulls_first)}
    latest_df = latest_per_key(
        frame(spark, "k int, v int, tie int", rows), ["k"], ["v", "tie"]
    )
    assert collect_sorted_rows(latest_df) == list(expected.values())


def test_distinct_except_is_null_safe(spark):
    incoming_df = frame(spark, "a string", [(None,), ("",), ("",), ("x",)])
    existing_df = frame(spark, "key int, a string", [(1, None), (2, "x"), (3, "y")])
    assert collect_sorted_rows(distinct_except(incoming_df, existing_df)) == [("",)]

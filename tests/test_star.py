"""Tests for the star schema refresh, dimensions, fact key repair and export."""

from datetime import date, datetime

import pytest

from docketry.operators.calendar import DateSpan, build_calendar, get_date_span
from docketry.operators.dimensions import with_member_key
from docketry.plans.export import EXPORT, export_star
from docketry.plans.full_run import files_to_star
from docketry.plans.members import append_members
from docketry.plans.repairs import repair_fact_keys
from docketry.plans.star import StarOptions, refresh_star
from docketry.schemas import (
    DIM_DATE,
    CURATED,
    DEMOGRAPHIC,
    FACTS,
    MANIFEST,
    OFFENCE,
    SOURCE_LINES,
    SOURCE_MODIFIED_TS,
    STAR_TABLES,
)
from docketry.sources.dataset import read_star
from tests.rows import (
    HEADER,
    collect_by_case_id,
    csv_line,
    curated_case,
    make_file_lines,
    frame,
    collect_sorted_rows,
)
from tests.stopping import stopped_at

RUN = datetime(2026, 2, 1, 2)
NEXT_RUN = datetime(2026, 4, 1, 2)
NEWER_TS = datetime(2025, 1, 1)


def store_cases(warehouse, *cases: dict) -> None:
    warehouse.table(CURATED).overwrite(frame(warehouse.spark, CURATED, cases))


def test_calendar_uses_iso_weeks_and_english_names(spark):
    calendar_df = build_calendar(
        spark, DateSpan(date(2025, 12, 28), date(2025, 12, 29))
    )
    december = (2025, 4, 12, "December", 202512, "Dec 2025")
    assert calendar_df.columns == DIM_DATE.columns
    assert collect_sorted_rows(calendar_df) == [
        (20251228, date(2025, 12, 28), *december, 28, "Sunday", 52),
        (20251229, date(2025, 12, 29), *december, 29, "Monday", 1),
    ]


def test_calendar_is_empty_without_charge_dates(spark):
    case = curated_case("A", charge_date=None, resolution_date=date(2024, 1, 1))
    assert build_calendar(spark, get_date_span(frame(spark, CURATED, [case]))).isEmpty()


def test_surrogate_keys_are_stable_and_continue_from_max_key(spark, warehouse):
    table = warehouse.table(OFFENCE.layout)
    table.overwrite(frame(spark, OFFENCE.layout, [(5, "C")]))
    for labels in (["C", "B", "", None], ["b", "A", "B", "C"]):
        append_members(table, frame(spark, "offence_type string", zip(labels)), OFFENCE)
    assert collect_sorted_rows(table.read()) == [(5, "C"), (6, "B"), (7, "A"), (8, "b")]


def test_member_insert_and_lookup_are_null_safe(spark, warehouse):
    cases_df = frame(spark, CURATED, [curated_case("A", gender=None, ethnicity="")])
    table = warehouse.table(DEMOGRAPHIC.layout)
    for _ in range(2):
        append_members(table, cases_df, DEMOGRAPHIC)
    assert collect_sorted_rows(table.read()) == [(1, "25-34", None, "")]
    assert collect_sorted_rows(
        with_member_key(cases_df, table.read(), DEMOGRAPHIC), DEMOGRAPHIC.key
    ) == [(1,)]


def test_duplicate_dimension_members_do_not_duplicate_cases(spark):
    members_df = frame(spark, OFFENCE.layout, [(2, "Theft"), (1, "Theft")])
    keyed_df = with_member_key(
        frame(spark, CURATED, [curated_case("A")]), members_df, OFFENCE
    )
    assert collect_sorted_rows(keyed_df, "case_id", OFFENCE.key) == [("A", 1)]


@pytest.mark.parametrize(
    ("options", "keys"),
    [
        (StarOptions(), (None, None, None)),
        (StarOptions("Unknown", cover_early_resolutions=True), (1, 1, 20240101)),
    ],
)
def test_blank_labels_and_early_resolutions_get_keys_only_when_enabled(
    warehouse, options, keys
):
    overrides = {
        "offence_type": "",
        "region_name": None,
        "resolution_date": date(2024, 1, 1),
    }
    store_cases(warehouse, curated_case("A", **overrides))
    refresh_star(warehouse, RUN, options)
    facts_df = warehouse.read(FACTS)
    assert collect_sorted_rows(
        facts_df, "offence_key", "region_key", "resolution_date_key"
    ) == [keys]


def test_refresh_raises_when_curated_table_is_missing(warehouse):
    with pytest.raises(FileNotFoundError):
        refresh_star(warehouse, RUN)


def test_refresh_resumes_and_keeps_stale_keys_until_repair(warehouse):
    store_cases(warehouse, *map(curated_case, ["Moved", "Relabelled", "Removed"]))
    refresh_star(warehouse, RUN)
    store_cases(
        warehouse,
        curated_case(
            "Moved", charge_date=date(2024, 2, 1), source_modified_ts=NEWER_TS
        ),
        curated_case("Relabelled", offence_type="Arson"),
    )
    with stopped_at(FACTS.name):
        refresh_star(warehouse, NEXT_RUN)
    refresh_star(warehouse, NEXT_RUN)

    columns = ("case_id", "offence_key", "charge_month", "created_ts", "modified_ts")
    assert collect_sorted_rows(warehouse.read(OFFENCE.layout)) == [
        (1, "Theft"),
        (2, "Arson"),
    ]
    assert warehouse.read(DIM_DATE).count() == 23
    assert collect_sorted_rows(warehouse.read(FACTS), *columns) == [
        ("Moved", 1, 2, RUN, NEXT_RUN),
        ("Relabelled", 1, 1, RUN, RUN),
        ("Removed", 1, 1, RUN, RUN),
    ]
    assert {
        n for spec in STAR_TABLES for n in warehouse.table(spec).file_counts().values()
    } == {1}

    before_repair = collect_sorted_rows(
        warehouse.read(FACTS), "case_id", SOURCE_MODIFIED_TS, "created_ts"
    )
    assert collect_sorted_rows(repair_fact_keys(warehouse, NEXT_RUN)) == [
        ("Relabelled", "offence", 1, 2)
    ]
    assert (
        collect_sorted_rows(
            warehouse.read(FACTS), "case_id", SOURCE_MODIFIED_TS, "created_ts"
        )
        == before_repair
    )
    assert repair_fact_keys(warehouse, NEXT_RUN).isEmpty()


def test_failed_stage_skips_downstream_stages_and_rerun_succeeds(spark, warehouse):
    lines = [
        *make_file_lines("Listed", "a.csv", [HEADER, csv_line("A")]),
        *make_file_lines("Unlisted", "a.csv", [HEADER, csv_line("B")]),
    ]
    delivery = frame(spark, MANIFEST, [("Listed",)]), frame(spark, SOURCE_LINES, lines)
    with stopped_at(CURATED.name, just_after=True):
        files_to_star(warehouse, *delivery, RUN)
    assert not any(warehouse.table(spec).exists for spec in STAR_TABLES)
    files_to_star(warehouse, *delivery, RUN)
    assert list(collect_by_case_id(warehouse.read(FACTS))) == ["A"]


def test_export_overwrites_all_year_partitions(spark, warehouse, odd_tables):
    star = read_star(spark, odd_tables)
    export_star(warehouse, star)
    export_star(warehouse, star.where("charge_year = 2024"))
    assert list(warehouse.table(EXPORT).file_counts()) == [(2024,)]
    assert (
        warehouse.read(EXPORT).count() == star.facts.where("charge_year = 2024").count()
    )


def test_refresh_from_catalog_table_writes_no_facts_on_rerun(
    spark, warehouse, tmp_path
):
    cases_df = frame(spark, CURATED, map(curated_case, "AB"))
    cases_df.write.saveAsTable("foreign_cases", path=str(tmp_path / "foreign"))
    for run_ts in (RUN, NEXT_RUN):
        refresh_star(warehouse, run_ts, cases=spark.table("foreign_cases"))
    assert collect_sorted_rows(warehouse.read(FACTS), "case_id", "modified_ts") == [
        ("A", RUN),
        ("B", RUN),
    ]
    assert len(warehouse.table(FACTS).data.names("write=*")) == 1

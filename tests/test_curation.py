"""Tests for the curation job and the related quarantine and repair steps."""

import logging
import re
from datetime import date, datetime
from pathlib import Path

import pytest

from docketry.operators.ambiguity import AmbiguousMergeError
from docketry.plans.curation import CurationOptions, curate, curate_delivery
from docketry.plans.quarantine import ACCEPTED, QUARANTINED, quarantine_invalid_rows
from docketry.plans.queries import scan_csv_by_header
from docketry.plans.repairs import repair_ethnicities
from docketry.schemas import (
    CURATED,
    UNEXPECTED_HEADERS,
    RAW_CASES,
    REJECTED,
    SOURCE_LINES,
    SOURCE_MODIFIED_TS,
)
from tests.rows import (
    HEADER,
    STORED_AT,
    collect_by_case_id,
    csv_line,
    curated_case,
    make_file_lines,
    frame,
    raw_case,
    collect_sorted_rows,
    write_parquet,
)
from tests.stopping import stopped_at

RUN = datetime(2026, 2, 1, 2)
NEXT_RUN = datetime(2026, 4, 1, 2)
NO_DEDUP = CurationOptions(dedup=False)


@pytest.fixture
def stored(spark, warehouse):
    """Return a warehouse whose curated table is seeded with cases A and B."""
    warehouse.table(CURATED).overwrite(frame(spark, CURATED, map(curated_case, "AB")))
    return warehouse


def test_initial_load_writes_partitions_rejects_and_reports(spark, warehouse, caplog):
    lines = [
        *make_file_lines(
            "R", "good.csv", [HEADER, csv_line("A"), csv_line("A"), csv_line(None)]
        ),
        *make_file_lines(
            "R", "odd.csv", ["Id,Place", csv_line("B", charge_date="N/A")]
        ),
    ]
    warehouse.landing.land(frame(spark, SOURCE_LINES, lines))
    with caplog.at_level(logging.INFO, "docketry"):
        review_df = curate_delivery(
            warehouse, RUN, CurationOptions(count_unreadable=True)
        )

    assert collect_sorted_rows(review_df) == [
        ("Oskerby", None, None, 1),
        ("Oskerby", 2024, 1, 1),
    ]
    assert sorted(
        Path(file).parts[-3:-1] for file in warehouse.read(CURATED).inputFiles()
    ) == [
        ("charge_year=2024", "charge_month=1"),
        (
            "charge_year=__HIVE_DEFAULT_PARTITION__",
            "charge_month=__HIVE_DEFAULT_PARTITION__",
        ),
    ]
    assert collect_sorted_rows(warehouse.read(REJECTED), "file_name", "load_ts") == [
        ("good.csv", RUN)
    ]
    assert collect_sorted_rows(warehouse.read(UNEXPECTED_HEADERS)) == [
        ("R", "odd.csv", "Id,Place")
    ]
    for expected_text in (
        "R | odd.csv",
        "Oskerby | 2024 | 1 | 1",
        "'unreadable_charge_date': 1",
    ):
        assert expected_text in caplog.text


@pytest.mark.parametrize(
    ("update", "ethnicity"), [(False, "Ardenish"), (True, "Ōvren")]
)
def test_upsert_preserves_created_ts_and_optionally_updates_ethnicity(
    spark, stored, update, ethnicity
):
    raw_df = frame(
        spark, RAW_CASES, [raw_case("A", ethnicity="ōvren", charge_date="01/12/2023")]
    )
    curate(stored, raw_df, RUN, CurationOptions(update_ethnicity=update))
    columns = ("case_id", "ethnicity", "charge_year", "created_ts", "modified_ts")
    assert collect_sorted_rows(stored.read(CURATED), *columns) == [
        ("A", ethnicity, 2023, STORED_AT, RUN),
        ("B", "Ardenish", 2024, STORED_AT, STORED_AT),
    ]


def test_curated_write_is_atomic_and_idempotent(spark, stored):
    raw_df = frame(spark, RAW_CASES, [raw_case("A"), raw_case("C"), raw_case(None)])
    before = collect_sorted_rows(stored.read(CURATED))
    with stopped_at(CURATED.name):
        curate(stored, raw_df, RUN)
    assert collect_sorted_rows(stored.read(CURATED)) == before

    curate(stored, raw_df, RUN)
    after = collect_sorted_rows(stored.read(CURATED))
    assert (len(after), stored.read(REJECTED).count()) == (3, 1)
    curate(stored, raw_df, NEXT_RUN)
    assert collect_sorted_rows(stored.read(CURATED)) == after


def test_rerun_with_different_records_stores_each_reject_once(spark, stored):
    for outcomes in ("aab", "aacc"):
        curate(
            stored,
            frame(spark, RAW_CASES, [raw_case(None, outcome=o) for o in outcomes]),
            RUN,
        )
    assert collect_sorted_rows(stored.read(REJECTED), "outcome") == [*zip("aabcc")]


def test_large_review_report_is_persisted_in_full(spark, warehouse, caplog):
    raw_df = frame(
        spark, RAW_CASES, [raw_case(str(n), region_name=f"R{n}") for n in range(1200)]
    )
    with caplog.at_level(logging.INFO, "docketry"):
        review_df = curate(warehouse, raw_df, RUN)
    assert collect_sorted_rows(
        warehouse.read_report("curated_review")
    ) == collect_sorted_rows(review_df)
    assert "curated_review has 1200 rows" in caplog.text


def test_all_rejected_files_are_reported_at_logged_path(spark, tmp_path, caplog):
    lines = [
        line
        for n in range(1100)
        for line in make_file_lines("R", f"{n}.csv", ["Id,Place"])
    ]
    write_parquet(tmp_path / "source_lines.parquet", SOURCE_LINES, lines)
    assert scan_csv_by_header(spark, str(tmp_path)).isEmpty()
    report_path = re.search(r"refused_files has 1100 rows in (\S+)\. ", caplog.text)[1]
    assert spark.read.parquet(report_path).count() == 1100


def test_interrupted_initial_load_creates_no_table(spark, warehouse):
    with stopped_at(CURATED.name):
        curate(warehouse, frame(spark, RAW_CASES, [raw_case("A")]), RUN)
    assert not warehouse.table(CURATED).exists


def test_keep_null_ids_inserts_one_row_per_run(spark, warehouse):
    raw_df = frame(
        spark, RAW_CASES, [raw_case(None), raw_case(None, outcome="Withdrawn")]
    )
    for run_ts in (RUN, NEXT_RUN):
        curate(warehouse, raw_df, run_ts, CurationOptions(keep_null_ids=True))
    assert collect_sorted_rows(warehouse.read(CURATED), "created_ts") == [
        (RUN,),
        (NEXT_RUN,),
    ]
    assert not warehouse.table(REJECTED).exists


@pytest.mark.parametrize("case_id", ["A", "New"])
def test_merge_without_dedup_raises_on_duplicate_source_keys(spark, stored, case_id):
    with pytest.raises(AmbiguousMergeError, match=case_id):
        curate(stored, frame(spark, RAW_CASES, [raw_case(case_id)] * 2), RUN, NO_DEDUP)
    assert stored.table(CURATED).version == 1


def test_merge_without_dedup_ignores_stale_duplicates(spark, stored):
    stale_row = raw_case("A", source_modified_ts="01/01/2020 09:00")
    raw_df = frame(
        spark, RAW_CASES, [stale_row, stale_row, raw_case("A", outcome="Convicted")]
    )
    curate(stored, raw_df, RUN, NO_DEDUP)
    assert collect_by_case_id(stored.read(CURATED))["A"].outcome == "Convicted"


@pytest.mark.usefixtures("as_if_huge")
def test_incremental_load_updates_all_duplicates_from_initial_load(spark, warehouse):
    curate(warehouse, frame(spark, RAW_CASES, [raw_case("A")] * 200), RUN, NO_DEDUP)
    updated_row = raw_case(
        "A", outcome="Convicted", source_modified_ts="01/03/2025 09:00"
    )
    curate(warehouse, frame(spark, RAW_CASES, [updated_row, raw_case("B")]), NEXT_RUN)
    counts_df = warehouse.read(CURATED).groupBy("case_id", "outcome").count()
    assert collect_sorted_rows(counts_df) == [("A", "Convicted", 200), ("B", "Open", 1)]


def test_quarantine_routes_each_row_to_exactly_one_table(spark, warehouse):
    invalid_row = raw_case(" ", charge_date="1/2/2024", source_modified_ts="soon")
    raw_df = frame(
        spark, RAW_CASES, [raw_case("A", resolution_date=" "), invalid_row, invalid_row]
    )
    quarantine_invalid_rows(warehouse, raw_df)
    quarantined_df = warehouse.read(QUARANTINED)
    assert (
        collect_sorted_rows(quarantined_df, "reasons")
        == [("missing_case_id,bad_charge_date,bad_stamp",)] * 2
    )
    assert collect_sorted_rows(
        quarantined_df.drop("reasons").union(warehouse.read(ACCEPTED))
    ) == collect_sorted_rows(raw_df)


def test_ethnicity_repair_leaves_other_data_unchanged(spark, stored):
    raw_rows = [
        raw_case("A", ethnicity="ōvren", charge_date="01/12/2023"),
        raw_case("B", ethnicity="ōvren", source_modified_ts="01/01/2020 09:00"),
        raw_case("C", ethnicity="ōvren"),
    ]
    repair_ethnicities(stored, frame(spark, RAW_CASES, raw_rows), RUN)
    columns = (
        "case_id",
        "ethnicity",
        "modified_ts",
        "charge_date",
        SOURCE_MODIFIED_TS,
        "created_ts",
    )
    unchanged_values = (date(2024, 1, 10), datetime(2024, 6, 1, 9), STORED_AT)
    assert collect_sorted_rows(stored.read(CURATED), *columns) == [
        ("A", "Ōvren", RUN, *unchanged_values),
        ("B", "Ardenish", STORED_AT, *unchanged_values),
    ]

"""Tests for raw history loads, delivery withdrawal, retention purges and catalog table jobs."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from docketry.cli import main
from docketry.plans.raw_history import add_delivery_to_history
from docketry.plans.replay import replay_to_curated
from docketry.plans.retention import purge_expired
from docketry.plans.withdrawal import (
    WITHDRAWN,
    find_deliveries_with_invalid_dates,
    withdraw_deliveries,
)
from docketry.schemas import (
    CHARGE_MONTH_COLUMNS,
    CURATED,
    FACTS,
    RAW_CASES,
    SOURCE_LINES,
)
from tests.rows import (
    HEADER,
    LOAD_TIMESTAMPS,
    csv_line,
    curated_case,
    make_file_lines,
    frame,
    raw_case,
    collect_sorted_rows,
)
from tests.stopping import stopped_at


def overwrite_table(warehouse, spec, rows) -> None:
    warehouse.table(spec).overwrite(frame(warehouse.spark, spec, rows))


def land(warehouse, *lines: str) -> None:
    rows = make_file_lines("R", "cases.csv", [HEADER, *lines])
    warehouse.landing.land(frame(warehouse.spark, SOURCE_LINES, rows), block_lines=2)


def test_load_replaces_only_rows_with_same_load_ts(warehouse):
    overwrite_table(
        warehouse,
        RAW_CASES,
        [raw_case("Old"), raw_case("Replaced", load_ts=LOAD_TIMESTAMPS[1])],
    )
    land(warehouse, csv_line("A"), "", " ", csv_line(None))
    with stopped_at(RAW_CASES.name, change_no=2):
        add_delivery_to_history(warehouse, LOAD_TIMESTAMPS[1])
    for load_ts in (LOAD_TIMESTAMPS[1], LOAD_TIMESTAMPS[1], LOAD_TIMESTAMPS[2]):
        add_delivery_to_history(warehouse, load_ts)
    history_df = warehouse.read(RAW_CASES.as_stored)
    landed_rows = [
        (load_ts, *line)
        for load_ts in LOAD_TIMESTAMPS[1:]
        for line in [(2, "A"), (5, None)]
    ]
    assert collect_sorted_rows(history_df, "load_ts", "line_no", "case_id") == [
        (LOAD_TIMESTAMPS[0], None, "Old"),
        *landed_rows,
    ]
    main(["audit", warehouse.folder.path])
    assert collect_sorted_rows(
        warehouse.read_report("file_shapes"), "data_lines", "blank_lines"
    ) == [(2, 2)]


def test_withdrawal_restores_and_removes_cases_idempotently(spark, warehouse):
    invalid_fields = {
        "source_folder": "Broken",
        "charge_date": "2024-01-10",
        "ethnicity": "Wrong",
    }
    rows = [
        raw_case(case_id, **invalid_fields)
        for case_id in ("Stored", "Only broken", " Sent again")
    ]
    rows += [raw_case("Other"), raw_case("Sent again", load_ts=LOAD_TIMESTAMPS[1])]
    raw_df = frame(spark, RAW_CASES, rows)
    overwrite_table(warehouse, CURATED, [curated_case("Stored")])
    [original] = collect_sorted_rows(warehouse.read(CURATED))
    replay_to_curated(warehouse, raw_df)
    merged_rows = collect_sorted_rows(warehouse.read(CURATED))
    deliveries_df = find_deliveries_with_invalid_dates(raw_df)

    with stopped_at(CURATED.name):
        withdraw_deliveries(warehouse, raw_df, deliveries_df)
    assert collect_sorted_rows(warehouse.read(CURATED)) == merged_rows
    changes_df = withdraw_deliveries(warehouse, raw_df, deliveries_df)
    assert collect_sorted_rows(changes_df, "case_id", "action", "ethnicity") == [
        ("Only broken", "removed", None),
        ("Sent again", "restored", "Ardenish"),
        ("Stored", "restored", "Ardenish"),
    ]
    other, redelivered, restored = collect_sorted_rows(warehouse.read(CURATED))
    assert (other, redelivered[-2:], restored) == (
        merged_rows[1],
        (LOAD_TIMESTAMPS[1], LOAD_TIMESTAMPS[1]),
        original,
    )
    assert warehouse.table(CURATED).file_counts() == {(2024, 1): 1}
    assert withdraw_deliveries(warehouse, raw_df, deliveries_df).isEmpty()
    assert collect_sorted_rows(warehouse.read(WITHDRAWN)) == [
        (LOAD_TIMESTAMPS[0], "Broken")
    ]


def test_tolerates_25_percent_invalid_dates(spark):
    dates_by_folder = {
        "Fine": ["x", " ", None, "10/01/2024"],
        "Broken": ["x", "10/01/2024 ", "", None, None],
    }
    rows = [
        raw_case(None, source_folder=f, charge_date=day)
        for f in dates_by_folder
        for day in dates_by_folder[f]
    ]
    invalid_df = find_deliveries_with_invalid_dates(frame(spark, RAW_CASES, rows))
    assert collect_sorted_rows(invalid_df) == [(LOAD_TIMESTAMPS[0], "Broken")]


def test_resumed_purge_deletes_same_cases_from_all_three_tables(warehouse):
    cutoff = datetime(2022, 1, 1)
    closed_fields = {
        "resolution_date": date(2021, 12, 31),
        "source_modified_ts": datetime(2021, 6, 1),
    }
    cases = [
        curated_case(case_id, **closed_fields) for case_id in ("Expired", "Reopened")
    ]
    cases.append(
        curated_case("Just in", **closed_fields | {"resolution_date": cutoff.date()})
    )
    overwrite_table(warehouse, CURATED, cases)
    overwrite_table(
        warehouse, FACTS, [{"case_id": case_id} for case_id in ("Expired", "Orphan")]
    )
    invalid_ts_row = raw_case(" Expired ", source_modified_ts="soon")
    overwrite_table(
        warehouse,
        RAW_CASES,
        [invalid_ts_row, invalid_ts_row, raw_case("Reopened"), raw_case(None)],
    )

    with stopped_at(FACTS.name):
        purge_expired(warehouse, cutoff)
    assert collect_sorted_rows(purge_expired(warehouse, cutoff)) == [
        ("Expired", date(2021, 12, 31), 2, 1)
    ]
    remaining_ids = [
        collect_sorted_rows(warehouse.read(spec), "case_id")
        for spec in (CURATED, FACTS, RAW_CASES)
    ]
    assert remaining_ids == [
        [("Just in",), ("Reopened",)],
        [("Orphan",)],
        [(None,), ("Reopened",)],
    ]
    main(["purge", warehouse.folder.path, cutoff.isoformat()])
    assert warehouse.read_report("last_purge").isEmpty()


@pytest.mark.parametrize("partition_by", [CHARGE_MONTH_COLUMNS, ()])
def test_jobs_run_on_externally_created_catalog_table(spark, warehouse, partition_by):
    table_name = f"their_cases_{len(partition_by)}"
    star_schema = f"their_star_{len(partition_by)}"
    cases = [curated_case("Moves", charge_date=None), curated_case("Beside")]
    cases.append(
        curated_case("Untouched", charge_date=date(2024, 1, 10).replace(year=2023))
    )
    external_df = frame(spark, CURATED, cases).select(
        F.lit("theirs").alias("note"), "*"
    )
    external_df.write.saveAsTable(table_name, partitionBy=list(partition_by))
    land(warehouse, csv_line("Moves"), csv_line("New"))

    def run_catalog_job():
        rename_args = ["--rename", f"curated_cases={table_name}"]
        main(["catalog", warehouse.folder.path, "default", star_schema, *rename_args])
        return {
            row[0]: row[1:]
            for row in collect_sorted_rows(warehouse.read_report("catalog_account"))
        }

    first_report = run_catalog_job()
    rerun_report = run_catalog_job()
    assert (first_report["curated_cases"], first_report["fact_cases"]) == (
        (3, 4, 1, None),
        (0, 4, 0, None),
    )
    assert (first_report["dim_date"], first_report["dim_region"]) == (
        (0, 366, 0, 20240110),
        (0, 1, 0, 1),
    )
    assert rerun_report == {
        table: (after, after, 0, key)
        for table, (_, after, _, key) in first_report.items()
    }
    assert collect_sorted_rows(
        spark.table(table_name), "case_id", "charge_year", "note"
    ) == [
        ("Beside", 2024, "theirs"),
        ("Moves", 2024, "theirs"),
        ("New", 2024, None),
        ("Untouched", 2023, "theirs"),
    ]
    assert spark.sql(f"SHOW PARTITIONS {star_schema}.fact_cases").count() == 2

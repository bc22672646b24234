"""End-to-end CLI tests, from CSV files on disk to reports."""

import json

import pytest

from docketry.cli import main
from docketry.plans.export import EXPORT
from docketry.schemas import CURATED, RAW_CASES, REJECTED
from tests.rows import (
    HEADER,
    LOAD_TIMESTAMPS,
    csv_line,
    curated_case,
    raw_case,
    collect_sorted_rows,
    write_parquet,
)


@pytest.fixture
def run(warehouse):
    return lambda job, *args: main([job, warehouse.folder.path, *map(str, args)])


@pytest.fixture
def delivery(tmp_path) -> list:
    """Return CLI arguments for a two-region delivery whose manifest lists only one region."""
    for region, case_id in (("Oskerby", "A"), ("Unlisted", "B")):
        folder = tmp_path / "source" / region
        folder.mkdir(parents=True)
        (folder / f"{region}.csv").write_bytes(
            f"{HEADER}\r\n{csv_line(case_id)}\r\n".encode()
        )
    (tmp_path / "regions.json").write_text(
        json.dumps([{"region": "Oskerby"}], indent=2)
    )
    return ["--source", tmp_path / "source", "--manifest", tmp_path / "regions.json"]


def test_run_builds_queryable_star_schema(spark, run, delivery, tmp_path):
    run("run", *delivery, "--schema", "cases", "--run-ts", "2026-02-01T02:00")
    joined_df = spark.sql("""
        SELECT case_id, offence_type, month_year, string(created_ts)
        FROM cases.fact_cases
        JOIN cases.dim_offence USING (offence_key)
        JOIN cases.dim_date ON date_key = charge_date_key
    """)
    assert collect_sorted_rows(joined_df) == [
        ("A", "Theft", "Jan 2024", "2026-02-01 02:00:00")
    ]
    run("query", "star_rollup", "--output", tmp_path / "rollup")
    rollup_df = spark.read.parquet(str(tmp_path / "rollup"))
    assert collect_sorted_rows(rollup_df) == [("Oskerby", "Theft", "Open", 2024, 1, 0)]


def test_stages_run_individually(warehouse, run, delivery, capsys):
    run("land", *delivery)
    run("curate")
    assert collect_sorted_rows(warehouse.read(CURATED), "case_id") == [("A",)]
    run("curate-in-place", *delivery[:2])
    run("star")
    run("export")
    assert collect_sorted_rows(warehouse.read(EXPORT), "case_id") == [("A",), ("B",)]
    run("compact")
    unused_folders = (
        warehouse.table(CURATED).unused_folders()
        + warehouse.table(REJECTED).unused_folders()
    )
    assert capsys.readouterr().out.splitlines() == unused_folders


def test_adopted_table_supports_replay_and_repair(warehouse, run, tmp_path):
    write_parquet(
        tmp_path / "raw_cases.parquet", RAW_CASES, [raw_case("A", ethnicity="ōvren")]
    )
    legacy_table = write_parquet(tmp_path / "old.parquet", CURATED, [curated_case("A")])
    run("adopt", CURATED.name, legacy_table)
    run("replay", "--raw", tmp_path)
    run("stream", "--raw", tmp_path)
    assert collect_sorted_rows(warehouse.read(CURATED), "ethnicity") == [("Ardenish",)]
    run("repair", "--raw", tmp_path)
    run("export")
    assert collect_sorted_rows(warehouse.read(EXPORT), "ethnicity") == [("Ōvren",)]


def test_quality_checks_cover_data_landed_by_two_runs(
    spark, warehouse, run, delivery, tmp_path
):
    def query_distinct_rows(name, *columns):
        run("query", name, "--output", tmp_path / name)
        return collect_sorted_rows(
            spark.read.parquet(str(tmp_path / name)).select(*columns).distinct()
        )

    run("run", *delivery, "--run-ts", LOAD_TIMESTAMPS[0])
    convicted_line = csv_line(
        "A", outcome="Convicted", source_modified_ts="01/04/2025 09:00"
    )
    (tmp_path / "source" / "Oskerby" / "Oskerby.csv").write_text(
        f"{HEADER}\n\n{convicted_line}\n"
    )
    (tmp_path / "source" / "Oskerby" / "late.csv").touch()
    run("run", *delivery, "--run-ts", LOAD_TIMESTAMPS[1])

    file_stats = query_distinct_rows(
        "validate_source_files", "header_ok", "data_lines", "blank_lines"
    )
    assert file_stats == [(True, 1, 1)]
    assert query_distinct_rows("raw_quality_profile", "load_ts") == [
        *zip(LOAD_TIMESTAMPS[:2])
    ]
    assert query_distinct_rows("case_history", "outcome") == [("Convicted",), ("Open",)]
    assert collect_sorted_rows(warehouse.read_report("empty_files"), "file_name") == [
        ("late.csv",)
    ]
    landing_rows = collect_sorted_rows(
        warehouse.read_report("landing_report"), "status", "file_count"
    )
    assert landing_rows == [("landed", 2), ("unlisted", 0)]


def test_withdraw_rolls_back_merged_malformed_delivery(warehouse, run, delivery):
    run("run", *delivery, "--run-ts", LOAD_TIMESTAMPS[0])
    original_rows = collect_sorted_rows(warehouse.read(CURATED))
    malformed_line = csv_line(
        "A", charge_date="2024-01-10", source_modified_ts="01/04/2025 09:00"
    )
    (delivery[1] / "Oskerby" / "Oskerby.csv").write_text(
        f"{HEADER}\n{malformed_line}\n"
    )
    run("run", *delivery, "--run-ts", LOAD_TIMESTAMPS[1])
    run("withdraw", "--raw", warehouse.folder.path)
    assert collect_sorted_rows(warehouse.read_report("withdrawn_cases"), "action") == [
        ("restored",)
    ]
    assert collect_sorted_rows(warehouse.read(CURATED)) == original_rows

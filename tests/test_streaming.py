"""Tests that streaming output is independent of micro-batch boundaries and restarts."""

import os
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from docketry.cli import main
from docketry.plans.compaction import compact
from docketry.plans.curation import curate
from docketry.schemas import CURATED, OFFENCE, RAW_CASES, REJECTED, SOURCE_LINES
from docketry.sources.dataset import read_members, read_table, stream_table
from docketry.sources.table import Table
from docketry.specifications import load_specifications
from docketry.streaming import activity, curated, ingest, queries, star
from docketry.warehouse import Warehouse
from tests.comparison import assert_matches_sql
from tests.rows import (
    HEADER,
    LOAD_TIMESTAMPS,
    csv_line,
    make_file_lines,
    frame,
    raw_case,
    collect_sorted_rows,
    write_parquet,
)
from tests.stopping import stopped_at

SQL = load_specifications()


class RawFileSource:
    """A streaming source directory to which raw rows are added one file at a time."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.folder = folder
        self.files = 0

    def add(self, rows) -> None:
        self.files += 1
        name = f"{RAW_CASES.name}.parquet/{self.files}.parquet"
        path = write_parquet(self.folder / name, RAW_CASES, rows)
        # Set each file's mtime a year before the previous one's to simulate restored copies.
        os.utime(path, (0, 1.7e9 - self.files * 3.2e7))

    def stream(self):
        return stream_table(self.spark, str(self.folder), RAW_CASES, files_per_batch=1)


@pytest.fixture
def arrivals(spark, tmp_path) -> RawFileSource:
    return RawFileSource(spark, tmp_path / "arrivals")


@pytest.fixture
def thirds(odd_tables) -> list[list[dict]]:
    """Split the edge-case raw rows into three batches, latest loads first."""
    rows = pq.read_table(f"{odd_tables}/{RAW_CASES.name}.parquet").to_pylist()
    rows.sort(key=lambda row: row["load_ts"], reverse=True)
    return [rows[:100], rows[100:260], rows[260:]]


def run_with_restarts(job, table_name: str, source: RawFileSource, batches):
    """Run the job to completion, interrupting it just before and after the second batch commits."""
    source.add(batches[0])
    job(source.stream())
    source.add(batches[1])
    for after_commit in (False, True):
        with stopped_at(table_name, just_after=after_commit):
            job(source.stream())
    source.add(batches[2])
    return job(source.stream())


@pytest.mark.parametrize(
    ("name", "job", "table"),
    [
        ("stream_drop_repeats", ingest.drop_repeats, ingest.DISTINCT_RECORDS),
        ("stream_daily_updates", activity.count_daily_updates, activity.DAILY_UPDATES),
        ("stream_case_milestones", activity.track_milestones, activity.MILESTONES),
    ],
)
def test_aggregations_count_rows_exactly_once(
    warehouse, odd_tables, arrivals, thirds, name, job, table
):
    result_df = run_with_restarts(partial(job, warehouse), table.name, arrivals, thirds)
    assert_matches_sql(result_df, SQL[name], odd_tables)


@pytest.mark.usefixtures("as_if_huge")
def test_curated_upsert_handles_out_of_order_loads(spark, odd_tables, arrivals, thirds):
    warehouse = Warehouse.trial(spark, odd_tables, CURATED)
    run_with_restarts(
        partial(curated.upsert_stream, warehouse), CURATED.name, arrivals, thirds
    )
    assert_matches_sql(
        warehouse.read(CURATED), SQL["stream_curated_upsert"], odd_tables
    )
    null_id_rows = [row for batch in thirds for row in batch if row["case_id"] is None]
    assert warehouse.read(REJECTED).count() == len(null_id_rows)


def test_ties_across_batches_resolve_to_earliest_load(warehouse, arrivals):
    batches = [
        raw_case("A", load_ts=LOAD_TIMESTAMPS[2], outcome="Withdrawn"),
        raw_case("A", load_ts=LOAD_TIMESTAMPS[1], outcome="Acquitted"),
        raw_case(
            "A",
            load_ts=LOAD_TIMESTAMPS[0],
            outcome="Convicted",
            source_modified_ts=None,
        ),
    ]
    for row in batches:
        arrivals.add([row])
        curated.upsert_stream(warehouse, arrivals.stream())
    cases_df = warehouse.read(CURATED)
    assert collect_sorted_rows(cases_df, "outcome", "created_ts", "modified_ts") == [
        ("Acquitted", *LOAD_TIMESTAMPS[:2])
    ]


def test_tie_breaking_is_unchanged_after_other_jobs_rewrite_rows(
    spark, warehouse, arrivals
):
    for i, load_ts in enumerate(reversed(LOAD_TIMESTAMPS)):
        arrivals.add([raw_case("A", load_ts=load_ts, outcome=f"{load_ts:%B}")])
        curated.upsert_stream(warehouse, arrivals.stream())
        same_partition_row = raw_case("B", source_modified_ts=f"01/02/2025 1{i}:00")
        curate(warehouse, frame(spark, RAW_CASES, [same_partition_row]), load_ts)
        compact(warehouse.table(CURATED))
    case_df = warehouse.read(CURATED).where("case_id = 'A'")
    assert collect_sorted_rows(case_df, "outcome", "created_ts") == [
        ("March", LOAD_TIMESTAMPS[0])
    ]


def test_milestone_files_are_append_only_until_compaction(warehouse, arrivals):
    file_sets = []
    for ids in ("AB", "A"):
        arrivals.add(map(raw_case, ids))
        milestones_df = activity.track_milestones(warehouse, arrivals.stream())
        file_sets.append(set(warehouse.read(activity.MILESTONES).inputFiles()))
    assert file_sets[0] < file_sets[1]
    main(["compact", warehouse.folder.path])
    for df in (milestones_df, warehouse.read(activity.MILESTONES)):
        assert collect_sorted_rows(df, "case_id", "row_count") == [("A", 2), ("B", 1)]


def test_deduplication_reads_only_month_partitions_in_batch(
    warehouse, arrivals, monkeypatch
):
    march_row = raw_case("B", source_modified_ts="01/03/2025 09:00")
    arrivals.add([raw_case("A"), march_row])
    ingest.drop_repeats(warehouse, arrivals.stream())
    partitions_read, original_read = set(), Table.read

    def spy_read(table, partitions=None):
        partitions_read.update(partitions or ())
        return original_read(table, partitions)

    monkeypatch.setattr(Table, "read", spy_read)
    arrivals.add([march_row, march_row | {"case_id": "C"}])
    assert collect_sorted_rows(
        ingest.drop_repeats(warehouse, arrivals.stream()), "case_id"
    ) == [*zip("ABC")]
    assert partitions_read == {(202503,)}
    main(["compact", warehouse.folder.path])
    assert warehouse.table(ingest.DISTINCT_RECORDS).file_counts() == {
        (202502,): 1,
        (202503,): 1,
    }


def test_warehouse_streams_raw_rows_exactly_once(spark, warehouse, tmp_path):
    def stream_and_count_by_case():
        raw_stream = stream_table(spark, warehouse.folder.path, RAW_CASES)
        return collect_sorted_rows(
            activity.track_milestones(warehouse, raw_stream), "case_id", "row_count"
        )

    with pytest.raises(FileNotFoundError, match=RAW_CASES.name):
        stream_and_count_by_case()
    table = warehouse.table(RAW_CASES)
    table.adopt(write_parquet(tmp_path / "old.parquet", RAW_CASES, [raw_case("A")]))
    assert stream_and_count_by_case() == [("A", 1)]
    table.append(frame(spark, RAW_CASES, [raw_case("B")]))
    table.overwrite(table.read())
    with stopped_at(RAW_CASES.name):
        table.append(frame(spark, RAW_CASES, [raw_case("Half written")]))
    assert stream_and_count_by_case() == [("A", 1), ("B", 1)]


def test_each_label_gets_one_surrogate_key_across_restarts(spark, warehouse, arrivals):
    def update_dimension(raw_stream):
        star.stream_dimension_members(warehouse, raw_stream, OFFENCE)

    warehouse.table(OFFENCE.layout).overwrite(
        frame(spark, OFFENCE.layout, [(7, "Theft")])
    )
    labels = [
        ["Theft ", "Riot", " "],
        ["Riot", "Arson", None],
        ["Arson", "Fraud", "theft"],
    ]
    batches = [
        [raw_case(None, offence_type=label) for label in batch] for batch in labels
    ]
    run_with_restarts(update_dimension, OFFENCE.layout.name, arrivals, batches)
    members = ["Theft", "Riot", "Arson", "Fraud", "theft"]
    assert collect_sorted_rows(warehouse.read(OFFENCE.layout)) == list(
        enumerate(members, start=7)
    )


def test_key_lookup_stream_resumes_from_checkpoint(
    spark, warehouse, odd_tables, arrivals, thirds
):
    for batch in thirds:
        arrivals.add(batch)
        keyed_df = star.stream_keyed_rows(
            warehouse, arrivals.stream(), read_members(spark, odd_tables)
        )
    assert_matches_sql(keyed_df, SQL["stream_fact_lookup"], odd_tables)


def test_landed_files_are_read_once_and_only_when_complete(spark, warehouse):
    def land_cases(*ids):
        lines = make_file_lines("R", "cases.csv", [HEADER, *map(csv_line, ids)])
        warehouse.landing.land(frame(spark, SOURCE_LINES, lines))

    land_cases("A", None)
    with stopped_at("landing"):
        land_cases("Half landed")
    ingest.clean_landed_files(warehouse)
    land_cases("A", "B")
    assert collect_sorted_rows(ingest.clean_landed_files(warehouse), "case_id") == [
        ("A",),
        ("A",),
        ("B",),
    ]
    assert spark.read.parquet((warehouse.folder / "rejected_lines").path).count() == 1


def test_unchanged_redelivered_file_is_not_reprocessed(spark, warehouse):
    old_lines, new_lines = (
        make_file_lines("R", f"{name}.csv", [HEADER, csv_line(name)]) for name in "AB"
    )
    for lines, expected_ids in (
        (old_lines, "A"),
        (old_lines, "A"),
        (old_lines + new_lines, "AB"),
    ):
        warehouse.landing.land(frame(spark, SOURCE_LINES, lines))
        assert collect_sorted_rows(ingest.clean_landed_files(warehouse), "case_id") == [
            *zip(expected_ids)
        ]


def test_stream_restart_raises_when_checkpoint_is_missing(
    warehouse, arrivals, monkeypatch
):
    arrivals.add([raw_case("A")])
    activity.track_milestones(warehouse, arrivals.stream())
    monkeypatch.setattr("docketry.streaming.sinks.CHECKPOINTS", "other_checkpoints")
    with pytest.raises(StreamingQueryException, match="no longer exists"):
        activity.track_milestones(warehouse, arrivals.stream())
    assert collect_sorted_rows(warehouse.read(activity.MILESTONES), "row_count") == [
        (1,)
    ]


@pytest.mark.parametrize("tables", ["small", "odd"], indirect=True)
def test_dimension_growth_assigns_contiguous_keys_to_all_new_labels(spark, tables):
    existing_members = collect_sorted_rows(
        read_table(spark, tables, OFFENCE.layout), "offence_type", "offence_key"
    )
    raw_labels = collect_sorted_rows(
        read_table(spark, tables, RAW_CASES), "offence_type"
    )
    new_labels = {label.strip(" ") for (label,) in raw_labels if label} - {
        "",
        *dict(existing_members),
    }
    new_members = enumerate(
        sorted(new_labels), start=max(dict(existing_members).values()) + 1
    )
    expected = [(*member, False) for member in existing_members] + [
        (label, key, True) for key, label in new_members
    ]
    assert collect_sorted_rows(
        queries.stream_dimension_growth(spark, tables)
    ) == sorted(expected)

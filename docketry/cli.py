"""Command-line interface: ``python -m docketry <job> <warehouse> ...``."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from docketry.models import queries as model_queries
from docketry.plans import queries as job_queries
from docketry.plans.catalog_run import (
    CatalogWarehouse,
    build_catalog_names,
    refresh_catalog,
)
from docketry.plans.compaction import compact_tables
from docketry.plans.curation import CurationOptions, curate, curate_delivery
from docketry.plans.export import EXPORT, export_star
from docketry.plans.full_run import files_to_star
from docketry.plans.landing import land_regions, landing_report
from docketry.plans.raw_history import audit_history
from docketry.plans.repairs import repair_ethnicities, repair_fact_keys
from docketry.plans.replay import replay_to_star
from docketry.plans.retention import purge_expired
from docketry.plans.star import StarOptions, update_dimensions, refresh_star
from docketry.plans.withdrawal import (
    find_deliveries_with_invalid_dates,
    withdraw_deliveries,
)
from docketry.quality import queries as quality_queries
from docketry.reports import queries as report_queries
from docketry.schemas import (
    CURATED,
    MANIFEST,
    MEMBER_TABLES,
    RAW_CASES,
    REJECTED,
    STAR_TABLES,
)
from docketry.session import build_session
from docketry.sources.csv_files import (
    read_csv_records,
    read_source_lines,
    list_source_folders,
)
from docketry.sources.dataset import read_star, read_table, stream_table
from docketry.sources.manifest import collect_folder_names, read_manifest
from docketry.streaming import queries as stream_queries
from docketry.streaming.activity import DAILY_UPDATES, MILESTONES, compact_milestones
from docketry.streaming.curated import upsert_stream
from docketry.streaming.ingest import DISTINCT_RECORDS
from docketry.warehouse import Warehouse

Query = Callable[[SparkSession, str], DataFrame]

_TABLES = {
    layout.name: layout
    for layout in (MANIFEST, RAW_CASES, CURATED, REJECTED, *STAR_TABLES, EXPORT)
}
_STREAM_OUTPUTS = (DISTINCT_RECORDS, DAILY_UPDATES, MILESTONES)


def get_named_queries() -> dict[str, Query]:
    """Return the public query functions by name. Each takes a session and a table directory."""
    modules = (
        job_queries,
        quality_queries,
        report_queries,
        stream_queries,
        model_queries,
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("docketry").setLevel(logging.INFO)
    args.job(Warehouse(build_session(), args.warehouse, args.schema), args)


def _run(warehouse: Warehouse, args: Namespace) -> None:
    """Run the full pipeline: land, curate and refresh the star schema."""
    options = _build_options(CurationOptions, args), _build_options(StarOptions, args)
    files_to_star(
        warehouse, *_read_delivery(warehouse, args), args.run_ts, *options, args.history
    )
    _report_landing(warehouse, args)


def _land(warehouse: Warehouse, args: Namespace) -> None:
    """Land the CSV files for the regions in the manifest."""
    land_regions(warehouse, *_read_delivery(warehouse, args))
    _report_landing(warehouse, args)


def _audit(warehouse: Warehouse, args: Namespace) -> None:
    """Write check results for the latest files, and the raw history's profile and case versions."""
    audit_history(warehouse)


def _curate(warehouse: Warehouse, args: Namespace) -> None:
    """Merge the latest landed files into the curated table, creating it if needed."""
    curate_delivery(warehouse, args.run_ts, _build_options(CurationOptions, args))


def _curate_in_place(warehouse: Warehouse, args: Namespace) -> None:
    """Like curate, but read the source CSV files directly instead of landing them first."""
    spark = warehouse.spark
    folders = (
        collect_folder_names(read_manifest(spark, args.manifest))
        if args.manifest
        else None
    )
    records = read_csv_records(
        spark, args.source, folders, check_headers=not args.any_header
    )
    curate(warehouse, records, args.run_ts, _build_options(CurationOptions, args))


def _star(warehouse: Warehouse, args: Namespace) -> None:
    """Build or refresh the star schema from the curated table."""
    cases = warehouse.spark.table(args.from_table) if args.from_table else None
    refresh_star(warehouse, args.run_ts, _build_options(StarOptions, args), cases)


def _catalog(warehouse: Warehouse, args: Namespace) -> None:
    """Like curate and star, but on regular catalog tables instead of warehouse tables."""
    name_overrides = dict(pair.split("=", 1) for pair in args.rename)
    table_names = build_catalog_names(
        args.curated_schema, args.star_schema, **name_overrides
    )
    catalog_warehouse = CatalogWarehouse(
        warehouse.spark, warehouse.folder.path, table_names
    )
    options = _build_options(CurationOptions, args), _build_options(StarOptions, args)
    refresh_catalog(catalog_warehouse, args.run_ts, *options)


def _replay(warehouse: Warehouse, args: Namespace) -> None:
    """Replay a backlog of raw loads into the curated table and star schema, oldest first."""
    replay_to_star(warehouse, read_table(warehouse.spark, args.raw, RAW_CASES))


def _stream(warehouse: Warehouse, args: Namespace) -> None:
    """Upsert the raw files that have arrived since the last run into the curated table."""
    upsert_stream(warehouse, stream_table(warehouse.spark, args.raw, RAW_CASES))


def _repair(warehouse: Warehouse, args: Namespace) -> None:
    """Correct stale ethnicities from the raw rows, then repair the fact table's dimension keys."""
    raw = read_table(warehouse.spark, args.raw, RAW_CASES)
    warehouse.report(
        "corrected_ethnicities", repair_ethnicities(warehouse, raw, args.run_ts)
    )
    update_dimensions(warehouse, warehouse.read(CURATED))
    warehouse.publish(*MEMBER_TABLES)
    warehouse.report("corrected_keys", repair_fact_keys(warehouse, args.run_ts))


def _withdraw(warehouse: Warehouse, args: Namespace) -> None:
    """Roll back merged deliveries with invalid charge dates from the curated table."""
    raw = read_table(warehouse.spark, args.raw, RAW_CASES)
    invalid_deliveries = find_deliveries_with_invalid_dates(raw, args.share)
    warehouse.report(
        "withdrawn_cases", withdraw_deliveries(warehouse, raw, invalid_deliveries)
    )


def _purge(warehouse: Warehouse, args: Namespace) -> None:
    """Delete closed cases past retention from the raw history, curated table and fact table."""
    warehouse.report("last_purge", purge_expired(warehouse, args.cut_off))


def _export(warehouse: Warehouse, args: Namespace) -> None:
    """Export the star schema as one denormalized table, overwriting the previous export."""
    export_star(warehouse, read_star(warehouse.spark, warehouse.folder.path))


def _adopt(warehouse: Warehouse, args: Namespace) -> None:
    """Initialize a table from existing Parquet files without modifying them."""
    warehouse.table(_TABLES[args.table]).adopt(args.parquet)
    warehouse.publish(_TABLES[args.table])


def _compact(warehouse: Warehouse, args: Namespace) -> None:
    """Compact every table, and print the folders that the tables no longer use."""
    all_layouts = (*_TABLES.values(), *_STREAM_OUTPUTS)
    layouts = [layout for layout in all_layouts if warehouse.table(layout).exists]
    compact_milestones(warehouse)
    compact_tables(warehouse, *layouts)
    warehouse.publish(*layouts)
    for layout in layouts:
        for folder in warehouse.table(layout).unused_folders():
            print(folder)


def _query(warehouse: Warehouse, args: Namespace) -> None:
    """Run a named check, report or model on a warehouse or a folder of Parquet tables."""
    result = get_named_queries()[args.name](warehouse.spark, warehouse.folder.path)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=60)


def _read_delivery(
    warehouse: Warehouse, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    """Save the manifest to the warehouse and return it with its regions' source lines."""
    warehouse.table(MANIFEST).overwrite(read_manifest(warehouse.spark, args.manifest))
    manifest = warehouse.read(MANIFEST)
    return manifest, read_source_lines(
        warehouse.spark, args.source, collect_folder_names(manifest)
    )


def _report_landing(warehouse: Warehouse, args: Namespace) -> None:
    folders = list_source_folders(warehouse.spark, args.source)
    warehouse.report(
        "landing_report", landing_report(warehouse, warehouse.read(MANIFEST), folders)
    )
    empty_files = warehouse.landing.files().where("line_count = 0")
    warehouse.report("empty_files", empty_files, logging.WARNING)


def _build_options[Options](options_cls: type[Options], args: Namespace) -> Options:
    return options_cls(
        **{field.name: getattr(args, field.name) for field in fields(options_cls)}
    )


def _build_parser() -> ArgumentParser:
    run_ts_parser, source_parser, raw_parser, curation_parser, star_parser = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    run_ts_parser.add_argument(
        "--run-ts",
        type=datetime.fromisoformat,
        default=datetime.now(UTC).replace(tzinfo=None),
        help="the audit time, now in UTC by default; give it again to resume a run",
    )
    source_parser.add_argument(
        "--source", required=True, help="the folder of <region>/<file>.csv"
    )
    raw_parser.add_argument(
        "--raw", required=True, help="a warehouse, or the folder of raw_cases.parquet"
    )
    curation_parser.add_argument(
        "--no-dedup",
        dest="dedup",
        action="store_false",
        help="keep every version of a case",
    )
    curation_parser.add_argument(
        "--update-ethnicity", action="store_true", help="let merges change it"
    )
    curation_parser.add_argument(
        "--keep-null-ids", action="store_true", help="store rows without an id"
    )
    curation_parser.add_argument(
        "--count-unreadable", action="store_true", help="log the lost dates"
    )
    star_parser.add_argument(
        "--unknown-member", help="a label to stand in for blank ones"
    )
    star_parser.add_argument(
        "--cover-early-resolutions",
        action="store_true",
        help="extend the calendar back to them",
    )

    parser = ArgumentParser(prog="docketry")
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_command(
        name: str, job: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__, parents=parents
        )
        command.set_defaults(job=job)
        command.add_argument("warehouse", help="the folder that holds the tables")
        command.add_argument(
            "--schema", help="publish the tables in this catalog schema"
        )
        return command

    run = add_command(
        "run", _run, run_ts_parser, source_parser, curation_parser, star_parser
    )
    run.add_argument(
        "--no-history", dest="history", action="store_false", help="keep no raw rows"
    )
    for command in (run, add_command("land", _land, source_parser)):
        command.add_argument(
            "--manifest", required=True, help="a JSON array of region entries"
        )
    add_command("audit", _audit)
    add_command("curate", _curate, run_ts_parser, curation_parser)
    in_place = add_command(
        "curate-in-place",
        _curate_in_place,
        run_ts_parser,
        source_parser,
        curation_parser,
    )
    in_place.add_argument("--manifest", help="read only the regions in this JSON array")
    in_place.add_argument(
        "--any-header", action="store_true", help="do not fail on odd headers"
    )
    add_command("star", _star, run_ts_parser, star_parser).add_argument(
        "--from-table", help="a catalog table of cases"
    )
    catalog = add_command(
        "catalog", _catalog, run_ts_parser, curation_parser, star_parser
    )
    catalog.add_argument("curated_schema", help="the schema of the curated table")
    catalog.add_argument("star_schema", help="the schema of the star's tables")
    catalog.add_argument(
        "--rename", nargs="*", default=[], help="such as fact_cases=facts"
    )
    add_command("replay", _replay, raw_parser)
    add_command("stream", _stream, raw_parser)
    add_command("repair", _repair, run_ts_parser, raw_parser)
    withdraw = add_command("withdraw", _withdraw, raw_parser)
    withdraw.add_argument(
        "--share", type=float, default=0.25, help="of rows that may be broken"
    )
    add_command("purge", _purge).add_argument(
        "cut_off", type=datetime.fromisoformat, help="an ISO time"
    )
    add_command("export", _export)
    adopt = add_command("adopt", _adopt)
    adopt.add_argument("table", choices=sorted(_TABLES))
    adopt.add_argument("parquet", help="a Parquet file or folder")
    add_command("compact", _compact)
    query = add_command("query", _query)
    query.add_argument(
        "name", choices=sorted(get_named_queries()), metavar="name", help="%(choices)s"
    )
    query.add_argument("--rows", type=int, default=20, help="how many rows to print")
    query.add_argument(
        "--output", help="write all rows to this new Parquet folder instead"
    )
    return parser

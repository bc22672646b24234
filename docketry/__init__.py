"""Layered case tables on Spark: a CSV landing zone, a curated table, a star schema and reports."""

from docketry.plans.curation import CurationOptions, curate, curate_delivery
from docketry.plans.full_run import files_to_star
from docketry.plans.landing import land_regions
from docketry.plans.replay import replay_to_curated, replay_to_star
from docketry.plans.star import StarOptions, refresh_star
from docketry.session import build_session
from docketry.sources.csv_files import read_csv_records, read_source_lines
from docketry.sources.manifest import read_manifest
from docketry.warehouse import Warehouse

__version__ = "0.1.0"

__all__ = [
    "CurationOptions",
    "StarOptions",
    "Warehouse",
    "build_session",
    "curate",
    "curate_delivery",
    "files_to_star",
    "land_regions",
    "read_csv_records",
    "read_manifest",
    "read_source_lines",
    "refresh_star",
    "replay_to_curated",
    "replay_to_star",
]

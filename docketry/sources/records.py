"""Parse CSV lines into records of ten string fields.

"Lines" are rows of source_folder, file_name, is_header and line_text. They come from the
landing zone, or from a table of numbered lines via :func:`mark_headers`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.functions.csv import (
    extract_first_field,
    header_names,
    normalize_header,
    parse_csv_line,
)
from docketry.operators.lookup import lookup
from docketry.schemas import CASE_FIELDS, CSV_HEADER, SOURCE_FILE_COLUMNS
from docketry.scratch import stored

_HEADER_NAMES = [name.lower() for name in CSV_HEADER]


def mark_headers(source_lines: DataFrame) -> DataFrame:
    return source_lines.selectExpr(
        *SOURCE_FILE_COLUMNS, "line_no = 1 AS is_header", "line_text"
    )


def is_expected_header() -> Column:
    """Check whether line_text matches the expected header, ignoring case, quotes and a BOM."""
    return normalize_header("line_text") == ",".join(_HEADER_NAMES)


def find_unexpected_headers(lines: DataFrame) -> DataFrame:
    """Return files with an unexpected header, whose fields may be parsed incorrectly."""
    headers = lines.where("is_header").where(~is_expected_header())
    return headers.selectExpr(*SOURCE_FILE_COLUMNS, "line_text AS header")


def parse_records_by_position(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse each non-blank data line into a record by field position, ignoring the header.

    Empty and missing fields become null, extra fields are dropped and spaces are preserved.
    ``passthrough_cols`` are copied from the input unchanged.
    """
    parsed_df = _filter_data_lines(lines).withColumn(
        "record", parse_csv_line("line_text", CASE_FIELDS)
    )
    case_id = extract_first_field("line_text", F.col("record.case_id")).alias("case_id")
    other_fields = (f"record.{name}" for name in CASE_FIELDS[1:])
    return parsed_df.select(
        *SOURCE_FILE_COLUMNS, case_id, *other_fields, *passthrough_cols
    )


@dataclass(frozen=True)
class HeaderScan:
    """Result of header-based parsing: the parsed records and the rejected files."""

    records: DataFrame
    refused_files: DataFrame


def parse_records_by_header(lines: DataFrame) -> HeaderScan:
    """Like :func:`parse_records_by_position`, but map fields using each file's header.

    A file is rejected and yields no records unless its header has each expected name exactly once.
    """
    positions_df = stored(
        _get_field_positions(lines.where("is_header")).hint("rebalance")
    )
    max_position = positions_df.selectExpr("max(array_max(places))").first()[0] or 1
    cell_cols = [f"cell_{index}" for index in range(max_position)]
    joined_df = lookup(
        _filter_data_lines(lines), positions_df, SOURCE_FILE_COLUMNS, "inner"
    )
    parsed_df = joined_df.withColumn(
        "record", parse_csv_line("line_text", cell_cols)
    ).select("*", "record.*")
    field_exprs = [
        f"elt(places[{index}], {', '.join(cell_cols)}) AS {name}"
        for index, name in enumerate(CASE_FIELDS)
    ]
    files = lines.select(*SOURCE_FILE_COLUMNS).distinct()
    rejected_files = (
        lookup(files, positions_df, SOURCE_FILE_COLUMNS)
        .where("places IS NULL")
        .drop("places")
    )
    return HeaderScan(
        parsed_df.selectExpr(*SOURCE_FILE_COLUMNS, *field_exprs), rejected_files
    )


def _get_field_positions(headers: DataFrame) -> DataFrame:
    """Return one-based field positions (``places``) for headers with every field exactly once."""
    expected = f"array({', '.join(map(repr, _HEADER_NAMES))})"
    return (
        headers.withColumn("names", header_names("line_text"))
        .where(
            f"forall({expected}, field -> size(filter(names, name -> name = field)) = 1)"
        )
        .selectExpr(
            *SOURCE_FILE_COLUMNS,
            f"transform({expected}, field -> int(array_position(names, field))) AS places",
        )
    )


def _filter_data_lines(lines: DataFrame) -> DataFrame:
    return lines.where("NOT is_header AND trim(line_text) != ''")

"""Helpers for parsing a single CSV line. Each function takes a column or column name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quotes inside a quoted field are escaped by doubling them; backslashes are literal.
CSV_OPTIONS = {"escape": '"', "mode": "PERMISSIVE"}

BYTE_ORDER_MARK = "\ufeff"


def parse_csv_line(line: Column | str, fields: Sequence[str]) -> Column:
    """Parse a line into a struct of string ``fields``.

    Empty and missing fields are null, and extra fields are dropped.
    """
    return F.from_csv(
        line, ", ".join(f"{field} string" for field in fields), CSV_OPTIONS
    )


def extract_first_field(line: Column | str, parsed_field: Column) -> Column:
    """Extract the first field as a substring, falling back to ``parsed_field`` if it is quoted.

    This lets a filter on the first field skip CSV parsing for most lines.
    """
    unquoted = F.nullif(F.substring_index(line, ",", 1), F.lit(""))
    return F.when(F.startswith(line, F.lit('"')), parsed_field).otherwise(unquoted)


def count_fields(line: Column | str) -> Column:
    """Count the fields in a line, ignoring commas preceded by an odd number of double quotes."""
    line = F.col(line) if isinstance(line, str) else line
    unquoted = F.when(
        line.contains('"'), F.regexp_replace(line, '"[^"]*"?', "")
    ).otherwise(line)
    return (
        F.octet_length(unquoted) - F.octet_length(F.replace(unquoted, F.lit(","))) + 1
    )


def normalize_header(line: Column | str) -> Column:
    """Lowercase a header line and strip double quotes and any leading byte-order mark."""
    return F.lower(F.regexp_replace(line, f'^{BYTE_ORDER_MARK}|"', ""))


def header_names(line: Column | str) -> Column:
    """Split a header into an array of column names, normalized as in :func:`normalize_header`."""
    comma_prefixed = F.lower(F.regexp_replace(line, f"^{BYTE_ORDER_MARK}?", ","))
    names = F.regexp_extract_all(comma_prefixed, F.lit(',((?:"[^"]*"|[^,])*+)'))
    return F.transform(names, lambda name: F.replace(name, F.lit('"')))

"""Structural checks for source CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions.csv import count_fields
from docketry.functions.text import is_blank
from docketry.schemas import CASE_FIELDS, SOURCE_FILE_COLUMNS
from docketry.sources.records import is_expected_header


def file_shapes(lines: DataFrame) -> DataFrame:
    """Validate each file's header and count lines that are blank or have too few or too many fields.

    Fields are mapped by position, so a swapped or missing column would otherwise go undetected.
    """
    is_data = ~F.col("is_header") & ~is_blank("line_text")
    annotated = lines.withColumns(
        {
            "is_right_header": F.col("is_header") & is_expected_header(),
            "fields": F.when(is_data, count_fields("line_text")),
        }
    )
    return annotated.groupBy(*SOURCE_FILE_COLUMNS).agg(
        F.expr("bool_or(is_right_header) AS header_ok"),
        F.expr("count(fields) AS data_lines"),
        F.expr("count_if(fields IS NULL AND NOT is_header) AS blank_lines"),
        F.expr(f"count_if(fields < {len(CASE_FIELDS)}) AS short_lines"),
        F.expr(f"count_if(fields > {len(CASE_FIELDS)}) AS long_lines"),
    )

"""Building small tables and reading results back. All cases here are made up for the tests."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docketry.schemas import CSV_HEADER, TableSpec

HEADER = ",".join(CSV_HEADER)
LOAD_TIMESTAMPS = [
    datetime(2025, 3, 1, 2),
    datetime(2025, 5, 1, 2),
    datetime(2025, 7, 1, 2),
]
STORED_AT = datetime(2025, 1, 1, 2)


def raw_case(case_id: str | None, **changes) -> dict:
    """Return a valid raw row, with ``changes`` overriding the defaults."""
    return {
        "case_id": case_id,
        "region_name": "Oskerby",
        "offence_type": "Theft",
        "age_group": "25-34",
        "gender": "Female",
        "ethnicity": "Ardenish",
        "charge_date": "10/01/2024",
        "source_modified_ts": "01/02/2025 09:00",
        "source_folder": "Oskerby",
        "load_ts": LOAD_TIMESTAMPS[0],
        **changes,
    }


def curated_case(case_id: str | None, **changes) -> dict:
    """Return a curated row with partition columns derived from its charge date."""
    charge_date = changes.get("charge_date", date(2024, 1, 10))
    return {
        **raw_case(case_id),
        "charge_date": charge_date,
        "outcome": "Open",
        "source_modified_ts": datetime(2024, 6, 1, 9),
        "charge_year": charge_date and charge_date.year,
        "charge_month": charge_date and charge_date.month,
        "created_ts": STORED_AT,
        "modified_ts": STORED_AT,
        **changes,
    }


def csv_line(case_id: str | None, **changes) -> str:
    row = raw_case(case_id, **changes)
    return ",".join(row.get(name) or "" for name in CSV_HEADER.values())


def make_file_lines(
    folder: str, name: str, lines: Iterable[str], first_line_no: int = 1
) -> list[dict]:
    return [
        {
            "source_folder": folder,
            "file_name": name,
            "line_no": line_no,
            "line_text": text,
        }
        for line_no, text in enumerate(lines, start=first_line_no)
    ]


def frame(
    spark: SparkSession,
    spec_or_ddl: TableSpec | str,
    rows: Iterable[Mapping | Sequence],
) -> DataFrame:
    """Create a DataFrame from mappings or tuples, using a TableSpec or DDL string as the schema."""
    schema = (
        spec_or_ddl.schema
        if isinstance(spec_or_ddl, TableSpec)
        else StructType.fromDDL(spec_or_ddl)
    )
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_parquet(
    path: Path, spec: TableSpec, rows: Iterable[Mapping | Sequence]
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(spec.schema, rows), path)
    return str(path)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows in ascending order with nulls first, selecting only ``columns`` if given."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=nulls_first)


def collect_by_case_id(df: DataFrame) -> dict[str, Row]:
    """Collect rows into a dict keyed by case_id, which must be unique."""
    rows = df.collect()
    rows_by_id = {row.case_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def nulls_first(row: Iterable) -> list[tuple]:
    return [(value is not None, value) for value in row]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _to_arrow_table(schema: StructType, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))

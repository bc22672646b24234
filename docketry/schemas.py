"""Table schemas, partitioning and star schema dimension definitions.

All timestamps are timezone-naive (TIMESTAMP_NTZ), so no result depends on the session time zone.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
BOOLEAN = BooleanType()


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and partitioning.

    ``carried`` columns hold job-specific row metadata. They are persisted and preserved across
    rewrites, but hidden from readers.
    """

    name: str
    types: dict[str, DataType] = field(hash=False)
    partition_by: tuple[str, ...] = ()
    carried: dict[str, DataType] = field(hash=False, default_factory=dict)

    @property
    def as_stored(self) -> TableSpec:
        """The physical table spec, including the ``carried`` metadata columns."""
        return TableSpec(self.name, {**self.types, **self.carried}, self.partition_by)

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, data_type) for name, data_type in self.types.items()]
        )


@dataclass(frozen=True)
class Dimension:
    """A dimension whose members are the distinct values of the ``labels`` columns.

    If ``skip_blank`` is set, null or empty labels are excluded and their cases get a null key.
    """

    name: str
    labels: tuple[str, ...]
    skip_blank: bool = True

    @property
    def key(self) -> str:
        return f"{self.name}_key"

    @property
    def layout(self) -> TableSpec:
        return TableSpec(
            f"dim_{self.name}", {self.key: LONG, **dict.fromkeys(self.labels, TEXT)}
        )


# Maps regional CSV header names, in file order, to their target columns.
CSV_HEADER = {
    "CaseID": "case_id",
    "Region": "region_name",
    "OffenceType": "offence_type",
    "AgeGroup": "age_group",
    "Gender": "gender",
    "Ethnicity": "ethnicity",
    "ChargeDate": "charge_date",
    "ResolutionDate": "resolution_date",
    "Outcome": "outcome",
    "SourceModifiedTS": "source_modified_ts",
}

SOURCE_MODIFIED_TS = "source_modified_ts"
CASE_FIELDS = tuple(CSV_HEADER.values())
# Payload of a case version: every field except the case ID and source timestamp.
CASE_CONTENT_FIELDS = tuple(
    name for name in CASE_FIELDS if name not in ("case_id", SOURCE_MODIFIED_TS)
)
TIME_FIELDS = ("charge_date", "resolution_date", SOURCE_MODIFIED_TS)
CHARGE_MONTH_COLUMNS = ("charge_year", "charge_month")
SOURCE_FILE_COLUMNS = ("source_folder", "file_name")
DELIVERY_COLUMNS = ("load_ts", "source_folder")

TEXT_FIELDS = dict.fromkeys(CASE_FIELDS, TEXT)
TYPED_FIELDS = {
    **TEXT_FIELDS,
    "charge_date": DATE,
    "resolution_date": DATE,
    SOURCE_MODIFIED_TS: TIMESTAMP,
}
SOURCE_FILE_TYPES = dict.fromkeys(SOURCE_FILE_COLUMNS, TEXT)
_CHARGE_MONTH_TYPES = dict.fromkeys(CHARGE_MONTH_COLUMNS, INT)
_AUDIT_TYPES = {"created_ts": TIMESTAMP, "modified_ts": TIMESTAMP}

MANIFEST = TableSpec("region_manifest", {"source_folder": TEXT})
SOURCE_LINES = TableSpec(
    "source_lines", {**SOURCE_FILE_TYPES, "line_no": LONG, "line_text": TEXT}
)
RAW_CASES = TableSpec(
    "raw_cases",
    {**TEXT_FIELDS, "source_folder": TEXT, "load_ts": TIMESTAMP},
    carried={"file_name": TEXT, "line_no": LONG},
)

# To break ties consistently regardless of micro-batch boundaries, the streaming job records the
# modified_ts of each version it writes and whether it inserted the case.
CURATED = TableSpec(
    "curated_cases",
    {**TYPED_FIELDS, **_CHARGE_MONTH_TYPES, **_AUDIT_TYPES},
    CHARGE_MONTH_COLUMNS,
    carried={"streamed_ts": TIMESTAMP, "is_streamed_case": BOOLEAN},
)
REJECTED = TableSpec(
    "rejected_rows", {**TEXT_FIELDS, **SOURCE_FILE_TYPES, "load_ts": TIMESTAMP}
)
UNEXPECTED_HEADERS = TableSpec("odd_headers", {**SOURCE_FILE_TYPES, "header": TEXT})
REJECTED_FILES = TableSpec("refused_files", SOURCE_FILE_TYPES)

DEMOGRAPHIC = Dimension(
    "demographic", ("age_group", "gender", "ethnicity"), skip_blank=False
)
OFFENCE = Dimension("offence", ("offence_type",))
OUTCOME = Dimension("outcome", ("outcome",))
REGION = Dimension("region", ("region_name",))
DIMENSIONS = (DEMOGRAPHIC, OFFENCE, OUTCOME, REGION)
MEMBER_KEYS = tuple(dimension.key for dimension in DIMENSIONS)

DIM_DATE = TableSpec(
    "dim_date",
    {
        "date_key": INT,
        "calendar_date": DATE,
        "calendar_year": INT,
        "calendar_quarter": INT,
        "calendar_month": INT,
        "month_name": TEXT,
        "month_year_key": INT,
        "month_year": TEXT,
        "day_of_month": INT,
        "day_of_week": TEXT,
        "week_of_year": INT,
    },
)

FACTS = TableSpec(
    "fact_cases",
    {
        "case_id": TEXT,
        **dict.fromkeys(MEMBER_KEYS, LONG),
        "charge_date_key": INT,
        "resolution_date_key": INT,
        SOURCE_MODIFIED_TS: TIMESTAMP,
        **_AUDIT_TYPES,
        **_CHARGE_MONTH_TYPES,
    },
    CHARGE_MONTH_COLUMNS,
)

MEMBER_TABLES = tuple(dimension.layout for dimension in DIMENSIONS)
KEYED_STAR_TABLES = (*MEMBER_TABLES, FACTS)
STAR_TABLES = (DIM_DATE, *KEYED_STAR_TABLES)

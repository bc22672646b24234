"""Readers for plain CSV files laid out as ``<root>/<region>/<name>.csv``."""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.functions.csv import BYTE_ORDER_MARK, CSV_OPTIONS
from docketry.schemas import CSV_HEADER, SOURCE_FILE_COLUMNS
from docketry.scratch import stored
from docketry.sources.folder import Folder, escape_glob

BLOCK_BYTES = 24 * 1024 * 1024

_CSV_GLOB = "*.csv"
# monotonically_increasing_id() stores the row index within a partition in the lower 33 bits.
_ROW_INDEX_IN_PARTITION = f"monotonically_increasing_id() % {2**33}"


def read_source_lines(
    spark: SparkSession,
    root: str,
    folders: Collection[str] | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Read the files in ``folders`` (default: all) as lines that can be landed without a shuffle.

    Files are read in splits of ``block_bytes``. Each ``split`` is identified by its byte offset,
    from which its line numbers are derived. As a result, line_no is 1 for the header and increases
    monotonically within a file, with gaps between splits. An empty file yields one row with null
    line_no and line_text.
    """
    # These settings give each split its own task, so lines can be numbered per split.
    read_session = spark.newSession()
    for setting in ("maxPartitionBytes", "openCostInBytes"):
        read_session.conf.set(f"spark.sql.files.{setting}", block_bytes)
    read_session.conf.unset("spark.sql.files.maxPartitionNum")
    paths = _get_region_paths(spark, root, folders)
    text_df = read_session.read.text(paths, lineSep="\n", pathGlobFilter=_CSV_GLOB)
    lines = text_df.selectExpr(
        *_source_file_exprs("_metadata.file_path"),
        "_metadata.file_block_start AS split",
        # A split also reads the line starting at its end offset, so it may have more lines than bytes.
        f"2 * _metadata.file_block_start + {_ROW_INDEX_IN_PARTITION} + 1 AS line_no",
        "value",
        "_metadata.file_size",
    )
    files = _names_to_df(spark, text_df.inputFiles(), "uri").selectExpr(
        *_source_file_exprs("uri")
    )
    data_lines = lines.where("line_no > 1").drop("file_size")
    return (
        stored(_extract_headers(files, lines))
        .union(data_lines)
        .selectExpr(
            *SOURCE_FILE_COLUMNS,
            "line_no",
            r"IF(endswith(value, '\r'), replace(value || '\n', '\r\n'), value) AS line_text",
            r"endswith(value, '\r') AS ends_in_crlf",
            "split",
        )
    )


def list_source_folders(spark: SparkSession, root: str) -> DataFrame:
    """List each ``source_folder`` that contains CSV files, without reading the files."""
    return _names_to_df(
        spark, _find_folders_with_files(Folder(spark, root), None), "source_folder"
    )


def _extract_headers(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each file's first line, using the file size to restore a BOM the reader stripped."""
    headers = (
        files.unionByName(lines, allowMissingColumns=True)
        .groupBy(*SOURCE_FILE_COLUMNS)
        .agg(
            F.expr("max(value) FILTER (WHERE line_no = 1) AS header"),
            F.expr("max(file_size) > sum(octet_length(value) + 1) AS had_mark"),
        )
    )
    return headers.selectExpr(
        *SOURCE_FILE_COLUMNS,
        "0L AS split",
        "nvl2(header, 1L, NULL) AS line_no",
        f"IF(had_mark, '{BYTE_ORDER_MARK}', '') || header AS value",
    )


def read_csv_records(
    spark: SparkSession,
    root: str,
    folders: Collection[str] | None = None,
    *,
    check_headers: bool = True,
) -> DataFrame:
    """Read records in place with Spark's CSV reader, adding the source file columns.

    Fields are mapped by position. With ``check_headers``, an unexpected header fails the job;
    otherwise the file is read as if it had the expected header.
    """
    records = spark.read.options(**CSV_OPTIONS).csv(
        _get_region_paths(spark, root, folders),
        pathGlobFilter=_CSV_GLOB,
        schema=", ".join(f"{name} string" for name in CSV_HEADER),
        header=True,
        enforceSchema=not check_headers,
    )
    field_exprs = [f"{name} AS {column}" for name, column in CSV_HEADER.items()]
    return records.selectExpr(*_source_file_exprs("_metadata.file_path"), *field_exprs)


def _source_file_exprs(uri_col: str) -> list[str]:
    """Build folder and file name expressions from a percent-encoded URI, preserving plus signs."""
    parts = f"split(url_decode(replace({uri_col}, '+', '%2B')), '/')"
    return [
        f"element_at({parts}, -2) AS source_folder",
        f"element_at({parts}, -1) AS file_name",
    ]


def _names_to_df(spark: SparkSession, names: Iterable[str], column: str) -> DataFrame:
    """Return one row per name.

    Names are sent to the JVM as a single literal delimited by NUL, which cannot occur in a path.
    """
    names_array = F.array_remove(F.split(F.lit("\0".join(names)), "\0"), "")
    return spark.range(1, numPartitions=1).select(F.explode(names_array).alias(column))


def _find_folders_with_files(
    source: Folder, folders: Collection[str] | None
) -> list[str]:
    names = source.names("*") if folders is None else sorted(filter(None, set(folders)))
    return [
        name for name in names if source.last_name(f"{escape_glob(name)}/{_CSV_GLOB}")
    ]


def _get_region_paths(
    spark: SparkSession, root: str, folders: Collection[str] | None
) -> list[str]:
    """Return the paths of the requested regions (default: all), skipping any without CSV files."""
    source = Folder(spark, root)
    paths = [
        (source / escape_glob(name)).path
        for name in _find_folders_with_files(source, folders)
    ]
    if not paths:
        raise FileNotFoundError(f"No region has CSV files in {root}")
    return paths

"""Landing zone that stores delivered CSV files unchanged, in one folder per region.

Each file is stored as numbered blocks of lines, so no single task has to read or write a huge
file. Concatenating the blocks in order reproduces the file byte for byte, except that a missing
trailing newline is added. Block 0 contains only the header, which keeps header validation cheap::

    <zone>/delivery=000003/source_folder=Oskerby/file_name=cases.csv/block=0/part-....txt
    <zone>/delivery=000003/_index/files/part-....parquet

The index records each file's sizes and digests. A delivery is staged in a hidden folder and
committed with a single rename. Batch readers see only the latest delivery; earlier ones are
retained as an audit trail. Landing the latest delivery's files again is a no-op.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketry.operators.lookup import lookup
from docketry.schemas import SOURCE_FILE_COLUMNS
from docketry.scratch import stored
from docketry.session import run_concurrently
from docketry.sources.folder import ALL_FILES_OPTIONS, Folder

# A task reads each block as a single value, so keep blocks under a few tens of megabytes.
BLOCK_LINES = 200_000

_BLOCK_COLUMNS = (*SOURCE_FILE_COLUMNS, "block")
_BLOCK_SCHEMA = "value string, source_folder string, file_name string, block bigint"
_INDEX_PATH = "_index/files"
_INDEX_SCHEMA = (
    "delivery bigint, source_folder string, file_name string, line_count bigint, "
    "byte_count bigint, lines_digest decimal(38), order_digest decimal(38)"
)
# An empty partition value is read back as null.
_SOURCE_FILE_EXPRS = [f"coalesce({name}, '') AS {name}" for name in SOURCE_FILE_COLUMNS]


class LandingZone:
    """Reads and writes the deliveries stored under one folder."""

    SIZES = ("file_count", "line_count", "byte_count")

    def __init__(self, folder: Folder):
        self.spark = folder.spark
        self.folder = folder

    @property
    def newest_number(self) -> int:
        """The latest delivery number, or 0 if there are no deliveries."""
        return int((self.folder.last_name("delivery=*") or "=0").partition("=")[2])

    def newest_delivery(self) -> Folder:
        if not (delivery_number := self.newest_number):
            raise FileNotFoundError(f"Nothing has been landed in {self.folder.path}")
        return self.folder / _delivery_name(delivery_number)

    def land(self, source_lines: DataFrame, block_lines: int = BLOCK_LINES) -> None:
        """Write the files in ``source_lines`` as the latest delivery.

        ``source_lines`` has source_folder, file_name, line_no (1 for the header) and line_text; an
        empty file is one row with the last two null. Lines from :func:`read_source_lines` keep
        their line endings and input splits. Other input is split into blocks of ``block_lines``.
        """
        delivery_number = self.newest_number + 1
        temp_name = f"_draft-{uuid.uuid4().hex}"
        staging = self.folder / temp_name / "delivery"
        writer = partition_into_blocks(source_lines, block_lines).write.option(
            "maxRecordsPerFile", 0
        )
        index_df = _build_file_index(source_lines).withColumn(
            "delivery", F.lit(delivery_number).cast("bigint")
        )
        with (self.folder / temp_name).temporary():
            run_concurrently(
                self.spark,
                lambda: writer.mode("append")
                .partitionBy(*_BLOCK_COLUMNS)
                .text(staging.path, lineSep="\n"),
                lambda: index_df.write.parquet((staging / _INDEX_PATH).path),
            )
            if delivery_number == 1 or self._differ(staging, self.newest_delivery()):
                self.folder.publish(
                    f"{temp_name}/delivery", _delivery_name(delivery_number)
                )

    def files(self) -> DataFrame:
        """List the latest delivery's files with line_count and byte_count (excluding newlines)."""
        return self._index_of(self.newest_delivery()).select(
            *SOURCE_FILE_COLUMNS, *self.SIZES[1:]
        )

    def inventory(self) -> DataFrame:
        """Return the ``SIZES`` metrics for each folder in the latest delivery."""
        sums = [F.sum(metric).alias(metric) for metric in self.SIZES[1:]]
        return (
            self.files()
            .groupBy("source_folder")
            .agg(F.count("*").alias("file_count"), *sums)
        )

    def lines(self) -> DataFrame:
        """Read the latest delivery's lines: source_folder, file_name, is_header and line_text."""
        return _explode_blocks(self._blocks()).select(
            *SOURCE_FILE_COLUMNS, "is_header", "line_text"
        )

    def numbered_lines(self) -> DataFrame:
        """Return :meth:`lines` with a per-file ``line_no`` and the file's ``has_header`` flag."""
        file_window = Window.partitionBy(*SOURCE_FILE_COLUMNS)
        line_count = F.expr(
            r"octet_length(value) - octet_length(replace(value, '\n'))"
        ).alias("size")
        block_offsets = (
            self._blocks()
            .select(*_BLOCK_COLUMNS, line_count)
            .select(
                *_BLOCK_COLUMNS,
                (
                    F.sum("size").over(file_window.orderBy("block")) - F.col("size")
                ).alias("lines_before"),
                (F.min("block").over(file_window) == 0).alias("has_header"),
            )
        )
        lines = _explode_blocks(
            lookup(self._blocks(), stored(block_offsets), _BLOCK_COLUMNS)
        )
        line_no = "lines_before + place + 1 AS line_no"
        return lines.selectExpr(
            *SOURCE_FILE_COLUMNS, "is_header", "line_text", line_no, "has_header"
        )

    def source_lines(self) -> DataFrame:
        """Read the latest delivery in :meth:`land`'s input format; only headers have line_no 1."""
        line_no = "line_no + int(NOT has_header) AS line_no"
        return self.numbered_lines().selectExpr(
            *SOURCE_FILE_COLUMNS, line_no, "line_text"
        )

    def line_stream(self, blocks_per_batch: int = 10_000) -> DataFrame:
        """Stream the :meth:`lines` of all existing deliveries, skipping duplicate files.

        A file is a duplicate if an earlier one had the same folder, name and lines. A delivery that
        lands after this call fails the stream to avoid misclassification; the next call reads it.
        """
        self.newest_delivery()
        dedup_window = Window.partitionBy(*SOURCE_FILE_COLUMNS, "lines_digest")
        is_new = F.col("delivery") == F.min("delivery").over(dedup_window)
        files = self._index_of(self.folder / "delivery=*").withColumn("is_new", is_new)
        reader = self.spark.readStream.schema(f"{_BLOCK_SCHEMA}, delivery bigint")
        reader = reader.options(
            maxFilesPerTrigger=blocks_per_batch, **ALL_FILES_OPTIONS
        )
        blocks = reader.text(self.folder.path, wholetext=True)
        blocks = blocks.selectExpr("delivery", *_SOURCE_FILE_EXPRS, "block", "value")
        flagged_blocks = lookup(
            blocks, stored(files), ["delivery", *SOURCE_FILE_COLUMNS]
        )
        unknown_delivery_error = F.raise_error(
            F.lit("A delivery landed while the stream started; start it again")
        )
        new_blocks = flagged_blocks.where(F.coalesce("is_new", unknown_delivery_error))
        return _explode_blocks(new_blocks).select(
            *SOURCE_FILE_COLUMNS, "is_header", "line_text"
        )

    def _index_of(self, delivery: Folder) -> DataFrame:
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(
            (delivery / _INDEX_PATH).path
        )

    def _differ(self, left: Folder, right: Folder) -> bool:
        files = self._index_of(left).union(self._index_of(right)).drop("delivery")
        return not files.groupBy(*files.columns).count().where("count = 1").isEmpty()

    def _blocks(self) -> DataFrame:
        """Read each block as one value; reading by line would strip a leading BOM."""
        reader = self.spark.read.schema(_BLOCK_SCHEMA)
        delivery = self.newest_delivery()
        if delivery.last_name("source_folder=*") is None:
            # Empty either way, but the text reader needs partition folders to supply these columns.
            return reader.csv(delivery.path)
        return reader.text(delivery.path, wholetext=True).selectExpr(
            *_SOURCE_FILE_EXPRS, "block", "value"
        )


def partition_into_blocks(
    lines: DataFrame, block_lines: int = BLOCK_LINES
) -> DataFrame:
    """Assign lines to blocks, keeping each block sorted within a single partition.

    The ``value`` column holds the line's text up to, but excluding, the line feed.
    """
    if "split" not in lines.columns:
        lines = lines.selectExpr(
            "*",
            f"greatest(line_no - 2, 0) div {block_lines} AS split",
            r"endswith(line_text, '\r') AS ends_in_crlf",
        ).repartition(*SOURCE_FILE_COLUMNS, "split")
    return (
        lines.where("line_no IS NOT NULL")
        .withColumn("block", F.expr("IF(line_no = 1, 0, split + 1)"))
        .sortWithinPartitions(*_BLOCK_COLUMNS, "line_no")
        .selectExpr(
            *_BLOCK_COLUMNS, r"IF(ends_in_crlf, line_text || '\r', line_text) AS value"
        )
    )


def _build_file_index(lines: DataFrame) -> DataFrame:
    """Compute each file's sizes and its order-independent and order-sensitive digests."""
    return lines.groupBy(*SOURCE_FILE_COLUMNS).agg(
        F.expr("count(line_no) AS line_count"),
        F.expr("coalesce(sum(octet_length(line_text)), 0) AS byte_count"),
        F.expr(
            "sum(CAST(xxhash64(line_no = 1, line_text) AS decimal(28))) AS lines_digest"
        ),
        F.expr(
            "sum(CAST(xxhash64(line_no, line_text) AS decimal(28))) AS order_digest"
        ),
    )


def _explode_blocks(blocks: DataFrame) -> DataFrame:
    """Explode blocks into one row per line; ``place`` is the zero-based index within the block."""
    split_expr = r"split(replace(value, '\r\n', '\n'), '\n') AS cut"
    split_df = blocks.selectExpr("* EXCEPT (value)", split_expr)
    return split_df.selectExpr(
        "* EXCEPT (cut)",
        "block = 0 AS is_header",
        "posexplode(slice(cut, 1, size(cut) - 1)) AS (place, line_text)",
    )


def _delivery_name(delivery_number: int) -> str:
    return f"delivery={delivery_number:06d}"

"""Assign consecutive, globally ordered row numbers without moving all rows to one partition."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.scratch import staged

# monotonically_increasing_id() stores a row's index within its partition in the lower 33 bits.
_PARTITION_ID_STRIDE = 2**33


@dataclass(frozen=True)
class NumberedRows:
    rows: DataFrame
    count: int


@contextmanager
def numbered_in_order(
    df: DataFrame, order_cols: Sequence[str], output_col: str
) -> Iterator[NumberedRows]:
    """Yield ``df`` with row numbers 1 to n in ``output_col``, ascending by ``order_cols``.

    Rows are range-partitioned, sorted and staged with their index within the partition. The row
    number is derived from that index and the sizes of the preceding partitions, so only one count
    per partition is collected. Staging is required because recomputation could pick different
    range boundaries and repeat or skip numbers. The result is only valid inside the context.
    """
    indexed_df = df.orderBy(*order_cols).selectExpr(
        "*",
        "spark_partition_id() AS range_no",
        f"monotonically_increasing_id() % {_PARTITION_ID_STRIDE} AS place_in_range",
    )
    with staged(indexed_df) as staged_df:
        row_counts = dict(staged_df.groupBy("range_no").count().collect())
        partition_ids = range(max(row_counts, default=-1) + 1)
        offsets = list(
            accumulate(
                (row_counts.get(partition_id, 0) for partition_id in partition_ids),
                initial=0,
            )
        )
        row_number = F.expr(
            f"array({', '.join(map(str, offsets))})[range_no] + place_in_range + 1"
        )
        numbered_df = staged_df.withColumn(output_col, row_number).drop(
            "range_no", "place_in_range"
        )
        yield NumberedRows(numbered_df, offsets[-1])

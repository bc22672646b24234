"""Column helpers that let operators handle DataFrames with arbitrary extra columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UNIFORM_HASH_BITS = 40


def named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def sanitize_text(name: str) -> Column:
    """Cast a column to string, replacing null with "" and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(named(name).cast("string")), F.lit(""))


def row_as_struct(df: DataFrame) -> Column:
    """Pack all columns into a struct to avoid name collisions with an operator's own columns."""
    return F.struct(*map(named, df.columns))


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return all columns except ``names``, matching case-insensitively as Spark does."""
    excluded = {name.lower() for name in names}
    return [named(column) for column in df.columns if column.lower() not in excluded]


def uniform_hash(seed: int, *key: Column) -> Column:
    """Hash the seed and key to a uniform value in [0, 1) that is stable across retries."""
    return (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 64 - _UNIFORM_HASH_BITS)
        / 2.0**_UNIFORM_HASH_BITS
    )


def deduplicate_by_id(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Deduplicate by ID, keeping the row whose text sorts last. Rows with a null ID are all kept.

    IDs are counted first to avoid shuffling the text when they are already unique.
    """
    doc_id = named(id_column)
    with_id_df = docs.where(doc_id.isNotNull())
    if with_id_df.groupBy(doc_id.alias("id")).count().where("count > 1").isEmpty():
        return docs
    row = row_as_struct(docs)
    max_row = F.max_by(row, F.array(sanitize_text(text_column), F.to_json(row))).alias(
        "row"
    )
    deduplicated_df = (
        with_id_df.groupBy(doc_id.alias("id")).agg(max_row).select("row.*")
    )
    return deduplicated_df.union(docs.where(doc_id.isNull()))

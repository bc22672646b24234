"""Detect the conflicts that merging a batch into the curated table without deduplication causes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.operators.skew import HotKeys, find_hot_keys
from docketry.operators.upsert import is_newer
from docketry.schemas import SOURCE_MODIFIED_TS


class AmbiguousMergeError(ValueError):
    """Raised when multiple rows in a non-deduplicated batch would write the same case."""


def get_unambiguous_writes(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return the rows that would be written to ``target_df``, raising if any share a case ID."""
    hot_keys = find_hot_keys(source_df, "case_id")
    sample_ids = [
        row.case_id
        for row in find_ambiguous_keys(source_df, target_df, hot_keys).take(5)
    ]
    if sample_ids:
        raise AmbiguousMergeError(
            f"Several rows would write the same case, such as {sample_ids}"
        )
    return (
        with_merge_effect(source_df, target_df, hot_keys)
        .where("would_write")
        .select(*source_df.columns)
    )


def with_merge_effect(
    source_df: DataFrame, target_df: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Add the flags ``is_stored`` (the case exists) and ``would_write`` (insert or update).

    A case duplicated in the target is compared by its earliest timestamp, nulls first, so a row
    is flagged if it would update any of the duplicates.
    """
    earliest_ts = F.expr(
        f"IF(count({SOURCE_MODIFIED_TS}) = count(*), min({SOURCE_MODIFIED_TS}), NULL) AS stored_ts"
    )
    target_ts_df = (
        target_df.groupBy("case_id")
        .agg(earliest_ts)
        .withColumn("is_stored", F.lit(True))
    )
    joined_df = hot_keys.salted(source_df).join(
        hot_keys.replicated(target_ts_df), ["case_id", "salt"], "left"
    )
    return joined_df.withColumns(
        {
            "is_stored": F.expr("is_stored IS NOT NULL"),
            "would_write": F.expr(
                f"is_stored IS NULL OR {is_newer(SOURCE_MODIFIED_TS, 'stored_ts')}"
            ),
        }
    )


def find_ambiguous_keys(
    source_df: DataFrame,
    target_df: DataFrame,
    hot_keys: HotKeys,
    per: Sequence[str] = (),
) -> DataFrame:
    """Return the case IDs that multiple rows would insert or update within each ``per`` group."""
    # The first aggregation reuses the join's partitioning, so only candidates are shuffled again.
    candidates_df = (
        with_merge_effect(source_df, target_df, hot_keys)
        .groupBy("case_id", "salt", "is_stored", *per)
        .agg(
            F.count_if("would_write").alias("writing_rows"),
            F.count("*").alias("row_count"),
        )
        .where(hot_keys.is_hot | F.expr("writing_rows > 1"))
    )
    conflict_type = F.expr(
        "IF(is_stored, 'ambiguous_update', 'double_insert') AS problem"
    )
    return (
        candidates_df.groupBy(*per, "case_id", conflict_type)
        .agg(
            F.sum("writing_rows").alias("writing_rows"),
            F.sum("row_count").alias("row_count"),
        )
        .where("writing_rows > 1")
    )

"""Find new dimension members and map between labels and surrogate keys."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.operators.dedup import distinct_except
from docketry.operators.lookup import lookup
from docketry.schemas import Dimension


def find_new_members(
    cases_df: DataFrame, existing_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return members in ``cases_df`` that are not in ``existing_df``, by exact string match."""
    if dimension.skip_blank:
        cases_df = cases_df.where(
            " AND ".join(f"{name} != ''" for name in dimension.labels)
        )
    return distinct_except(cases_df.select(*dimension.labels), existing_df)


def fill_blank_labels(
    cases_df: DataFrame, default_label: str, dimensions: Iterable[Dimension]
) -> DataFrame:
    """Fill null or empty labels with ``default_label`` where they would get no surrogate key."""
    label_cols = [
        name
        for dimension in dimensions
        if dimension.skip_blank
        for name in dimension.labels
    ]
    return cases_df.replace("", default_label, label_cols).fillna(
        default_label, label_cols
    )


def with_member_key(
    cases_df: DataFrame, members: DataFrame, dimension: Dimension
) -> DataFrame:
    """Add the dimension's surrogate key to each case, or null if no member matches.

    Duplicate members resolve to their lowest key to prevent join fan-out.
    """
    # Joining on a struct makes the label comparison null-safe.
    natural_key = F.struct(*dimension.labels).alias("member")
    keys_df = members.groupBy(natural_key).agg(
        F.min(dimension.key).alias(dimension.key)
    )
    return lookup(cases_df.select("*", natural_key), keys_df, ["member"]).drop("member")


def with_labels(
    facts_df: DataFrame, members: DataFrame, dimension: Dimension, how: str = "left"
) -> DataFrame:
    """Replace the dimension's surrogate key with its label columns.

    Rows with a null or orphaned key get null labels, or are dropped if ``how="inner"``.
    """
    return lookup(facts_df, members, [dimension.key], how).drop(dimension.key)

"""Append new members to dimension tables. Surrogate keys never change once assigned."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.operators.dimensions import find_new_members
from docketry.operators.numbering import numbered_in_order
from docketry.schemas import INT, LONG, TEXT, Dimension, TableSpec
from docketry.sources.table import Table

CASE = Dimension("case", ("case_id",), skip_blank=False)
CASE_KEYS = TableSpec("dim_case", {"case_id": TEXT, "case_key": LONG, "run_no": INT})


def get_max_key(table: Table, dimension: Dimension) -> int:
    """Return the maximum surrogate key, or 0 if the table is empty."""
    if table.is_empty:
        return 0
    return table.read().agg(F.max(dimension.key)).first()[0] or 0


def append_members(
    table: Table,
    cases: DataFrame,
    dimension: Dimension,
    extra: Mapping[str, Column] | None = None,
) -> int:
    """Append new dimension members from ``cases`` and return the previous maximum key.

    New members get sequential keys above that maximum, in label order, plus the ``extra`` columns.
    Gaps are never filled, to avoid reusing the keys of deleted members.
    """
    previous_max_key = get_max_key(table, dimension)
    new_members = find_new_members(cases, table.read(), dimension)
    with numbered_in_order(new_members, dimension.labels, "place") as numbered:
        if numbered.count:
            surrogate_key = F.col("place") + previous_max_key
            table.append(
                numbered.rows.withColumns(
                    {dimension.key: surrogate_key, **(extra or {})}
                )
            )
    table.create_if_absent()
    return previous_max_key


def flag_new_members(
    table: Table, dimension: Dimension, previous_max_key: int
) -> DataFrame:
    """Return all members, with ``is_new`` set for keys greater than ``previous_max_key``."""
    return table.read().withColumn("is_new", F.col(dimension.key) > previous_max_key)


def append_case_keys(table: Table, cases: DataFrame, run_no: int) -> None:
    """Assign consecutive surrogate keys to new cases and record the run that added them."""
    append_members(table, cases, CASE, {"run_no": F.lit(run_no)})

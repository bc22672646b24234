"""Helpers to avoid re-evaluating expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def prevent_inlining(column: Column) -> Column:
    """Wrap ``column`` in a single-row generator so later filters do not re-evaluate it.

    Predicate pushdown inlines a column's expression into every filter on it, which doubles
    parsing cost. The optimizer cannot inline the output of a generator.
    """
    return F.explode(F.array(column))

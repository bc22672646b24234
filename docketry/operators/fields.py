"""Profile multiple columns in a single pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def value_counts(
    df: DataFrame, columns: Sequence[str], per: Sequence[str] = ()
) -> DataFrame:
    """Return the ``row_count`` for each ``field_name`` and ``field_value``, including nulls."""
    unpivoted_df = df.unpivot(list(per), list(columns), "field_name", "field_value")
    return unpivoted_df.groupBy(*per, "field_name", "field_value").agg(
        F.count("*").alias("row_count")
    )

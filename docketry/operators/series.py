"""Gap filling for series of counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fill_gaps(
    counts_df: DataFrame, key_col: str, step_col: str, steps_df: DataFrame
) -> DataFrame:
    """Return one row per key in ``counts_df`` and step in ``steps_df``, dropping any other steps.

    ``steps_df`` is a single row with one array, such as a date range. The other columns of
    ``counts_df`` are summed per key and step, and gaps are filled with 0. The output is
    partitioned by key, so running totals over it need no further shuffle.
    """
    measure_cols = [
        name for name in counts_df.columns if name not in (key_col, step_col)
    ]
    keys_df = (
        counts_df.select(key_col).distinct().withColumn("steps", steps_df.scalar())
    )
    spine_df = keys_df.selectExpr(
        key_col, f"explode(steps) AS {step_col}", "true AS is_wanted"
    )
    sum_exprs = [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in measure_cols]
    return (
        counts_df.unionByName(spine_df, allowMissingColumns=True)
        .repartition(key_col)
        .groupBy(key_col, step_col)
        .agg(*sum_exprs, F.bool_or("is_wanted").alias("is_wanted"))
        .where("is_wanted")
        .drop("is_wanted")
    )

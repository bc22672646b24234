"""Case sampling for manual audits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stratified_sample(
    cases: DataFrame, strata: Sequence[str], sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` cases per stratum and add their sampling weights.

    Cases with the lowest ID hashes are selected, so the sample is deterministic for a given table
    and ``seed``. Each task keeps only its lowest ``sample_size`` per stratum before the shuffle.
    """
    hashed = cases.select(
        "case_id", *strata, F.xxhash64(F.lit(seed), "case_id").alias("ticket")
    )
    stratum_window = Window.partitionBy(*strata).orderBy("ticket", "case_id")
    sampled = hashed.withColumn("place", F.row_number().over(stratum_window)).where(
        f"place <= {sample_size}"
    )
    stratum_sizes = cases.groupBy(*strata).agg(F.count("*").alias("stratum_size"))
    # A struct join key makes the join null-safe for strata that contain nulls.
    stratum_key = F.struct(*strata).alias("stratum")
    return (
        sampled.select("case_id", stratum_key)
        .join(stratum_sizes.select(stratum_key, "stratum_size"), "stratum")
        .select("case_id", "stratum.*", "stratum_size")
        .withColumn(
            "sample_weight",
            F.expr(f"stratum_size / least(stratum_size, {sample_size})"),
        )
    )

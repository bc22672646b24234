"""Lookup joins and key filters that avoid a shuffle when the smaller side can be broadcast.

Every broadcast is guarded by a size check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.operators.skew import find_hot_keys, salt

BROADCAST_BYTES = 10 * 1024 * 1024
# Keys are broadcast as 8-byte hashes, regardless of their length.
BROADCAST_KEYS = 4_000_000

_STREAM_SALTS = 16


def estimated_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate for a DataFrame, which is derived from its input file sizes."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def lookup(
    rows: DataFrame, table: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may be skewed, to a lookup ``table`` with few rows per key.

    Tables of up to ``BROADCAST_BYTES`` are broadcast. Larger ones use :func:`salted_join`.
    """
    if estimated_bytes(table) <= BROADCAST_BYTES:
        return rows.join(F.broadcast(table), list(join_keys), how)
    return salted_join(rows, table, join_keys, how)


def salted_join(
    rows: DataFrame, table: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Run a :func:`lookup` as a shuffle join, salting hot keys to distribute them across tasks.

    Streams cannot be sampled for hot keys, so all their keys are salted into a few buckets.
    """
    if rows.isStreaming:
        salted_df = rows.withColumn("salt", salt(rows, _STREAM_SALTS))
        replicated_df = table.withColumn(
            "salt", F.explode(F.lit(list(range(_STREAM_SALTS))))
        )
    else:
        rows, table = (
            df.withColumn("key_hash", F.xxhash64(*join_keys)) for df in (rows, table)
        )
        hot_keys = find_hot_keys(rows, "key_hash")
        salted_df = hot_keys.salted(rows)
        replicated_df = hot_keys.replicated(table)
    return salted_df.join(replicated_df, [*join_keys, "salt"], how).drop(
        "salt", "key_hash"
    )


def prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, key_count: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` by key hash into candidate matches and non-matches, without a shuffle.

    Only the candidates then need an exact join. Above ``BROADCAST_KEYS`` keys, the broadcast is
    skipped and every row is a candidate. Pass ``key_count`` to avoid counting ``keys_df``.
    """
    if (keys_df.count() if key_count is None else key_count) > BROADCAST_KEYS:
        return rows, rows.limit(0)
    key_hash = F.xxhash64(*keys_df.columns)
    hashes_df = F.broadcast(keys_df.select(key_hash.alias("wanted_hash")))
    hash_matches = key_hash == F.col("wanted_hash")
    return rows.join(hashes_df, hash_matches, "left_semi"), rows.join(
        hashes_df, hash_matches, "left_anti"
    )


def filter_by_keys(
    rows: DataFrame, keys_df: DataFrame, key_count: int | None = None
) -> DataFrame:
    """Filter ``rows`` with a null-safe semi join, prefiltered so non-matches rarely shuffle."""
    candidates_df, _ = prefilter_by_keys(rows, keys_df, key_count)
    join_conditions = [
        F.col(name).eqNullSafe(F.col(f"wanted_{name}")) for name in keys_df.columns
    ]
    return candidates_df.join(
        keys_df.toDF(*(f"wanted_{name}" for name in keys_df.columns)),
        join_conditions,
        "left_semi",
    )

"""Mitigate data skew by detecting and salting hot keys."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

HOT_ROWS = 20_000
MAX_HOT_KEYS = 1000
_HOT_KEY_SAMPLE_ROWS = 20
_MIN_SALTS = 64
_TASK_GROUPS = 64


def salt(df: DataFrame, num_salts: int) -> Column:
    """Return a salt in ``[0, num_salts)`` that distributes a key's rows, even exact duplicates.

    The salt hashes the partition ID and column values. It does not depend on row order, so it is
    stable across task retries. Columns that Spark cannot hash are excluded.
    """
    hashable_cols = [field.name for field in df.schema if _is_hashable(field.dataType)]
    return F.pmod(F.xxhash64(F.spark_partition_id(), *hashable_cols), F.lit(num_salts))


def _is_hashable(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_hashable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _is_hashable(data_type.elementType)
    return not isinstance(data_type, MapType | VariantType)


def task_group() -> Column:
    """Assign each input partition to one of a few groups for two-stage sketch aggregation.

    Every input partition produces a sketch, and without grouping one task would merge them all.
    """
    return F.spark_partition_id() % _TASK_GROUPS


@dataclass(frozen=True)
class HotKeys:
    """The ``values`` of the ``key`` column that have too many rows for a single task.

    They only affect how work is distributed. Results are the same whichever keys are listed.
    """

    key: str
    values: tuple[str | int, ...]
    salts: int = _MIN_SALTS

    @property
    def is_hot(self) -> Column:
        return F.col(self.key).isin(*self.values)

    def salted(self, df: DataFrame) -> DataFrame:
        """Add a ``salt`` column that is evenly distributed for hot keys and 0 for all others."""
        return df.withColumn(
            "salt", F.when(self.is_hot, salt(df, self.salts)).otherwise(0)
        )

    def replicated(self, df: DataFrame) -> DataFrame:
        """Add ``salt``, replicating hot-key rows once per salt value to match the salted side."""
        max_salt = F.when(self.is_hot, self.salts - 1).otherwise(0)
        return df.withColumn(
            "salt", F.explode(F.sequence(F.lit(0).cast("bigint"), max_salt))
        )


def find_hot_keys(df: DataFrame, key_col: str) -> HotKeys:
    """Sample ``df`` to find the most frequent keys with roughly ``HOT_ROWS`` rows or more.

    Any key excluded by the ``MAX_HOT_KEYS`` limit accounts for less than 0.1% of the rows.
    """
    fraction = min(_HOT_KEY_SAMPLE_ROWS / HOT_ROWS, 1.0)
    key_counts_df = (
        df.select(key_col).sample(fraction, seed=0).dropna().groupBy(key_col).count()
    )
    hot_keys_df = key_counts_df.where(F.col("count") >= HOT_ROWS * fraction).orderBy(
        F.desc("count")
    )
    values = tuple(row[key_col] for row in hot_keys_df.take(MAX_HOT_KEYS))
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return HotKeys(key_col, values, max(shuffle_partitions, _MIN_SALTS))

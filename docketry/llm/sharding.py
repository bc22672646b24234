"""Consistent hashing of rows to shards, so that few rows move when shards are added or removed.

Uses Maglev hashing (Eisenbud et al., NSDI 2016): each shard has its own permutation of the slots of
a prime-sized lookup table, and shards claim their next free slot in round-robin order. The table
depends only on shard names and weights. A row goes to the shard that owns its key's hash slot.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.llm.columns import columns_except, named

# Cap the size of the lookup table because it is broadcast.
MAX_SLOTS = 2**20


@dataclass(frozen=True)
class ShardTable:
    """Slot-to-shard lookup table. ``weights`` maps each shard name to its slots claimed per round.

    With 100 ``slots`` per shard, each shard's share is within 1% of its weighted target. Keep the
    slot count fixed when shards change: changing it reassigns nearly every row.
    """

    weights: Mapping[str, int]
    slots: int = 65_537

    def __post_init__(self):
        if not 2 <= self.slots <= MAX_SLOTS or not _is_prime(self.slots):
            raise ValueError(f"The number of slots must be a prime up to {MAX_SLOTS}")
        if (
            min(self.weights.values(), default=0) < 1
            or sum(self.weights.values()) > self.slots
        ):
            raise ValueError(
                "Shards need positive weights that add up to at most the slots"
            )

    @classmethod
    def of_equal_shards(cls, n_shards: int, slots: int = slots) -> ShardTable:
        return cls({f"shard-{i:05d}": 1 for i in range(n_shards)}, slots)

    def owners(self) -> list[str]:
        """Return the name of the shard that owns each slot."""
        preferences = {name: self._preferences(name) for name in self.weights}
        claim_order = [
            name for name in sorted(self.weights) for _ in range(self.weights[name])
        ]
        claimed: dict[int, str] = {}
        for name in islice(cycle(claim_order), self.slots):
            claimed[next(slot for slot in preferences[name] if slot not in claimed)] = (
                name
            )
        return [claimed[slot] for slot in range(self.slots)]

    def _preferences(self, name: str) -> Iterator[int]:
        """Return a shard's slot permutation. Any stride covers all slots, as the count is prime."""
        digest = hashlib.sha256(name.encode()).digest()
        offset = int.from_bytes(digest[:8]) % self.slots
        stride = int.from_bytes(digest[8:16]) % (self.slots - 1) + 1
        return ((offset + step * stride) % self.slots for step in range(self.slots))

    def frame(self, spark: SparkSession) -> DataFrame:
        """Return one (``slot``, ``shard``) row per slot, exploded from a literal in the JVM."""
        shard_ids = {name: str(i) for i, name in enumerate(self.weights)}
        owners = F.split(F.lit(",".join(map(shard_ids.get, self.owners()))), ",").cast(
            "array<int>"
        )
        slots_df = spark.range(1, numPartitions=1).select(
            F.posexplode(owners).alias("slot", "owner")
        )
        return slots_df.select(
            "slot", F.lit(list(shard_ids))[F.col("owner")].alias("shard")
        )


def assign_shards(df: DataFrame, table: ShardTable, key: str = "doc_id") -> DataFrame:
    """Add ``slot`` and ``shard`` columns with a single broadcast join, avoiding a shuffle.

    The key is hashed as a string, so its type does not matter. Rows with equal keys, including
    duplicates and null keys, are all kept and assigned to the same shard. Other columns pass
    through unchanged, except that existing ``slot`` and ``shard`` columns are replaced.
    """
    other_columns = columns_except(df, ["slot", "shard"])
    slot = F.pmod(F.xxhash64(named(key).cast("string")), F.lit(table.slots)).cast("int")
    lookup_df = F.broadcast(table.frame(df.sparkSession))
    sharded_df = df.select(*other_columns, slot.alias("slot")).join(
        lookup_df, "slot", "left"
    )
    return sharded_df.select(*other_columns, "slot", "shard")


def repartition_by_shard(sharded_df: DataFrame) -> DataFrame:
    """Repartition by shard and sort by slot, which puts each shard's rows in pseudo-random order.

    A shard too large for one task, for example due to a hot key, is split across several tasks.
    """
    return sharded_df.hint("rebalance", "shard").sortWithinPartitions("shard", "slot")


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write Parquet partitioned by shard to the new directory ``path`` and return a file manifest.

    The manifest has ``shard``, ``file``, ``n_bytes`` and ``n_rows``. Empty shards produce no files.
    """
    repartition_by_shard(sharded_df).write.parquet(path, partitionBy="shard")
    written_df = sharded_df.sparkSession.read.schema("slot int, shard string").parquet(
        path
    )
    files_df = written_df.selectExpr(
        "shard", "_metadata.file_path AS file", "_metadata.file_size AS n_bytes"
    )
    return files_df.groupBy(*files_df.columns).agg(F.count("*").alias("n_rows"))


def find_rows_to_move(
    sharded_df: DataFrame, table: ShardTable, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that ``table`` reassigns, with their ``old_shard`` and new ``shard``."""
    reassigned_df = assign_shards(
        sharded_df.withColumn("old_shard", F.col("shard")), table, key
    )
    return reassigned_df.where("shard IS DISTINCT FROM old_shard")


def _is_prime(number: int) -> bool:
    return all(number % divisor for divisor in range(2, math.isqrt(number) + 1))

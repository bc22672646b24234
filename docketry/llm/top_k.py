"""Exact top-k search by inner product, with block-max pruning (Mallia et al., SIGIR 2024).

Each dimension of the integer vectors acts as a term. Vectors are hash-partitioned into shards and
queries into groups, both of bounded size. Each task searches one shard for one group, and nothing
is broadcast. Within a shard, a query scans blocks in descending order of upper bound and stops at
the first bound below its k-th best score.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketry.llm.workers import prepare_workers
from docketry.scratch import stored

BLOCK_ROWS = 8
_MIN_SHARD_ROWS = 1024
_INT64_LIMITS = np.iinfo(np.int64)
_HITS_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("query_id", "vec_id", "score")]
)


class BlockIndex:
    """A shard's vectors in blocks of ``BLOCK_ROWS``, with per-block bounds for each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = _order_by_similarity(vectors.astype(np.float32), np.arange(len(ids)))
        # Pad the last block by repeating its last row, which does not change its bounds.
        indices = np.pad(order, (0, -len(order) % BLOCK_ROWS), "edge").reshape(
            -1, BLOCK_ROWS
        )
        self.is_real = np.arange(indices.size).reshape(indices.shape) < len(order)
        self.ids = ids[indices]
        self.forward = vectors[indices]
        self.highest, self.lowest = self.forward.max(axis=1), self.forward.min(axis=1)
        self.blocks_scored = 0

    def search(
        self, query: np.ndarray, k: int, excluded_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` ids and scores. Blocks are scored in batches that double in size."""
        bounds = _as_long(
            self.highest @ np.maximum(query, 0) + self.lowest @ np.minimum(query, 0)
        )
        pending = np.argsort(bounds)[::-1]
        ids = scores = np.empty(0, np.int64)
        batch_size = k
        while len(pending):
            blocks = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 2 * batch_size
            self.blocks_scored += len(blocks)
            is_candidate = (
                self.is_real[blocks] & (self.ids[blocks] != excluded_id)
            ).ravel()
            batch_scores = _as_long(
                self.forward[blocks].reshape(len(is_candidate), -1) @ query
            )
            if len(scores) == k:
                is_candidate &= batch_scores >= scores[-1]
            ids = np.append(ids, self.ids[blocks].ravel()[is_candidate])
            scores = np.append(scores, batch_scores[is_candidate])
            top_indices = np.lexsort((ids, ~scores))[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
            if len(scores) == k:
                pending = pending[bounds[pending] >= scores[-1]]
        return ids, scores


def _order_by_similarity(vectors: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order indices by similarity, recursively splitting on the highest-variance dimension."""
    if len(indices) <= BLOCK_ROWS:
        return indices
    subset = vectors[indices]
    indices = indices[np.argsort(subset[:, subset.var(axis=0, dtype=float).argmax()])]
    mid = math.ceil(len(indices) / 2 / BLOCK_ROWS) * BLOCK_ROWS
    return np.concatenate(
        [_order_by_similarity(vectors, part) for part in (indices[:mid], indices[mid:])]
    )


def _as_long(scores: np.ndarray) -> np.ndarray:
    if scores.dtype == object:
        scores = scores.clip(_INT64_LIMITS.min, _INT64_LIMITS.max)
    return scores.astype(np.int64)


def _to_padded_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert vectors to zero-padded matrices in the fastest dtype that keeps products exact."""
    column_lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    width = max(1, *(lengths.max() for lengths in column_lengths))
    matrices = [np.zeros((len(lengths), width), np.int64) for lengths in column_lengths]
    for matrix, lengths, column in zip(matrices, column_lengths, columns, strict=True):
        matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(column).to_numpy()
    score_bound = math.prod(np.linalg.norm(matrix, axis=1).max() for matrix in matrices)
    dtype = (
        np.float32
        if score_bound < 2**23
        else np.int64 if score_bound < 2**62 else object
    )
    return [matrix.astype(dtype) for matrix in matrices]


def _search_shard(
    shard: pa.Table, group: pa.Table, k: int, exclude_own_id: bool
) -> pa.Table:
    if not len(shard) or not len(group):
        return _HITS_SCHEMA.empty_table()
    vectors, queries = _to_padded_matrices(shard["vector"], group["vector"])
    index = BlockIndex(shard["vec_id"].to_numpy(), vectors)
    hits = []
    for query_id, query in zip(group["query_id"].to_numpy(), queries, strict=True):
        ids, scores = index.search(query, k, query_id if exclude_own_id else None)
        hits.append(np.stack([np.full(len(ids), query_id), ids, scores]))
    return pa.table(list(np.concatenate(hits, axis=1)), schema=_HITS_SCHEMA)


def quantise_vector(vector: Column, scale: int = 1024) -> Column:
    """Map each component x to floor(scale * x). Return null if any is null or non-finite."""
    values = vector.cast("array<double>")
    is_finite = F.forall(values, lambda x: F.abs(x) < math.inf)
    return F.when(is_finite, F.transform(values, lambda x: F.floor(x * scale)))


def top_k(
    queries_df: DataFrame,
    vectors_df: DataFrame,
    k: int = 10,
    exclude_own_id: bool = False,
    shard_rows: int = 65_536,
    group_rows: int = 8_192,
) -> DataFrame:
    """Return the top ``k`` vectors by inner product for each query.

    ``queries_df`` needs ``query_id`` and ``vectors_df`` needs ``vec_id``. Both need ``vector``, an
    integer array such as :func:`quantise_vector` returns. Other columns are ignored. The result
    has ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Ties are broken by the smaller id. If there are fewer than ``k`` candidates, all are returned.
    Rows with a null id, vector or vector component are dropped. Rows are deduplicated by id,
    keeping the maximum vector. Shorter vectors are zero-padded, and scores are clamped to the
    range of a long. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = vectors_df.sparkSession
    prepare_workers(spark)
    queries_df = stored(_prepare_vectors(queries_df, "query_id"))
    vectors_df = stored(_prepare_vectors(vectors_df, "vec_id"))
    n_vectors = vectors_df.count()
    parallelism = spark.sparkContext.defaultParallelism
    n_shards = max(
        n_vectors // shard_rows + 1, min(n_vectors // _MIN_SHARD_ROWS, parallelism)
    )
    n_groups = queries_df.count() // group_rows + 1
    shards_df = _partition_and_replicate(
        vectors_df, "vec_id", ("shard", n_shards), ("group", n_groups)
    )
    groups_df = _partition_and_replicate(
        queries_df, "query_id", ("group", n_groups), ("shard", n_shards)
    )
    cogrouped = shards_df.groupBy("shard", "group").cogroup(
        groups_df.groupBy("shard", "group")
    )
    hits_df = cogrouped.applyInArrow(
        lambda shard, group: _search_shard(shard, group, k, exclude_own_id),
        "query_id long, vec_id long, score long",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits_df.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _prepare_vectors(df: DataFrame, id_column: str) -> DataFrame:
    df = df.select(F.col(id_column).cast("long"), F.col("vector").cast("array<long>"))
    valid_df = df.where(F.col(id_column).isNotNull() & F.forall("vector", F.isnotnull))
    return valid_df.groupBy(id_column).agg(F.max("vector").alias("vector"))


def _partition_and_replicate(
    df: DataFrame,
    id_column: str,
    partition_spec: tuple[str, int],
    replica_spec: tuple[str, int],
) -> DataFrame:
    """Hash each row to one partition and replicate it for every partition of the other side."""
    (partition_column, n_partitions), (replica_column, n_replicas) = (
        partition_spec,
        replica_spec,
    )
    return df.select(
        "*",
        F.pmod(F.hash(id_column), F.lit(n_partitions)).alias(partition_column),
        F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1))).alias(replica_column),
    )

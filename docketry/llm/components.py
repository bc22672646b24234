"""Connected components over integer node IDs, computed with few shuffles.

Each task runs union-find on bounded chunks of edges. Nodes that appear in several chunks produce
edges between the chunks' local roots, which are resolved recursively. Roots are chosen by hash, so
even a long chain shrinks by a constant factor in each round.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.llm.workers import map_batches
from docketry.operators.lookup import lookup
from docketry.scratch import stored

_BATCHES_PER_CHUNK = 100


def find_connected_components(edges: DataFrame, seed: int = 0) -> DataFrame:
    """Given (``node``, ``other``) edges, map each ``node`` to its ``component``, a node ID."""
    # Sort so that a retried task processes exactly the same chunks.
    edges = edges.select("node", "other").hint("rebalance", "other")
    edges = edges.sortWithinPartitions("other", "node")
    local_roots_df = map_batches(
        edges, partial(_find_local_roots, seed=seed), "node long, root long"
    )
    node_roots_df = stored(
        local_roots_df.groupBy("node").agg(F.collect_set("root").alias("roots"))
    )
    components_df = node_roots_df.selectExpr("node", "array_min(roots) AS component")
    boundary_nodes_df = node_roots_df.where("size(roots) > 1")
    if boundary_nodes_df.isEmpty():
        return components_df
    root_edges_df = boundary_nodes_df.selectExpr(
        "explode(roots) AS node", "array_min(roots) AS other"
    )
    return stored(
        relabel_components(
            components_df,
            find_connected_components(root_edges_df.where("node != other"), seed + 1),
        )
    )


def relabel_components(df: DataFrame, components: DataFrame) -> DataFrame:
    """Remap ``component`` in ``df`` using ``components``, leaving unmatched values unchanged."""
    joined_df = lookup(df, components.toDF("component", "new_name"), ["component"])
    return joined_df.withColumn(
        "component", F.coalesce("new_name", "component")
    ).select(*df.columns)


def _find_local_roots(
    batches: Iterable[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    """Find each node's root within its chunk using vectorized union-find with path compression."""
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        ids = np.concatenate(
            [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
        )
        _, first_indices, endpoints = np.unique(
            _permute_ids(ids, seed), return_index=True, return_inverse=True
        )
        endpoints = endpoints.reshape(2, -1)
        parents = np.arange(len(first_indices))
        while endpoints.size:
            np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(grandparents := parents[parents], parents):
                parents = grandparents
            endpoints = parents[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        yield pa.record_batch(
            {"node": ids[first_indices], "root": ids[first_indices[parents]]}
        )


def _permute_ids(ids: np.ndarray, seed: int) -> np.ndarray:
    """Hash IDs without collisions, giving a seed-dependent order that is the same on all tasks."""
    multipliers = (
        np.random.default_rng(seed).integers(2**64, size=2, dtype=np.uint64) | 1
    )
    mixed = ids.view(np.uint64) * multipliers[0]
    return (mixed ^ mixed >> 32) * multipliers[1]

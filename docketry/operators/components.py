"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.scratch import checkpointed, stored


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each connected ``node`` and its ``component``, given (``node``, ``other``) edges.

    A component is identified by one of its nodes. Each iteration contracts every node into the
    neighbour with the lowest hash, which shrinks the graph by a constant factor. Even a long
    chain therefore needs only a logarithmic number of progressively smaller iterations. This is
    the randomised contraction algorithm of Bögeholz, Brand and Todor (ICDE 2020).
    """
    mappings = []
    edges_df = checkpointed(_deduplicate_edges(edges_df))
    while not edges_df.isEmpty():
        # A checkpoint would inherit the size estimate of the upstream joins. The number of digits
        # in that estimate would triple with each iteration, until query planning takes minutes.
        mapping_df = stored(_find_representatives(edges_df, seed=len(mappings)))
        mappings.append(mapping_df)
        contracted_df = _relabel_nodes(
            _relabel_nodes(edges_df, "node", mapping_df), "other", mapping_df
        )
        edges_df = checkpointed(_deduplicate_edges(contracted_df))
    components_df = (
        mappings.pop() if mappings else edges_df.withColumnRenamed("other", "leader")
    )
    for mapping_df in reversed(mappings):
        components_df = _relabel_nodes(mapping_df, "leader", components_df)
    return components_df.selectExpr("node", "leader AS component")


def _deduplicate_edges(edges_df: DataFrame) -> DataFrame:
    canonical_df = edges_df.selectExpr(
        "least(node, other) AS node", "greatest(node, other) AS other"
    )
    return canonical_df.where("node != other").distinct()


def _find_representatives(edges_df: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""
    min_hash_node = (
        f"IF(xxhash64({seed}, node) <= xxhash64({seed}, other), node, other)"
    )
    candidates_df = edges_df.selectExpr(
        "explode(array(node, other)) AS node", f"{min_hash_node} AS leader"
    )
    return candidates_df.groupBy("node").agg(
        F.expr(f"min_by(leader, xxhash64({seed}, leader)) AS leader")
    )


def _relabel_nodes(df: DataFrame, node_col: str, mapping_df: DataFrame) -> DataFrame:
    """Replace nodes in ``node_col`` with their representatives, leaving unmapped nodes as is."""
    lookup_df = mapping_df.selectExpr(f"node AS {node_col}", "leader AS new_name")
    joined_df = df.join(lookup_df, node_col, "left")
    return joined_df.withColumn(node_col, F.coalesce("new_name", node_col)).drop(
        "new_name"
    )

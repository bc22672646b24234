"""Tests that pruned top-k search matches brute-force search."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from docketry.llm.queries import NEAREST_EMBEDDINGS_SQL, nearest_embeddings
from docketry.llm.top_k import BlockIndex, quantise_vector, top_k
from tests.comparison import assert_matches_sql
from tests.llm.samples import get_physical_plan, table

VECTOR_SCHEMA = "vec_id long, vector array<long>, score string, shard string"
QUERY_SCHEMA = "query_id long, vector array<long>, rank string"


def search(spark, queries, vectors, **options):
    result = top_k(
        table(spark, QUERY_SCHEMA, queries),
        table(spark, VECTOR_SCHEMA, vectors),
        **options
    )
    return sorted(map(tuple, result.collect()))


def test_breaks_ties_by_id_across_shards_and_query_groups(spark):
    matrix = np.random.default_rng(0).integers(-2, 3, (300, 3))
    matrix[::3] = matrix[0]
    vectors = list(enumerate(matrix.tolist()))
    expected = []
    for query_id, query in vectors[::10]:
        ranked = sorted(
            (-score, n) for n, score in enumerate(matrix @ query) if n != query_id
        )
        expected += [
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(ranked[:7], 1)
        ]
    options = {"k": 7, "exclude_own_id": True, "shard_rows": 110, "group_rows": 12}
    assert search(spark, vectors[::10], vectors, **options) == expected


def test_prunes_most_blocks_for_clustered_vectors():
    rng = np.random.default_rng(1)
    centres = rng.integers(-500, 500, (40, 32))
    vectors = centres[rng.integers(40, size=4001)] + rng.integers(-40, 40, (4001, 32))
    index = BlockIndex(np.arange(4001), vectors)
    for query in vectors[:20]:
        ids, _ = index.search(query, 10)
        assert (
            ids.tolist() == np.argsort(-(vectors @ query), kind="stable")[:10].tolist()
        )
    assert index.blocks_scored < 0.2 * 20 * len(index.forward)


def test_handles_edge_case_rows(spark):
    vectors = [(1, [1, 2]), (1, [1, 2]), (2, [0]), (2, [3]), (3, []), (4, [1, 1, 9])]
    vectors += [(5, None), (6, [9, None]), (None, [9, 9])]
    queries = [(1, [2, 1]), (1, [2, 1]), (8, None), (None, [1])]
    expected = [(1, 1, 2, 6), (1, 2, 1, 4), (1, 3, 4, 3), (1, 4, 3, 0)]
    assert search(spark, queries, vectors) == expected


@pytest.mark.parametrize("large", [2**13 + 1, 2**30 + 1, 2**40 + 1])
def test_scores_are_exact_or_saturate_for_large_components(spark, large):
    actual = search(
        spark, [(0, [large, 1])], [(1, [large, 0]), (2, [1, 2]), (3, [-large, 0])]
    )
    expected = [min(large**2, 2**63 - 1), large + 2, max(-(large**2), -(2**63))]
    assert [score for *_, score in actual] == expected


@pytest.mark.parametrize(("queries", "vectors"), [([], [(1, [1])]), ([(1, [1])], [])])
def test_empty_queries_or_vectors_return_no_rows(spark, queries, vectors):
    assert search(spark, queries, vectors) == []


def test_quantisation_floors_values_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, -0.0001], [], None, [1.0, None], [math.nan], [-math.inf]]
    actual = (
        table(spark, "x array<float>", zip(vectors))
        .select(quantise_vector(F.col("x")))
        .collect()
    )
    assert [row[0] for row in actual] == [[512, -1], [], None, None, None, None]


def test_full_table_matches_reference_sql_without_broadcast(spark, large_tables):
    actual = nearest_embeddings(spark, large_tables)
    assert "Broadcast" not in get_physical_plan(actual)
    assert_matches_sql(actual, NEAREST_EMBEDDINGS_SQL, large_tables)

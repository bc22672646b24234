"""Tests that near-duplicate groups match a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from docketry.llm import near_duplicates
from docketry.llm.components import find_connected_components
from docketry.llm.minhash import ShingleSimilarity
from docketry.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from docketry.llm.queries import (
    NEAR_DUPLICATE_COMPONENTS_SQL,
    near_duplicate_components,
)
from tests.comparison import assert_matches_sql
from tests.llm.samples import generate_text, mutate_text, table

TEXT_SCHEMA = "doc_id long, text string"


def cluster_by_brute_force(texts: dict[int, str], threshold_pct: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
        shingles[doc_id] = {
            tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))
        } - {()}
    components = {doc_id: doc_id for doc_id in texts}
    for left, right in combinations(texts, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= threshold_pct * len(
            shingles[left] | shingles[right]
        ):
            low, high = sorted((components[left], components[right]))
            components = {
                key: low if label == high else label
                for key, label in components.items()
            }
    return sorted(
        (key, len(shingles[key]), label, key == label)
        for key, label in components.items()
    )


def build_near_duplicate_corpus() -> dict[int, str]:
    """Build a large near-threshold group, a long chain, shared boilerplate and exact duplicates."""
    rng = random.Random(0)
    base = generate_text(rng, 150)
    boilerplate = generate_text(rng, 70)
    chain = [generate_text(rng, 80)]
    for _ in range(25):
        chain.append(mutate_text(rng, chain[-1], 1))
    texts = (
        [mutate_text(rng, base, rng.randint(1, 3)) for _ in range(150)]
        + chain
        + [chain[9]] * 20
    )
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randint(1, 40))}" for _ in range(80)
    ]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))


def test_no_edges_are_lost_when_posting_lists_span_blocks(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 16)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    texts = build_near_duplicate_corpus()
    groups = find_near_duplicate_groups(
        table(spark, TEXT_SCHEMA, texts.items()), ShingleSimilarity(85)
    )
    assert sorted(map(tuple, groups.collect())) == cluster_by_brute_force(texts, 85)


def test_large_group_needs_few_pair_verifications(spark, monkeypatch):
    pair_counts = []
    original_verify = near_duplicates._confirmed

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", verify_spy)
    monkeypatch.setattr("docketry.operators.lookup.BROADCAST_BYTES", 0)
    rng = random.Random(1)
    base = generate_text(rng, 200)
    docs = table(
        spark, TEXT_SCHEMA, [(n, mutate_text(rng, base, 1)) for n in range(700)]
    )
    assert {row.component_id for row in find_near_duplicate_groups(docs).collect()} == {
        0
    }
    assert sum(pair_counts) < 10 * 700


def test_merged_group_needs_one_row_per_document_in_later_passes(spark, monkeypatch):
    row_counts, edges_by_pass = [], []
    original_lookup = near_duplicates.lookup
    original_merge = near_duplicates._joined

    def lookup_spy(*args):
        result = original_lookup(*args)
        if edges_by_pass:
            row_counts.append(result.count())
        return result

    def merge_spy(labels, edges):
        edges_by_pass.append(edges)
        return original_merge(labels, edges)

    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 16)
    monkeypatch.setattr(near_duplicates, "lookup", lookup_spy)
    monkeypatch.setattr(near_duplicates, "_joined", merge_spy)
    base = generate_text(random.Random(5), 200)
    docs = table(spark, TEXT_SCHEMA, [(n, f"{base} end{n}") for n in range(100)])
    assert {row.component_id for row in find_near_duplicate_groups(docs).collect()} == {
        0
    }
    assert max(row_counts) == 100


@pytest.fixture
def matches_by_pass(monkeypatch) -> list[int]:
    """Return a list that records how many match rows the tiles produce in each pass."""
    counts = []
    original_candidates = near_duplicates._candidates

    def candidates_spy(matches, seed):
        counts.append(matches.count())
        return original_candidates(matches, seed)

    monkeypatch.setattr(near_duplicates, "_candidates", candidates_spy)
    return counts


def test_pair_is_matched_once_across_shared_posting_lists(spark, matches_by_pass):
    texts = {
        n: f"{generate_text(random.Random(n // 2), 200)} end{n}" for n in range(40)
    }
    groups = find_near_duplicate_groups(table(spark, TEXT_SCHEMA, texts.items()))
    assert sorted(map(tuple, groups.collect())) == cluster_by_brute_force(texts, 80)
    assert matches_by_pass == [20]


def test_large_near_threshold_group_yields_few_matches_in_later_passes(
    spark, matches_by_pass
):
    rng = random.Random(6)
    base = generate_text(rng, 150)
    texts = {n: mutate_text(rng, base, rng.randint(2, 4)) for n in range(700)}
    groups = find_near_duplicate_groups(table(spark, TEXT_SCHEMA, texts.items()))
    assert sorted(map(tuple, groups.collect())) == cluster_by_brute_force(texts, 80)
    assert matches_by_pass[0] <= ShingleSimilarity().prefix_length * len(texts)
    assert sum(matches_by_pass[1:]) < len(texts)


def test_handles_edge_case_texts_and_threshold_boundary(spark):
    rng = random.Random(2)
    long_text = generate_text(rng, 60_000)
    words = [f"w{n}" for n in range(104)]
    texts = [
        None,
        None,
        "",
        " \n",
        "One two",
        "one\x0bTWO ",
        "one two",
        "É",
        "é",
        "a " * 50,
    ]
    texts += ["a a a a a", "a a a a", long_text, mutate_text(rng, long_text, 200)]
    texts += [" ".join(words), " ".join(words[:89]), " ".join(words[16:])]
    texts = dict(enumerate(texts))
    docs = table(spark, TEXT_SCHEMA, texts.items())
    actual = sorted(find_near_duplicate_groups(docs, ShingleSimilarity(85)).collect())
    assert list(map(tuple, actual)) == cluster_by_brute_force(texts, 85)
    assert [row.kept for row in actual[-3:]] == [True, False, True]


def test_deduplication_preserves_full_rows_with_edge_case_ids_and_columns(spark):
    text = generate_text(random.Random(3), 50)
    rows = [
        ("a", 5, text),
        ("b", 2, text),
        ("b", 2, text),
        ("c", 7, "lesser"),
        ("d", 7, "more"),
    ]
    rows += [("e", None, text), ("f", None, text), ("g", 9, None)]
    docs = table(
        spark,
        f"kept string, {TEXT_SCHEMA}, component_id int, salt int, `row` int",
        rows,
    )
    result = drop_near_duplicates(docs)
    assert result.dtypes == docs.dtypes
    assert sorted(row.kept for row in result.collect()) == list("bdefg")


def test_connected_components_of_chains_and_stars_span_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(n, -1) for n in range(100, 400)]
        + [(999, 999)]
    )
    labels = dict(
        find_connected_components(
            table(spark, "node long, other long", edges)
        ).collect()
    )
    groups = [range(61), [-1, *range(100, 400)], [999]]
    assert len(labels) == sum(map(len, groups))
    assert all(
        len({labels[n] for n in group}) == 1 and labels[group[0]] in group
        for group in groups
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(table(spark, TEXT_SCHEMA)).collect() == []


def test_minhash_collision_counts_follow_binomial_distribution():
    rng = random.Random(4)
    similarity = ShingleSimilarity(85)
    collisions = []
    for _ in range(400):
        words = [f"w{rng.getrandbits(40)}" for _ in range(104)]
        left, right = (
            similarity.sketch(" ".join(doc).encode())[2] for doc in (words, words[:89])
        )
        collisions.append(np.count_nonzero(left == right))
    assert np.mean(collisions) == pytest.approx(0.85 * 128, abs=0.7)
    assert np.std(collisions) == pytest.approx((0.85 * 0.15 * 128) ** 0.5, rel=0.15)
    assert min(collisions) > similarity.least_collisions


@pytest.mark.parametrize("settings", [{"percent": 0}, {"words": 0}, {"coordinates": 4}])
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        ShingleSimilarity(**settings)


def test_full_table_matches_reference_sql(spark, medium_tables):
    actual = near_duplicate_components(spark, medium_tables)
    assert_matches_sql(actual, NEAR_DUPLICATE_COMPONENTS_SQL, medium_tables)

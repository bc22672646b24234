"""Tests that SimHash fingerprints and neighbour search match brute-force references."""

import random
from itertools import combinations

import pytest
import regex
import xxhash

from docketry.llm.simhash import (
    count_neighbours,
    fingerprint_texts,
    find_neighbour_pairs,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    get_physical_plan,
    generate_text,
    mutate_text,
    table,
)

TEXT_SCHEMA = "doc_id long, text string, term int, weight string, fingerprint string"
FINGERPRINT_SCHEMA = "doc_id long, fingerprint long, class_id string"
UINT64_MASK = 2**64 - 1
SPARK_HASH_SEED = 42


def to_signed_int64(bits: int) -> int:
    return int.from_bytes(bits.to_bytes(8), signed=True)


def reference_simhash(text: str | None) -> int:
    terms = {
        term.encode()
        for term in regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    }
    weighted_hashes = [
        (xxhash.xxh64_intdigest(t, SPARK_HASH_SEED), min(len(t), 10)) for t in terms
    ]
    bit_sums = [
        sum(w if h >> bit & 1 else -w for h, w in weighted_hashes) for bit in range(64)
    ]
    return to_signed_int64(sum(1 << bit for bit in range(64) if bit_sums[bit] > 0))


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) & UINT64_MASK).bit_count()


def test_fingerprints_match_reference_for_edge_case_tied_duplicate_and_long_texts(
    spark,
):
    texts = dict(
        enumerate(
            [*EDGE_CASE_TEXTS, "tie, TOE", generate_text(random.Random(0), 50_000)]
        )
    )
    texts[None] = "no id"
    result = fingerprint_texts(
        table(spark, TEXT_SCHEMA, [*texts.items(), (7, texts[7])])
    )
    assert dict(result.collect()) == {
        doc_id: reference_simhash(text) for doc_id, text in texts.items()
    }
    assert "Python" not in get_physical_plan(result)


def test_hamming_distance_increases_with_edit_count(spark):
    rng = random.Random(1)
    text = generate_text(rng, 1000)
    versions = [mutate_text(rng, text, n_edits) for n_edits in (0, 3, 400, 1000)]
    fingerprints = dict(
        fingerprint_texts(table(spark, TEXT_SCHEMA, enumerate(versions))).collect()
    )
    dist_few, dist_many, dist_all = (
        hamming_distance(fingerprints[0], fingerprints[n]) for n in (1, 2, 3)
    )
    assert dist_few <= 3 < dist_many < dist_all


@pytest.mark.parametrize(("radius", "blocks"), [(3, 6), (5, 7), (0, 1)])
def test_finds_each_neighbour_once_in_skewed_buckets(
    spark, monkeypatch, radius, blocks
):
    monkeypatch.setattr("docketry.llm.simhash.PACK_SIZE", 8)
    rng = random.Random(radius)
    centres = [0, UINT64_MASK, rng.getrandbits(64)]

    def flip_random_bits(bits: int) -> int:
        return bits ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))

    fingerprints = [
        to_signed_int64(flip_random_bits(rng.choice(centres))) for _ in range(200)
    ]
    df = table(spark, FINGERPRINT_SCHEMA, [*enumerate(fingerprints), (999, None)])
    expected = []
    for doc_id, fp in enumerate(fingerprints):
        neighbours = [
            n
            for n, other in enumerate(fingerprints)
            if hamming_distance(fp, other) <= radius
        ]
        expected.append(
            (doc_id, fp, fingerprints.index(fp), len(neighbours) - 1, neighbours[0])
        )
    actual = sorted(map(tuple, count_neighbours(df, radius, blocks).collect()))
    assert actual == [*expected, (999, None, None, 0, None)]

    class_ids = sorted({row[2] for row in expected})
    pairs = [
        (a, b, hamming_distance(fingerprints[a], fingerprints[b]))
        for a, b in combinations(class_ids, 2)
    ]
    actual = sorted(map(tuple, find_neighbour_pairs(df, radius, blocks).collect()))
    assert actual == [pair for pair in pairs if pair[2] <= radius]


def test_empty_input_returns_no_rows(spark):
    assert (
        count_neighbours(fingerprint_texts(table(spark, TEXT_SCHEMA))).collect() == []
    )


def test_rejects_too_few_blocks(spark):
    with pytest.raises(ValueError, match="more blocks"):
        find_neighbour_pairs(table(spark, FINGERPRINT_SCHEMA), radius=4, blocks=4)

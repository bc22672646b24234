"""SimHash fingerprinting and near-duplicate search within a Hamming radius.

Fingerprinting follows Charikar (STOC 2002), and the search follows Manku, Jain and Das Sarma
(WWW 2007). Both use only built-in Spark SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.llm.columns import named, sanitize_text
from docketry.operators.lookup import lookup
from docketry.scratch import stored

BITS = 64
# Each block table bucket is salted into sub-buckets (packs) of about this many fingerprints.
PACK_SIZE = 1024

_HALF_BITS = BITS // 2
_MAX_TERM_WEIGHT = 10


def weight_by_length(term: Column) -> Column:
    """Weight a term by its capped byte length, a proxy for rarity needing no corpus statistics."""
    return F.least(F.octet_length(term), F.lit(_MAX_TERM_WEIGHT))


def fingerprint_texts(
    docs_df: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    weight: Callable[[Column], Column] = weight_by_length,
) -> DataFrame:
    """Return ``doc_id`` and the 64-bit SimHash ``fingerprint`` of each document's full text.

    Terms are the distinct lowercase alphanumeric tokens of a text. Each term adds its ``weight``,
    a small natural number, to the bits set in its hash and subtracts it from the others. Terms are
    deduplicated because otherwise all long texts in a language would look alike. Weights are
    aggregated map-side, so only one small row per document is shuffled.

    Tied bits are 0, so a text that is null, empty or has no terms gets fingerprint 0. Rows with the
    same id, including null, are aggregated as one document, so exact duplicates have no effect.
    Other columns are ignored.
    """
    words = F.split(F.lower(sanitize_text(text_column)), r"[^\p{L}\p{M}\p{N}]+")
    terms_df = docs_df.select(
        named(id_column).alias("doc_id"),
        F.explode_outer(F.array_distinct(words)).alias("term"),
    )
    hashed_df = terms_df.select(
        "doc_id",
        F.xxhash64("term").alias("hash"),
        weight(F.col("term")).cast("long").alias("weight"),
    )
    # Pack the sums for bits n and n + 32 into the low and high halves of one long.
    packed_sums = [
        F.expr(
            f"sum((shiftright(hash, {bit}) & {1 << _HALF_BITS | 1}) * weight) AS tally_{bit}"
        )
        for bit in range(_HALF_BITS)
    ]
    sums_df = hashed_df.groupBy("doc_id").agg(
        F.sum("weight").alias("total"), *packed_sums
    )
    bit_sums = [f"tally_{bit} & {(1 << _HALF_BITS) - 1}" for bit in range(_HALF_BITS)]
    bit_sums += [f"shiftright(tally_{bit}, {_HALF_BITS})" for bit in range(_HALF_BITS)]
    bits = f"transform(array({', '.join(bit_sums)}), (ayes, n) -> bigint(2 * ayes > total) << n)"
    return sums_df.selectExpr(
        "doc_id", f"aggregate({bits}, 0L, (a, b) -> a | b) AS fingerprint"
    )


def hamming_distance(left: Column, right: Column) -> Column:
    return F.bit_count(left.bitwiseXOR(right))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - hamming_distance(left, right) / BITS


def as_hex(fingerprint: Column) -> Column:
    return F.lower(F.lpad(F.hex(fingerprint), BITS // 4, "0"))


def count_neighbours(
    fingerprints_df: DataFrame, radius: int = 3, blocks: int = 6
) -> DataFrame:
    """Count the documents within ``radius`` bits of each row from :func:`fingerprint_texts`.

    Returns ``doc_id``, ``fingerprint``, ``class_id`` (the minimum id with the same fingerprint),
    ``n_neighbours`` (the number of other documents within the radius) and ``least_near_id`` (the
    minimum id among the document and its neighbours). Pairs are never materialised as rows,
    however large a near-duplicate cluster is. A null fingerprint has no class and no neighbours.
    Empty input returns no rows.
    """
    classes_df = _group_by_fingerprint(fingerprints_df)
    neighbours_df = _find_neighbour_classes(classes_df, radius, blocks).selectExpr(
        "fingerprint",
        "aggregate(near.copies, 0L, (a, b) -> a + b) AS copies",
        "array_min(near.class_id) AS near_id",
    )
    exact_matches_df = classes_df.selectExpr(
        "fingerprint", "copies - 1 AS copies", "class_id AS near_id", "class_id"
    )
    totals_df = (
        exact_matches_df.unionByName(neighbours_df, allowMissingColumns=True)
        .groupBy("fingerprint")
        .agg(
            F.min("class_id").alias("class_id"),
            F.sum("copies").alias("n_neighbours"),
            F.min("near_id").alias("least_near_id"),
        )
    )
    counts_df = lookup(
        fingerprints_df.select("doc_id", "fingerprint"),
        stored(totals_df),
        ["fingerprint"],
    )
    return counts_df.select("doc_id", *totals_df.columns).fillna({"n_neighbours": 0})


def find_neighbour_pairs(
    fingerprints_df: DataFrame, radius: int = 3, blocks: int = 6
) -> DataFrame:
    """Return one row per pair of distinct fingerprints within ``radius`` bits.

    Each fingerprint is identified by its minimum document id. The columns are ``class_id``,
    ``other_class_id`` (always the larger of the two) and ``distance``.
    """
    neighbours_df = _find_neighbour_classes(
        _group_by_fingerprint(fingerprints_df), radius, blocks
    )
    pairs_df = neighbours_df.select(
        "fingerprint", "class_id", F.explode("near").alias("other")
    )
    return pairs_df.where("class_id < other.class_id").select(
        "class_id",
        F.col("other.class_id").alias("other_class_id"),
        hamming_distance(F.col("fingerprint"), F.col("other.fingerprint")).alias(
            "distance"
        ),
    )


def _group_by_fingerprint(fingerprints_df: DataFrame) -> DataFrame:
    grouped = fingerprints_df.where("fingerprint IS NOT NULL").groupBy("fingerprint")
    return stored(
        grouped.agg(F.min("doc_id").alias("class_id"), F.count("*").alias("copies"))
    )


def _build_table_masks(radius: int, blocks: int) -> list[int]:
    """Return a signed bitmask for the prefix of each permuted table.

    Fingerprints within the radius differ in at most ``radius`` blocks, so they share a prefix in
    any table that starts with ``blocks - radius`` of their matching blocks.
    """
    if not 0 <= radius < blocks <= BITS:
        raise ValueError(
            f"There must be more blocks than the radius, and at most {BITS}"
        )
    block_masks = [
        sum(1 << bit for bit in range(start, BITS, blocks)) for start in range(blocks)
    ]
    masks = map(sum, combinations(block_masks, blocks - radius))
    return [int.from_bytes(mask.to_bytes(BITS // 8), signed=True) for mask in masks]


def _find_neighbour_classes(
    classes_df: DataFrame, radius: int, blocks: int
) -> DataFrame:
    """Return each class's neighbours in ``near`` arrays, listing each one once across its rows.

    In each table, a fingerprint probes every salted sub-bucket of its bucket, which spreads skewed
    buckets across tasks. Pairs are deduplicated by keeping only the first table where they collide.
    """
    masks = [F.lit(mask).cast("long") for mask in _build_table_masks(radius, blocks)]
    fingerprint = F.col("fingerprint")
    buckets = F.posexplode(F.array(*(fingerprint.bitwiseAND(mask) for mask in masks)))
    bucketed_df = classes_df.select("*", buckets.alias("table_no", "bucket"))
    bucket_keys = ["table_no", "bucket"]
    collisions_df = bucketed_df.groupBy(*bucket_keys).count().where("count > 1")
    pack_counts_df = stored(
        collisions_df.select(
            *bucket_keys, F.ceil(F.col("count") / PACK_SIZE).alias("packs")
        )
    )
    members_df = stored(lookup(bucketed_df, pack_counts_df, bucket_keys, "inner"))
    packs_df = members_df.groupBy(
        *bucket_keys, F.pmod(F.xxhash64(fingerprint), "packs").alias("pack")
    ).agg(F.collect_list(F.struct(*classes_df.columns)).alias("others"))
    probes_df = members_df.withColumn("pack", F.expr("explode(sequence(0, packs - 1))"))

    def is_first_match(candidate: Column) -> Column:
        diff_bits = fingerprint.bitwiseXOR(candidate.fingerprint)
        matching_tables = (
            F.when(diff_bits.bitwiseAND(mask) == 0, n) for n, mask in enumerate(masks)
        )
        is_neighbour = (F.bit_count(diff_bits) <= radius) & (diff_bits != 0)
        return is_neighbour & (F.coalesce(*matching_tables) == F.col("table_no"))

    candidates_df = probes_df.join(packs_df, [*bucket_keys, "pack"])
    return candidates_df.select(
        "fingerprint", "class_id", F.filter("others", is_first_match).alias("near")
    )

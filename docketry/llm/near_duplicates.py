"""Group near-duplicate documents using an inverted index on MinHash coordinates.

1. Deduplicate documents with identical shingle sets, keeping the minimum id.
2. Index the remaining documents by each (coordinate, value) of their signature and apply prefix
   filtering. A match requires enough collisions that one must fall in both documents' prefixes,
   i.e. their shortest posting lists. The other lists, which hold shared boilerplate, are skipped.
3. Split the prefix posting lists into tiles of bounded size and count collisions per pair. Verify
   pairs that meet the threshold against their texts, and merge the components they connect. Near
   duplicates share dozens of posting lists; only the first needs to emit the pair.

Step 3 runs in multiple passes to avoid generating every pair in a large duplicate group. The first
pass compares long posting lists only within blocks and prunes dense tiles to one match per
document, which connects most of a group. Later passes revisit incomplete lists with a growing work
budget, skipping pairs within a component, until every list is complete and no edge is lost.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.llm.columns import named, deduplicate_by_id, sanitize_text, row_as_struct
from docketry.llm.components import find_connected_components, relabel_components
from docketry.llm.minhash import (
    PAIR_SCHEMA,
    SKETCH_SCHEMA,
    ShingleSimilarity,
    merge_tiles,
)
from docketry.llm.workers import map_batches, with_computed_columns
from docketry.operators.lookup import lookup, salted_join, prefilter_by_keys
from docketry.scratch import stored

# Approximate number of documents per posting list block. A tile covers one or two blocks.
BLOCK_ROWS = 256
_ALLOWANCE_GROWTH = 32


def find_near_duplicate_groups(
    docs: DataFrame,
    likeness: ShingleSimilarity = ShingleSimilarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Each connected component is labelled with its minimum id, and that document is kept.

    Null, empty and whitespace-only texts have no shingles and never match. Texts are never
    truncated. Rows are deduplicated by id, keeping the lexicographically greatest text. Rows with
    a null id are never matched and are kept with a null component. Other columns are ignored, and
    empty input gives an empty result.
    """
    texts = _select_texts(docs, id_column, text_column)
    return _build_duplicate_groups(deduplicate_by_id(texts, "doc_id", "text"), likeness)


def drop_near_duplicates(
    docs: DataFrame,
    likeness: ShingleSimilarity = ShingleSimilarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the full rows of the documents kept by :func:`find_near_duplicate_groups`."""
    docs = deduplicate_by_id(docs, id_column, text_column)
    groups = _build_duplicate_groups(
        _select_texts(docs, id_column, text_column), likeness
    )
    duplicate_ids = stored(groups.where("NOT kept").select("doc_id"))
    df = docs.select(
        named(id_column).cast("long").alias("doc_id"), row_as_struct(docs).alias("row")
    )
    return lookup(df, duplicate_ids, ["doc_id"], "left_anti").select("row.*")


def _select_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    doc_id = named(id_column).cast("long")
    return docs.select(doc_id.alias("doc_id"), sanitize_text(text_column).alias("text"))


def _build_duplicate_groups(texts: DataFrame, likeness: ShingleSimilarity) -> DataFrame:
    texts = texts.withColumn("text", F.col("text").cast("binary"))
    sketches = with_computed_columns(
        texts, likeness.sketch, [F.col("text")], SKETCH_SCHEMA
    )
    sketches = stored(sketches.drop("text"))
    eligible = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
    exact_duplicates = _find_exact_duplicates(eligible)
    labels = _find_components(
        lookup(eligible, exact_duplicates, ["doc_id"], "left_anti"), texts, likeness
    )
    members = lookup(
        sketches.select("doc_id", "n_shingles"), exact_duplicates, ["doc_id"]
    )
    members = members.withColumn("original", F.coalesce("original", "doc_id"))
    labelled = lookup(
        members, labels.withColumnRenamed("doc_id", "original"), ["original"]
    )
    component = F.coalesce("component", "original")
    return labelled.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Map each duplicate ``doc_id`` to ``original``, the minimum id with the same shingle set."""
    digests = sketches.select("doc_id", "set_digest")
    groups = digests.groupBy("set_digest").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("holders")
    )
    duplicates = lookup(
        digests, stored(groups.where("holders > 1")), ["set_digest"], "inner"
    )
    return stored(duplicates.where("doc_id != original").select("doc_id", "original"))


def _find_components(
    sketches: DataFrame, texts: DataFrame, likeness: ShingleSimilarity
) -> DataFrame:
    """Label each ``doc_id`` that has a near duplicate with the minimum id in its ``component``."""
    prefix_index = _build_prefix_index(sketches, texts, likeness)
    texts = prefix_index.select("doc_id", "text")
    summaries = prefix_index.drop("text")
    labels = prefix_index.selectExpr("doc_id", "doc_id AS component").limit(0)
    allowance, unfinished = 1, None
    while True:
        postings = _label_postings(prefix_index, labels)
        list_plans = stored(_plan_pending_lists(postings, unfinished, allowance))
        if list_plans.isEmpty():
            break
        tiles = _with_summaries(_assign_tiles(postings, list_plans), summaries)
        tiles = tiles.repartition("key", "tile").sortWithinPartitions(
            "key", "tile", "run"
        )
        merge = partial(merge_tiles, likeness=likeness, allowance=allowance)
        matches = stored(map_batches(tiles, merge, PAIR_SCHEMA))
        labels = _joined(
            labels, _confirmed(_candidates(matches, allowance), texts, likeness)
        )
        unfinished = list_plans.where("NOT in_full").select("key")
        unfinished = stored(
            unfinished.union(matches.where("thinned").select("key")).distinct()
        )
        if unfinished.isEmpty():
            break
        allowance *= _ALLOWANCE_GROWTH
    return _relabel_by_min_id(labels)


def _build_prefix_index(
    sketches: DataFrame, texts: DataFrame, likeness: ShingleSimilarity
) -> DataFrame:
    """Join shingle counts, summaries and texts to the few rows from :func:`_compute_prefixes`."""
    prefixes = stored(_compute_prefixes(sketches, likeness))
    ids = prefixes.select("doc_id")
    count = prefixes.count()
    summaries, _ = prefilter_by_keys(
        sketches.select("doc_id", "n_shingles", "summary"), ids, count
    )
    texts, _ = prefilter_by_keys(texts, ids, count)
    return stored(prefixes.join(summaries, "doc_id").join(texts, "doc_id"))


def _compute_prefixes(sketches: DataFrame, likeness: ShingleSimilarity) -> DataFrame:
    """Return each candidate ``doc_id`` with the shared posting list keys in its ``prefix``.

    Posting lists are ordered by length, so keys unique to a document come first. Most documents
    have only unique keys in their prefix and are filtered out here.
    """
    postings = sketches.select("doc_id", F.explode("signature").alias("key"))
    shared_keys = stored(postings.groupBy("key").count().where("count > 1"))
    by_doc = salted_join(postings, shared_keys, ["key"], "inner").groupBy("doc_id")
    ordered = by_doc.agg(
        F.sort_array(F.collect_list(F.struct("count", "key"))).alias("lists")
    )
    prefix_size = F.size("lists") - (likeness.coordinates - likeness.prefix_length)
    return ordered.where(prefix_size > 0).select(
        "doc_id", F.slice("lists.key", 1, prefix_size).alias("prefix")
    )


def _label_postings(prefix_index: DataFrame, labels: DataFrame) -> DataFrame:
    """Look up ``component`` once per document, then explode the prefixes into postings."""
    labelled = lookup(prefix_index.select("doc_id", "prefix"), labels, ["doc_id"])
    component = F.coalesce("component", "doc_id").alias("component")
    return labelled.select("doc_id", F.explode("prefix").alias("key"), component)


def _plan_pending_lists(
    members: DataFrame, unfinished: DataFrame | None, allowance: int
) -> DataFrame:
    """Plan blocks for posting lists spanning multiple components, limited to ``unfinished`` if set.

    A list is compared ``in_full`` if the documents outside its largest component fit in
    ``allowance`` blocks. If such a list exceeds one block, that component is marked ``skipped``:
    it gets separate blocks that are compared with the other blocks but not with each other. Lists
    are aggregated before filtering, so each is a single row in the join regardless of its length.
    """
    component_sizes = members.groupBy("key", "component").count()
    list_stats = component_sizes.groupBy("key").agg(
        F.sum("count").alias("length"),
        F.max(F.struct("count", "component")).alias("largest"),
    )
    if unfinished is not None:
        list_stats = list_stats.join(unfinished, "key")
    other_count = F.col("length") - F.col("largest.count")
    within_budget = other_count <= BLOCK_ROWS * allowance
    skip_largest = within_budget & (F.col("length") > BLOCK_ROWS)
    return list_stats.where(other_count > 0).select(
        "key",
        within_budget.alias("in_full"),
        F.when(skip_largest, F.col("largest.component")).alias("skipped"),
        F.ceil(
            F.when(skip_largest, other_count).otherwise(F.col("length")) / BLOCK_ROWS
        ).alias("blocks"),
        F.ceil(skip_largest.cast("int") * F.col("largest.count") / BLOCK_ROWS).alias(
            "skipped_blocks"
        ),
    )


def _assign_tiles(members: DataFrame, list_plans: DataFrame) -> DataFrame:
    """Return one row per posting and ``tile``. Rows in the same ``run`` need no comparison."""
    block_hash = F.xxhash64("key", "doc_id", "blocks")
    blocks = F.col("blocks")
    is_skipped = F.col("component").eqNullSafe(F.col("skipped"))
    skipped_block = blocks + F.pmod(block_hash, "skipped_blocks")
    block = F.when(is_skipped, skipped_block).otherwise(F.pmod(block_hash, blocks))
    num_paired = F.when(is_skipped, blocks).otherwise(blocks + F.col("skipped_blocks"))
    paired_blocks = F.when(
        F.col("in_full"), F.sequence(F.lit(0), num_paired - 1)
    ).otherwise(F.array(block))
    postings = lookup(members, list_plans, ["key"], "inner")
    passthrough_columns = [*members.columns, "in_full"]
    postings = postings.select(
        *passthrough_columns,
        block.alias("block"),
        F.explode(paired_blocks).alias("met"),
    )
    return postings.selectExpr(
        *passthrough_columns,
        "shiftleft(least(block, met), 32) + greatest(block, met) AS tile",
        "IF(block = met, component, block) AS run",
    )


def _with_summaries(tiles: DataFrame, summaries: DataFrame) -> DataFrame:
    """Add each posting's shingle count, summary and the ``earlier`` keys in its prefix.

    Prefixes share a global order, so exactly one of a pair's lists has no earlier key in common.
    ``earlier`` is empty for lists compared only within blocks: each list groups different documents
    into blocks, and every match found helps connect the component sooner.
    """
    num_earlier = F.when(
        F.col("in_full"), F.array_position("prefix", F.col("key")) - 1
    ).otherwise(0)
    postings = tiles.join(summaries, "doc_id")
    return postings.withColumn("earlier", F.slice("prefix", 1, num_earlier)).drop(
        "prefix", "in_full"
    )


def _candidates(matches: DataFrame, seed: int) -> DataFrame:
    """Select distinct pairs to verify, taking at most two per component from pruned tiles.

    All components prefer the same few neighbours, which connects a large group in one step. Each
    also tries its best match, as an unmerged component must be compared with the whole group later.
    """
    pair = F.struct("doc_id", "other_id", "component", "other_component")
    priority = F.struct(
        F.xxhash64("other_component", F.lit(seed)), -F.col("closeness"), pair
    )
    top_pairs = F.array(
        F.min_by(pair, priority), F.max_by(pair, F.struct("closeness", pair))
    )
    pair_keys = [
        F.when(~F.col("thinned"), F.col(name)).alias(name)
        for name in ("doc_id", "other_id")
    ]
    selected = matches.groupBy("component", *pair_keys).agg(
        F.array_distinct(top_pairs).alias("pairs")
    )
    return selected.select(F.inline("pairs"))


def _confirmed(
    pairs: DataFrame, texts: DataFrame, likeness: ShingleSimilarity
) -> DataFrame:
    """Verify pairs by exact Jaccard similarity and return component edges (``node``, ``other``)."""
    checked_pairs = with_computed_columns(
        pairs.join(texts.toDF("other_id", "other_text"), "other_id").join(
            texts, "doc_id"
        ),
        lambda text, other_text: (likeness.is_link(text, other_text),),
        [F.col("text"), F.col("other_text")],
        "is_link boolean",
    )
    return checked_pairs.where("is_link").selectExpr(
        "component AS node", "other_component AS other"
    )


def _joined(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Merge the components connected by ``links``, labelling each with one of its member ids."""
    label_updates = find_connected_components(links).where("node != component")
    return stored(relabel_components(labels, label_updates).union(label_updates))


def _relabel_by_min_id(labels: DataFrame) -> DataFrame:
    """Relabel each component by its minimum id, adding a row for its previous representative."""
    min_id = F.least(F.min("doc_id"), "component").alias("least_id")
    label_updates = stored(labels.groupBy("component").agg(min_id))
    return stored(relabel_components(labels, label_updates).union(label_updates))

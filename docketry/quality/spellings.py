"""Detect label spelling variants that create duplicate dimension members."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions.text import folded_label
from docketry.operators.components import connected_components
from docketry.operators.facts import Star
from docketry.operators.fields import value_counts
from docketry.operators.spelling import digest, find_single_edit_edges
from docketry.schemas import OFFENCE
from docketry.scratch import checkpointed


def find_spelling_variants(cases: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return spellings that differ from another only in letter case, whitespace or underscores."""
    spellings = (
        value_counts(cases, fields)
        .withColumnRenamed("field_value", "spelling")
        .withColumn("folded", folded_label("spelling"))
    )
    return (
        _add_canonical_spelling(
            checkpointed(spellings).where("folded != ''"), ["field_name", "folded"]
        )
        .where("group_size > 1")
        .selectExpr(
            "field_name",
            "spelling",
            "row_count AS case_count",
            "preferred.spelling AS preferred_spelling",
            "group_size AS variant_count",
        )
    )


def cluster_offence_spellings(raw: DataFrame) -> DataFrame:
    """Map each raw offence spelling to the most frequent spelling in its cluster."""
    spellings = (
        raw.groupBy(F.trim("offence_type").alias("spelling"))
        .agg(F.count("*").alias("row_count"))
        .where("spelling != ''")
    )
    return cluster_by_edit_distance(spellings).selectExpr(
        "spelling AS offence_type",
        "row_count",
        "preferred.spelling AS canonical_offence",
        "group_size AS cluster_size",
    )


def suggest_offence_merges(star: Star) -> DataFrame:
    """Return offence members that are likely typos of a more frequent one, with its canonical key.

    The suggestions need manual review, since two distinct offences can also differ by one letter.
    """
    usage_counts = star.facts.groupBy(OFFENCE.key).agg(F.count("*").alias("uses"))
    members = star.members[OFFENCE].join(usage_counts, OFFENCE.key, "left")
    spellings = members.selectExpr(
        "offence_type AS spelling", "coalesce(uses, 0) AS row_count", OFFENCE.key
    )
    return (
        cluster_by_edit_distance(spellings, carried=[OFFENCE.key])
        .where("offence_key != preferred.offence_key")
        .selectExpr(
            "offence_key",
            "spelling AS offence_type",
            "row_count AS case_count",
            "preferred.offence_key AS canonical_key",
            "preferred.spelling AS canonical_offence",
        )
    )


def cluster_by_edit_distance(
    spellings: DataFrame, carried: Sequence[str] = ()
) -> DataFrame:
    """Cluster rows of ``spelling`` and ``row_count`` into components connected by single edits.

    An edit inserts, deletes or substitutes one code point; matching is case-insensitive. Adds
    ``group_size`` and a ``preferred`` struct containing the ``spelling`` and ``carried`` columns
    of the cluster's most frequent spelling.
    """
    nodes = checkpointed(spellings.withColumn("node", digest(F.lower("spelling"))))
    node_texts = nodes.select("node", F.lower("spelling").alias("text")).distinct()
    clustered = nodes.join(
        connected_components(find_single_edit_edges(node_texts)), "node", "left"
    )
    clustered = clustered.withColumn("cluster", F.coalesce("component", "node"))
    return _add_canonical_spelling(clustered, ["cluster"], carried)


def _add_canonical_spelling(
    spellings: DataFrame, group_by: Sequence[str], carried: Sequence[str] = ()
) -> DataFrame:
    """Add each group's size and most frequent spelling, breaking ties in ascending sort order."""
    most_frequent = F.min(F.struct(-F.col("row_count"), "spelling", *carried))
    groups = spellings.groupBy(*group_by).agg(
        most_frequent.alias("preferred"), F.count("*").alias("group_size")
    )
    return spellings.join(groups, list(group_by))

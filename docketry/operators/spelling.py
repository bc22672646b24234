"""Match strings at edit distance 1 without pairwise comparison.

Two strings are one edit apart if they match the same pattern: a string with one wildcard that
matches zero or one code point. Patterns are generated for each string, and strings that share a
pattern are connected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketry.scratch import checkpointed

_MIN_SEGMENT_LENGTH = 48


def digest(text: Column) -> Column:
    """Return the binary SHA-256 digest of ``text`` as a fixed-size key."""
    return F.unhex(F.sha2(text, 256))


def find_single_edit_edges(texts_df: DataFrame) -> DataFrame:
    """Build (``node``, ``other``) edges from distinct (``node``, ``text``) rows.

    The edges connect all strings that differ by inserting, deleting or substituting one code
    point. Strings that share a pattern are connected to the group's minimum node rather than
    pairwise, and the group size is bounded by the size of the alphabet.
    """
    patterns_df = (
        _find_candidate_segments(texts_df)
        .withColumn("gap", F.expr("explode(sequence(1, length(piece) + lacking))"))
        .withColumn("rest", F.expr("overlay(piece, '', gap, 1 - lacking)"))
    )
    # Many patterns share a prefix, so leading with a hash makes the sort much faster.
    pattern_cols = ("surroundings", "gap", "rest")
    pattern_window = Window.partitionBy(F.xxhash64(*pattern_cols), *pattern_cols)
    return patterns_df.select(
        "node", F.min("node").over(pattern_window).alias("other")
    ).where("node != other")


def _find_candidate_segments(texts_df: DataFrame) -> DataFrame:
    """Return the segments in which each string could differ from another by one edit.

    An edit falls within one segment, so both strings share that segment's context (prefix and
    suffix). Only segments with a non-unique context need patterns, which keeps long notes cheap.
    Each string is segmented twice: as is, and as if one code point were missing (``lacking``).
    """
    context = F.expr(
        "concat(total, ':', before, ':', left(text, before), right(text, after))"
    )
    segments_df = checkpointed(
        texts_df.withColumn("lacking", F.expr("explode(array(0, 1))"))
        .withColumn("total", F.expr("length(text) + lacking"))
        .where("total > 0")
        .withColumn(
            "width", F.expr(f"greatest({_MIN_SEGMENT_LENGTH}, int(2 * sqrt(total)))")
        )
        .withColumn("before", F.expr("explode(sequence(0, total - 1, width))"))
        .withColumn("after", F.expr("greatest(total - before - width, 0)"))
        .select(
            "node",
            "lacking",
            F.expr(
                "substr(text, before + 1, total - lacking - before - after) AS piece"
            ),
            digest(context).alias("surroundings"),
            F.xxhash64("node").alias("owner"),
        )
    )
    # All short strings of equal length share a context. Anti-joining the unique contexts, rather
    # than joining to the shared ones, adds the node hash to the join key and so avoids skew.
    context_counts_df = segments_df.groupBy("surroundings").agg(
        F.count("*").alias("pieces"), F.min("owner").alias("owner")
    )
    return segments_df.join(
        context_counts_df.where("pieces = 1"), ["surroundings", "owner"], "left_anti"
    )

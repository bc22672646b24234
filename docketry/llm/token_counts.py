"""Incremental token counting that avoids re-encoding a whole document after an edit.

Each document has a segment tree over its pre-tokens. A leaf covers a short run of pre-tokens, and
each node stores its subtree's code point and token counts. An edit locates the affected leaves by
code point offset, re-encodes only those, and propagates both counts up to the root.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.llm.bpe import Tokenizer
from docketry.llm.columns import named, sanitize_text
from docketry.llm.pre_tokens import SPLIT_PATTERN
from docketry.llm.workers import with_computed_columns

PRE_TOKENS_PER_LEAF = 16
_MAX_PRE_TOKENS_PER_LEAF = 4 * PRE_TOKENS_PER_LEAF
# The split pattern has no lookbehind and reads at most this many code points past a pre-token.
_LOOK_AHEAD = 2
_TOKEN_COUNT_SCHEMA = "n_tokens long, token_tree binary"


class TokenTree:
    """A text and its segment tree. Node 1 is the root, and node n has children 2n and 2n + 1."""

    def __init__(
        self, tokenizer: Tokenizer, text: str, tree_bytes: bytes | None = None
    ):
        """Restore the tree from ``tree_bytes`` if it matches the text length, or else build it."""
        self.tokenizer, self.text = tokenizer, text
        self.encoded_chars = 0
        if tree_bytes:
            self._chars, self._tokens = (
                np.frombuffer(tree_bytes, "<i4").reshape(2, -1).tolist()
            )
        if not tree_bytes or self._chars[1] != len(text):
            self._plant(*self._leaves_of(tokenizer.splitter.findall(text)))

    @property
    def n_tokens(self) -> int:
        return self._tokens[1]

    def saved(self) -> bytes:
        return np.array([self._chars, self._tokens], "<i4").tobytes()

    def edit(self, start: int, n_deleted: int, inserted: str) -> None:
        """Replace ``n_deleted`` code points at ``start``, clamping both to the text bounds."""
        start = min(max(start, 0), len(self.text))
        end = min(start + max(n_deleted, 0), len(self.text))
        self.text = self.text[:start] + inserted + self.text[end:]
        first_leaf, first_start = self._leaf_at(start - _LOOK_AHEAD)
        last_leaf, last_start = self._leaf_at(end)
        boundary = last_start + self._chars[last_leaf] + len(inserted) - (end - start)
        pre_tokens = []
        # Text after the edit is unchanged, so stop once the split realigns with a leaf boundary.
        for match in self.tokenizer.splitter.finditer(self.text, first_start):
            pre_tokens.append(match[0])
            while boundary < match.end():
                last_leaf += 1
                boundary += self._chars[last_leaf]
            if boundary == match.end():
                break
        self._refill(first_leaf, last_leaf + 1, pre_tokens)

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the leaf containing ``position``, or the nearest leaf, and its start offset."""
        node = 1
        start = 0
        position = min(position, self._chars[1] - 1)
        while 2 * node < len(self._chars):
            node *= 2
            if position >= start + self._chars[node]:
                start += self._chars[node]
                node += 1
        return node, start

    def _refill(self, start: int, stop: int, pre_tokens: list[str]) -> None:
        """Distribute pre-tokens over a range of leaves, rebuilding with more leaves on overflow."""
        n_leaves = stop - start
        if len(pre_tokens) > n_leaves * _MAX_PRE_TOKENS_PER_LEAF:
            char_counts, token_counts = self._leaves_of(pre_tokens)
            width = len(self._chars) // 2
            self._plant(
                self._chars[width:start] + char_counts + self._chars[stop:],
                self._tokens[width:start] + token_counts + self._tokens[stop:],
            )
            return
        leaves = self._leaves_of(pre_tokens, len(pre_tokens) // n_leaves + 1)
        for sums, values in zip((self._chars, self._tokens), leaves, strict=True):
            sums[start:stop] = values + [0] * (n_leaves - len(values))
            _update_ancestor_sums(sums, start, stop)

    def _leaves_of(
        self, pre_tokens: list[str], leaf_size: int = PRE_TOKENS_PER_LEAF
    ) -> tuple[list[int], list[int]]:
        """Encode pre-tokens and return the code point and token counts per leaf."""
        starts = np.arange(0, len(pre_tokens), leaf_size)
        lengths = np.fromiter(map(len, pre_tokens), np.int64, len(pre_tokens))
        char_counts = np.add.reduceat(lengths, starts).tolist()
        self.encoded_chars += sum(char_counts)
        return (
            char_counts,
            np.add.reduceat(self.tokenizer.token_counts(pre_tokens), starts).tolist(),
        )

    def _plant(self, char_counts: list[int], token_counts: list[int]) -> None:
        self._chars, self._tokens = _build_sum_tree(char_counts), _build_sum_tree(
            token_counts
        )


def _build_sum_tree(leaves: list[int]) -> list[int]:
    """Build a segment tree of sums over the non-empty leaves."""
    leaves = list(filter(None, leaves))
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    sums = [0] * width + leaves + [0] * (width - len(leaves))
    _update_ancestor_sums(sums, width, width + len(leaves))
    return sums


def _update_ancestor_sums(sums: list[int], start: int, stop: int) -> None:
    """Recompute the sums of all ancestors of a range of leaves."""
    while start > 1:
        start, stop = start // 2, (stop + 1) // 2
        for node in range(start, stop):
            sums[node] = sums[2 * node] + sums[2 * node + 1]


def count_tokens(
    docs_df: DataFrame, tokenizer: Tokenizer, text_column: str = "text"
) -> DataFrame:
    """Add each full text's ``n_tokens`` and serialised ``token_tree``, without a shuffle.

    Null or empty text has 0 tokens. Every input row is kept, including duplicates. Other columns
    pass through unchanged, except that existing columns with either output name are replaced.
    """
    broadcast_tokenizer = docs_df.sparkSession.sparkContext.broadcast(tokenizer)

    def count_row_tokens(text: str) -> tuple:
        tree = TokenTree(broadcast_tokenizer.value, text)
        return tree.n_tokens, tree.saved()

    return with_computed_columns(
        docs_df, count_row_tokens, [sanitize_text(text_column)], _TOKEN_COUNT_SCHEMA
    )


def apply_edits(
    docs_df: DataFrame,
    tokenizer: Tokenizer,
    text_column: str = "text",
    edits_column: str = "edits",
) -> DataFrame:
    """Apply each row's edits, updating its text, token count and tree.

    Takes the output of :func:`count_tokens` or of a previous call. Edits are an array of structs
    with ``start``, ``n_deleted`` and ``inserted``. They are applied sequentially, using zero-based
    code point offsets clamped to the current text. Null edits are skipped, null numbers default
    to 0 and null strings are treated as empty.

    Also adds ``n_tokens_before`` and ``encoded_chars``, the number of code points re-encoded by the
    edits. A tree that is null or does not match the text length is rebuilt first. Rows are
    processed independently, and other columns pass through.
    """
    if tokenizer.pattern != SPLIT_PATTERN:
        raise ValueError(
            "How far an edit reaches is known only for the default split pattern"
        )
    broadcast_tokenizer = docs_df.sparkSession.sparkContext.broadcast(tokenizer)

    def apply_row_edits(
        text: str, tree_bytes: bytes | None, edits: Sequence[Mapping] | None
    ) -> tuple:
        tree = TokenTree(broadcast_tokenizer.value, text, tree_bytes)
        n_tokens_before, tree.encoded_chars = tree.n_tokens, 0
        for edit in edits or ():
            tree.edit(
                edit["start"] or 0, edit["n_deleted"] or 0, edit["inserted"] or ""
            )
        return (
            tree.text,
            tree.n_tokens,
            tree.saved(),
            n_tokens_before,
            tree.encoded_chars,
        )

    return with_computed_columns(
        docs_df,
        apply_row_edits,
        [
            sanitize_text(text_column),
            F.col("token_tree"),
            F.array_compact(named(edits_column)),
        ],
        f"`{text_column}` string, {_TOKEN_COUNT_SCHEMA}, n_tokens_before long, encoded_chars long",
    )

"""Backtracking byte-level BPE that produces the same tokens as merge-based BPE in linear time.

A token sequence is the BPE encoding of its bytes if and only if the same holds for every adjacent
pair. Each pre-token is therefore encoded left to right, choosing the longest token compatible with
the previous one and backtracking when there is none. Bytes are stored as Latin-1 strings, one
character per byte, because the Aho-Corasick automaton used for matching operates on strings.
"""

from __future__ import annotations

import base64
import math
import os
from array import array
from collections.abc import Callable, Iterable, Mapping
from functools import cached_property
from itertools import islice, pairwise
from pathlib import Path
from weakref import WeakMethod

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame

from docketry.llm.columns import named, sanitize_text
from docketry.llm.pre_tokens import SPLIT_PATTERN, get_splitter
from docketry.llm.workers import with_computed_columns

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
# The vocabulary is broadcast, so token ids must be below this limit.
MAX_VOCAB_SIZE = 2**21

# Roughly 70 MB per worker for the encoding cache, and less for the other caches.
_MAX_CACHE_SIZE = 520_000
_MAX_CACHE_KEY_LENGTH = 48
# Sentinel id: marks the start of a sequence, or that no shorter token is left to try.
_NO_TOKEN = -1


class _BoundedCache(dict):
    """Size-limited cache that memoizes the ``compute`` method for integer and short string keys.

    When full, it evicts the newer half of its entries, since frequent keys tend to appear early.
    The method is weakly referenced, so a worker frees the cache and its owner as soon as a job ends.
    """

    def __init__(self, compute: Callable):
        self._compute = WeakMethod(compute)

    def __missing__(self, key):
        value = self._compute()(key)
        if isinstance(key, int) or len(key) <= _MAX_CACHE_KEY_LENGTH:
            if len(self) >= _MAX_CACHE_SIZE:
                oldest_entries = dict(islice(self.items(), _MAX_CACHE_SIZE // 2))
                self.clear()
                self.update(oldest_entries)
            self[key] = value
        return value


class Tokenizer:
    """BPE tokenizer whose token ids are merge ranks. Lookup tables are built lazily per process."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        ids = set(ranks.values())
        if len(ids) < len(ranks) or min(ids) < 0 or max(ids) >= MAX_VOCAB_SIZE:
            raise ValueError(
                f"Ranks must be distinct and lie from 0 up to {MAX_VOCAB_SIZE}"
            )
        self.ranks, self.pattern = dict(ranks), pattern
        self.splitter = get_splitter(pattern)
        self._ids = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self._encodings = _BoundedCache(self._encode_pre_token)
        self._counts = _BoundedCache(self._count_tokens)
        self._compatible = _BoundedCache(self._stay_apart)
        self._merges = _BoundedCache(self._merge_steps)

    def __reduce__(self):
        return Tokenizer, (self.ranks, self.pattern)

    @classmethod
    def from_file(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> Tokenizer:
        """Load a vocabulary file with one base64 token and its rank per line.

        Defaults to the multilingual vocabulary in ``TOKENIZER_DIR``.
        """
        vocab_path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS)
        )
        entries = (
            line.split() for line in vocab_path.read_bytes().splitlines() if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode(self, text: str) -> np.ndarray:
        encodings = map(self._encodings.__getitem__, self.splitter.findall(text))
        return np.frombuffer(b"".join(encodings), np.int32)

    def token_counts(self, pre_tokens: list[str]) -> np.ndarray:
        """Return the number of tokens in each pre-token."""
        return np.fromiter(
            map(self._counts.__getitem__, pre_tokens), np.int64, len(pre_tokens)
        )

    def decode(self, ids: Iterable[int | None]) -> bytes | None:
        """Decode token ids to bytes, or return None if any id is unknown."""
        try:
            return b"".join(map(self._tokens.__getitem__, ids))
        except KeyError:
            return None

    @cached_property
    def _tokens(self) -> dict[int, bytes]:
        return {rank: token for token, rank in self.ranks.items()}

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for token, rank in self._ids.items():
            automaton.add_word(token, rank)
        automaton.make_automaton()
        return automaton

    @cached_property
    def _shapes(self) -> tuple[list[int], list[int], int]:
        """Token lengths and longest proper prefix ids, both indexed by id, and the max length."""
        lengths = [0] * (max(self._ids.values()) + 1)
        prefix_ids = [_NO_TOKEN] * len(lengths)
        for token, rank in self._ids.items():
            prefixes = (token[:length] for length in range(len(token) - 1, 0, -1))
            matches = (self._ids[prefix] for prefix in prefixes if prefix in self._ids)
            lengths[rank], prefix_ids[rank] = len(token), next(matches, _NO_TOKEN)
        return lengths, prefix_ids, max(lengths)

    def _encode_pre_token(self, pre_token: str) -> bytes:
        """Return the pre-token's ids as packed integers."""
        return array("i", self._ids_of(pre_token)).tobytes()

    def _count_tokens(self, pre_token: str) -> int:
        return len(self._ids_of(pre_token))

    def _ids_of(self, pre_token: str) -> list[int]:
        """Encode a pre-token. An exact vocabulary match takes precedence over BPE merges."""
        byte_chars = pre_token.encode().decode("latin-1")
        token_id = self._ids.get(byte_chars)
        return self._backtrack(byte_chars) if token_id is None else [token_id]

    def _backtrack(self, byte_chars: str) -> list[int]:
        """Encode by longest match at each token boundary, trying shorter tokens only as needed.

        Each prefix has a unique encoding, so a dead-end position is never revisited.
        """
        longest_prefix = self._automaton.longest_prefix
        get_id = self._ids.get
        compatible = self._compatible
        lengths, prefix_ids, max_length = self._shapes
        tokens = [_NO_TOKEN]
        position = 0
        end = len(byte_chars)
        while position < end:
            lookahead = byte_chars[position : position + max_length]
            length = longest_prefix(lookahead)
            while (token := get_id(lookahead[:length])) is None:
                length -= 1
            while not compatible[tokens[-1] * MAX_VOCAB_SIZE + token]:
                while (token := prefix_ids[token]) == _NO_TOKEN:
                    token = tokens.pop()
                    position -= lengths[token]
            tokens.append(token)
            position += lengths[token]
        return tokens[1:]

    def _stay_apart(self, packed_pair: int) -> bool:
        """Check whether the bytes of the two tokens in ``packed_pair`` encode to that same pair.

        Replays both tokens' merges in rank order, looking for a higher-priority merge across
        the token boundary.
        """
        left, right = divmod(packed_pair, MAX_VOCAB_SIZE)
        right_steps = self._merges[right]
        if self._ids[right_steps[-1][0]] != right:
            return False
        if left == _NO_TOKEN:
            return True
        left_steps = self._merges[left]
        left_index = right_index = 0
        while True:
            _, left_suffix, left_rank = left_steps[left_index]
            right_prefix, _, right_rank = right_steps[right_index]
            boundary_rank = self._ids.get(left_suffix + right_prefix, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == math.inf:
                return True
            if left_rank <= right_rank:
                left_index += 1
            else:
                right_index += 1

    def _merge_steps(self, token_id: int) -> list[tuple[str, str, float]]:
        """Run BPE on a token's bytes and return (first part, last part, next merge rank) per step."""
        parts = list(self._tokens[token_id].decode("latin-1"))
        steps = []
        while True:
            ranks = [
                self._ids.get(left + right, math.inf) for left, right in pairwise(parts)
            ]
            min_rank = min(ranks, default=math.inf)
            steps.append((parts[0], parts[-1], min_rank))
            if min_rank == math.inf:
                return steps
            index = ranks.index(min_rank)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]


def encode_texts(
    docs: DataFrame, tokenizer: Tokenizer, text_column: str = "text"
) -> DataFrame:
    """Add ``token_ids`` by encoding each full text without special tokens. Does not shuffle.

    Null or empty text produces no tokens. Each input row yields one output row, including
    duplicates. Other columns pass through unchanged, but an existing ``token_ids`` is replaced.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)
    return with_computed_columns(
        docs,
        lambda text: (broadcast_tokenizer.value.encode(text),),
        [sanitize_text(text_column)],
        "token_ids array<int>",
    )


def decode_ids(
    df: DataFrame, tokenizer: Tokenizer, ids_column: str = "token_ids"
) -> DataFrame:
    """Add or replace ``decoded`` with the bytes of each row's token ids.

    A partial sequence may not be valid UTF-8. The result is empty for an empty array, and null
    if the array is null or contains a null or unknown id.
    """
    broadcast_tokenizer = df.sparkSession.sparkContext.broadcast(tokenizer)
    return with_computed_columns(
        df,
        lambda ids: (None if ids is None else broadcast_tokenizer.value.decode(ids),),
        [named(ids_column)],
        "decoded binary",
    )


def encode_and_decode(
    docs: DataFrame, tokenizer: Tokenizer, text_column: str = "text"
) -> DataFrame:
    """Combine :func:`encode_texts` and :func:`decode_ids` in one Python worker instead of two."""
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def round_trip(text: str) -> tuple:
        ids = broadcast_tokenizer.value.encode(text)
        return ids, broadcast_tokenizer.value.decode(ids.tolist())

    output_schema = "token_ids array<int>, decoded binary"
    return with_computed_columns(
        docs, round_trip, [sanitize_text(text_column)], output_schema
    )

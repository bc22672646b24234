"""Executor-side near-duplicate detection: MinHash sketches, candidate pairs and exact Jaccard."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash

SKETCH_SCHEMA = (
    "n_shingles long, set_digest binary, signature array<long>, summary binary"
)
PAIR_SCHEMA = (
    "key long, doc_id long, other_id long, component long, other_component long, "
    "closeness double, thinned boolean"
)

_PARITY_BITS = 1024
_CELLS_PER_BATCH = 2**18
_PAIRS_PER_BATCH = 2**15
# 2^64 divided by the golden ratio: an odd multiplier that mixes well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ShingleSimilarity:
    """A Jaccard similarity threshold of ``percent`` over shingles of ``words`` words.

    Text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``words`` words
    is a single shingle. Candidates come from MinHash signatures of length ``coordinates``. The
    false negative rate is at most ``miss_chance`` at the threshold, and far lower above it.
    """

    percent: int = 80
    words: int = 5
    coordinates: int = 128
    miss_chance: float = 1e-8

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.words < 1 or self.least_collisions < 1:
            raise ValueError(
                "Use 1 to 100 percent, a word or more, and enough coordinates"
            )

    @cached_property
    def least_collisions(self) -> int:
        """Minimum collisions for a candidate pair, from Binomial(coordinates, similarity)."""
        n, p = self.coordinates, self.percent / 100
        cdf = accumulate(
            math.comb(n, count) * p**count * (1 - p) ** (n - count)
            for count in range(n + 1)
        )
        return next(count for count, tail in enumerate(cdf) if tail > self.miss_chance)

    @property
    def prefix_length(self) -> int:
        """Prefix size within which matching signatures must collide, under any global ordering."""
        return self.coordinates - self.least_collisions + 1

    @cached_property
    def _permutations(self) -> np.ndarray:
        seeds = [
            xxhash.xxh32_intdigest(b"", seed) | 1 for seed in range(self.coordinates)
        ]
        return np.array(seeds, np.uint32)[:, None]

    @cached_property
    def _coordinate_tags(self) -> np.ndarray:
        return np.arange(self.coordinates, dtype=np.uint64) * _HASH_MULTIPLIER

    def sketch(self, text: bytes) -> tuple:
        """Compute the MinHash sketch of a text as a tuple matching ``SKETCH_SCHEMA``.

        Each signature entry encodes a coordinate and its value: the full hash of the minimum
        shingle under that coordinate's permutation. The summary holds the low byte of each entry,
        followed by the parity bit of each hash bucket's shingle count.
        """
        shingles = self._shingle_hashes(text)
        if not len(shingles):
            return 0, None, None, None
        hashes32 = shingles.astype(np.uint32)
        batch_size = max(_CELLS_PER_BATCH // len(shingles), 1)
        min_indices = [
            (self._permutations[start : start + batch_size] * hashes32).argmin(axis=1)
            for start in range(0, self.coordinates, batch_size)
        ]
        signature = shingles[np.concatenate(min_indices)] + self._coordinate_tags
        parities = np.bincount(hashes32 % _PARITY_BITS, minlength=_PARITY_BITS) & 1
        summary = signature.astype(np.uint8).tobytes() + np.packbits(parities).tobytes()
        return (
            len(shingles),
            xxhash.xxh3_128_digest(shingles),
            signature.view(np.int64),
            summary,
        )

    def _shingle_hashes(self, text: bytes) -> np.ndarray:
        words = text.lower().split()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        if not words:
            return hashes
        width = min(self.words, len(words))
        shingles = np.zeros(len(words) - width + 1, np.uint64)
        for offset in range(width):
            shingles += hashes[offset : offset + len(shingles)]
            shingles *= _HASH_MULTIPLIER
        shingles ^= shingles >> 32
        shingles.sort()
        return shingles[_mark_group_starts(shingles)]

    def is_link(self, text: bytes, other_text: bytes) -> bool:
        """Return whether the exact Jaccard similarity of two texts meets the threshold."""
        left = self._shingles(text)
        right = self._shingles(other_text)
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= self.percent * (
            len(left) + len(right) - overlap
        )

    def _shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        shifted = (words[offset:] for offset in range(min(self.words, len(words))))
        return set(zip(*shifted, strict=False))


def merge_tiles(
    batches: Iterable[pa.RecordBatch], likeness: ShingleSimilarity, allowance: int
) -> Iterator[pa.RecordBatch]:
    """Yield the candidate pairs within each posting list tile as ``PAIR_SCHEMA`` batches.

    Postings must be sorted by ``key``, ``tile`` and ``run``. Each is compared with the later runs
    in its tile; pairs within a run need no comparison. Pairs that share an ``earlier`` key are
    skipped because that posting list covers them. A tile with more than ``allowance`` matches per
    component is pruned to each component's best match and flagged as ``thinned``.
    """
    for postings in _rebatch_by_tile(batches):
        key, tile, run, doc_id, component, sizes = (
            postings[name].to_numpy()
            for name in ("key", "tile", "run", "doc_id", "component", "n_shingles")
        )
        summaries = np.frombuffer(b"".join(postings["summary"].to_pylist()), np.uint8)
        summaries = summaries.reshape(len(key), -1)
        earlier_keys = postings["earlier"].combine_chunks()
        tile_idx = np.cumsum(_mark_group_starts(key, tile)) - 1
        run_end = _find_group_ends(_mark_group_starts(tile_idx, run))
        tile_end = _find_group_ends(_mark_group_starts(tile_idx))
        order = np.lexsort((component, tile_idx))
        component_counts = np.bincount(
            tile_idx[_mark_group_starts(tile_idx, component[order])]
        )
        for rows in _iter_tile_batches(tile_idx, tile_end - run_end):
            left, right = _generate_pairs(rows, run_end[rows], tile_end[rows])
            left, right, scores = _filter_matching_pairs(
                left, right, sizes, summaries, likeness
            )
            is_new = ~_has_common_key(
                left - rows[0], right - rows[0], earlier_keys.slice(rows[0], len(rows))
            )
            left, right, scores = left[is_new], right[is_new], scores[is_new]
            match_counts = np.bincount(tile_idx[left], minlength=len(component_counts))
            is_pruned = (match_counts > allowance * component_counts)[tile_idx[left]]
            left, right = np.r_[left, right[is_pruned]], np.r_[right, left[is_pruned]]
            scores, is_pruned = (
                np.r_[arr, arr[is_pruned]] for arr in (scores, is_pruned)
            )
            order = np.lexsort((-scores, component[left], tile_idx[left]))
            selected = order[
                ~is_pruned[order]
                | _mark_group_starts(tile_idx[left[order]], component[left[order]])
            ]
            left, right = left[selected], right[selected]
            yield pa.record_batch(
                {
                    "key": key[left],
                    "doc_id": doc_id[left],
                    "other_id": doc_id[right],
                    "component": component[left],
                    "other_component": component[right],
                    "closeness": scores[selected],
                    "thinned": is_pruned[selected],
                }
            )


def _filter_matching_pairs(
    left: np.ndarray,
    right: np.ndarray,
    sizes: np.ndarray,
    summaries: np.ndarray,
    likeness: ShingleSimilarity,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the pairs that meet the collision threshold, with their similarity scores.

    Counting collisions on the summaries avoids reading the long posting lists outside the prefixes.
    Size and parity filters first drop pairs whose symmetric difference is provably too large. The
    score is the fraction of colliding coordinates, capped at the similarity upper bound given by
    the parities. It is only used to prioritise candidates for verification.
    """
    percent = likeness.percent
    coordinates = likeness.coordinates
    max_diff = (sizes[left] + sizes[right]) * (100 - percent) // (100 + percent)
    mask = np.abs(sizes[left] - sizes[right]) <= max_diff
    left, right = left[mask], right[mask]
    parities = summaries[:, coordinates:].view(np.uint64)
    parity_diff = np.bitwise_count(parities[left] ^ parities[right]).sum(
        axis=1, dtype=np.int64
    )
    mask = parity_diff <= max_diff[mask]
    left = left[mask]
    right = right[mask]
    parity_diff = parity_diff[mask]
    signature_bytes = summaries[:, :coordinates]
    collisions = np.count_nonzero(
        signature_bytes[left] == signature_bytes[right], axis=1
    )
    mask = collisions >= likeness.least_collisions
    total = sizes[left] + sizes[right]
    scores = np.minimum(
        collisions / coordinates, (total - parity_diff) / (total + parity_diff)
    )
    return left[mask], right[mask], scores[mask]


def _has_common_key(
    left: np.ndarray, right: np.ndarray, keys: pa.ListArray
) -> np.ndarray:
    """Return a mask of the row pairs whose ``keys`` lists intersect."""
    lengths = keys.value_lengths().to_numpy()
    starts = np.cumsum(lengths) - lengths
    unique_keys, key_idx = np.unique(keys.flatten().to_numpy(), return_inverse=True)
    row_keys = np.sort(
        np.repeat(np.arange(len(keys)), lengths) * len(unique_keys) + key_idx
    )
    has_common = np.zeros(len(left), bool)
    pending = np.arange(len(left))
    position = 0
    while len(pending := pending[lengths[left[pending]] > position]):
        probes = (
            right[pending] * len(unique_keys)
            + key_idx[starts[left[pending]] + position]
        )
        has_common[pending] = (
            row_keys.take(row_keys.searchsorted(probes), mode="clip") == probes
        )
        pending = pending[~has_common[pending]]
        position = position + 1
    return has_common


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch the rows so that no tile is split across batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*buffered, batch])
        last_start = np.flatnonzero(
            _mark_group_starts(table["key"].to_numpy(), table["tile"].to_numpy())
        )[-1]
        if last_start:
            yield table.slice(0, last_start)
        buffered = table.slice(last_start).to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)


def _iter_tile_batches(
    tile_idx: np.ndarray, pair_counts: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield row index ranges covering whole tiles, with about ``_PAIRS_PER_BATCH`` pairs each."""
    tile_starts = np.flatnonzero(_mark_group_starts(tile_idx))
    pair_offsets = (np.cumsum(pair_counts) - pair_counts)[tile_starts]
    batch_starts = tile_starts[_mark_group_starts(pair_offsets // _PAIRS_PER_BATCH)]
    return (
        np.arange(start, stop)
        for start, stop in pairwise([*batch_starts, len(tile_idx)])
    )


def _generate_pairs(
    rows: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each row index with every index in its ``[start, stop)`` range."""
    counts = stop - start
    offsets = np.repeat(stop - np.cumsum(counts), counts)
    return np.repeat(rows, counts), np.arange(len(offsets)) + offsets


def _mark_group_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row of each group of consecutive equal rows."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for column in columns:
        starts[1:] |= column[1:] != column[:-1]
    return starts


def _find_group_ends(starts: np.ndarray) -> np.ndarray:
    """Return the exclusive end index of each row's group."""
    return np.append(np.flatnonzero(starts), len(starts))[np.cumsum(starts)]

"""Sparse TF-IDF vectors of hashed character n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Map non-letter ASCII characters to spaces, since they do not help distinguish languages.
_LETTER_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
# Fibonacci hashing: 2^32 / golden ratio is an odd multiplier that mixes the upper bits well.
_HASH_MULTIPLIER = np.uint32(0x9E3779B9)
_CHARS_AT_ONCE = 2**18


@dataclass(frozen=True)
class CharNgramHasher:
    """Hashes lowercase character n-grams of length 1 to ``longest`` into ``2**bits`` buckets."""

    longest: int = 4
    bits: int = 18

    @property
    def size(self) -> int:
        return 2**self.bits

    def counts(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature indices for the full text in ascending order, and their counts."""
        words = text.lower().encode().translate(_LETTER_TRANSLATION_TABLE).split()
        padded_text = b" ".join([b"", *words, b""]).decode()
        code_points = np.frombuffer(padded_text.encode("utf-32-le"), np.uint32)
        if len(code_points) <= _CHARS_AT_ONCE:
            return np.unique(self._starting_at(code_points, 0), return_counts=True)
        totals = sum(
            np.bincount(self._starting_at(code_points, start), minlength=self.size)
            for start in range(0, len(code_points), _CHARS_AT_ONCE)
        )
        return np.flatnonzero(totals), totals[totals > 0]

    def _starting_at(self, code_points: np.ndarray, start: int) -> np.ndarray:
        """Hash the n-grams that begin in the ``_CHARS_AT_ONCE``-character chunk at ``start``."""
        hashes = np.ones(min(len(code_points) - start, _CHARS_AT_ONCE), np.uint32)
        ngram_hashes = []
        for offset in range(start, start + self.longest):
            next_chars = code_points[offset : offset + _CHARS_AT_ONCE]
            hashes = (hashes[: len(next_chars)] + next_chars) * _HASH_MULTIPLIER
            ngram_hashes.append(hashes)
        return np.concatenate(ngram_hashes) >> (32 - self.bits)

    def vector(self, text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return feature indices and L2-normalized TF-IDF values, using sublinear TF scaling."""
        features, counts = self.counts(text)
        features = features.astype(np.intp)
        values = (1 + np.log(counts.astype(np.float32))) * idf[features]
        return features, values / (np.linalg.norm(values) or 1)

"""Hashed word and character n-gram features for the text classifiers."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from storelake.llm.hashing import shingle_hashes
from storelake.llm.words import extract_words

# Fibonacci hashing: multiplying by 2**64 divided by the golden ratio mixes the high bits well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Features(NamedTuple):
    """A sparse feature vector of distinct ``buckets`` and their ``values``."""

    buckets: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class HashedNgrams:
    """Hashes n-grams of up to ``max_words`` words or ``max_chars`` characters into 2**bits buckets.

    With ``words_only``, case and punctuation are ignored.
    """

    max_words: int = 2
    max_chars: int = 3
    bits: int = 18
    words_only: bool = False

    @property
    def n_buckets(self) -> int:
        return 1 << self.bits

    def of(self, text: str) -> Features:
        """Vectorize a text as the square root of each bucket's relative n-gram frequency.

        The vector has unit L2 norm regardless of text length, or no entries if the text is empty.
        Values are float64, because float32 sums accumulate rounding error on long texts.
        """
        if self.words_only:
            text = b" ".join(extract_words(text.lower())).decode()
        words = shingle_hashes(text.encode().split(), 1)
        chars = np.frombuffer(text.encode("utf-32-le"), np.uint32) + np.uint64(1)
        hashed = self._buckets(words, self.max_words) + self._buckets(
            chars, self.max_chars
        )
        buckets, counts = np.unique(np.concatenate(hashed), return_counts=True)
        values = np.sqrt(counts / max(counts.sum(), 1), dtype=np.float32)
        return Features(buckets, values.astype(float))

    def _buckets(self, tokens: np.ndarray, max_n: int) -> list[np.ndarray]:
        """Return the buckets of all n-grams of 1 to ``max_n`` tokens, hashed incrementally."""
        buckets = []
        hashes = np.zeros(len(tokens) + 1, np.uint64)
        for position in range(max_n):
            hashes = (hashes[:-1] + tokens[position:]) * _HASH_MULTIPLIER
            buckets.append((hashes >> np.uint64(64 - self.bits)).astype(np.int32))
        return buckets

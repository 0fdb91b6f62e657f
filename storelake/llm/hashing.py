"""Word shingle hashing and a size-bounded Bloom filter for pre-filtering join inputs."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import repeat
from typing import Self

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, lit, pmod, shiftright

_SEED = 42

_BITS_PER_KEY = 64
_MIN_BITS, _MAX_BITS = 1 << 22, 1 << 29
# Each probe computes key % (n_bits - offset) for one of these offsets. The moduli are odd, coprime
# and far from a power of two, so keys that differ in a few bits still map to different positions.
_PROBE_MODULUS_OFFSETS = (100_003, 200_003, 300_007)


def shingle_hashes(words: Sequence[bytes], width: int) -> np.ndarray:
    """Hash each space-joined shingle of ``width`` words with XXH64, like Spark's ``xxhash64``."""
    shingles = map(
        b" ".join, zip(*[words[offset:] for offset in range(width)], strict=False)
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SEED))
    return np.fromiter(hashes, np.uint64, max(len(words) - width + 1, 0))


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter over 64-bit keys, capped at 64 MB.

    There are no false negatives. The false positive rate rises as the filter fills up, so
    candidates must be verified with an exact join.
    """

    bits: np.ndarray
    moduli: tuple[int, ...]

    @classmethod
    def of(cls, keys: DataFrame) -> Self:
        """Build a filter from a DataFrame with a single bigint column."""
        target_bits = min(max(keys.count() * _BITS_PER_KEY, _MIN_BITS), _MAX_BITS)
        n_bits = 1 << (target_bits - 1).bit_length()
        moduli = tuple(n_bits - offset for offset in _PROBE_MODULUS_OFFSETS)
        probes = array(*[pmod(keys[0], lit(modulus)) for modulus in moduli])
        words = (
            keys.select(explode(probes).alias("bit"))
            .groupBy(shiftright("bit", 6).cast("int").alias("word"))
            .agg(expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits"))
            .toArrow()
        )
        bits = np.zeros(n_bits // 64, np.int64)
        bits[words["word"].to_numpy()] = words["bits"].to_numpy()
        return cls(bits, moduli)

    def passing(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the ``keys`` that may be in the filter."""
        keys, indices = keys.view(np.int64), np.arange(len(keys))
        for modulus in self.moduli:
            bit = keys[indices] % modulus
            indices = indices[(self.bits[bit >> 6] >> (bit & 63)) & 1 == 1]
        return indices

"""Compute word shingles and MinHash signatures for text columns."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import Column
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from moodtide.functions.columns import ColumnOrName
from moodtide.llm.texts import map_text, mix_hash

# A signature has one long per LSH forest tree, each packing four 16-bit MinHash values.
SYMBOLS_PER_LONG = 4
SYMBOL_BITS = 16

_BLOCK_SHINGLES = 1024
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class Shingler:
    """Extracts shingles of `width` words as 64-bit hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than `width`
    words yields a single shingle of all its words; a text with no words yields none.
    """

    width: int
    n_trees: int

    def shingles(self, text: ColumnOrName) -> Column:
        return map_text(
            lambda value: self._set(value).view(np.int64), "array<long>", text
        )

    def sketch(self, text: ColumnOrName) -> Column:
        """Return a struct of the shingle set's `size`, content `digest` and MinHash `signature`."""
        return_type = "struct<size: int, digest: binary, signature: array<long>>"
        return map_text(self._sketch, return_type, text)

    def _sketch(self, text: str) -> tuple[int, bytes, np.ndarray]:
        shingles = self._set(text)
        permutations = _permutations(self.n_trees * SYMBOLS_PER_LONG)
        min_hashes = np.full(len(permutations), np.iinfo(np.uint32).max, np.uint32)
        values = shingles.astype(np.uint32) | np.uint32(1)
        for start in range(0, len(values), _BLOCK_SHINGLES):
            permuted = np.multiply.outer(
                permutations, values[start : start + _BLOCK_SHINGLES]
            )
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        symbols = (
            (min_hashes * _HASH_MULTIPLIER) >> np.uint32(32 - SYMBOL_BITS)
        ).astype(np.uint16)
        return (
            len(shingles),
            xxh3_128_digest(shingles.tobytes()),
            symbols.view(np.int64),
        )

    def _set(self, text: str) -> np.ndarray:
        words = text.encode().lower().split()
        hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        n_shingles = max(len(words) - self.width + 1, 1)
        shingles = hashes[:n_shingles]
        for offset in range(1, min(self.width, len(words))):
            shingles = mix_hash(shingles) + hashes[offset : offset + n_shingles]
        shingles = np.sort(shingles)
        return np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )


@cache
def _permutations(count: int) -> np.ndarray:
    """Return `count` odd multipliers, each defining a permutation of the odd 32-bit integers."""
    multipliers = [xxh3_64_intdigest(b"", seed) % 2**32 | 1 for seed in range(count)]
    return np.array(multipliers, np.uint32)

"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

A rolling hash is computed for each n-gram of `gram` characters. In each sliding window of `window`
hashes, the minimum (rightmost on ties) is selected along with its position. Selection depends only
on the window's content, so two texts that share a passage of `gram + window - 1` characters also
share a hash from that passage.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from moodtide.functions.columns import ColumnOrName
from moodtide.llm.texts import code_points, map_text, mix_hash

HASH_BITS = 48

# The remaining bits of a 64-bit integer encode the hash's offset within its block.
_POSITION_BITS = 64 - HASH_BITS
_BLOCK_SIZE = 1 << _POSITION_BITS
_HASH_BASE = 0x2545F4914F6CDD1D
_CODE_POINT_LIMIT = 0x20000
_WHITE_SPACE = -(2**31)


@dataclass(frozen=True)
class Winnowing:
    """Compute fingerprints that ignore case and whitespace.

    Rows are processed independently, without a shuffle. Identical texts have identical
    fingerprints. Null, empty and blank texts have an empty fingerprint; any other text has at least
    one hash, regardless of length. Long texts are hashed in blocks, without truncation.
    """

    gram: int = 20
    window: int = 40

    def __post_init__(self) -> None:
        if not (self.gram >= 1 and 1 <= self.window <= _BLOCK_SIZE // 2):
            raise ValueError(
                f"gram must be positive, and window from 1 to {_BLOCK_SIZE // 2}"
            )

    @property
    def guarantee(self) -> int:
        """The minimum match length, excluding whitespace, that is guaranteed to be detected."""
        return self.gram + self.window - 1

    def fingerprint(self, text: ColumnOrName) -> Column:
        """Return a struct of the selected `hashes` and their `positions` as code point offsets."""
        return map_text(
            self.select, "struct<hashes: array<long>, positions: array<long>>", text
        )

    def select(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprint hashes and positions for a single text."""
        points = code_points(text)
        shifts = _case_shifts().take(points, mode="clip")
        positions = np.flatnonzero(shifts != _WHITE_SPACE)
        symbols = (points + shifts).take(positions).view(np.uint64)
        if not len(symbols):
            return positions, positions
        gram = min(self.gram, len(symbols))
        n_hashes = len(symbols) - gram + 1
        window = min(self.window, n_hashes)
        hashes, offsets = [], []
        for start in range(0, n_hashes - window + 1, _BLOCK_SIZE - window + 1):
            block = rolling_hashes(
                symbols[start : start + _BLOCK_SIZE + gram - 1], gram
            )
            min_indices = _rightmost_minima(block, window)
            hashes.append(block[min_indices])
            offsets.append(min_indices + start)
        hashes = np.concatenate(hashes)
        offsets = np.concatenate(offsets)
        is_new = _differs_from_previous(offsets)
        return hashes[is_new].view(np.int64), positions[offsets[is_new]]


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    intersection_size = F.size(F.array_intersect(left["hashes"], right["hashes"]))
    union_size = F.size(F.array_union(left["hashes"], right["hashes"]))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def shared_positions(left: Column, right: Column) -> Column:
    """Return the text positions of the hashes in `left` that also occur in `right`."""
    matched_positions = F.zip_with(
        left["hashes"],
        left["positions"],
        lambda value, position: F.when(
            F.array_contains(right["hashes"], value), position
        ),
    )
    return F.array_compact(matched_positions)


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as comma-separated `hash@position` entries with hexadecimal hashes."""
    entries = F.zip_with(
        fingerprint["hashes"],
        fingerprint["positions"],
        lambda value, position: F.concat(
            F.hex(value), F.lit("@"), position.cast("string")
        ),
    )
    return F.array_join(entries, ",")


def rolling_hashes(symbols: np.ndarray, gram: int) -> np.ndarray:
    """Compute the polynomial hash of each n-gram of `gram` symbols in a block using prefix sums."""
    powers, inverse_powers = _powers(_BLOCK_SIZE + gram)
    prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum((symbols + np.uint64(1)) * powers[: len(symbols)], out=prefix_sums[1:])
    gram_sums = prefix_sums[gram:] - prefix_sums[:-gram]
    return mix_hash(gram_sums * inverse_powers[: len(gram_sums)]) >> np.uint64(
        _POSITION_BITS
    )


def _rightmost_minima(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the distinct indices of the rightmost minimum hash in each sliding window."""
    mask = np.uint64(_BLOCK_SIZE - 1)
    minima = (hashes << np.uint64(_POSITION_BITS)) | (
        mask - np.arange(len(hashes), dtype=np.uint64)
    )
    width = 1
    while width < window:
        step = min(width, window - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width += step
    return (mask - (minima[_differs_from_previous(minima)] & mask)).view(np.int64)


def _differs_from_previous(values: np.ndarray) -> np.ndarray:
    differs = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=differs[1:])
    return differs


@cache
def _powers(count: int) -> tuple[np.ndarray, ...]:
    bases = _HASH_BASE, pow(_HASH_BASE, -1, 2**64)
    return tuple(np.cumprod(np.full(count, base, np.uint64)) for base in bases)


@cache
def _case_shifts() -> np.ndarray:
    """Build a lookup table of code point offsets to lowercase, with a sentinel for whitespace."""
    shifts = [
        _WHITE_SPACE if chr(point).isspace() else ord(chr(point).lower()[0]) - point
        for point in range(_CODE_POINT_LIMIT)
    ]
    return np.array(shifts, np.int32)

"""A minimal perfect hash that maps n known keys to slots 0 to n - 1, using about four bits per key and storing no keys.

It is a cascade of bit arrays (Limasset et al., "Fast and scalable minimal perfect hashing for massive key sets"). A key
with no collision sets its bit, and colliding keys fall through to the next level. A key's slot is the rank of its bit.
"""

from dataclasses import dataclass

import numpy as np

from patronage.llm.arrays import sizes_to_offsets, mix64

# Cells per key at each level. A higher value resolves keys in fewer levels but uses more memory.
_CELLS_PER_KEY = 2
_MAX_LEVELS = 64


class RankedBits:
    """A bit vector packed into 64-bit ``words``, with constant-time rank queries."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        self._before = sizes_to_offsets(np.bitwise_count(words)).astype(np.uint32)

    @classmethod
    def of(cls, flags: np.ndarray) -> "RankedBits":
        return cls(
            np.packbits(np.pad(flags, (0, -len(flags) % 64)), bitorder="little").view(
                "<u8"
            )
        )

    def ranks(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position, or -1 where the bit at that position is unset."""
        words = self.words[positions >> 6]
        masks = np.uint64(1) << (positions & 63).astype(np.uint64)
        ranks = self._before[positions >> 6].astype(np.int64) + np.bitwise_count(
            words & masks - np.uint64(1)
        )
        return np.where(words & masks, ranks, -1)


def _hash_to_slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (
        mix64(mix64(keys[:, 0] + np.uint64(level)) ^ keys[:, 1]) % np.uint64(size)
    ).view(np.int64)


@dataclass(frozen=True)
class PerfectHash:
    """The concatenated ``bits`` of all levels, and the levels' ``sizes``. A key is a row of two unsigned integers."""

    bits: RankedBits
    sizes: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> "PerfectHash":
        """Build the hash function for the given distinct keys. The result does not depend on key order."""
        levels: list[np.ndarray] = []
        while len(keys) or not levels:
            if len(levels) == _MAX_LEVELS:
                raise ValueError("the keys of a perfect hash must be distinct")
            size = max(_CELLS_PER_KEY * len(keys), 64)
            cells = _hash_to_slots(keys, len(levels), size)
            levels.append(np.bincount(cells, minlength=size) == 1)
            keys = keys[~levels[-1][cells]]
        return cls(
            RankedBits.of(np.concatenate(levels)),
            np.array([len(level) for level in levels]),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the unique slot of each known key. An unknown key maps to an arbitrary known key's slot, or -1."""
        slots = np.full(len(keys), -1)
        unresolved = np.arange(len(keys))
        for level, (start, size) in enumerate(
            zip(sizes_to_offsets(self.sizes), self.sizes)
        ):
            slots[unresolved] = self.bits.ranks(
                start + _hash_to_slots(keys[unresolved], level, size)
            )
            if not len(unresolved := unresolved[slots[unresolved] < 0]):
                break
        return slots

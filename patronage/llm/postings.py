"""A compact inverted index from 64-bit hashes to positions, with vectorised lookups."""

from collections.abc import Iterator

import numpy as np

from patronage.llm.arrays import mix64, slice_by_size, segment_indices

# Approximate maximum number of hits yielded per batch.
_HITS_PER_BATCH = 1 << 16

_FILTER_BYTES_PER_KEY = 4


class Postings:
    """An index of the first position of each distinct (key, text) pair.

    Each entry is packed into one integer: the high bits come from the key and the low bits hold the position.
    """

    def __init__(
        self, keys: np.ndarray, texts: np.ndarray, positions: np.ndarray
    ) -> None:
        _, first_idx = np.unique(mix64(keys) + texts.view(np.uint64), return_index=True)
        self._low = np.uint64((1 << int(positions.max(initial=0)).bit_length()) - 1)
        self._entries = np.sort(
            keys[first_idx] & ~self._low | positions[first_idx].view(np.uint64)
        )
        # A single-hash Bloom filter rejects nearly all absent keys without a binary search.
        self._filter = np.zeros(
            1 << (_FILTER_BYTES_PER_KEY * len(first_idx) + 2**16).bit_length(), np.uint8
        )
        np.bitwise_or.at(self._filter, *self._filter_bits(keys))

    def _filter_bits(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bit_idx = (keys >> 62 - len(self._filter).bit_length()).view(np.int64)
        return bit_idx >> 3, np.uint8(1) << (bit_idx.astype(np.uint8) & 7)

    def find(self, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of hits as (indices into ``keys``, matching positions). Rare false positives are possible."""
        byte_idx, bit_mask = self._filter_bits(keys)
        candidates = np.flatnonzero(self._filter.take(byte_idx) & bit_mask)
        starts = np.searchsorted(self._entries, keys[candidates] & ~self._low)
        sizes = (
            np.searchsorted(self._entries, keys[candidates] | self._low, side="right")
            - starts
        )
        for batch in slice_by_size(sizes, _HITS_PER_BATCH):
            hit, offset = segment_indices(sizes[batch])
            yield candidates[batch][hit], (
                self._entries[starts[batch][hit] + offset] & self._low
            ).view(np.int64)

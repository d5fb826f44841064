"""A lossless prefix filter that finds every corpus region sharing enough words with a given text to match it.

A region containing t of a text's n words contains at least c of any n - t + c of them, so only the n - t + c rarest
words are indexed. Where c of those occur close together, the full overlap between the region and the text is computed:
the longest common subsequence for short texts, and the multiset intersection otherwise. Words whose hashes collide are
treated as equal. The overlap is never underestimated, so there are no false negatives.
"""

from collections.abc import Iterator

import numpy as np

from patronage.llm.arrays import (
    sizes_to_offsets,
    slice_by_size,
    segment_indices,
    stable_argsort,
)
from patronage.llm.latent import STRIDE, TERM_BITS, Passages
from patronage.llm.matching import MatchRule

# c as a fraction of n. Trades index lookups against regions to verify, and does not affect results.
_REQUIRED_FRACTION = 0.1

# Approximate maximum number of words per batch.
_WORDS = 1 << 17

# A short text's word positions fit in one 64-bit mask. The masks are looked up in a hash table with _SLOTS slots.
_SHORT_WORDS = 64
_SLOTS = 1 << 10


def _hashes_to_term_ids(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 64 - TERM_BITS).view(np.int64)


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


class OverlapIndex:
    """An index of the rarest words of the ``items`` that are eligible for non-verbatim matching."""

    def __init__(
        self, items: Passages, answers: Passages, idf: np.ndarray, rule: MatchRule
    ) -> None:
        self._items = items
        self._counts = np.diff(items.bounds)
        terms = _hashes_to_term_ids(items.hashes)
        counts = self._counts
        min_overlap = min(rule.copy_overlap, rule.paraphrase_overlap)
        grids = list(map(rule.grid, counts.tolist(), np.diff(answers.bounds).tolist()))
        self._step, self._reach = np.array(grids, np.int64).reshape(-1, 2).T.copy()
        self._least = np.maximum(np.ceil(min_overlap * counts - 1e-6), 1).astype(
            np.int64
        )
        self._needed = np.minimum(
            (_REQUIRED_FRACTION * counts).astype(np.int64) + 2, self._least
        )

        n_indexed = np.where(
            counts >= rule.excerpt_words, counts - self._least + self._needed, 0
        )
        item, rank = segment_indices(counts)
        indexed = np.lexsort((-idf[terms], item))[rank < n_indexed[item]]
        self._item, self._term = divmod(
            np.unique(item[indexed] << TERM_BITS | terms[indexed]), 1 << TERM_BITS
        )
        self._is_filed = np.bincount(self._term, minlength=1 << TERM_BITS) > 0

    def _hits(self, terms: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (items, positions) for occurrences of indexed words, sorted by item and position."""
        positions, bits = np.flatnonzero(self._is_filed[terms]), len(terms).bit_length()
        positions = positions[stable_argsort(terms[positions])]
        starts, ends = (
            np.searchsorted(terms[positions], self._term, side)
            for side in ("left", "right")
        )
        sizes = ends - starts
        for items in slice_by_size(
            np.bincount(self._item, sizes).astype(np.int64), _WORDS
        ):
            batch = slice(*np.searchsorted(self._item, [items.start, items.stop]))
            hits = (
                np.repeat(self._item[batch] << bits, sizes[batch])
                | positions[_concat_ranges(starts[batch], sizes[batch])]
            )
            hits.sort()
            yield hits >> bits, hits & (1 << bits) - 1

    def _regions(
        self, corpus: Passages, items: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the text, item and word offset of each candidate region with enough hits for its item."""
        last_hits = np.arange(len(items)) + self._needed[items] - 1
        width = (self._step + STRIDE + 2 * self._reach)[items]
        is_close = (items.take(last_hits, mode="clip") == items) & (
            positions.take(last_hits, mode="clip") - positions < width
        )
        runs = np.flatnonzero(is_close & (last_hits < len(items)))
        text = corpus.text_at(positions[runs])
        is_same_text = positions[last_hits[runs]] < corpus.bounds[text + 1]
        runs = runs[is_same_text]
        text = text[is_same_text]

        item = items[runs]
        text_start = corpus.bounds[text]
        step, radius = self._step[item], self._reach[item]
        starts = (
            np.maximum(positions[last_hits[runs]] - text_start - STRIDE - radius, 0)
            // step
        )
        ends = (
            np.minimum(positions[runs] + radius, corpus.bounds[text + 1] - 1)
            - text_start
        ) // step + 1
        # Runs of hits overlap, so skip the regions already covered by the previous run.
        previous = np.flatnonzero((item[1:] == item[:-1]) & (text[1:] == text[:-1]))
        starts[previous + 1] = np.maximum(starts[previous + 1], ends[previous])
        run, offset = segment_indices(np.maximum(ends - starts, 0))
        return text[run], item[run], (starts[run] + offset) * step[run]

    def _in_order(
        self,
        terms: np.ndarray,
        items: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> np.ndarray:
        """Return an upper bound on the LCS length between each span of ``terms`` and its short item."""
        unique_items, row = np.unique(items, return_inverse=True)
        item_idx, position = segment_indices(self._counts[unique_items])
        slots = item_idx * _SLOTS + (
            _hashes_to_term_ids(
                self._items.hashes[
                    self._items.bounds[unique_items][item_idx] + position
                ]
            )
            & _SLOTS - 1
        )
        mask_table = np.zeros(len(unique_items) * _SLOTS, np.uint64)
        np.bitwise_or.at(mask_table, slots, np.uint64(1) << position.view(np.uint64))

        offsets = np.arange(sizes.max())[:, None]
        column = ~np.zeros(len(items), np.uint64)
        masks = mask_table.take(
            row * _SLOTS + (terms.take(starts + offsets, mode="clip") & _SLOTS - 1)
        )
        masks[offsets >= sizes] = 0
        for matched in masks:
            matched &= column
            column = column + matched | column - matched
        return np.bitwise_count(~column)

    def _in_any_order(
        self,
        terms: np.ndarray,
        items: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> np.ndarray:
        """Return the size of the multiset intersection between each span of ``terms`` and its item."""
        prefixes = np.arange(len(items)) << TERM_BITS
        counts = self._counts[items]
        span_keys = np.repeat(prefixes, sizes) | terms[_concat_ranges(starts, sizes)]
        item_keys = np.repeat(prefixes, counts) | _hashes_to_term_ids(
            self._items.hashes[_concat_ranges(self._items.bounds[items], counts)]
        )
        keys, freqs = np.unique(
            np.concatenate([2 * span_keys, 2 * item_keys + 1]), return_counts=True
        )
        shared = np.flatnonzero(keys[:-1] ^ 1 == keys[1:])
        return np.bincount(
            keys[shared] >> TERM_BITS + 1,
            np.minimum(freqs[shared], freqs[shared + 1]),
            len(items),
        )

    def search(self, corpus: Passages) -> Iterator[list[int]]:
        """Yield [text, item, word offset in the text] for each region that meets the item's minimum overlap."""
        terms = _hashes_to_term_ids(corpus.hashes)
        for hits in self._hits(terms):
            text, item, offset = regions = np.array(self._regions(corpus, *hits))
            text_start = corpus.bounds[text]
            radius = self._reach[item]
            starts = text_start + np.maximum(offset - radius, 0)
            sizes = (
                np.minimum(
                    text_start + offset + self._step[item] + STRIDE + radius,
                    corpus.bounds[text + 1],
                )
                - starts
            )
            is_short = (self._counts[item] <= _SHORT_WORDS) & (
                radius <= 2 * _SHORT_WORDS
            )
            for count_overlap, is_selected in (self._in_order, is_short), (
                self._in_any_order,
                ~is_short,
            ):
                selected = np.flatnonzero(is_selected)
                for batch in (
                    selected[rows]
                    for rows in slice_by_size(
                        sizes[selected] + self._counts[item[selected]], _WORDS
                    )
                ):
                    meets_threshold = (
                        count_overlap(terms, item[batch], starts[batch], sizes[batch])
                        >= self._least[item[batch]]
                    )
                    yield from regions.T[batch[meets_threshold]].tolist()

"""Exact-match retrieval: locate word n-grams from a set of query texts in a corpus."""

from collections.abc import Iterator

import numpy as np

from patronage.llm.arrays import segment_indices
from patronage.llm.latent import Passages
from patronage.llm.postings import Postings

# The base is odd, so it is invertible modulo 2^64.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)


def _rolling_hashes(
    word_hashes: np.ndarray, lengths: list[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each length with the polynomial hashes of all n-grams of that length, computed from prefix sums."""
    prefix_sums = np.zeros(len(word_hashes) + 1, np.uint64)
    np.cumsum(
        word_hashes * np.full(len(word_hashes), _HASH_BASE, np.uint64).cumprod(),
        out=prefix_sums[1:],
    )
    inverse_powers = np.full(len(prefix_sums), _HASH_BASE_INVERSE, np.uint64).cumprod()
    for length in lengths:
        yield length, (prefix_sums[length:] - prefix_sums[:-length]) * inverse_powers[
            :-length
        ]


class ExcerptIndex:
    """An index of every n-gram of ``ngram_size`` words in ``queries``. Shorter texts are indexed whole."""

    def __init__(self, queries: Passages, ngram_size: int) -> None:
        self._queries = queries
        self._runs = {}
        word_counts = np.diff(queries.bounds)
        (text_idx, offsets), lengths = segment_indices(word_counts), np.minimum(
            word_counts, ngram_size
        )
        for length, hashes in _rolling_hashes(
            queries.hashes, np.unique(lengths[lengths > 0]).tolist()
        ):
            starts = np.flatnonzero(
                (lengths[text_idx] == length)
                & (offsets + length <= word_counts[text_idx])
            )
            self._runs[length] = Postings(hashes[starts], text_idx[starts], starts)

    def search(self, corpus: Passages) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all matches in batches of (starting word positions in the corpus, query text indices)."""
        for length, hashes in _rolling_hashes(corpus.hashes, list(self._runs)):
            for starts, query_starts in self._runs[length].find(hashes):
                is_match = starts + length <= corpus.bounds[corpus.text_at(starts) + 1]
                for offset in range(length):
                    is_match &= (
                        corpus.hashes[starts + offset]
                        == self._queries.hashes[query_starts + offset]
                    )
                yield starts[is_match], self._queries.text_at(query_starts[is_match])

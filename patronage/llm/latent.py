"""Latent semantic retrieval: find corpus passages that are similar to passages of the query texts.

A passage is a window of two consecutive strides of words, so passages overlap by 50%. Each is represented as a TF-IDF
vector over hashed words. Only query terms can contribute to a dot product with a query, so the latent space covers
just those terms, and all others only affect a passage's norm.

The latent vectors of the query passages are indexed by their rarest skip-grams (pairs of nearby words). A corpus
passage is scored only against the candidates that its own skip-grams retrieve, a few in every ten thousand vectors.
If a paraphrase retains half of a text's words, some of those words are at most two positions apart.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

from patronage.llm.arrays import (
    Batches,
    sizes_to_offsets,
    slice_by_size,
    segment_indices,
    stable_argsort,
    sum_over_tasks,
)
from patronage.llm.postings import Postings
from patronage.llm.words import Words, split_text_batches

STRIDE = 16
PASSAGE_WORDS = 2 * STRIDE

TERM_BITS = 18
# An extra term id outside the hash range, used to pad the last stride of a text.
_PADDING_TERM = 1 << TERM_BITS

# Terms beyond this limit share TF-IDF matrix columns, which bounds the size of the space for any set of queries.
MAX_COLUMNS = 1 << 14

# Word distances within a skip-gram, for queries and for the corpus. The corpus range is wider to allow for insertions.
_INDEX_GAPS = (1, 2)
_PROBE_GAPS = (1, 2, 3)

# Fraction of each query's skip-grams to index, rarest first.
INDEXED_FRACTION = 0.4

# Number of passages projected at a time, chosen to keep the working set in the CPU cache.
_TILE_SIZE = 128

# Encoded strides take four bytes per term and are decoded in batches of roughly this size.
_STRIDE_BYTES = 4 * STRIDE
_STRIDES_PER_BATCH = 1 << 13


@dataclass(frozen=True)
class Passages:
    """Tokenized texts: word ``hashes`` with offsets ``bounds``, and term ``strides`` with offsets ``stride_bounds``.

    If ``is_passage[p]``, strides p and p + 1 form a passage that starts at word ``start[p]`` of text ``text[p]``.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    strides: np.ndarray
    stride_bounds: np.ndarray
    text: np.ndarray
    start: np.ndarray
    is_passage: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Passages":
        words = Words.plain(texts)
        hashes = words.hashes()
        n_strides = np.maximum(-(-words.counts // STRIDE), 2)
        stride_offsets, (text_idx, stride_idx) = sizes_to_offsets(
            n_strides
        ), segment_indices(n_strides)
        terms = np.full(len(text_idx) * STRIDE, _PADDING_TERM, np.int32)
        shift = np.repeat(
            stride_offsets[:-1] * STRIDE - words.bounds[:-1], words.counts
        )
        terms[np.arange(len(hashes)) + shift] = hashes >> 64 - TERM_BITS
        is_passage = (stride_idx + 1 < n_strides[text_idx]) & (
            words.counts[text_idx] > 0
        )
        return cls(
            hashes,
            words.bounds,
            terms.reshape(-1, STRIDE),
            stride_offsets,
            text_idx,
            stride_idx * STRIDE,
            is_passage,
        )

    def terms(self, passages: np.ndarray) -> np.ndarray:
        return np.hstack([self.strides[passages], self.strides[passages + 1]])

    def words(self, text_idx: int) -> np.ndarray:
        return self.hashes[self.bounds[text_idx] : self.bounds[text_idx + 1]]

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def passage_from(
        self, text_idx: np.ndarray, word_offsets: np.ndarray
    ) -> np.ndarray:
        """Return the passage whose first stride contains each word offset, clamped to that text's passages."""
        first_stride = self.stride_bounds[text_idx]
        return np.clip(
            first_stride + word_offsets // STRIDE,
            first_stride,
            self.stride_bounds[text_idx + 1] - 2,
        )


def encode_strides(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with a binary ``strides`` column. Persist the result to tokenize once for multiple passes."""
    if "text" not in texts.columns:
        return texts

    def encode_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            passages = Passages.of(batch["text"])
            buffers = [
                None,
                pa.py_buffer(passages.stride_bounds * _STRIDE_BYTES),
                pa.py_buffer(passages.strides),
            ]
            strides = pa.Array.from_buffers(
                pa.large_binary(), len(batch), buffers
            ).cast(pa.binary())
            yield batch.append_column("strides", strides).drop_columns("text")

    return texts.mapInArrow(
        encode_batches,
        StructType([*texts.drop("text").schema, StructField("strides", BinaryType())]),
    )


def _unpack_strides(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Decode :func:`encode_strides` output in chunks, yielding (rows, strides, stride count per row)."""
    for batch in batches:
        sizes = pc.binary_length(batch["strides"]).to_numpy() // _STRIDE_BYTES
        for rows in slice_by_size(sizes, _STRIDES_PER_BATCH):
            terms = np.frombuffer(
                b"".join(batch["strides"][rows].to_pylist()), np.int32
            )
            yield batch[rows], terms.reshape(-1, STRIDE), sizes[rows]


def stride_counts(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Return the number of strides containing each term, and the total number of strides."""

    def count_partition(batches: Batches) -> Iterator[np.ndarray]:
        counts = np.zeros(_PADDING_TERM + 1, np.int64)
        n_strides = 0
        for _, strides, _ in _unpack_strides(batches):
            sorted_terms = np.sort(strides, axis=1)
            np.copyto(
                sorted_terms[:, 1:],
                _PADDING_TERM,
                where=sorted_terms[:, 1:] == sorted_terms[:, :-1],
            )
            np.add.at(counts, sorted_terms.ravel(), 1)
            n_strides += len(strides)
        counts[_PADDING_TERM] = n_strides
        yield counts

    input_df = texts.select("text") if "text" in texts.columns else texts
    counts = sum_over_tasks(
        encode_strides(input_df), count_partition, (_PADDING_TERM + 1,)
    )
    return counts[:_PADDING_TERM], int(counts[_PADDING_TERM])


def compute_idf(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Return each term's IDF based on :func:`stride_counts` (0 for padding), and the total number of strides."""
    counts, n_strides = stride_counts(texts)
    return (
        np.append(np.log((n_strides + 2) / (counts + 1)), 0).astype(np.float32),
        n_strides,
    )


def _weighted_sums(
    vectors: np.ndarray, indices: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Sum the vectors selected by each row of ``indices``, weighted by the corresponding ``weights``."""
    sums = np.empty((len(indices), 1, vectors.shape[1]), np.float32)
    for tile in (
        slice(start, start + _TILE_SIZE) for start in range(0, len(indices), _TILE_SIZE)
    ):
        np.matmul(
            weights[tile, None], vectors.take(indices[tile], axis=0), out=sums[tile]
        )
    return sums[:, 0]


class LatentSpace:
    """A latent space of the given rank over the query ``terms``.

    Fitted to the unit passage vectors of ``weighted_texts`` (text or strides, weight) using randomised SVD with power
    iterations (Halko, Martinsson and Tropp). Each task multiplies its passages locally, so they are never shuffled.
    """

    def __init__(
        self,
        terms: np.ndarray,
        idf: np.ndarray,
        n_strides: int,
        weighted_texts: DataFrame,
        rank: int,
        passes: int,
    ) -> None:
        self.is_unseen = idf > np.log((n_strides + 2) / 1.5)
        self.idf = idf
        self._weights = np.zeros_like(idf)
        self._column_of = np.zeros(len(idf), np.int32)
        self._weights[terms], n_columns = idf[terms], min(len(terms), MAX_COLUMNS)
        self._column_of[terms[np.argsort(idf[terms], kind="stable")]] = (
            np.arange(len(terms)) % n_columns
        )

        basis = np.random.default_rng(0).standard_normal(
            (n_columns, min(rank + 10, n_columns))
        )
        for _ in range(passes):
            basis = np.linalg.svd(
                self._gram_times(weighted_texts, basis.astype(np.float32)),
                full_matrices=False,
            ).U
        self._basis = basis[:, :rank].astype(np.float32)

    def _gram_times(self, weighted_texts: DataFrame, basis: np.ndarray) -> np.ndarray:
        """Compute A'WA @ basis, where A has one row per passage and W is the diagonal weight matrix."""

        def multiply_partition(batches: Batches) -> Iterator[np.ndarray]:
            total = np.zeros(basis.shape)
            for batch, strides, sizes in _unpack_strides(batches):
                weights = np.repeat(batch["weight"].to_numpy(), sizes)
                # No passage starts at a text's last stride.
                weights[sizes.cumsum() - 1] = 0
                active_columns, sums = self._products(strides, weights, basis)
                total[active_columns] += sums
            yield total

        return sum_over_tasks(
            encode_strides(weighted_texts), multiply_partition, basis.shape
        )

    def _products(
        self, terms: np.ndarray, weights: np.ndarray, basis: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the contribution of these strides' passages to A'WA @ basis, as (row indices, partial sums).

        A passage is the sum of two strides, so each stride is multiplied once and reused for both of its passages.
        """
        columns = self._column_of.take(terms)
        values = self._weights.take(terms)
        sq_norms = self.lengths(np.hstack([terms[:-1], terms[1:]])) ** 2
        scale = np.zeros(len(terms) - 1, np.float32)
        np.divide(weights[:-1], sq_norms, out=scale, where=sq_norms > 0)
        stride_vectors = _weighted_sums(basis, columns, values)
        passage_vectors = stride_vectors[:-1] + stride_vectors[1:]
        passage_vectors *= scale[:, None]
        stride_vectors[0], stride_vectors[-1] = passage_vectors[0], passage_vectors[-1]
        np.add(passage_vectors[:-1], passage_vectors[1:], out=stride_vectors[1:-1])

        # For the transposed product, pack each column's nonzero entries into rows of width STRIDE.
        nonzero = np.flatnonzero(values)
        nonzero = nonzero[stable_argsort(columns.take(nonzero))]
        counts = np.bincount(columns.take(nonzero))
        row_offsets = sizes_to_offsets(-(-counts // STRIDE))
        active_columns = np.flatnonzero(counts)
        slots = np.arange(len(nonzero)) + np.repeat(
            row_offsets[:-1] * STRIDE - sizes_to_offsets(counts)[:-1], counts
        )
        stride_idx, factors = (
            np.zeros((row_offsets[-1], STRIDE), dtype)
            for dtype in (np.int64, np.float32)
        )
        stride_idx.ravel()[slots], factors.ravel()[slots] = (
            nonzero // STRIDE,
            values.take(nonzero),
        )
        row_sums = _weighted_sums(stride_vectors, stride_idx, factors)
        sums = row_sums[row_offsets[active_columns]]
        for i in np.flatnonzero(counts[active_columns] > STRIDE):
            sums[i] = row_sums[
                row_offsets[active_columns[i]] : row_offsets[active_columns[i] + 1]
            ].sum(axis=0)
        return active_columns, sums

    def lengths(self, terms: np.ndarray) -> np.ndarray:
        """Return the L2 norm of each row's TF-IDF vector. A term's k-th occurrence adds 2k - 1 to its squared count."""
        sorted_terms = np.sort(terms, axis=1)
        is_repeat = np.zeros(terms.shape, bool)
        is_repeat[:, 1:] = sorted_terms[:, 1:] == sorted_terms[:, :-1]
        idf = self.idf.take(sorted_terms)
        repeats = np.flatnonzero(is_repeat)
        n_previous = repeats - np.maximum.accumulate(
            np.where(is_repeat.take(repeats - 1), 0, repeats - 1)
        )
        correction = np.bincount(
            repeats // terms.shape[1],
            2 * n_previous * idf.take(repeats) ** 2,
            len(terms),
        )
        return np.sqrt(np.einsum("ij,ij->i", idf, idf) + correction)

    def vectors(self, terms: np.ndarray) -> np.ndarray:
        """Project each row's unit TF-IDF vector into the latent space."""
        vectors = np.empty((len(terms), 1, self._basis.shape[1]), np.float32)
        for tile in (
            slice(start, start + _TILE_SIZE)
            for start in range(0, len(terms), _TILE_SIZE)
        ):
            weights = (
                self._weights[terms[tile]] / self.lengths(terms[tile])[:, None]
            ).astype(np.float32)
            vectors[tile] = weights[:, None] @ self._basis.take(
                self._column_of[terms[tile]], axis=0
            )
        return vectors[:, 0]


def _pair_keys(left_hashes: np.ndarray, right_hashes: np.ndarray) -> np.ndarray:
    return left_hashes * np.uint64(0x9E3779B97F4A7C15) + right_hashes


class LatentIndex:
    """An inverted index over the passages of ``queries`` with at least ``min_words`` words, each indexed separately."""

    def __init__(
        self, queries: Passages, space: LatentSpace, min_words: int = 2
    ) -> None:
        self._queries = queries
        self._space = space
        idf = space.idf
        self._row = queries.is_passage.cumsum() - 1
        terms = queries.terms(np.flatnonzero(queries.is_passage))
        self._vectors = space.vectors(terms)
        norms = np.concatenate(
            [
                space.lengths(chunk)
                for chunk in np.array_split(terms, len(terms) // 4096 + 1)
            ]
        )
        # Rescale so that an exact copy scores 1 regardless of projection loss. Queries with few or only common words
        # are boosted to the weight of an average stride, or the rest of a corpus passage would dominate the score.
        avg_stride_norm = np.sqrt((np.exp(-idf) - np.exp(-idf.max())) @ idf**2)
        coverage = norms / np.maximum(norms, avg_stride_norm)
        latent_sq_norms = (self._vectors**2).sum(axis=1)
        self._vectors /= np.maximum(latent_sq_norms * coverage, 1e-9)[:, None]
        self._lengths = norms * coverage
        self._postings = self._filed(min_words)

    def _filed(self, min_words: int) -> Postings:
        """Index each query's rarest skip-grams. Those with a word not in the corpus cannot match, so they rank last."""
        hashes = self._queries.hashes
        counts = np.diff(self._queries.bounds)
        space = self._space
        (text_idx, offset), rarity = (
            segment_indices(counts),
            np.where(space.is_unseen, -np.inf, space.idf)[hashes >> 64 - TERM_BITS],
        )
        n_remaining = np.where(counts >= min_words, counts, 0)[text_idx] - offset
        starts = [np.flatnonzero(n_remaining > gap) for gap in _INDEX_GAPS]
        left = np.concatenate(starts)
        right = np.concatenate([pos + gap for pos, gap in zip(starts, _INDEX_GAPS)])
        rarest_first = np.lexsort((-rarity[left] - rarity[right], text_idx[left]))
        pair_text_idx, rank = segment_indices(n_pairs := np.bincount(text_idx[left]))
        indexed = rarest_first[rank < INDEXED_FRACTION * n_pairs[pair_text_idx]]
        return Postings(
            _pair_keys(hashes[left[indexed]], hashes[right[indexed]]),
            text_idx[left[indexed]],
            left[indexed],
        )

    def _meetings(self, corpus: Passages) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of candidate (corpus passage, best-aligned query passage) pairs from skip-gram index hits."""
        queries = self._queries
        n_strides = len(self._queries.strides)
        keys = np.column_stack(
            [
                _pair_keys(corpus.hashes, np.roll(corpus.hashes, -gap))
                for gap in _PROBE_GAPS
            ]
        )
        for hits, query_pos in self._postings.find(keys.ravel()):
            corpus_pos, gap_idx = divmod(hits, len(_PROBE_GAPS))
            text_idx = corpus.text_at(corpus_pos)
            query_idx = queries.text_at(query_pos)
            text_offset = corpus_pos - corpus.bounds[text_idx]
            query_offset = query_pos - queries.bounds[query_idx]
            passages = corpus.passage_from(
                text_idx, np.stack([text_offset, text_offset - STRIDE])
            )
            aligned = queries.passage_from(
                query_idx,
                corpus.start[passages] + query_offset - text_offset + STRIDE // 2,
            )
            in_bounds = (
                corpus_pos + np.take(_PROBE_GAPS, gap_idx) < corpus.bounds[text_idx + 1]
            )
            candidates = np.sort(
                (passages * n_strides + aligned)[:, in_bounds], axis=None
            )
            candidates = candidates[np.diff(candidates, prepend=-1) > 0]
            yield from (
                divmod(chunk, n_strides)
                for chunk in np.array_split(
                    candidates, len(candidates) // (8 * _TILE_SIZE) + 1
                )
            )

    def _exact_cosines(
        self, terms: np.ndarray, query_passages: np.ndarray
    ) -> np.ndarray:
        query_tf = (
            terms[:, :, None] == self._queries.terms(query_passages)[:, None]
        ).sum(axis=2, dtype=np.uint8)
        dot_products = (query_tf * self._space.idf[terms] ** 2).sum(axis=1)
        return (
            dot_products
            / self._space.lengths(terms)
            / self._lengths[self._row[query_passages]]
        )

    def search(self, corpus: Passages, min_cosine: float) -> Iterator[tuple[int, int]]:
        """Yield (corpus passage, query text) pairs whose latent cosine similarity is at least ``min_cosine``.

        The latent space overweights common words, so pairs with an exact cosine below half the threshold are dropped.
        """
        for passages, query_passages in self._meetings(corpus):
            unique_passages, inverse = np.unique(passages, return_inverse=True)
            vectors = self._space.vectors(corpus.terms(unique_passages))
            is_similar = (
                np.einsum(
                    "ij,ij->i",
                    vectors[inverse],
                    self._vectors[self._row[query_passages]],
                )
                >= min_cosine
            )
            passages = passages[is_similar]
            query_passages = query_passages[is_similar]
            is_verified = (
                self._exact_cosines(corpus.terms(passages), query_passages)
                >= min_cosine / 2
            )
            yield from zip(
                passages[is_verified].tolist(),
                self._queries.text[query_passages[is_verified]].tolist(),
            )

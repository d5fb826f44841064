"""Near-duplicate detection by Hamming distance between SimHash fingerprints.

Texts are read once and never shuffled. Fingerprints are deduplicated first, then :mod:`~patronage.llm.pigeonhole` finds
edges between similar ones. Near-duplicate groups are the connected components of that graph.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.arrays import Batches, sizes_to_offsets, segment_indices
from patronage.llm.columns import sanitized_text
from patronage.llm.components import connected_components
from patronage.llm.pigeonhole import find_spanning_edges
from patronage.llm.rows import keyed_rows, row_key, exclude_rows_by_key
from patronage.llm.words import IS_SPACE, Words, split_text_batches
from patronage.operators.joins import join_skew_aware, join_sparse_lookup
from patronage.sources.scratch import materialize_as_table

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's XXH64 hash and the index of its source text."""
    words = Words.between_spaces(texts)
    normalized = words.data.copy()
    keep_mask = ~IS_SPACE.take(words.data)
    (
        normalized[words.starts + words.lengths],
        keep_mask[words.starts + words.lengths],
    ) = (ord(" "), True)
    joined = normalized[keep_mask].tobytes()
    starts = sizes_to_offsets(words.lengths + 1)

    text_idx, shingle_idx = segment_indices(
        np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    )
    first_word = words.bounds[text_idx] + shingle_idx
    ends = (
        starts[np.minimum(first_word + shingle_words, words.bounds[text_idx + 1])] - 1
    )
    shingles = (
        joined[start:end]
        for start, end in zip(memoryview(starts[first_word]), memoryview(ends))
    )
    return (
        np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(SEED)),
            np.uint64,
            len(text_idx),
        ),
        text_idx,
    )


def _fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    hashes, text_idx = _shingle_hashes(texts, shingle_words)
    octets = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
    bin_offsets = 256 * text_idx
    histograms = (
        np.bincount(bin_offsets + octet, minlength=256 * len(texts)).reshape(-1, 256)
        for octet in octets.T
    )
    bit_counts = np.hstack([histogram @ _BITS_OF_BYTE for histogram in histograms])
    is_set = 2 * bit_counts > np.bincount(text_idx, minlength=len(texts))[:, None]
    return np.packbits(is_set, axis=1, bitorder="little").view("<i8").ravel()


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return each row's ``doc_id``, ``row_key`` and SimHash ``fingerprint``, a signed 64-bit integer.

    Words are split on ASCII whitespace, with A-Z lowercased. A shingle is ``shingle_words`` consecutive words joined by
    spaces, or all words of a shorter text. Repeated shingles count each time. A bit is set if it is set in more than
    half of the shingle hashes, so ties give 0, and null, empty or blank text has fingerprint 0. Long texts are not
    truncated.
    """

    def fingerprint_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            simhashes = pa.array(_fingerprints(batch["text"], shingle_words))
            yield batch.drop_columns("text").append_column("fingerprint", simhashes)

    texts = docs.select(F.col("doc_id").cast("long"), row_key(), sanitized_text())
    return texts.mapInArrow(
        fingerprint_batches, texts.drop("text").schema.add("fingerprint", "long")
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return :func:`fingerprints` with each row's ``component_id`` and its group's canonical row key, ``first_row``.

    Rows are connected if their fingerprints are within Hamming distance ``max_distance``, and each group is a connected
    component. No matching pair is missed. ``component_id`` is the group's minimum ``doc_id``, or null if all its ids
    are null. Texts with no words are grouped like any others. Duplicate rows are preserved, and a shared id alone does
    not connect rows. Other columns are ignored, and empty input gives empty output.
    """
    rows = materialize_as_table(fingerprints(docs, shingle_words))
    sort_key = F.struct(F.isnull("doc_id").alias("lacks_id"), "doc_id", "row_key")
    distinct = materialize_as_table(
        rows.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    components = connected_components(
        find_spanning_edges(distinct.select("fingerprint"), max_distance)
    )

    joined = distinct.join(components, F.col("fingerprint") == F.col("node"), "left")
    roots = materialize_as_table(
        joined.selectExpr(
            "fingerprint", "first", "coalesce(parent, fingerprint) AS root"
        )
    )
    canonical_rows = materialize_as_table(
        roots.groupBy("root").agg(F.min("first").alias("first"))
    )
    groups = join_skew_aware(roots.drop("first"), canonical_rows, ["root"])
    return join_skew_aware(rows, groups, ["fingerprint"]).select(
        *rows.columns,
        F.col("first.doc_id").alias("component_id"),
        F.col("first.row_key").alias("first_row")
    )


def deduplicate_by_simhash(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep a single copy of the lowest-id row in each near-duplicate group, preserving all columns."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    is_canonical = (F.col("row_key") == F.col("first_row")).alias("is_first")
    keys = materialize_as_table(
        groups.groupBy("row_key", is_canonical)
        .count()
        .filter("NOT is_first OR count > 1")
    )
    unique_docs = exclude_rows_by_key(docs, keys)
    duplicate_canonical_keys = keys.filter("is_first")
    if duplicate_canonical_keys.isEmpty():
        return unique_docs
    duplicates = join_sparse_lookup(
        keyed_rows(docs), duplicate_canonical_keys, ["row_key"], "left_semi"
    )
    return unique_docs.union(duplicates.dropDuplicates(["row_key"]).select("row.*"))

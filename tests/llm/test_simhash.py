import random
from itertools import product

import numpy as np
import pytest
import xxhash

from patronage.llm import components, pigeonhole, queries, simhash
from patronage.sources.scratch import materialize_as_table
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    make_documents_df,
    sort_rows,
    lower_words,
    generate_text,
    collect_sorted_rows,
)


def reference_simhash(text):
    words = lower_words(text)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_component_labels(fingerprints, labels, max_distance=4):
    fingerprints = np.array(fingerprints).astype(np.uint64)
    labels = np.array(labels)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    while not np.array_equal(
        labels, next_labels := np.where(adjacency, labels, labels.max()).min(axis=1)
    ):
        labels = next_labels
    return labels.tolist()


def make_near_duplicates():
    rows = [
        (i, f"{generate_text(i % 7, 150)} {'extra ' * (i % 3)}{i % 20}")
        for i in range(140)
    ]
    return [*rows, (140, "  " + rows[0][1].replace(" ", "\n\t").replace("the", "THE"))]


def test_query_matches_brute_force(spark, tmp_path):
    rows = make_near_duplicates() + EDGE_CASE_DOCS
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    fingerprints = np.array([reference_simhash(text) for _, text in rows], np.uint64)
    null_sentinel = 2**63 - 1
    groups = reference_component_labels(
        fingerprints,
        [null_sentinel if doc_id is None else doc_id for doc_id, _ in rows],
    )
    assert len(set(groups)) < len(set(fingerprints)) - 20
    expected = [
        (doc_id, f"{fingerprint:016x}", None if group == null_sentinel else group)
        for (doc_id, _), fingerprint, group in zip(rows, fingerprints, groups)
    ]
    assert collect_sorted_rows(
        queries.simhash_groups(spark, str(tmp_path))
    ) == sort_rows(expected)


def test_thresholds_cover_hamming_distance_at_minimum_cost():
    costs = list(np.random.default_rng(0).exponential(size=(3, 6, 50)).cumsum(axis=1))
    for i, thresholds in enumerate(pigeonhole.allocate_thresholds(costs).T):
        valid_allocations = [
            allocation
            for allocation in product(range(6), repeat=3)
            if sum(allocation) == 5
        ]
        assert tuple(thresholds + 1) == min(
            valid_allocations,
            key=lambda allocation: sum(c[s, i] for c, s in zip(costs, allocation)),
        )


def test_groups_correlated_bits_together():
    rng = np.random.default_rng(0)
    bits = (
        np.tile(rng.random((2000, 4)) < 0.5, 16) ^ (rng.random((2000, 64)) < 0.1)
    ).astype(float)
    bit_groups = pigeonhole.group_bits(bits.T @ bits, len(bits), 4)
    assert sorted(map(sorted, bit_groups)) == [
        list(range(first_bit, 64, 4)) for first_bit in range(4)
    ]


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    duplicates = [(doc_id, generate_text(0, 50)) for doc_id in (9, 3, None, 3)] + [
        (3, generate_text(0, 50) + "\n")
    ]
    docs_df = make_documents_df(spark, duplicates + EDGE_CASE_DOCS)
    deduplicated_df = simhash.deduplicate_by_simhash(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected_ids = [3, 1001, 1004, 1005, 1006, None, 1008, 1009, 1009, -5, 2**62]
    assert collect_sorted_rows(deduplicated_df, "doc_id") == sort_rows(
        zip(expected_ids)
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.deduplicate_by_simhash(make_documents_df(spark, [])).count() == 0

import random
from collections import defaultdict

import numpy as np
import pytest

from patronage.llm import lines, queries
from patronage.llm.lines import LineShard, drop_shared_lines, index_lines
from patronage.llm.perfect_hash import PerfectHash
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    make_documents_df,
    sort_rows,
    get_physical_plan,
    generate_text,
    collect_sorted_rows,
    fetch_sql_rows,
)

EDGE_CASE_LINES = [
    "ten chars!",
    " TEN Chars!\r",
    "nine char",
    "é" * 9,
    "é" * 10,
    "É" * 10,
    " ten chars!",
    "",
    " " * 12,
]


def make_pages():
    rng = random.Random(0)
    line_pool = EDGE_CASE_LINES + [generate_text(i, 6) for i in range(300)]
    rows = [
        (
            i - 20,
            "\n".join(
                [*rng.choices(line_pool, k=i % 9), "All rights reserved"][: i % 11]
            ),
        )
        for i in range(200)
    ]
    rows += [(None, "only without an id")] * 2 + [
        (None, "with and without an id"),
        (2**62, "with and without an id"),
    ]
    return (
        rows
        + EDGE_CASE_DOCS
        + [
            (7000, "x" * 5000),
            (7001, "again and again\n" * 50_000),
            (7002, "again and again\n" * 3),
        ]
    )


def plain(rows, indexed_rows, min_documents=2):
    def normalize(line):
        return line.encode().strip().lower().decode()

    docs_by_line = defaultdict(list)
    for doc_id, text in indexed_rows:
        for line_key in {
            normalize(line)
            for line in (text or "").split("\n")
            if len(normalize(line)) >= 10
        }:
            docs_by_line[line_key].append((doc_id is None, doc_id or 0))
    for doc_id, text in rows:
        doc_key, doc_lines = (doc_id is None, doc_id or 0), (text or "").split("\n")
        retained_lines = [
            line
            for line in doc_lines
            if len(docs_by_line[normalize(line)]) < min_documents
            or min(docs_by_line[normalize(line)]) == doc_key
        ]
        yield doc_id, "\n".join(retained_lines), len(doc_lines), len(doc_lines) - len(
            retained_lines
        )


def test_hot_line_in_new_documents_is_probed_in_batches(spark, monkeypatch):
    monkeypatch.setattr(lines, "SHARD_LINES", 50)
    monkeypatch.setattr(lines, "BROADCAST_BYTES", -1)
    index = index_lines(make_documents_df(spark, [(0, "All rights reserved")]))
    new_docs_df = make_documents_df(
        spark, [(i, f"All rights reserved\n{i}") for i in range(1000)]
    )
    result_df = lines._drop_lines(
        new_docs_df, index, lambda counts, *_: (counts > 0) & (len(counts) < 100), ()
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        (i, str(i), 2, 1) for i in range(1000)
    )


def test_query_matches_sql_without_join_or_shuffle(spark, medium_dir):
    result_df = queries.deduplicated_lines(spark, medium_dir)
    assert "Join" not in get_physical_plan(
        result_df
    ) and "Exchange" not in get_physical_plan(result_df)
    assert collect_sorted_rows(result_df) == fetch_sql_rows(
        queries.DEDUPLICATED_LINES_SQL, medium_dir
    )


def random_keys(seed, n):
    return np.random.default_rng(seed).integers(0, 2**64, (n, 2), np.uint64)


@pytest.mark.parametrize("n", [0, 1, 2, 65, 100_000])
def test_hash_is_minimal_and_perfect_with_partial_key_collisions(n):
    keys = random_keys(0, n)
    keys[: n // 3, 0] = keys[n // 3 : n // 2, 1] = 0
    perfect_hash = PerfectHash.of(keys)
    assert (
        sorted(perfect_hash.slots(keys)) == list(range(n))
        and perfect_hash.sizes.sum() < 3.4 * n + 400
    )


def test_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.of(random_keys(0, 3).repeat(2, axis=0))


def test_shard_is_compact_with_exact_counts_and_zero_for_unknown_keys():
    keys = random_keys(0, 50_000)
    counts = np.append([2**40, 2], np.ones(49_998, np.int64))
    shard = LineShard.of(keys, counts, -np.arange(50_000) - 1)
    actual_counts, first_ids = shard.probe(keys)
    assert list(actual_counts) == list(counts) and list(first_ids[:2]) == [-1, -2]
    assert not shard.probe(random_keys(1, 50_000))[0].any()
    assert sum(array.nbytes for array in shard.arrays()) < 5 * len(keys)

import bisect
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from patronage.llm import packing, queries
from patronage.llm.tokenizing import tokenizer_file
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    make_documents_df,
    sort_rows,
    collect_sorted_rows,
)

PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids_crc32")


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.PACKING_TOKENIZER))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, piece_index, start, ids[start : start + capacity].tobytes()


def best_fit_decreasing(lengths, capacity):
    free_capacities = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_capacities, length)
        bisect.insort(
            free_capacities,
            (free_capacities.pop(index) if index < len(free_capacities) else capacity)
            - length,
        )
    return len(free_capacities)


def count_valid_sequences(assignments, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(assignments, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_packing_plan_matches_reference_token_ids(spark, small_dir):
    boundary_rows = [(7, "a " * 4095), (8, "a " * 4096)]
    rows = (
        collect_sorted_rows(queries.read_corpus(spark, small_dir), "doc_id", "text")
        + EDGE_CASE_DOCS
        + boundary_rows
    )
    plan = queries.packing_plan(make_documents_df(spark, rows)).collect()
    expected = [
        (*piece, len(ids) // 4, zlib.crc32(ids))
        for *piece, ids in expected_pieces(rows, 4096)
    ]
    assert sort_rows(row[: len(PIECE_COLUMNS)] for row in plan) == sort_rows(expected)
    assert (
        count_valid_sequences(plan, 4096)
        <= best_fit_decreasing([row.length for row in plan], 4096) + 1
    )


def test_assigns_pieces_by_best_fit_longest_first(spark):
    assigned_df = packing.assign_sequences(
        spark.createDataFrame([(n,) for n in (80, 70, 55, 29, 28)], "length int"), 100
    )
    sequence_by_length = dict(collect_sorted_rows(assigned_df, "length", "sequence_id"))
    assert (
        sequence_by_length[29] == sequence_by_length[70]
        and sequence_by_length[28] == sequence_by_length[55] != sequence_by_length[80]
    )


def test_packed_sequences_preserve_all_pieces(spark):
    sequences_df = packing.pack_sequences(
        make_documents_df(spark, EDGE_CASE_DOCS),
        tokenizer_file(queries.PACKING_TOKENIZER),
        1,
        512,
    )
    actual = [
        (
            entry.doc_id,
            entry.piece,
            entry.piece * 512,
            bytes(row.ids[4 * entry.offset : 4 * (entry.offset + entry.length)]),
        )
        for row in sequences_df.collect()
        for entry in row.pieces
    ]
    assert sort_rows(actual) == sort_rows(expected_pieces(EDGE_CASE_DOCS, 512))


@pytest.mark.parametrize("length", [None, 101])
def test_rejects_null_or_oversized_piece_length(spark, length):
    with pytest.raises(PySparkException, match="length from 1 to 100"):
        packing.assign_sequences(spark.createDataFrame([(length,)], "length int"), 100)


def test_empty_input_returns_no_pieces(spark):
    assert queries.packing_plan(make_documents_df(spark, [])).count() == 0

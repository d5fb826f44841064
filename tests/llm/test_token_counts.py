import random
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from patronage.llm import queries, tokenizing
from patronage.llm.token_counts import apply_edits, index_tokens
from patronage.llm.tokenizing import Encoder, tokenizer_file
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    make_documents_df,
    sort_rows,
    generate_text,
    collect_sorted_rows,
)

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
EDITS_SCHEMA = "doc_id long, edit_no int, start long, end long, replacement string"
FRAGMENTS = [
    *" \n\t.,'sA1é×😀\u00a0\u2003\u0301\x85\x1c",
    "  ",
    "word",
    "'ll",
    "<|endoftext|>",
]


@cache
def encoders(name):
    return Encoder(Path(tokenizer_file(name)).read_text()), Tokenizer.from_file(
        tokenizer_file(name)
    )


def reference_token_ids(name, text):
    return encoders(name)[1].encode(text or "", add_special_tokens=False).ids


def assert_matches_reference_encoding(name, texts):
    ids, offsets = (
        encoders(name)[0].encode(pa.array(["before", *texts], pa.string())[1:]).ids()
    )
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [reference_token_ids(name, text) for text in texts]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, max_examples=300, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), max_size=4
    )
)
def test_chunked_encoding_matches_full_text_encoding(name, texts):
    assert_matches_reference_encoding(name, texts)


def test_encoding_stays_correct_after_cache_eviction(monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMO_CHUNKS", 3000)
    encoders.cache_clear()
    for seed in range(6):
        assert_matches_reference_encoding(
            TOKENIZER_FILES[0],
            [generate_text(seed, 3000), generate_text(seed, 2000).upper()],
        )


def test_rejects_tokenizer_incompatible_with_chunking():
    tokenizer_json = Tokenizer.from_file(tokenizer_file(TOKENIZER_FILES[0])).to_str()
    with pytest.raises(ValueError, match="cannot be cut"):
        Encoder(
            tokenizer_json.replace(
                '"add_prefix_space":false', '"add_prefix_space":true'
            )
        )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_incremental_counts_on_stored_index_match_full_reencoding(
    spark, tmp_path, name
):
    rng, path = random.Random(0), tokenizer_file(name)
    rows = [(i, generate_text(i, rng.randrange(400))) for i in range(60)]
    index_df = index_tokens(make_documents_df(spark, rows + EDGE_CASE_DOCS), path)
    for version in range(2):
        edits = []
        for doc_id, text in rows:
            for edit_no in range(rng.randrange(25)):
                start = rng.randrange(len(text) + 1)
                end = start + rng.choice([0, 1, 3, 40, 900])
                replacement = rng.choice(
                    ["", generate_text(edit_no, 150), *rng.choices(FRAGMENTS, k=6)]
                )
                edits.append((doc_id, edit_no, start, end, replacement))
                text = text[:start] + replacement + text[end:]
            rows[doc_id] = (doc_id, text)
        index_df.write.parquet(f"{tmp_path}/{version}")
        index_df = apply_edits(
            spark.read.parquet(f"{tmp_path}/{version}"),
            spark.createDataFrame(edits, EDITS_SCHEMA),
            path,
        )
        expected = [
            (doc_id, text or "", len(reference_token_ids(name, text)))
            for doc_id, text in rows + EDGE_CASE_DOCS
        ]
        assert collect_sorted_rows(index_df, "doc_id", "text", "n_tokens") == sort_rows(
            expected
        )


def test_edit_to_long_document_reencodes_only_nearby_text(spark):
    path = tokenizer_file(TOKENIZER_FILES[0])
    text = generate_text(0, 50_000)
    edits_df = spark.createDataFrame([(1, 0, 100_000, 100_003, "new")], EDITS_SCHEMA)
    row = apply_edits(
        index_tokens(make_documents_df(spark, [(1, text)]), path), edits_df, path
    ).first()
    assert (
        row.tokens_before == len(reference_token_ids(TOKENIZER_FILES[0], text))
        and 0 < row.chars_encoded_again < 500
    )


def test_edge_case_edits_behave_as_documented(spark):
    path = tokenizer_file(TOKENIZER_FILES[0])
    edits = [
        (0, 0, None, 2, "x"),
        (1, 0, 1, None, "x"),
        (2, 0, 1, 2, None),
        (3, 0, -9, 99, "x"),
        (4, None, 2, 1, "x"),
    ]
    edits += [
        (5, 0, 0, 0, "y"),
        (5, 0, 0, 0, "x"),
        (5, 0, 0, 0, "x"),
        (None, 0, 0, 0, "x"),
        (99, 0, 0, 0, "x"),
    ]
    index_df = index_tokens(
        make_documents_df(spark, [(i, "abc") for i in [*range(6), None]]), path
    )
    edited_df = apply_edits(index_df, spark.createDataFrame(edits, EDITS_SCHEMA), path)
    assert collect_sorted_rows(edited_df, "doc_id", "text") == [
        *enumerate(["abc", "axbc", "ac", "x", "abxc", "yxabc"]),
        (None, "abc"),
    ]


def test_empty_input_returns_no_rows(spark):
    path = tokenizer_file(TOKENIZER_FILES[0])
    assert (
        apply_edits(
            index_tokens(make_documents_df(spark, []), path),
            spark.createDataFrame([], EDITS_SCHEMA),
            path,
        ).count()
        == 0
    )

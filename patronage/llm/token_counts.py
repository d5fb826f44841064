"""Incremental token counts that are updated after edits without re-encoding whole documents.

Each document has a segment tree whose leaves are runs of pre-tokens and whose nodes store character and token sums.
An edit locates the affected leaves using the character sums, including one character of context on each side because
a boundary depends on its adjacent characters. Only those leaves are re-encoded, and their ancestors' sums are updated.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.arrays import Batches, sizes_to_offsets, segment_indices
from patronage.llm.columns import sanitized_text
from patronage.llm.tokenizing import Encoder, shared_encoder
from patronage.llm.words import BATCH_BYTES, split_text_batches
from patronage.operators.joins import join_sparse_lookup
from patronage.sources.scratch import materialize_as_table

LEAF_CHUNKS = 32

EDITS_TYPE = "array<struct<start: bigint, end: bigint, replacement: string>>"
_INDEX_ARROW_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "char_sums": pa.list_(pa.int32()),
        "token_sums": pa.list_(pa.int32()),
        "n_tokens": pa.int64(),
        "tokens_before": pa.int64(),
        "chars_encoded_again": pa.int64(),
    }
)
_INDEX_SCHEMA = (
    "doc_id long, text string, char_sums array<int>, token_sums array<int>, "
    "n_tokens long, tokens_before long, chars_encoded_again long"
)

# Character counts and token counts of consecutive leaves.
Leaves = tuple[list[int], list[int]]


@dataclass
class SegmentTree:
    """Array-backed tree: node 1 is the root, node n has children 2n and 2n + 1, and leaves fill the second half."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(cls, leaves: Leaves) -> "SegmentTree":
        width = 1 << max(len(leaves[0]) - 1, 0).bit_length()
        tree = cls(
            *([0] * width + values + [0] * (width - len(values)) for values in leaves)
        )
        tree._sum_above(width, 2 * width - 1)
        return tree

    def leaf_at(self, position: int) -> tuple[int, int]:
        """Return the node index and start offset of the leaf containing ``position``, clamped to the text."""
        position = max(0, min(position, self.chars[1] - 1))
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node]:
                start, node = start + self.chars[node], node + 1
        return node, start

    def replace(self, first: int, last: int, leaves: Leaves) -> None:
        """Replace nodes ``first`` through ``last`` with new leaves, rebuilding the tree if they do not fit."""
        n_slots = last - first + 1
        if len(leaves[0]) > n_slots + 1:
            width = len(self.chars) // 2
            spliced = [
                old[width:first] + new + old[last + 1 :]
                for old, new in zip((self.chars, self.tokens), leaves)
            ]
            non_empty = [
                [value for value, chars in zip(values, spliced[0]) if chars]
                for values in spliced
            ]
            rebuilt = SegmentTree.over((non_empty[0], non_empty[1]))
            self.chars, self.tokens = rebuilt.chars, rebuilt.tokens
            return
        for sums, values in zip((self.chars, self.tokens), leaves):
            # Merge a single overflow leaf into the previous leaf.
            merged = [*values[: n_slots - 1], sum(values[n_slots - 1 :])]
            sums[first : last + 1] = merged + [0] * (n_slots - len(merged))
        self._sum_above(first, last)

    def _sum_above(self, first: int, last: int) -> None:
        while first > 1:
            first, last = first // 2, last // 2
            for node in range(first, last + 1):
                self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
                self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]


def _build_leaves(encoder: Encoder, texts: pa.Array) -> list[Leaves]:
    encoded = encoder.encode(texts)
    n_leaves = -(-np.diff(encoded.bounds) // LEAF_CHUNKS)
    text_idx, leaf_idx = segment_indices(n_leaves)
    leaf_offsets = np.append(
        encoded.bounds[text_idx] + leaf_idx * LEAF_CHUNKS, encoded.bounds[-1]
    )
    chars = np.diff(sizes_to_offsets(encoded.chunk_chars())[leaf_offsets]).tolist()
    tokens = np.diff(sizes_to_offsets(encoded.chunk_tokens())[leaf_offsets]).tolist()
    return [
        (chars[start:end], tokens[start:end])
        for start, end in pairwise(sizes_to_offsets(n_leaves).tolist())
    ]


@dataclass
class _Document:
    text: str
    tree: SegmentTree
    edits: list[dict]
    chars_encoded_again: int = 0

    def edit(
        self, start: int, end: int | None, replacement: str | None
    ) -> tuple[int, int, str]:
        """Apply an edit to the text. Return the first and last stale leaves and the updated text of that range."""
        start = max(0, min(start, len(self.text)))
        end = max(start, min(end or 0, len(self.text)))
        first, region_start = self.tree.leaf_at(start - 1)
        last, last_start = self.tree.leaf_at(end)
        region_end = last_start + self.tree.chars[last]
        region = (
            self.text[region_start:start]
            + (replacement or "")
            + self.text[end:region_end]
        )
        self.text = self.text[:region_start] + region + self.text[region_end:]
        self.chars_encoded_again += len(region)
        return first, last, region


def _apply_edits_in_rounds(encoder: Encoder, documents: Sequence[_Document]) -> None:
    """Apply one edit per document in each round, so that the changed regions are encoded as a batch."""
    for edit_idx in count():
        documents = [
            document for document in documents if edit_idx < len(document.edits)
        ]
        if not documents:
            return
        stale_regions = [
            document.edit(**document.edits[edit_idx]) for document in documents
        ]
        new_leaves = _build_leaves(
            encoder, pa.array([region for _, _, region in stale_regions], pa.string())
        )
        for document, (first, last, _), leaves in zip(
            documents, stale_regions, new_leaves
        ):
            document.tree.replace(first, last, leaves)


def _update_index(
    docs: DataFrame, tokenizer_path: str, edits: Column, has_trees: bool
) -> DataFrame:
    get_encoder = shared_encoder(docs.sparkSession, tokenizer_path)

    def update_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, 2 * BATCH_BYTES):
            if has_trees:
                trees = list(
                    map(
                        SegmentTree,
                        batch["char_sums"].to_pylist(),
                        batch["token_sums"].to_pylist(),
                    )
                )
            else:
                trees = list(
                    map(SegmentTree.over, _build_leaves(get_encoder(), batch["text"]))
                )
            tokens_before = [tree.tokens[1] for tree in trees]
            documents = list(
                map(
                    _Document,
                    batch["text"].to_pylist(),
                    trees,
                    batch["edits"].to_pylist(),
                )
            )
            _apply_edits_in_rounds(get_encoder(), documents)
            columns = {
                "doc_id": batch["doc_id"],
                "text": [document.text for document in documents],
                "char_sums": [tree.chars for tree in trees],
                "token_sums": [tree.tokens for tree in trees],
                "n_tokens": [tree.tokens[1] for tree in trees],
                "tokens_before": tokens_before,
                "chars_encoded_again": [
                    document.chars_encoded_again for document in documents
                ],
            }
            yield pa.record_batch(columns, _INDEX_ARROW_SCHEMA)

    valid_edits = F.filter(
        F.coalesce(edits.cast(EDITS_TYPE), F.array()),
        lambda edit: edit["start"].isNotNull(),
    )
    tree_cols = ["char_sums", "token_sums"] if has_trees else []
    input_df = docs.select(
        F.col("doc_id").cast("long"),
        sanitized_text(),
        valid_edits.alias("edits"),
        *tree_cols
    )
    return input_df.mapInArrow(update_batches, _INDEX_SCHEMA)


def index_tokens(
    docs: DataFrame, tokenizer_path: str, edits_col: str | None = None
) -> DataFrame:
    """Build an editable index of ``doc_id``, ``text``, segment tree (``char_sums``, ``token_sums``) and ``n_tokens``.

    If ``edits_col`` is given, its edits are applied in the same pass, as in :func:`apply_edits`. Null text is treated
    as empty and has 0 tokens. Counts are exact and texts are never truncated. Rows are processed independently without
    a shuffle: null ids and duplicate rows are preserved, other columns are ignored, and empty input gives empty output.
    """
    return _update_index(
        docs,
        tokenizer_path,
        F.col(edits_col) if edits_col else F.lit(None),
        has_trees=False,
    )


def apply_edits(index: DataFrame, edits: DataFrame, tokenizer_path: str) -> DataFrame:
    """Apply ``edits`` (doc_id, edit_no, start, end, replacement) and return the updated index, including
    ``tokens_before`` and ``chars_encoded_again``. The tokenizer must be the one used to build the index.

    A document's edits are deduplicated and applied by ascending ``edit_no``, with ties broken by the other columns.
    Each replaces the code points in ``[start, end)`` of the previous edit's result. Positions are clamped to the text.
    A null start or id skips the edit, an end that is null or not after start inserts, and a null replacement deletes.

    Only edited documents are shuffled, and only if the edits are too large to broadcast.
    """
    edit = F.struct("start", "end", "replacement").alias("edit")
    sorted_edits = F.sort_array(F.collect_set(F.struct("edit_no", edit)))["edit"]
    edits_by_doc = (
        edits.filter(F.isnotnull("doc_id"))
        .groupBy("doc_id")
        .agg(sorted_edits.alias("edits"))
    )
    trees = index.select("doc_id", "text", "char_sums", "token_sums")
    joined = join_sparse_lookup(
        trees, materialize_as_table(edits_by_doc), ["doc_id"], "left", wide=True
    )
    return _update_index(joined, tokenizer_path, F.col("edits"), has_trees=True)

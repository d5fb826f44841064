"""Pack tokenised documents into fixed-capacity sequences using bulk-synchronous best-fit bin packing.

Each pass range-sorts the pending pieces together with the gaps (the free space in open sequences) by descending size.
A sweep in that order pairs them as in bracket matching: each piece takes the nearest preceding free gap, which is the
smallest that fits it, and pieces competing for a gap are resolved by rank. The nesting depth is a prefix sum, so each
slice can be swept independently given its starting depth, and pieces are matched to gaps by depth. The gaps are then
updated for the next pass. New sequences are opened only when a lower bound shows that they are required.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.llm.arrays import Batches, sizes_to_offsets, segment_indices
from patronage.llm.columns import fields_except, sanitized_text
from patronage.llm.encodings import to_binary_array
from patronage.llm.runs import SortedRuns
from patronage.llm.tokenizing import shared_encoder
from patronage.llm.words import BATCH_BYTES, split_text_batches
from patronage.sources.scratch import materialize_as_table

CAPACITY = 4096

_SWEEP_SCHEMA = (
    "size long, is_piece boolean, slice int, first long, depth_before long, takes long"
)


def split_documents(
    docs: DataFrame, tokenizer_path: str, eos_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenise documents and split them into pieces of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, the ``piece`` index, its ``start`` in the document, ``length`` and ``ids``.
    Each document's token ids are followed by ``eos_id`` and stored in ``ids`` as little-endian uint32 values. Only
    documents that exceed the capacity are split, into full pieces and a remainder. A null or empty text yields one
    piece containing only the EOS id. Every row produces its own pieces, including duplicates and rows with a null id.
    Other columns are ignored, and empty input produces empty output.
    """
    encoder = shared_encoder(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, 2 * BATCH_BYTES):
            ids, offsets = encoder().encode(batch["text"]).ids()
            ids = np.insert(ids, offsets[1:], eos_id)
            sizes = np.diff(offsets) + 1
            doc, piece = segment_indices(-(-sizes // capacity))
            lengths = np.minimum(sizes[doc] - piece * capacity, capacity)
            binary_ids = to_binary_array(ids, sizes_to_offsets(lengths))
            columns = [
                batch["doc_id"].take(doc),
                piece.astype(np.int32),
                piece * capacity,
                lengths,
                binary_ids,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "piece", "start", "length", "ids"]
            )

    texts = docs.select(F.col("doc_id").cast("long"), sanitized_text())
    return texts.mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _min_new_sequences(pieces: pd.Series, gaps: pd.Series, capacity: int) -> int:
    """Return a lower bound on the number of new sequences needed. Both series are counts indexed by descending size.

    For each size, the pieces at least that large must fit into gaps at least that large, both by total tokens and by
    piece count.
    """
    sizes = pieces.index.to_numpy()
    gap_sizes = gaps.index.to_numpy()
    gap_counts = gaps.to_numpy()
    free_tokens = np.append(0, np.cumsum(gap_sizes * gap_counts))[
        np.searchsorted(-gap_sizes, -sizes, "right")
    ]
    free_slots = np.array([gap_counts @ (gap_sizes // size) for size in sizes])
    token_bound = -((free_tokens - np.cumsum(sizes * pieces.to_numpy())) // capacity)
    count_bound = -((free_slots - np.cumsum(pieces.to_numpy())) // (capacity // sizes))
    return int(max(0, token_bound.max(), count_bound.max()))


class _SweepPlan:
    """The global state that lets the slices of a pass be swept independently, computed from their run sizes.

    There are at most two runs per size plus one per slice, regardless of the number of pieces.
    """

    def __init__(self, runs: pd.DataFrame, capacity: int) -> None:
        runs = runs.sort_values("first")
        subsets = runs[runs["is_piece"]], runs[~runs["is_piece"]]
        pieces, gaps = (
            subset.groupby("size")["run_size"].sum().iloc[::-1] for subset in subsets
        )
        self.shortest = int(pieces.index[-1])
        self.n_new = _min_new_sequences(pieces, gaps, capacity)

        # A gap large enough for any piece gets as many slots as are guaranteed to fit, given how many of the longer
        # pieces go to smaller gaps.
        slots_per_gap = {}
        n_allocated = 0
        cum_pieces = np.cumsum(pieces.to_numpy())
        for size, count in [
            *gaps[gaps.index >= pieces.index[0]].iloc[::-1].items(),
            (capacity, self.n_new),
        ]:
            longest = pieces.index[
                min(
                    np.searchsorted(cum_pieces, n_allocated, "right"),
                    len(cum_pieces) - 1,
                )
            ]
            slots_needed = -((n_allocated - cum_pieces[-1]) // max(count, 1))
            slots_per_gap[size] = int(max(1, min(size // longest, slots_needed)))
            n_allocated += slots_per_gap[size] * count
        self.new_takes = slots_per_gap[capacity]

        runs["takes"] = (
            runs["size"]
            .map(slots_per_gap)
            .fillna(1)
            .where(~runs["is_piece"], -1)
            .astype("int64")
        )
        depth_delta = runs["takes"] * runs["run_size"]
        runs["depth_before"] = depth_delta.cumsum() - depth_delta
        self.runs = runs[
            ["size", "is_piece", "slice", "first", "depth_before", "takes"]
        ]

    def new_sequence(self, depth: Column, n_opened: int) -> Column:
        """Return the new sequence id, if any, for a piece that matched no gap. Such pieces have depths 0, -1, -2..."""
        return F.when(
            -depth < self.n_new * self.new_takes,
            n_opened + F.floor(-depth / self.new_takes),
        )


def _run_packing_pass(
    state: DataFrame, n_opened: int, capacity: int
) -> tuple[DataFrame, _SweepPlan]:
    """Run one pass. Return the pieces of ``state`` with their assigned ``sequence_id`` (or null), and the plan."""
    keyed = state.withColumns(
        {"is_piece": F.isnotnull("piece"), "shortness": -F.col("size")}
    )
    ordered = SortedRuns(
        keyed,
        ["shortness", "is_piece"],
        ["sequence_id", F.xxhash64(F.to_json("piece"))],
    )
    runs = ordered.runs.selectExpr(
        "-group.shortness AS size", "group.is_piece", "slice", "first", "run_size"
    )
    sweep = _SweepPlan(runs.toArrow().to_pandas(), capacity)

    plan = state.sparkSession.createDataFrame(
        pa.Table.from_pandas(sweep.runs, preserve_index=False), _SWEEP_SCHEMA
    )
    plan = plan.selectExpr(
        "struct(-size AS shortness, is_piece) AS group",
        "slice",
        "first",
        "depth_before",
        "takes",
    )
    depth = F.col("depth_before") + F.col("place") * F.col("takes")
    depths = F.when(F.col("is_piece"), F.array(depth)).otherwise(
        F.sequence(depth + 1, depth + F.col("takes"))
    )
    exploded = ordered.attach(F.broadcast(plan)).select(
        *state.columns, "position", F.explode(depths).alias("depth")
    )

    # Gaps and pieces alternate at each depth, at most once per size, so the window partitions stay small.
    gap = F.lag("sequence_id").over(Window.partitionBy("depth").orderBy("position"))
    matched = exploded.withColumn(
        "sequence_id", F.coalesce(gap, sweep.new_sequence(F.col("depth"), n_opened))
    )
    return matched.where(F.isnotnull("piece")).select(*state.columns), sweep


def assign_sequences(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset`` within the sequence, replacing any columns with those names.

    Offsets are contiguous from 0. Every column is shuffled in each pass, so keep the input narrow. Ties on ``length``
    are broken by a hash of the row, and duplicate rows are each assigned a position. Empty input produces empty
    output. Raises an error if a length is null or not between 1 and the capacity.
    """
    passthrough_cols = fields_except("piece", pieces.columns, "sequence_id", "offset")
    length_error = F.raise_error(
        F.lit(f"every piece needs a length from 1 to {capacity}")
    )
    size = F.when(
        F.col("length").between(1, capacity), F.col("length").cast("long")
    ).otherwise(length_error)
    state = materialize_as_table(
        pieces.select(
            size.alias("size"),
            F.struct("*").alias("piece"),
            F.lit(None).cast("long").alias("sequence_id"),
        )
    )

    # Each state row is a pending piece (null sequence_id), a gap (null piece) or a newly assigned piece.
    is_pending = F.isnull("sequence_id")
    is_gap = F.isnull("piece")
    history, n_opened = [state], 0
    while not state.where(is_pending).isEmpty():
        matched, sweep = _run_packing_pass(
            state.where(is_pending | is_gap), n_opened, capacity
        )
        deltas = matched.where(~is_pending).selectExpr("sequence_id", "-size AS size")
        deltas = deltas.unionByName(state.where(is_gap).select("sequence_id", "size"))
        free_space = F.sum("size") + F.when(
            F.col("sequence_id") >= n_opened, capacity
        ).otherwise(0)
        gaps = (
            deltas.groupBy("sequence_id")
            .agg(free_space.alias("size"))
            .where(F.col("size") >= sweep.shortest)
        )
        state = materialize_as_table(
            matched.unionByName(gaps, allowMissingColumns=True)
        )
        history.append(state)
        n_opened += sweep.n_new

    assigned = reduce(DataFrame.union, history).where(~is_pending & ~is_gap)
    sequence_window = Window.partitionBy("sequence_id").orderBy(
        F.desc("size"), F.xxhash64(F.to_json("piece"))
    )
    end_offset = F.sum("size").over(
        sequence_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return assigned.select(
        *passthrough_cols, "sequence_id", (end_offset - F.col("size")).alias("offset")
    )


def pack_sequences(
    docs: DataFrame, tokenizer_path: str, eos_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Return one training row per ``sequence_id``, with its ``pieces`` (doc_id, piece, offset, length) and ``ids``.

    Documents are split by :func:`split_documents`. Token ids are excluded from the packing passes and joined back
    afterwards.
    """
    pieces = split_documents(docs, tokenizer_path, eos_id, capacity)
    pieces = materialize_as_table(
        pieces.withColumn("key", F.monotonically_increasing_id())
    )
    assigned = assign_sequences(pieces.select("key", "length"), capacity).drop("length")
    piece = F.struct(
        "offset", F.struct("doc_id", "piece", "offset", "length").alias("piece"), "ids"
    )
    packed = (
        pieces.join(assigned, "key")
        .groupBy("sequence_id")
        .agg(F.sort_array(F.collect_list(piece)).alias("parts"))
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return packed.select(
        "sequence_id", F.col("parts.piece").alias("pieces"), ids.alias("ids")
    )

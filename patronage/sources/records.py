"""Parallel reader for large CSV files whose quoted fields may contain line breaks.

Whether a line starts inside quotes depends on all preceding lines, so Spark reads such a file in a single task.
This module summarizes each file block for both possible initial quote states, then resolves the actual state with a
window over the small summary table. A record belongs to the block in which it starts, so only the continuation lines of
records that cross a block boundary are shuffled. Each block then assembles and numbers its own records.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.operators.joins import fits_broadcast, join_lookup
from patronage.sources.scratch import materialize

Batches = Iterable[pa.RecordBatch]

SPLITS_CHANGED_MESSAGE = (
    "the files or their splits changed after they were counted; see with_fixed_splits"
)

# Matches a line that ends inside quotes. Only a leading quote opens a field; embedded quotes are escaped by doubling.
_QUOTED = r'"(?:[^"]++|"")*+'
_UNCLOSED_QUOTE = rf'\A(?:(?:{_QUOTED}"|(?!"))[^,]*+,)*+{_QUOTED}\z'

# Each array is indexed by the block's initial quote state: 0 for outside quotes, 1 for inside.
_BLOCK_SUMMARY_SCHEMA = """block long, file string, start long, first long, last long, ends_inside array<boolean>,
n_records array<long>, n_foreign array<long>"""

_FILE_WINDOW = "PARTITION BY file ORDER BY start"
_PRECEDING_BLOCKS_WINDOW = (
    f"{_FILE_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)


def _group_by_block(batches: Batches) -> Iterator[Batches]:
    """Split Arrow batches at block boundaries and group the slices by block."""

    def split_batches() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            boundaries = np.flatnonzero(np.diff(batch["block"].to_numpy())) + 1
            yield from (
                batch[start:end]
                for start, end in pairwise([0, *boundaries.tolist(), len(batch)])
            )

    return (
        block_batches
        for _, block_batches in groupby(
            split_batches(), lambda batch: batch["block"][0].as_py()
        )
    )


def _compute_quote_states(lines: pa.RecordBatch, starts_in_quotes: bool) -> np.ndarray:
    """Return whether a quote is open before each line and after the last one.

    Each line preserves the state, toggles it, or resets it to a fixed value, so only toggles since the last reset
    matter.
    """
    opens_quote = np.asarray(lines["opens"])
    stays_quoted = np.asarray(lines["stays"])
    toggle_parity = np.logical_xor.accumulate(
        np.append(False, opens_quote & ~stays_quoted)
    )
    last_reset = np.maximum.accumulate(
        np.arange(len(toggle_parity)) * np.append(True, opens_quote == stays_quoted)
    )
    return (np.append(starts_in_quotes, opens_quote) ^ toggle_parity)[
        last_reset
    ] ^ toggle_parity


def _summarize_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield each block's final quote state, record count and number of lines continuing an earlier block's record."""
    for block_batches in _group_by_block(batches):
        summary = {
            "ends_inside": [False, True],
            "n_records": [0, 0],
            "n_foreign": [0, 0],
        }
        n_lines = 0
        for lines in block_batches:
            for initial_state in range(2):
                in_quotes = _compute_quote_states(
                    lines, summary["ends_inside"][initial_state]
                )
                record_starts = np.flatnonzero(~in_quotes[:-1])
                summary["ends_inside"][initial_state] = bool(in_quotes[-1])
                summary["n_records"][initial_state] += int(
                    np.asarray(lines["counts"])[record_starts].sum()
                )
                if summary["n_foreign"][initial_state] == n_lines:
                    summary["n_foreign"][initial_state] += int(
                        record_starts.min(initial=len(lines))
                    )
            n_lines += len(lines)
        *source, last = (
            lines[name][-1].as_py() for name in ("block", "file", "start", "position")
        )
        location = dict(
            zip(
                ["block", "file", "start", "first", "last"],
                [*source, last - n_lines + 1, last],
                strict=True,
            )
        )
        yield pa.RecordBatch.from_pylist([location | summary])


def _align_batches_to_records(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Rebatch lines so that every batch ends on a record boundary."""
    buffered = []
    for lines in batches:
        last_boundary = int(
            np.flatnonzero(~_compute_quote_states(lines, bool(buffered))).max(initial=0)
        )
        if last_boundary:
            yield from pa.Table.from_batches(
                [*buffered, lines[:last_boundary]]
            ).combine_chunks().to_batches()
            buffered = []
        if last_boundary < len(lines):
            buffered.append(lines[last_boundary:])


def _assemble_records(batches: Batches, record_end: bytes) -> Iterator[pa.RecordBatch]:
    for block_batches in _group_by_block(batches):
        n_emitted = 0
        for lines in _align_batches_to_records(block_batches):
            boundaries = np.flatnonzero(~_compute_quote_states(lines, False)).astype(
                np.int32
            )
            record_lines = pa.ListArray.from_arrays(
                boundaries, lines["line"].cast(pa.binary())
            )
            records = pc.binary_join(record_lines, record_end).filter(
                lines["counts"].take(boundaries[:-1])
            )
            row_numbers = (
                lines["first_row"][0].as_py() + n_emitted + np.arange(len(records))
            )
            yield pa.record_batch({"row_no": row_numbers, "record": records})
            n_emitted += len(records)


def _resolve_block_boundaries(summaries: DataFrame) -> DataFrame:
    """Resolve each block's initial quote state as in :func:`_compute_quote_states` and select the matching summary.

    A block's lines before ``own_from`` are a continuation of the line at position ``continues``.
    """
    toggle_parity = f"count_if(ends_inside[0] AND NOT ends_inside[1]) OVER ({_PRECEDING_BLOCKS_WINDOW}) % 2 = 1"
    reset_state = "IF(ends_inside[0] = ends_inside[1], ends_inside[0] != flips, NULL)"
    initial_state = f"int(coalesce(last({reset_state}, true) OVER ({_PRECEDING_BLOCKS_WINDOW}), false) != flips)"
    return (
        summaries.selectExpr("*", f"{toggle_parity} AS flips")
        .selectExpr("*", f"{initial_state} AS held")
        .selectExpr("*", "n_records[held] AS n", "first + n_foreign[held] AS own_from")
        .selectExpr(
            *["block", "file", "first", "last", "own_from", "n"],
            f"coalesce(sum(n) OVER ({_PRECEDING_BLOCKS_WINDOW}), 0) AS n_before",
            f"last(IF(own_from <= last, last, NULL), true) OVER ({_PRECEDING_BLOCKS_WINDOW}) AS continues",
            f"ends_inside[held] AND lead(start) OVER ({_FILE_WINDOW}) IS NULL AS is_unclosed",
        )
    )


class SplitRecords:
    """Reads CSV records from a text scan delimited by ``record_end``. The constructor runs one scan to count them.

    A line that matches ``skip_pattern`` at the start of a record is skipped. An unclosed quote raises ``ValueError``.
    All scans must use the same file splits, so stay inside ``with_fixed_splits`` until the records have been consumed.
    """

    def __init__(self, text_df: DataFrame, record_end: str, skip_pattern: str) -> None:
        self._record_end = record_end
        self._skipped = skip_pattern
        self._lines = text_df.selectExpr(
            "xxhash64(_metadata.file_path, _metadata.file_block_start) AS block",
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS start",
            "monotonically_increasing_id() AS position",
            "value AS line",
        )
        flags_df = self._lines.select(
            "block", "file", "start", "position", *self._line_flags()
        )
        self._blocks = materialize(
            _resolve_block_boundaries(
                flags_df.mapInArrow(_summarize_blocks, _BLOCK_SUMMARY_SCHEMA)
            )
        )
        if unclosed_block := self._blocks.filter("is_unclosed").first():
            raise ValueError(f"a quote is never closed in {unclosed_block.file}")

    def _line_flags(self) -> list[Column]:
        line, quote = F.col("line"), F.lit('"')
        return [
            (line.contains(quote) & line.rlike(_UNCLOSED_QUOTE)).alias("opens"),
            (
                ~line.contains(quote) | F.concat(quote, line).rlike(_UNCLOSED_QUOTE)
            ).alias("stays"),
            (~line.rlike(self._skipped)).alias("counts"),
        ]

    def sizes(self) -> DataFrame:
        """Return the record count ``n`` for each ``file``."""
        return self._blocks.groupBy("file").agg(F.sum("n").alias("n"))

    def _rests(self) -> DataFrame:
        """Return the record continuation (``rest``) for the ``last`` line of each block that ends inside quotes."""
        continuation_blocks = self._blocks.filter("own_from > first").select(
            "block", "own_from", "continues"
        )
        lines = self._lines.limit(0) if continuation_blocks.isEmpty() else self._lines
        continuation_lines = join_lookup(lines, continuation_blocks, ["block"]).filter(
            "position < own_from"
        )
        sorted_lines = F.sort_array(
            F.collect_list(F.struct("start", "position", "line"))
        )["line"]
        continuation = F.array_join(sorted_lines, self._record_end).alias("rest")
        return continuation_lines.groupBy(F.col("continues").alias("last")).agg(
            continuation
        )

    def numbered(self, file_offsets: DataFrame) -> DataFrame:
        """Return each raw ``record`` with a ``row_no`` that starts at the ``first_row`` of its ``file``."""
        blocks = self._blocks.join(
            file_offsets.select("file", "first_row"), "file"
        ).join(self._rests(), "last", "left")
        block_exprs = (
            "block",
            "first",
            "last",
            "own_from",
            "rest",
            "first_row + n_before AS first_row",
        )
        blocks = materialize(blocks.selectExpr(*block_exprs))
        if fits_broadcast(blocks, wide=True):
            joined_df = self._lines.join(F.broadcast(blocks), "block", "left")
        else:
            joined_df = (
                self._lines.repartition("block")
                .join(blocks, "block", "left")
                .sortWithinPartitions("position")
            )

        was_counted = F.col("position").between(F.col("first"), F.col("last"))
        is_owned = F.when(was_counted, F.expr("position >= own_from")).otherwise(
            F.raise_error(F.lit(SPLITS_CHANGED_MESSAGE))
        )
        line_with_continuation = F.concat_ws(
            self._record_end, "line", F.expr("IF(position = last, rest, NULL)")
        )
        owned_lines = joined_df.filter(is_owned).withColumn(
            "line", line_with_continuation
        )
        flags_df = owned_lines.select(
            "block", "first_row", *self._line_flags(), F.col("line").cast("binary")
        )
        assemble = partial(_assemble_records, record_end=self._record_end.encode())
        records = flags_df.mapInArrow(assemble, "row_no long, record binary")
        return records.withColumn("record", F.col("record").cast("string"))

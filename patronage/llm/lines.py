"""Line-level deduplication across documents, using lookups in a compact index instead of a join on lines.

Each distinct line is identified by a 128-bit hash, which is counted once and then discarded. Within each shard, a
minimal perfect hash maps every line to a slot in a fingerprint array. Duplicate lines also get an entry in arrays of
counts and minimum document ids. A line that occurs only once takes under five bytes.

A small index is broadcast and probed locally, with no shuffle. Otherwise line hashes are shuffled to the index shards,
and only the documents with lines to drop are joined to the lookup results.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patronage.llm.arrays import Batches, sizes_to_offsets, numbered, segment_indices
from patronage.llm.columns import sanitized_text
from patronage.llm.encodings import pack, unpack
from patronage.llm.perfect_hash import PerfectHash, RankedBits
from patronage.llm.rows import row_key
from patronage.llm.words import BATCH_BYTES, split_text_batches
from patronage.operators.joins import broadcast_if_small, join_sparse_lookup
from patronage.sources.scratch import small_arrow_batches, materialize_as_table

MIN_CHARS = 10
MIN_DOCUMENTS = 2

# Approximate limit on distinct lines per shard, and on the probes that one task runs against a shard.
SHARD_LINES = 500_000

# Maximum in-memory size of an index that is broadcast to every task.
BROADCAST_BYTES = 64 << 20

_WHITE_SPACE = " \t\n\x0b\x0c\r"

# Sentinel for null ids, so that they sort last.
_NO_ID = np.iinfo(np.int64).max

# Decides whether to drop each probed line, given its indexed count, its minimum id and the probing document's id.
_DropPredicate = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]

_SHARD_SCHEMA = "shard long, n_shards long, min_chars long, n_bytes long, n_probes long, arrays array<binary>"
_PROBE_SCHEMA = (
    "row_key struct<id: long, digest: long>, line long, owner long, high long, low long"
)
_TRIMMED_SCHEMA = "doc_id long, text string, n_lines long, n_dropped long"


class _LineBatch:
    """A batch of texts split into lines, with one probe per text and distinct key of at least ``min_chars``."""

    def __init__(self, batch: pa.RecordBatch, min_chars: int) -> None:
        line_lists = pc.split_pattern(batch["text"].cast(pa.string()), "\n")
        self.lines = line_lists.flatten()
        self.counts = pc.list_value_length(line_lists).to_numpy().astype(np.int64)
        self.text, self.place = segment_indices(self.counts)
        keys = pc.ascii_lower(pc.ascii_trim(self.lines, _WHITE_SPACE))
        self._long = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
        unique_keys, key_idx = numbered(keys.take(self._long).view(pa.binary()))
        digests = b"".join(
            map(xxhash.xxh3_128_digest, unique_keys.to_numpy(zero_copy_only=False))
        )
        self.hashes = np.frombuffer(digests, "<u8").reshape(-1, 2)

        _, first_idx, self._probe = np.unique(
            self.text[self._long] * len(unique_keys) + key_idx, True, True
        )
        # For each probe: the first line with its key, the key's index in ``hashes``, and the document id.
        self.probing = self._long[first_idx]
        self.key = key_idx[first_idx]
        self.owner = (
            batch["doc_id"].fill_null(_NO_ID).to_numpy()[self.text[self.probing]]
        )

    def without(self, drop_mask: np.ndarray) -> dict[str, pa.Array | np.ndarray]:
        """Remove all lines of the flagged probes, and return the texts with their original and dropped line counts."""
        keep_mask = np.ones(len(self.lines), bool)
        keep_mask[self._long] = ~drop_mask[self._probe]
        n_kept = np.bincount(self.text[keep_mask], minlength=len(self.counts))
        kept_lines = pa.ListArray.from_arrays(
            sizes_to_offsets(n_kept).astype(np.int32), self.lines.filter(keep_mask)
        )
        return {
            "text": pc.binary_join(kept_lines, "\n"),
            "n_lines": self.counts,
            "n_dropped": self.counts - n_kept,
        }


def _hashes_to_columns(hashes: np.ndarray) -> dict[str, np.ndarray]:
    return dict(zip(["high", "low"], np.ascontiguousarray(hashes.T).view(np.int64)))


def _columns_to_hashes(rows: pa.Table) -> np.ndarray:
    return np.column_stack([rows["high"].to_numpy(), rows["low"].to_numpy()]).view(
        np.uint64
    )


@dataclass(frozen=True)
class LineShard:
    """An index shard: a fingerprint and duplicate flag per slot, plus a count and minimum id per duplicate line."""

    function: PerfectHash
    fingerprints: np.ndarray
    repeats: RankedBits
    counts: np.ndarray
    first_ids: np.ndarray

    @classmethod
    def of(
        cls, hashes: np.ndarray, counts: np.ndarray, first_ids: np.ndarray
    ) -> "LineShard":
        perfect_hash = PerfectHash.of(hashes)
        slot_order = np.argsort(perfect_hash.slots(hashes))
        is_duplicate = counts[slot_order] > 1
        fingerprints = hashes[slot_order, 1].astype(np.uint32)
        duplicates = slot_order[is_duplicate]
        return cls(
            perfect_hash,
            fingerprints,
            RankedBits.of(is_duplicate),
            counts[duplicates],
            first_ids[duplicates],
        )

    @classmethod
    def stored(cls, packed: list[bytes]) -> "LineShard":
        dtypes = np.uint64, np.int64, np.uint32, np.uint64, np.int64, np.int64
        bits, sizes, fingerprints, duplicate_bits, counts, first_ids = map(
            unpack, packed, dtypes
        )
        return cls(
            PerfectHash(RankedBits(bits), sizes),
            fingerprints,
            RankedBits(duplicate_bits),
            counts,
            first_ids,
        )

    def arrays(self) -> list[np.ndarray]:
        hash_arrays = [self.function.bits.words, self.function.sizes]
        return [
            *hash_arrays,
            self.fingerprints,
            self.repeats.words,
            self.counts,
            self.first_ids,
        ]

    def probe(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up each line's document count and, for duplicate lines, the minimum document id.

        Unindexed lines have a count of 0, except for fingerprint collisions (about one in four billion).
        """
        slots, counts, first_ids = self.function.slots(hashes), *np.zeros(
            (2, len(hashes)), np.int64
        )
        hits = np.flatnonzero(
            (slots >= 0) & (self.fingerprints[slots] == hashes[:, 1].astype(np.uint32))
        )
        ranks = self.repeats.ranks(slots[hits])
        duplicates = hits[ranks >= 0]
        ranks = ranks[ranks >= 0]
        counts[hits] = 1
        counts[duplicates], first_ids[duplicates] = (
            self.counts[ranks],
            self.first_ids[ranks],
        )
        return counts, first_ids


def _select_texts(docs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Select the id and text, nesting any passthrough columns in a struct to avoid name collisions."""
    quoted_names = ["`" + name.replace("`", "``") + "`" for name in carry]
    passthrough_cols = [F.struct(*quoted_names).alias("carried")] if carry else []
    return docs.select(
        F.col("doc_id").cast("long"), sanitized_text(), *passthrough_cols
    )


def index_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Build and materialize an index of distinct line keys of at least ``min_chars`` code points, one row per shard.

    Texts are split on line feeds. A key is the line with ASCII whitespace trimmed and A to Z lowercased. Its count is
    the number of rows that contain it at least once. The index is empty if no key qualifies.
    """

    def count_lines(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, 4 * BATCH_BYTES):
            lines = _LineBatch(batch, min_chars)
            first_ids = np.full(len(lines.hashes), _NO_ID)
            np.minimum.at(first_ids, lines.key, lines.owner)
            yield pa.record_batch(
                _hashes_to_columns(lines.hashes)
                | {"n": np.bincount(lines.key), "first_id": first_ids}
            )

    by_hash = (
        _select_texts(docs)
        .mapInArrow(count_lines, "high long, low long, n long, first_id long")
        .groupBy("high", "low")
    )
    line_counts = materialize_as_table(
        by_hash.agg(F.sum("n").alias("n"), F.min("first_id").alias("first_id"))
    )
    n_shards = max(math.ceil(line_counts.count() / SHARD_LINES), 1)

    def build_shard(rows: pa.Table) -> pa.Table:
        arrays = LineShard.of(
            _columns_to_hashes(rows), rows["n"].to_numpy(), rows["first_id"].to_numpy()
        ).arrays()
        row = {
            "shard": rows["shard"][0].as_py(),
            "n_shards": n_shards,
            "min_chars": min_chars,
        }
        row |= {
            "n_bytes": sum(array.nbytes for array in arrays),
            "n_probes": pc.sum(rows["n"]).as_py(),
        }
        return pa.Table.from_pylist([row | {"arrays": list(map(pack, arrays))}])

    by_shard = line_counts.withColumn("shard", F.pmod("high", F.lit(n_shards))).groupBy(
        "shard"
    )
    return materialize_as_table(
        by_shard.applyInArrow(build_shard, _SHARD_SCHEMA), large_rows=True
    )


def _trim_texts(
    texts: DataFrame,
    min_chars: int,
    get_drop_mask: Callable[[pa.RecordBatch, _LineBatch], np.ndarray],
) -> DataFrame:
    passthrough_fields = [field for field in texts.schema if field.name == "carried"]

    def trim_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, 4 * BATCH_BYTES):
            lines = _LineBatch(batch, min_chars)
            trimmed = {"doc_id": batch["doc_id"]} | lines.without(
                get_drop_mask(batch, lines)
            )
            yield pa.record_batch(
                trimmed
                | {field.name: batch[field.name] for field in passthrough_fields}
            )

    return texts.mapInArrow(
        trim_batches,
        StructType([*StructType.fromDDL(_TRIMMED_SCHEMA), *passthrough_fields]),
    )


def _trim_with_local_lookup(
    texts: DataFrame,
    index: DataFrame,
    n_shards: int,
    min_chars: int,
    should_drop: _DropPredicate,
) -> DataFrame:
    shards = {
        row.shard: LineShard.stored(row.arrays)
        for row in index.select("shard", "arrays").collect()
    }

    def get_drop_mask(batch: pa.RecordBatch, lines: _LineBatch) -> np.ndarray:
        hashes = lines.hashes[lines.key]
        shard_ids = hashes[:, 0].view(np.int64) % n_shards
        drop_mask = np.zeros(len(hashes), bool)
        for shard_id, shard in shards.items():
            probe_idx = np.flatnonzero(shard_ids == shard_id)
            drop_mask[probe_idx] = should_drop(
                *shard.probe(hashes[probe_idx]), lines.owner[probe_idx]
            )
        return drop_mask

    return _trim_texts(texts, min_chars, get_drop_mask)


def _with_probe_counts(
    texts: DataFrame, index: DataFrame, n_shards: int, min_chars: int
) -> DataFrame:
    """Return the probed shards with ``n_probes`` recomputed from ``texts``, whose hot keys may be rare in the index."""

    def count_probes(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, 4 * BATCH_BYTES):
            lines = _LineBatch(batch, min_chars)
            shard_ids, counts = np.unique(
                lines.hashes[lines.key, 0].view(np.int64) % n_shards, return_counts=True
            )
            yield pa.record_batch({"shard": shard_ids, "n": counts})

    by_shard = (
        texts.drop("carried")
        .mapInArrow(count_probes, "shard long, n long")
        .groupBy("shard")
    )
    probe_counts = materialize_as_table(by_shard.agg(F.sum("n").alias("n_probes")))
    return index.drop("n_probes").join(
        broadcast_if_small(probe_counts, n_shards), "shard"
    )


def _trim_with_shuffle_lookup(
    texts: DataFrame,
    index: DataFrame,
    n_shards: int,
    min_chars: int,
    should_drop: _DropPredicate,
) -> DataFrame:
    def build_probes(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, 4 * BATCH_BYTES):
            lines = _LineBatch(batch, min_chars)
            origin = {
                "row_key": batch["row_key"].take(lines.text[lines.probing]),
                "line": lines.place[lines.probing],
            }
            yield pa.record_batch(
                origin
                | {"owner": lines.owner}
                | _hashes_to_columns(lines.hashes[lines.key])
            )

    def probe_shard(probes: pa.Table, shard_rows: pa.Table) -> pa.Table:
        drop_mask = np.zeros(len(probes), bool)
        for packed in shard_rows["arrays"].to_pylist():
            drop_mask = should_drop(
                *LineShard.stored(packed).probe(_columns_to_hashes(probes)),
                probes["owner"].to_numpy(),
            )
        return probes.select(["row_key", "line"]).filter(drop_mask)

    def get_drop_mask(batch: pa.RecordBatch, lines: _LineBatch) -> np.ndarray:
        line_offsets = sizes_to_offsets(lines.counts)[
            pc.list_parent_indices(batch["lost"]).to_numpy()
        ]
        return np.isin(lines.probing, line_offsets + batch["lost"].flatten().to_numpy())

    # Mitigate skew from very common lines by replicating hot shards and salting their probes across the replicas.
    shards = index.withColumn("n_copies", F.ceil(F.col("n_probes") / SHARD_LINES))
    keyed_texts = texts.select("*", row_key())
    replicas = shards.selectExpr(
        "shard", "explode(sequence(0, n_copies - 1)) AS copy", "arrays"
    )
    probes = (
        keyed_texts.drop("carried")
        .mapInArrow(build_probes, _PROBE_SCHEMA)
        .withColumn("shard", F.pmod("high", F.lit(n_shards)))
        .join(
            broadcast_if_small(
                shards.filter("n_copies > 1").select("shard", "n_copies")
            ),
            "shard",
            "left",
        )
        .selectExpr(
            "* EXCEPT (n_copies)",
            "pmod(xxhash64(row_key, line), coalesce(n_copies, 1)) AS copy",
        )
        .distinct()
    )
    cogrouped = probes.groupBy("shard", "copy").cogroup(
        replicas.toDF(*replicas.columns).groupBy("shard", "copy")
    )
    matches = cogrouped.applyInArrow(
        probe_shard, probes.select("row_key", "line").schema
    )
    with small_arrow_batches(texts.sparkSession):
        lines_to_drop = materialize_as_table(
            matches.groupBy("row_key").agg(F.collect_list("line").alias("lost"))
        )
    return _trim_texts(
        join_sparse_lookup(
            keyed_texts, lines_to_drop, ["row_key"], "left", wide=True
        ).drop("row_key"),
        min_chars,
        get_drop_mask,
    )


def _drop_lines(
    docs: DataFrame,
    prebuilt_index: DataFrame | None,
    should_drop: _DropPredicate,
    carry: Sequence[str],
) -> DataFrame:
    if conflicts := {name.lower() for name in carry} & set(
        StructType.fromDDL(_TRIMMED_SCHEMA).names
    ):
        raise ValueError(
            f"the result has its own {sorted(conflicts)}, so these cannot be carried"
        )
    texts = _select_texts(docs, carry)
    index = index_lines(docs) if prebuilt_index is None else prebuilt_index
    n_shards, min_chars, n_bytes = index.agg(
        F.max("n_shards"), F.max("min_chars"), F.sum("n_bytes")
    ).first()
    index_params = (n_shards or 1, min_chars or 0)
    can_broadcast = (n_bytes or 0) <= BROADCAST_BYTES
    if prebuilt_index is not None and not can_broadcast:
        index = _with_probe_counts(texts, index, *index_params)
    trimmed = (_trim_with_local_lookup if can_broadcast else _trim_with_shuffle_lookup)(
        texts, index, *index_params, should_drop
    )
    return trimmed.select(*trimmed.columns[:-1], "carried.*") if carry else trimmed


def drop_shared_lines(
    docs: DataFrame,
    index: DataFrame | None = None,
    min_documents: int = MIN_DOCUMENTS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate lines across rows, returning ``doc_id``, ``text``, the original ``n_lines`` and ``n_dropped``.

    Lines whose key occurs in at least ``min_documents`` rows are dropped from all but the rows with the minimum id.
    Other lines are unchanged. ``index`` comes from :func:`index_lines` and is built from ``docs`` by default.
    Columns named in ``carry`` are passed through, which avoids having to join them back afterwards.

    A null or empty text counts as one empty line, and a text with every line dropped becomes empty. Texts and lines
    are never truncated. Null ids sort last, and rows with the same id, such as duplicate rows, are treated identically.
    Other columns are ignored, and empty input produces empty output.
    """
    if min_documents < 2:
        raise ValueError(f"min_documents must be at least 2, not {min_documents}")

    def should_drop(
        counts: np.ndarray, first_ids: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        return (counts >= min_documents) & (first_ids != doc_ids)

    return _drop_lines(docs, index, should_drop, carry)


def drop_known_lines(
    docs: DataFrame, index: DataFrame, min_documents: int = 1, carry: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`drop_shared_lines`, but deduplicate new documents, such as a new crawl, against an earlier ``index``.

    Lines whose key occurs in at least ``min_documents`` indexed rows are dropped, regardless of the ids on either side.
    The indexed texts are not read. Lines shared only among the new documents are left for :func:`drop_shared_lines`.
    """
    if min_documents < 1:
        raise ValueError(f"min_documents must be at least 1, not {min_documents}")
    return _drop_lines(
        docs, index, lambda counts, first_ids, doc_ids: counts >= min_documents, carry
    )

"""Batch text encoding with a ``tokenizers`` file, tokenizing each distinct word only once.

A BPE tokenizer first splits a text into pre-tokens, and no token crosses their boundaries. Texts are split into chunks
where two adjacent characters guarantee such a boundary, so a text's token ids are the concatenation of its chunks' ids.
"""

import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from patronage.llm.arrays import sizes_to_offsets
from patronage.llm.encodings import from_binary_array, to_binary_array
from patronage.llm.words import IS_SPACE, hash_spans

# Per-worker cache limits: the number of chunks, and the size in bytes of each of the text and token id buffers.
MEMO_CHUNKS = 1_500_000
CACHE_BYTES = 28 << 20

# Every insert copies the cache index, which is not worthwhile for fewer new chunks than this.
_CACHE_THRESHOLD = 1000
_CHUNKS_PER_CALL = 2000

_TOKEN_ID_DTYPE = np.dtype("<u4")
_HASH_MASK = 0xFFFFFFFF_00000000
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])

_PROBE_TEXT = "It's a test,  with\n\n odd\t spaces \u00a0 (and 3.14, e.g. l'été \u0301x)...\r\n  The end. "


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _split_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split where whitespace begins and between a letter and a comma or period. Return chunks and per-text offsets."""
    data, text_offsets = from_binary_array(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    # Characters guaranteed not to be whitespace: visible ASCII, and two-byte characters from U+00C0 onward.
    ends_non_space = (data > 0x20) & (data < 0x7F)
    ends_non_space[1:] |= (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
    is_boundary[1:-1] = ends_non_space[:-1] & IS_SPACE.take(data[1:])
    before_punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    is_boundary[before_punctuation[_IS_LETTER[data[before_punctuation]]] + 1] = True
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return to_binary_array(data, chunk_offsets), np.searchsorted(
        chunk_offsets, text_offsets
    )


@dataclass(frozen=True)
class EncodedBatch:
    """Dictionary-encoded chunks. Chunk i is ``distinct[codes[i]]``; text t spans chunks ``bounds[t]:bounds[t + 1]``."""

    bounds: np.ndarray
    codes: np.ndarray
    distinct: pa.Array
    distinct_ids: pa.Array

    def chunk_chars(self) -> np.ndarray:
        return pc.utf8_length(self.distinct.view(pa.string())).to_numpy()[self.codes]

    def chunk_tokens(self) -> np.ndarray:
        return (
            pc.binary_length(self.distinct_ids).to_numpy() // _TOKEN_ID_DTYPE.itemsize
        )[self.codes]

    def ids(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the per-text offsets into them."""
        data, _ = from_binary_array(self.distinct_ids.take(self.codes))
        return (
            data.view(_TOKEN_ID_DTYPE),
            sizes_to_offsets(self.chunk_tokens())[self.bounds],
        )


class _BinaryColumnBuffer:
    """An append-only binary column backed by preallocated buffers, so that appending copies only the new data."""

    def __init__(self) -> None:
        self._data = np.empty(CACHE_BYTES, np.uint8)
        self._bounds = np.zeros(MEMO_CHUNKS + 1, np.int32)
        self.size = 0

    def has_room(self, cells: pa.Array) -> bool:
        return (
            self.size + len(cells) < len(self._bounds)
            and cells.nbytes <= len(self._data) - self._bounds[self.size]
        )

    def append(self, cells: pa.Array) -> None:
        (data, offsets), used_bytes = from_binary_array(cells), self._bounds[self.size]
        self._data[used_bytes : used_bytes + len(data)] = data
        self._bounds[self.size : self.size + len(offsets)] = used_bytes + offsets
        self.size += len(cells)

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), self.size, buffers).take(indices)


class _ChunkCache:
    """A cache of token ids by chunk. Sorted index keys pack a hash (high 32 bits) and an entry index (low 32 bits)."""

    def __init__(self) -> None:
        self.chunks = _BinaryColumnBuffer()
        self.ids = _BinaryColumnBuffer()
        self._index = np.empty(0, np.uint64)
        # A sentinel entry with the maximum hash keeps every lookup in bounds.
        self.add(np.array([_HASH_MASK], np.uint64), pa.array([b""]), pa.array([b""]))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        return self._index[np.searchsorted(self._index, hashes)] & 0xFFFFFFFF

    def add(self, hashes: np.ndarray, chunks: pa.Array, ids: pa.Array) -> bool:
        """Cache chunks, which must be sorted by ascending hash. Return whether there was enough capacity."""
        if has_capacity := self.chunks.has_room(chunks) and self.ids.has_room(ids):
            keys = hashes + np.arange(
                self.chunks.size, self.chunks.size + len(chunks), dtype=np.uint64
            )
            self._index = np.insert(
                self._index, np.searchsorted(self._index, keys), keys
            )
            self.chunks.append(chunks)
            self.ids.append(ids)
        return has_capacity


class Encoder:
    """A tokenizer with a bounded cache of token ids per chunk. It adds no special tokens."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._memo = _ChunkCache()
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        if self.encode(pa.array([_PROBE_TEXT])).ids()[0].tolist() != expected_ids:
            raise ValueError(
                "this tokenizer's tokens cross white space or punctuation, so texts cannot be cut there"
            )

    def encode(self, texts: pa.Array) -> EncodedBatch:
        # Arrow would otherwise hold on to the working memory of earlier calls.
        pa.default_memory_pool().release_unused()
        chunks, offsets = _split_chunks(texts)
        encoded = chunks.dictionary_encode()
        return EncodedBatch(
            offsets,
            encoded.indices.to_numpy(),
            encoded.dictionary,
            self._ids_of(encoded.dictionary),
        )

    def _ids_of(self, chunks: pa.Array) -> pa.Array:
        data, offsets = from_binary_array(chunks)
        hashes = hash_spans(data, offsets[:-1], np.diff(offsets)) & _HASH_MASK
        order = np.argsort(hashes)
        hashes, chunks = hashes[order], chunks.take(order)
        cache_indices = self._memo.find(hashes)
        # Verify each hash lookup against the chunk text, so collisions affect performance but not correctness.
        is_miss = pc.not_equal(self._memo.chunks.take(cache_indices), chunks).to_numpy(
            zero_copy_only=False
        )

        new_chunks = chunks.filter(is_miss)
        new_ids = self._tokenize(new_chunks.view(pa.string()))
        all_ids = pa.concat_arrays(
            [self._memo.ids.take(cache_indices[~is_miss]), new_ids]
        )
        if len(new_chunks) >= _CACHE_THRESHOLD and not self._memo.add(
            hashes[is_miss], new_chunks, new_ids
        ):
            self._memo = _ChunkCache()
        return all_ids.take(
            np.argsort(np.concatenate([order[~is_miss], order[is_miss]]))
        )

    def _tokenize(self, chunks: pa.Array) -> pa.Array:
        ids, sizes = [], []
        for start in range(0, len(chunks), _CHUNKS_PER_CALL):
            batch = (
                chunks[start : start + _CHUNKS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            sizes += np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(batch)
            ).tolist()
        return to_binary_array(
            np.array(ids, _TOKEN_ID_DTYPE), sizes_to_offsets(np.array(sizes))
        )


def shared_encoder(spark: SparkSession, path: str) -> Callable[[], Encoder]:
    """Return a function that gets the current worker's encoder. The file only needs to exist on the driver."""
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        # Workers reuse broadcast values across tasks, so the encoder's cache is reused too.
        worker_state = broadcast.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(worker_state["definition"])
        return worker_state["encoder"]

    return get_encoder

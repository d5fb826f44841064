"""Vectorized word tokenization and hashing on the UTF-8 bytes of text batches."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from patronage.llm.arrays import (
    Batches,
    sizes_to_offsets,
    mix64,
    slice_by_size,
    segment_indices,
)
from patronage.llm.encodings import from_binary_array

# Bytes of text a task processes at a time. Intermediate arrays use tens of times more memory.
BATCH_BYTES = 1 << 20

IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])
_IS_ALPHANUMERIC = np.array(
    [byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256)]
)

# Code point ranges for Latin-1, general, CJK and full-width punctuation.
_SYMBOL_RANGES = [
    (0x0080, 0x00BF),
    (0x2000, 0x203F),
    (0x3000, 0x303F),
    (0xFF01, 0xFF0F),
    (0xFF1A, 0xFF20),
    (0xFF3B, 0xFF40),
    (0xFF5B, 0xFF65),
]

# Scripts without spaces whose characters are syllables or words: kana and Han.
_SYLLABLE_RANGES = [
    (0x3040, 0x30FF),
    (0x3400, 0x9FFF),
    (0xF900, 0xFAFF),
    (0xFF66, 0xFF9F),
    (0x20000, 0x323AF),
]

# Scripts without spaces whose characters are letters: Thai, Lao, Tibetan, Myanmar and Khmer.
_LETTER_RANGES = [(0x0E00, 0x109F), (0x1780, 0x17FF)]
_LETTERS_PER_WORD = 4

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def split_text_batches(
    batches: Batches, target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``target_bytes`` of ``text``. Individual texts are never split."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), target_bytes
        ):
            yield batch[row_slice]


def rebatch_texts(batches: Batches, target_bytes: int) -> Iterator[pa.RecordBatch]:
    """Regroup texts into batches of about ``target_bytes``, regardless of the input batch size."""
    buffer, n_bytes = [], 0
    for batch in split_text_batches(batches, target_bytes // 16 + 1):
        buffer.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= target_bytes:
            yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()
            buffer, n_bytes = [], 0
    if buffer:
        yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()


@dataclass(frozen=True)
class Words:
    """Tokenized texts. Word i is ``data[starts[i]:][:lengths[i]]``; text t spans words ``bounds[t]:bounds[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Lowercase ASCII letters and tokenize on ASCII whitespace."""
        data, text_offsets = concat_with_terminator(pc.ascii_lower(texts))
        return cls.of_runs(data, text_offsets, ~IS_SPACE.take(data))

    @classmethod
    def plain(cls, texts: pa.Array) -> "Words":
        """Tokenize into lowercase words, dropping ASCII, Latin-1, general and CJK punctuation.

        Each Chinese or Japanese character is a word. Thai and similar scripts use content-defined chunking: a hash of
        two adjacent letters picks a boundary about every fourth letter, so a phrase splits the same way in any context.
        """
        # Case-fold sharp s and final sigma, which do not round-trip through uppercase.
        casefolded = pc.replace_substring(
            pc.replace_substring(pc.utf8_lower(texts), "ß", "ss"), "ς", "σ"
        )
        data, text_offsets = concat_with_terminator(casefolded)
        word_mask = _IS_ALPHANUMERIC.take(data)
        starts, ends, codepoints = _find_multibyte_chars(data)
        for offset in range(3):
            word_mask[
                np.minimum(starts + offset, ends - 1)[
                    _in_ranges(codepoints, _SYMBOL_RANGES)
                ]
            ] = False
        is_syllable = _in_ranges(codepoints, _SYLLABLE_RANGES)
        letter_idx = np.flatnonzero(_in_ranges(codepoints, _LETTER_RANGES))
        is_boundary = (
            mix64(
                (codepoints[letter_idx[:-1]] << 32 | codepoints[letter_idx[1:]]).view(
                    np.uint64
                )
            )
            % _LETTERS_PER_WORD
            == 0
        )
        chunk_starts = starts[letter_idx[1:]][
            is_boundary & (ends[letter_idx[:-1]] == starts[letter_idx[1:]])
        ]
        return cls.of_runs(
            data,
            text_offsets,
            word_mask,
            np.concatenate([starts[is_syllable], ends[is_syllable], chunk_starts]),
        )

    @classmethod
    def of_runs(
        cls,
        data: np.ndarray,
        text_offsets: np.ndarray,
        word_mask: np.ndarray,
        split_offsets: Sequence[int] = (),
    ) -> "Words":
        """Build words from runs in ``word_mask``, also split at ``split_offsets``. No text may end inside a run."""
        boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
        if len(split_offsets):
            is_split = np.zeros_like(word_mask)
            is_split[split_offsets] = (
                word_mask[split_offsets] & word_mask[split_offsets - 1]
            )
            boundaries = np.sort(
                np.concatenate([boundaries, np.flatnonzero(is_split).repeat(2)])
            )
        starts = np.ascontiguousarray(boundaries[::2])
        return cls(
            data,
            starts,
            boundaries[1::2] - starts,
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.lengths)


def concat_with_terminator(
    texts: pa.Array, terminator: str = " "
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``terminator`` to each text and return the concatenated bytes and the text offsets."""
    return from_binary_array(
        pc.binary_join_element_wise(
            texts, pa.scalar("", texts.type), pa.scalar(terminator, texts.type)
        )
    )


def _find_multibyte_chars(
    data: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, end and code point of each Latin-1 symbol and each three- or four-byte character."""
    starts = np.flatnonzero((data == 0xC2) | (data >= 0xE0))
    sizes = 2 + (data[starts] >= 0xE0) + (data[starts] >= 0xF0)
    codepoints = data[starts] & (0x7F >> sizes)
    for offset in range(1, 4):
        codepoints = np.where(
            offset < sizes,
            codepoints << 6 | data.take(starts + offset, mode="clip") & 0x3F,
            codepoints,
        )
    return starts, starts + sizes, codepoints


def _in_ranges(codepoints: np.ndarray, ranges: Sequence[tuple[int, int]]) -> np.ndarray:
    return (
        np.searchsorted((np.array(ranges) + [0, 1]).ravel(), codepoints, side="right")
        % 2
        == 1
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, processing it in eight-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        chunks = uint64_windows[offsets] & _LOW_BYTE_MASKS.take(remaining, mode="clip")
        return mix64(chunks + remaining.astype(np.uint64) * 0x9E3779B97F4A7C15)

    hashes = hash_chunks(starts, lengths)
    if len(long_spans := np.flatnonzero(lengths > 8)):
        n_extra_chunks = (lengths[long_spans] - 1) >> 3
        span_idx, chunk_idx = segment_indices(n_extra_chunks)
        span_idx = long_spans[span_idx]
        chunk_offsets = 8 * chunk_idx + 8
        chunk_hashes = hash_chunks(
            starts[span_idx] + chunk_offsets, lengths[span_idx] - chunk_offsets
        )
        hashes[long_spans] += np.add.reduceat(
            chunk_hashes, sizes_to_offsets(n_extra_chunks)[:-1]
        )
    return hashes

"""Compact binary encodings for storing an array or table in a single row."""

import numpy as np
import pyarrow as pa


def pack(values: np.ndarray) -> bytes:
    """Compress non-negative integers, grouping bytes by significance (byte shuffle) so small values compress well."""
    byte_planes = np.ascontiguousarray(
        values.astype("<u8").view(np.uint8).reshape(-1, 8).T
    )
    return len(values).to_bytes(8, "little") + pa.compress(
        byte_planes.ravel(), "zstd", asbytes=True
    )


def unpack(packed: bytes, dtype: type = np.int64) -> np.ndarray:
    n_values = int.from_bytes(packed[:8], "little")
    byte_planes = np.frombuffer(
        pa.decompress(packed[8:], 8 * n_values, "zstd"), np.uint8
    ).reshape(8, n_values)
    return np.stack(byte_planes, axis=1).view("<u8").ravel().astype(dtype)


def serialize_batch(batch: pa.RecordBatch) -> bytes:
    """Serialize and compress a record batch, omitting its schema."""
    serialized = batch.serialize()
    return len(serialized).to_bytes(8, "little") + pa.compress(
        serialized, "zstd", asbytes=True
    )


def deserialize_batch(packed: bytes, schema: pa.Schema) -> pa.RecordBatch:
    return pa.ipc.read_record_batch(
        pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd"), schema
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Wrap the bytes of ``values`` in a binary array, with one element per slice between consecutive ``bounds``."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(values)],
    )


def from_binary_array(
    array: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a binary or string array and the offsets that delimit its elements."""
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    _, offsets, data = array.buffers()
    offset_dtype = np.dtype(
        np.int64 if array.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    bounds = np.frombuffer(
        offsets, offset_dtype, len(array) + 1, array.offset * offset_dtype.itemsize
    )
    return np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], (
        bounds - bounds[0]
    ).astype(np.int64)

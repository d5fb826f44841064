"""NumPy and Arrow helpers for the operators that work on batches inside tasks."""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

Batches = Iterable[pa.RecordBatch]

# Sums travel in chunks of this many cells. All tasks' sums are collected as they are if they have few cells together.
_CHUNK_CELLS = 1024
MAX_COLLECT_CELLS = 1 << 20


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive stretches of these sizes begin, and where the last ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of consecutive stretches of these sizes: its stretch, and its place in that stretch."""
    stretch = np.repeat(np.arange(len(sizes)), sizes)
    return stretch, np.arange(len(stretch)) - sizes_to_offsets(sizes)[stretch]


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive ranges of elements whose sizes, less that of the last in each range, sum to under ``limit``."""
    if len(sizes):
        cuts = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // limit)) + 1
        yield from (
            slice(start, end)
            for start, end in pairwise([0, *cuts.tolist(), len(sizes)])
        )


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """A stable argsort of non-negative integers. If value and place fit one number, a far faster plain sort does it."""
    place_bits = len(values).bit_length()
    if int(values.max(initial=0)).bit_length() + place_bits > 63:
        return np.argsort(values, kind="stable")
    tagged = values.astype(np.int64, copy=False) << place_bits
    tagged |= np.arange(len(values))
    tagged.sort()
    tagged &= (1 << place_bits) - 1
    return tagged


def numbered(values: np.ndarray | pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The distinct values in order of first appearance, and each value's place among them."""
    coded = (
        values if isinstance(values, pa.Array) else pa.array(values)
    ).dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy().astype(np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a one-to-one scramble of unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def sum_over_tasks(
    df: DataFrame,
    summands: Callable[[Batches], Iterable[np.ndarray]],
    shape: tuple[int, ...],
    n_tasks: float = math.inf,
) -> np.ndarray:
    """The sum of the arrays, all of one fixed shape, that ``summands`` makes of each task's batches.

    A shuffle adds up the tasks' sums, unless ``n_tasks`` shows that they are few.
    """
    size = math.prod(shape)
    schema = "chunk int, cells binary"
    grid = -(-size // _CHUNK_CELLS), min(size, _CHUNK_CELLS)

    def as_rows(total: np.ndarray) -> Iterator[pa.RecordBatch]:
        used = np.flatnonzero(total.any(axis=1)).astype(np.int32)
        yield pa.record_batch(
            {
                "chunk": used,
                "cells": pa.array([total[n].tobytes() for n in used], pa.binary()),
            }
        )

    def task_sum(batches: Batches) -> Iterator[pa.RecordBatch]:
        total = np.zeros(grid)
        for summand in summands(batches):
            total.ravel()[:size] += summand.ravel()
        return as_rows(total)

    def added(batches: Batches) -> np.ndarray:
        total = np.zeros(grid)
        for batch in batches:
            for chunk, cells in zip(*batch.to_pydict().values()):
                total[chunk] += np.frombuffer(cells)
        return total

    sums = df.mapInArrow(task_sum, schema)
    if n_tasks * size > MAX_COLLECT_CELLS:
        sums = sums.repartition("chunk").mapInArrow(
            lambda batches: as_rows(added(batches)), schema
        )
    return added(sums.toArrow().to_batches()).ravel()[:size].reshape(shape)

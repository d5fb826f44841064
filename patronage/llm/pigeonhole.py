"""Hamming-distance similarity join on 64-bit fingerprints, using the generalised pigeonhole principle.

Split the bits into parts and give part i a threshold t(i) >= -1, such that the t(i) + 1 sum to the distance plus one.
Two fingerprints within the distance then differ by at most t(i) bits in some part i (Qin et al., "GPH: Similarity
Search in Hamming Space"). Any such allocation finds every matching pair, so each fingerprint uses the thresholds that
minimise its estimated candidate count, which avoids the parts where its value falls in a hot bucket.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.arrays import Batches, slice_by_size, sum_over_tasks
from patronage.llm.components import EDGE_SCHEMA, Edges, reduce_to_stars
from patronage.operators.joins import join_lookup
from patronage.operators.skew import SAMPLE_FRACTION
from patronage.sources.scratch import materialize_as_table

FINGERPRINT_BITS = 64

# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 20

# Candidate counts are estimated from exact histograms over at most this many bits each.
HISTOGRAM_BITS = 11

# Buckets are stored in blocks of at most this many fingerprints, so that no row or task holds an entire hot bucket.
BLOCK_SIZE = 256

# Skewed buckets are split into tiles. These are the approximate maximum members and probes per tile.
TILE_SIZE = 4096
TILE_PROBES = 16_384

_PROBES_PER_BATCH = 500_000


def _iter_fingerprints(batches: Batches) -> Iterator[np.ndarray]:
    return (batch["fingerprint"].to_numpy() for batch in batches)


def _extract_bits(fingerprints: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    """Extract the given bits of each fingerprint and pack them into an integer."""
    return sum(((fingerprints >> bit) & 1) << i for i, bit in enumerate(bits))


def _even_sizes(total: int, n: int) -> list[int]:
    return [(total + n - 1 - i) // n for i in range(n)]


def _n_probes(width: int, threshold: int) -> int:
    return sum(math.comb(width, n_flipped) for n_flipped in range(threshold + 1))


def choose_part_count(n_fingerprints: int, distance: int) -> int:
    """Return the lowest-cost number of parts, assuming uniform bits. Larger tables get fewer, wider parts."""

    def estimate_cost(n_parts: int) -> float:
        allocation = zip(
            _even_sizes(FINGERPRINT_BITS, n_parts), _even_sizes(distance + 1, n_parts)
        )
        return sum(
            _n_probes(width, budget - 1) * (PROBE_COST + n_fingerprints / 2**width)
            for width, budget in allocation
        )

    return min(range(2, max(distance, 2) + 1), key=estimate_cost)


def group_bits(
    cooccurrence: np.ndarray, n_fingerprints: int, n_parts: int
) -> list[list[int]]:
    """Greedily group correlated bits into evenly sized parts.

    Each part starts from the most correlated unassigned bit and repeatedly adds the bit most correlated with the part.
    ``cooccurrence[i, j]`` is the number of fingerprints with both bits set.
    """
    joint_probs = cooccurrence / max(n_fingerprints, 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    abs_corr = np.abs(covariance / np.outer(stddev, stddev)) * (
        1 - np.eye(FINGERPRINT_BITS)
    )
    unassigned = list(range(FINGERPRINT_BITS))
    parts = []
    for size in _even_sizes(FINGERPRINT_BITS, n_parts):
        part = [
            unassigned.pop(
                abs_corr[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(part) < size:
            part.append(
                unassigned.pop(abs_corr[np.ix_(unassigned, part)].sum(axis=1).argmax())
            )
        parts.append(part)
    return parts


def allocate_thresholds(costs: Sequence[np.ndarray]) -> np.ndarray:
    """Return the minimum-cost thresholds per part and fingerprint, using dynamic programming over the parts.

    ``costs[part][budget, fingerprint]`` is the cost of the threshold ``budget - 1``. A fingerprint's budgets across
    all parts must sum to the maximum budget.
    """
    total_budget = costs[0].shape[0] - 1
    n_fingerprints = costs[0].shape[1]
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            cost[: budget + 1] + min_costs[budget::-1]
            for budget in range(total_budget + 1)
        ]
        choices.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])
    remaining = np.full(n_fingerprints, total_budget)
    budgets = []
    for choice in reversed(choices):
        budgets.append(choice[remaining, np.arange(n_fingerprints)])
        remaining = remaining - budgets[-1]
    return np.array([remaining, *reversed(budgets)]) - 1


@dataclass(frozen=True)
class _BitPartition:
    """A subset of the fingerprint bits, split into ``pieces`` that each have a histogram.

    ``rings[piece][d, value]`` is the fraction of fingerprints at Hamming distance d from ``value`` on that piece.
    """

    number: int
    pieces: list[list[int]]
    rings: list[np.ndarray]

    @property
    def bits(self) -> list[int]:
        return [bit for piece in self.pieces for bit in piece]

    def buckets(self, fingerprints: np.ndarray) -> np.ndarray:
        return (
            _extract_bits(fingerprints, self.bits)
            | self.number << FINGERPRINT_BITS // 2
        )

    def flips(self, threshold: int) -> np.ndarray:
        bit_masks = [1 << i for i in range(len(self.bits))]
        return np.array(
            [
                sum(subset)
                for n in range(threshold + 1)
                for subset in combinations(bit_masks, n)
            ],
            np.int64,
        )

    def costs(self, fingerprints: np.ndarray, n_fingerprints: int) -> np.ndarray:
        """Estimate the probe and candidate cost of each threshold from -1 up, assuming the pieces are independent."""
        pmf, *other_pmfs = [
            piece_pmfs[:, _extract_bits(fingerprints, piece)]
            for piece, piece_pmfs in zip(self.pieces, self.rings)
        ]
        for other_pmf in other_pmfs:
            pmf = np.array(
                [(pmf[: d + 1] * other_pmf[d::-1]).sum(axis=0) for d in range(len(pmf))]
            )
        probes = np.array(
            [_n_probes(len(self.bits), threshold) for threshold in range(len(pmf))],
            float,
        )
        return np.vstack(
            [
                np.zeros(len(fingerprints)),
                n_fingerprints * pmf.cumsum(axis=0) + PROBE_COST * probes[:, None],
            ]
        )


def _plan_bit_partitions(
    fingerprints: DataFrame, n_fingerprints: int, distance: int, n_parts: int
) -> list[_BitPartition]:
    """Group the bits and build their value histograms. Both statistics cover all fingerprints and have a fixed size."""

    def count_cooccurrences(batches: Batches) -> Iterator[np.ndarray]:
        for batch in _iter_fingerprints(batches):
            bits = (batch[:, None] >> np.arange(FINGERPRINT_BITS) & 1).astype(float)
            yield bits.T @ bits

    bit_groups = group_bits(
        sum_over_tasks(
            fingerprints, count_cooccurrences, (FINGERPRINT_BITS, FINGERPRINT_BITS)
        ),
        n_fingerprints,
        n_parts,
    )
    pieces_by_part = [
        [
            piece.tolist()
            for piece in np.array_split(bits, -(-len(bits) // HISTOGRAM_BITS))
        ]
        for bits in bit_groups
    ]
    pieces = [piece for part in pieces_by_part for piece in part]
    n_values = 1 << HISTOGRAM_BITS

    def count_values(batches: Batches) -> Iterator[np.ndarray]:
        for batch in _iter_fingerprints(batches):
            yield np.array(
                [
                    np.bincount(_extract_bits(batch, piece), minlength=n_values)
                    for piece in pieces
                ]
            )

    def compute_distance_pmfs(piece: list[int], histogram: np.ndarray) -> np.ndarray:
        values = np.arange(1 << len(piece), dtype=np.uint16)
        pairwise_distances = np.bitwise_count(values[:, None] ^ values)
        return np.array(
            [
                (pairwise_distances == d) @ histogram[: len(values)]
                for d in range(distance + 1)
            ]
        )

    histograms = iter(
        sum_over_tasks(fingerprints, count_values, (len(pieces), n_values))
        / max(n_fingerprints, 1)
    )
    return [
        _BitPartition(
            i, part, [compute_distance_pmfs(piece, next(histograms)) for piece in part]
        )
        for i, part in enumerate(pieces_by_part)
    ]


def _index(fingerprints: DataFrame, parts: Sequence[_BitPartition]) -> DataFrame:
    """Build an inverted index with one or more blocks of ``members`` per ``bucket`` (a part and its bits' value)."""

    def emit_entries(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in _iter_fingerprints(batches):
            for part in parts:
                yield pa.record_batch(
                    [part.buckets(batch), batch], ["bucket", "member"]
                )

    ordered = fingerprints.mapInArrow(emit_entries, "bucket long, member long").orderBy(
        "bucket", "member"
    )
    blocks = ordered.withColumn(
        "block", F.expr(f"monotonically_increasing_id() div {BLOCK_SIZE}")
    )
    return (
        blocks.groupBy("bucket", "block")
        .agg(F.collect_list("member").alias("members"))
        .drop("block")
    )


def _generate_probes(
    fingerprints: DataFrame, parts: Sequence[_BitPartition], n_fingerprints: int
) -> DataFrame:
    """Pair each ``fingerprint`` with every ``bucket`` within its thresholds."""

    def emit_probes(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in _iter_fingerprints(batches):
            for part, thresholds in zip(
                parts,
                allocate_thresholds(
                    [part.costs(batch, n_fingerprints) for part in parts]
                ),
            ):
                for threshold in np.unique(thresholds[thresholds >= 0]):
                    queries = batch[thresholds == threshold]
                    masks = part.flips(threshold)
                    for rows in slice_by_size(
                        np.full(len(queries), len(masks)), _PROBES_PER_BATCH
                    ):
                        buckets = (part.buckets(queries[rows])[:, None] ^ masks).ravel()
                        yield pa.record_batch(
                            [buckets, np.repeat(queries[rows], len(masks))],
                            ["bucket", "fingerprint"],
                        )

    return fingerprints.mapInArrow(emit_probes, "bucket long, fingerprint long")


def _plan_skewed_bucket_grids(index: DataFrame, sampled_probes: DataFrame) -> DataFrame:
    """Return the grid size (``columns``, ``lines``) of each ``bucket`` with too many members or probes for one tile.

    Members are counted from the index. Probe counts are estimated from a sample of the fingerprints, which affects only
    how the work is distributed.
    """
    full_blocks = index.filter(F.size("members") == BLOCK_SIZE).selectExpr(
        "bucket", "true AS is_block"
    )
    by_bucket = full_blocks.union(sampled_probes.selectExpr("bucket", "false")).groupBy(
        "bucket"
    )
    n_columns = F.greatest(
        F.ceil(F.count_if("is_block") * BLOCK_SIZE / TILE_SIZE), F.lit(1)
    )
    n_lines = F.greatest(
        F.ceil(F.count_if(~F.col("is_block")) / SAMPLE_FRACTION / TILE_PROBES),
        n_columns,
    )
    return by_bucket.agg(n_columns.alias("columns"), n_lines.alias("lines")).filter(
        F.col("lines") > 1
    )


def _candidates(probes: DataFrame, index: DataFrame, grids: DataFrame) -> DataFrame:
    """Join each probe to every block in its bucket, salting the skewed buckets.

    The tiles of a bucket's grid are spread across tasks. A probe is replicated along one ``line`` of the grid and a
    block along one ``column``, so each pair is joined exactly once. Buckets missing from the materialised table
    ``grids`` use a single tile.
    """

    def assign_tiles(
        df: DataFrame, hash_col: str, salt_axis: str, replica_axis: str
    ) -> DataFrame:
        n_salts, n_replicas = (
            F.coalesce(f"{name}s", F.lit(1)) for name in (salt_axis, replica_axis)
        )
        tile_cols = F.pmod(F.xxhash64(hash_col), n_salts).alias(salt_axis), F.explode(
            F.sequence(F.lit(0), n_replicas - 1)
        ).alias(replica_axis)
        return join_lookup(df, grids, ["bucket"], "left").select(
            *df.columns, *tile_cols
        )

    blocks = assign_tiles(index, "members", "column", "line")
    return assign_tiles(probes, "fingerprint", "line", "column").join(
        blocks, ["bucket", "line", "column"]
    )


def find_spanning_edges(
    fingerprints: DataFrame, distance: int, n_parts: int | None = None
) -> DataFrame:
    """Return edges (``node``, ``parent``) spanning the connected components of fingerprints within ``distance`` bits.

    ``fingerprints`` must be a materialised table of distinct, signed ``fingerprint`` values. Every matching pair is
    found and verified, but each task emits only a spanning forest of its pairs, so a dense cluster never outputs all of
    them. The number of parts must be at least 2 and only affects performance.
    """
    n_fingerprints = fingerprints.count()
    parts = _plan_bit_partitions(
        fingerprints,
        n_fingerprints,
        distance,
        n_parts or choose_part_count(n_fingerprints, distance),
    )
    index = materialize_as_table(_index(fingerprints, parts))
    grids = materialize_as_table(
        _plan_skewed_bucket_grids(
            index,
            _generate_probes(
                fingerprints.sample(SAMPLE_FRACTION, seed=0), parts, n_fingerprints
            ),
        )
    )
    matches = F.expr(
        f"filter(members, member -> member < fingerprint AND bit_count(member ^ fingerprint) <= {distance})"
    )
    hits = _candidates(
        _generate_probes(fingerprints, parts, n_fingerprints), index, grids
    ).select("fingerprint", matches.alias("near"))

    def to_edges(batch: pa.RecordBatch) -> Edges:
        sources = batch["fingerprint"].take(pc.list_parent_indices(batch["near"]))
        return sources.to_numpy(), batch["near"].flatten().to_numpy()

    def build_spanning_forest(batches: Batches) -> Iterator[pa.RecordBatch]:
        return reduce_to_stars(map(to_edges, batches))

    return hits.filter(F.size("near") > 0).mapInArrow(
        build_spanning_forest, EDGE_SCHEMA
    )

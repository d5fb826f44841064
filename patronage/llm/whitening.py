"""PCA whitening: centre embeddings and scale their top principal components to unit variance.

Vectors are quantized to integers so that they can be summed and deduplicated exactly. The distinct vectors are stored
in blocks of the smallest integer dtype that fits, which :mod:`~patronage.llm.lanczos` iterates over. The covariance
matrix is never built: each pass costs two matrix-vector products per block, and each task returns a single vector.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.arrays import Batches, segment_indices, sum_over_tasks
from patronage.llm.lanczos import top_singular_vectors
from patronage.sources.scratch import small_arrow_batches, materialize_as_table
from patronage.sources.storage import publish, read_published

STEPS_PER_UNIT = 256

# Matrix entries per stored block. A task centres and multiplies one block at a time.
BLOCK_ENTRIES = 1 << 18

_MODEL_SCHEMA = """n long, sums array<decimal(38)>, components array<array<double>>, deviations array<double>,
total_variance double, identity_error double"""


def quantize_embeddings(
    embeddings: DataFrame, steps_per_unit: int = STEPS_PER_UNIT
) -> DataFrame:
    """Return ``vec_id`` and ``vector``, the ``embedding`` scaled by ``steps_per_unit`` and floored to 64-bit integers.

    Rows whose embedding is null or contains a null, NaN or infinity are dropped. Other columns are ignored.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    quantized = F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * steps_per_unit)
    )
    return embeddings.filter(is_finite).select("vec_id", quantized.alias("vector"))


def _blocks(
    batches: Batches, n_dims: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield blocks of rows, each with a matrix of its vectors zero-padded to ``n_dims``."""
    block_size = max(BLOCK_ENTRIES // max(n_dims, 1), 1)
    for rows in (
        batch[start : start + block_size]
        for batch in batches
        for start in range(0, len(batch), block_size)
    ):
        matrix = np.zeros((len(rows), n_dims), np.int64)
        matrix[segment_indices(pc.list_value_length(rows["vector"]).to_numpy())] = (
            rows["vector"].flatten().to_numpy()
        )
        yield rows, matrix


class Mean:
    """The exact mean of ``n`` vectors, represented by their per-dimension ``sums``."""

    def __init__(self, n: int, sums: list[int]) -> None:
        self.n, self.sums = n, sums
        self._rough = np.array([total / n for total in sums])
        self._rest = np.array(
            [
                float(Fraction(total, n) - Fraction(approx))
                for total, approx in zip(sums, self._rough)
            ]
        )

    def centred(self, matrix: np.ndarray) -> np.ndarray:
        """Subtract the rounded mean and then its residual from each row, to keep precision when the mean is large."""
        return matrix - self._rough - self._rest

    def scaled_squared_distance(self, vector: Column) -> Column:
        """Return the squared distance from the mean times ``n`` squared, as an integer, or null on 64-bit overflow."""
        quotients, remainders = (
            [divmod(total, self.n)[i] for total in self.sums] for i in (0, 1)
        )
        diffs = F.zip_with(
            vector,
            _long_array_literal(quotients),
            lambda x, q: F.try_subtract(F.zeroifnull(x), q),
        )
        scaled = F.zip_with(
            diffs,
            _long_array_literal(remainders),
            lambda x, r: F.try_subtract(F.try_multiply(x, F.lit(self.n)), r),
        )
        return F.aggregate(
            scaled,
            F.lit(0).cast("long"),
            lambda acc, x: F.try_add(acc, F.try_multiply(x, x)),
        )


def _long_array_literal(values: list[int]) -> Column:
    return F.expr(
        f"cast(array({', '.join(f'{value}L' for value in values)}) AS array<long>)"
    )


@dataclass(frozen=True)
class Whitening:
    """A fitted model: ``mean``, unit-norm ``components`` as rows, their standard ``deviations`` and total variance.

    ``identity_error`` is the maximum absolute difference between the identity matrix and the covariance measured on
    the whitened training vectors.
    """

    mean: Mean
    components: np.ndarray
    deviations: np.ndarray
    total_variance: float
    identity_error: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.deviations**2 / self.total_variance

    def save(self, spark: SparkSession, table: str) -> None:
        """Publish the model as one row, so new vectors such as search queries can be projected into the same space."""
        arrays = (
            list(map(Decimal, self.mean.sums)),
            self.components.tolist(),
            self.deviations.tolist(),
        )
        row = (
            self.mean.n,
            *arrays,
            float(self.total_variance),
            float(self.identity_error),
        )
        publish(spark.createDataFrame([row], _MODEL_SCHEMA).coalesce(1), table)

    @classmethod
    def load(cls, spark: SparkSession, table: str) -> "Whitening":
        """Load the model most recently saved to ``table``, with no loss of precision."""
        n, sums, components, stddevs, *metrics = read_published(spark, table).first()
        matrix = np.reshape(components, (len(stddevs), len(sums)))
        return cls(Mean(n, list(map(int, sums))), matrix, np.array(stddevs), *metrics)

    def apply(self, vectors: DataFrame) -> DataFrame:
        """Return ``vec_id``, ``vector`` and ``whitened`` coordinates, truncating vectors to the fitted dimension.

        This is a row-wise transform with no shuffle. Null ids and duplicates are kept; empty input gives empty output.
        """
        n_dims = len(self.mean.sums)
        projection = self.components.T / self.deviations

        def whiten(batches: Batches) -> Iterator[pa.RecordBatch]:
            for rows, matrix in _blocks(batches, n_dims):
                offsets = np.arange(len(rows) + 1, dtype=np.int32) * len(
                    self.deviations
                )
                whitened = pa.ListArray.from_arrays(
                    offsets, (self.mean.centred(matrix) @ projection).ravel()
                )
                yield rows.append_column("whitened", whitened)

        truncated = vectors.select(
            "vec_id", F.slice("vector", 1, n_dims).alias("vector")
        )
        return truncated.mapInArrow(
            whiten,
            truncated.withColumn("whitened", F.lit(None).cast("array<double>")).schema,
        )


class _CentredMatrix:
    """A materialized block matrix of deduplicated vectors, centred on their ``mean`` during aggregation."""

    def __init__(self, vectors: DataFrame) -> None:
        # Vectors that differ only in trailing zeros are duplicates.
        is_zero = F.transform(F.reverse("vector"), lambda x: x == 0)
        length = (
            F.size("vector")
            + 1
            - F.array_position(F.array_append(is_zero, False), False).cast("int")
        )
        trimmed = F.when(
            F.try_element_at("vector", F.lit(-1)) == 0, F.slice("vector", 1, length)
        )
        deduplicated = materialize_as_table(
            vectors.select(F.coalesce(trimmed, "vector").alias("vector")).distinct()
        )
        agg_exprs = [
            F.sum(F.col("col").cast("decimal(28)")),
            F.min("col"),
            F.max("col"),
        ]
        dim_stats = sorted(
            deduplicated.select(F.posexplode("vector"))
            .groupBy("pos")
            .agg(*agg_exprs)
            .collect()
        )
        self.mean = Mean(
            deduplicated.count(), [int(total) for _, total, _, _ in dim_stats]
        )
        signed_bound = min(
            [-1, *[min(dim_min, -1 - dim_max) for _, _, dim_min, dim_max in dim_stats]]
        )
        self.width, self._type = n_dims, dtype = len(dim_stats), np.min_scalar_type(
            signed_bound
        ).newbyteorder("<")

        def serialize_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
            for _, matrix in _blocks(batches, n_dims):
                yield pa.record_batch({"block": [matrix.astype(dtype).tobytes()]})

        self._stored = materialize_as_table(
            deduplicated.mapInArrow(serialize_blocks, "block binary"), large_rows=True
        )
        self._n_tasks = self._stored.rdd.getNumPartitions()

    def summed(
        self, func: Callable[[np.ndarray], np.ndarray], *shape: int
    ) -> np.ndarray:
        """Apply ``func`` to each block of centred rows and sum the results."""
        if not self.width or 0 in shape:
            return np.zeros(shape)
        mean = self.mean
        dtype = self._type
        n_dims = self.width

        def map_blocks(batches: Batches) -> Iterator[np.ndarray]:
            for block in (block for batch in batches for block in batch["block"]):
                yield func(
                    mean.centred(
                        np.frombuffer(block.as_buffer(), dtype).reshape(-1, n_dims)
                    )
                )

        with small_arrow_batches(self._stored.sparkSession):
            return sum_over_tasks(self._stored, map_blocks, shape, self._n_tasks)

    def products(self, w: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the squared norm of u = X w, and X^T u."""
        sums = self.summed(
            lambda block: np.append((u := block @ w) @ u, u @ block), 1 + self.width
        )
        return sums[0], sums[1:]


def fit_whitening(vectors: DataFrame, n_components: int) -> Whitening:
    """Fit PCA whitening with the top ``n_components`` components to the output of :func:`quantize_embeddings`.

    Vectors are deduplicated and zero-padded to the longest, and population covariance is used. Zero-variance
    directions are dropped, so there may be fewer components than requested, and none for a single vector or an empty
    table. Components with equal variance form an arbitrary orthogonal basis of their subspace. Signs are chosen so
    that each component's largest-magnitude entry is positive.
    """
    if n_components < 1:
        raise ValueError(f"n_components must be at least 1, not {n_components}")
    matrix = _CentredMatrix(vectors)
    n, (sum_squares,) = max(matrix.mean.n, 1), matrix.summed(
        lambda block: np.vdot(block, block), 1
    )
    eigenvalues, components = top_singular_vectors(
        matrix.products, matrix.width, sum_squares, n_components
    )
    for component in components:
        component *= np.sign(component[np.abs(component).argmax()])

    stddevs = np.sqrt(eigenvalues / n)
    rank = len(eigenvalues)
    projection = components.T / stddevs
    covariance = (
        matrix.summed(
            lambda block: (whitened := block @ projection).T @ whitened, rank, rank
        )
        / n
    )
    return Whitening(
        matrix.mean,
        components,
        stddevs,
        sum_squares / n,
        np.abs(covariance - np.eye(rank)).max(initial=0),
    )

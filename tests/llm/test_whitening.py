import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from patronage.llm import arrays, queries, whitening
from patronage.llm.lanczos import Bidiagonalisation, top_singular_vectors


def make_matmul_fn(matrix, calls=None):
    def matmul(w):
        if calls is not None:
            calls.append(w)
        return (u := matrix @ w) @ u, u @ matrix

    return matmul


def make_matrix_with_spectrum(spectrum, seed=0):
    rng = np.random.default_rng(seed)
    left, right = (
        np.linalg.qr(rng.normal(size=(n_rows, len(spectrum)))).Q
        for n_rows in (2 * len(spectrum), len(spectrum))
    )
    return left * spectrum @ right


SPECTRA = {
    "flat": np.linspace(1.1, 1, 64),
    "flat with dead directions": np.append(np.linspace(1.1, 1, 60), np.zeros(4)),
    "falling": 1 / np.arange(1, 301),
    "repeated at the top": np.append([9, 9, 9], 8 / np.arange(1, 298)),
    "all equal": np.ones(20),
    "rank two": np.append([5, 1], np.zeros(30)),
    "steep": 0.1 ** np.arange(12),
    "narrow": np.array([2.0]),
}


@pytest.mark.parametrize("spectrum", SPECTRA.values(), ids=SPECTRA)
@pytest.mark.parametrize("seed", range(3))
def test_top_singular_vectors_are_eigenvectors_to_double_precision(spectrum, seed):
    matrix = make_matrix_with_spectrum(spectrum, seed)
    expected = spectrum[:4][spectrum[:4] > 0] ** 2
    values, vectors = top_singular_vectors(
        make_matmul_fn(matrix), len(spectrum), np.vdot(matrix, matrix), 4
    )
    np.testing.assert_allclose(values, expected, rtol=0, atol=1e-13 * expected[0])
    np.testing.assert_allclose(vectors @ vectors.T, np.eye(len(expected)), atol=1e-13)
    np.testing.assert_allclose(
        vectors @ matrix.T @ matrix,
        values[:, None] * vectors,
        rtol=0,
        atol=1e-13 * expected[0],
    )


def test_decaying_spectrum_converges_in_far_fewer_passes_than_dimensions():
    matrix = make_matrix_with_spectrum(SPECTRA["falling"])
    calls = []
    top_singular_vectors(make_matmul_fn(matrix, calls), 300, np.vdot(matrix, matrix), 4)
    assert len(calls) < 50


def test_bases_stay_orthonormal_and_yield_bidiagonal_matrix():
    matrix = make_matrix_with_spectrum(SPECTRA["falling"])
    solver = Bidiagonalisation(
        make_matmul_fn(matrix), 0.01, np.ones(300), np.empty((0, 300))
    )
    for _ in range(120):
        solver.step()
    damped = np.vstack([matrix, 0.1 * np.eye(300)])
    left = solver.left @ damped.T
    np.testing.assert_allclose(
        [left @ left.T, solver.right @ solver.right.T], [np.eye(120)] * 2, atol=1e-13
    )
    np.testing.assert_allclose(
        left @ damped @ solver.right.T, solver.matrix(), atol=1e-13
    )


def write_data_dir(spark, tmp_path, rows):
    embeddings_df = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>"
    ).coalesce(2)
    conflicting_columns = {
        name: F.lit(name)
        for name in ("vector", "whitened", "n", "pos", "col", "deviation", "block")
    }
    embeddings_df.withColumns(conflicting_columns).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    return str(tmp_path)


def assert_matches_numpy(spark, data_dir):
    input_rows = queries.read_corpus(spark, data_dir, "embeddings").collect()
    rows = [
        row
        for row in input_rows
        if row[1] is not None
        and all(c is not None and math.isfinite(c) for c in row[1])
    ]
    rows, n_dims = sorted(rows, key=lambda row: repr(row[0])), max(
        len(row[1]) for row in rows
    )
    quantized = np.array(
        [
            [math.floor(256 * c) for c in row[1]] + [0] * (n_dims - len(row[1]))
            for row in rows
        ]
    )
    distinct_vectors = np.unique(quantized, axis=0)
    n = len(distinct_vectors)
    sums = distinct_vectors.sum(axis=0)
    centered = (n * distinct_vectors - sums) / n
    variances, eigenvectors = np.linalg.eigh(centered.T @ centered / n)
    top_indices = [
        index for index in np.argsort(-variances)[:4] if variances[index] > 1e-6
    ]
    whitened = (
        (n * quantized - sums)
        / n
        @ eigenvectors[:, top_indices]
        / np.sqrt(variances[top_indices])
    )

    result_rows = sorted(
        queries.whitened_embeddings(spark, data_dir).collect(),
        key=lambda row: repr(row.vec_id),
    )
    assert len(result_rows) == len(rows) * len(top_indices) and {
        row.n for row in result_rows
    } == {n}
    assert (
        len({row.identity_error for row in result_rows}) == 1
        and result_rows[0].identity_error < 1e-12
    )
    for component, index in enumerate(top_indices):
        component_rows = [row for row in result_rows if row.component == component + 1]
        deviations = ((n * quantized - sums) ** 2).sum(axis=1)
        assert [(row.vec_id, row.deviation) for row in component_rows] == [
            (row[0], x) for row, x in zip(rows, deviations)
        ]
        actual = np.array([row.whitened for row in component_rows])
        expected = whitened[:, component]
        np.testing.assert_allclose(
            actual * np.sign(actual @ expected), expected, atol=1e-10
        )
        np.testing.assert_allclose(
            [row.explained for row in component_rows],
            variances[index] / variances.sum(),
            rtol=1e-12,
        )


def test_query_matches_numpy_eigendecomposition(spark, medium_dir):
    assert_matches_numpy(spark, medium_dir)


@pytest.mark.parametrize("n_fitted", [0, 30])
def test_reloaded_model_whitens_new_vectors_identically(spark, tmp_path, n_fitted):
    # The sum over the first dimension overflows 64 bits.
    vector_expr = f"array({2**62}, id, id * id % 7) AS vector"
    vectors_df = spark.range(0, 40, numPartitions=1).selectExpr(
        "id AS vec_id", vector_expr
    )
    model = whitening.fit_whitening(vectors_df.filter(F.col("vec_id") < n_fitted), 2)
    model.save(spark, f"{tmp_path}/fit")
    loaded_model = whitening.Whitening.load(spark, f"{tmp_path}/fit")
    assert loaded_model.mean.sums == model.mean.sums and list(
        loaded_model.explained
    ) == list(model.explained)
    assert loaded_model.apply(vectors_df).collect() == model.apply(vectors_df).collect()


def test_three_points_have_two_components(spark, tmp_path):
    assert_matches_numpy(
        spark,
        write_data_dir(
            spark, tmp_path, [(1, [1.0, 0.0, 2.0, 5.0, 1.0]), (2, []), (3, [-3.0] * 5)]
        ),
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, [])], [(1, [0.5, 1.0]), (2, [0.5, 1.0]), (3, None)]]
)
def test_zero_variance_returns_no_components(spark, tmp_path, rows):
    assert (
        queries.whitened_embeddings(
            spark, write_data_dir(spark, tmp_path, rows)
        ).collect()
        == []
    )


def test_deviation_is_null_on_int64_overflow(spark, tmp_path):
    result_rows = queries.whitened_embeddings(
        spark, write_data_dir(spark, tmp_path, [(1, [1e300]), (2, [-1e300])])
    ).collect()
    assert [
        (row.deviation, round(row.whitened, 12)) for row in sorted(result_rows)
    ] == [(None, 1), (None, -1)]

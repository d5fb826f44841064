import tracemalloc

import numpy as np
import pytest
from patronage.queries import models
from tests import brute_force, samples


def _assert_matches_brute_force(spark, data_dir):
    train, test, _ = brute_force.read_sides(data_dir)
    k, votes = brute_force.knn_votes(train, test)

    cv_results = models.knn_tune(spark, data_dir).toPandas().sort_values("k")
    np.testing.assert_allclose(
        cv_results["mean_f1"], brute_force.knn_cv_scores(train), atol=1e-12
    )
    assert list(cv_results["k"][cv_results["is_best"]]) == [k]

    actual = models.knn_predict(spark, data_dir).toPandas().sort_values("customer_id")
    expected = np.column_stack(
        [test.ids, test.labels, np.full(len(votes), k), votes, votes * 2 > k]
    )
    np.testing.assert_array_equal(actual, expected)


def test_knn_votes_match_brute_force(spark, medium_dir):
    _assert_matches_brute_force(spark, medium_dir)


def test_approximate_neighbours_have_high_recall(spark, large_dir):
    train, test, _ = brute_force.read_sides(large_dir)
    actual = (
        models.approx_nearest_customers(spark, large_dir)
        .toPandas()
        .sort_values(["customer_id", "place"])
    )
    assert list(actual["place"]) == list(range(1, 26)) * len(test.ids)
    assert not actual.duplicated(["customer_id", "neighbor_id"]).any()
    assert actual.equals(actual.sort_values(["customer_id", "distance", "neighbor_id"]))

    train_indices = np.searchsorted(train.ids, actual["neighbor_id"])
    np.testing.assert_array_equal(actual["neighbor_churn"], train.labels[train_indices])
    true_distances = np.linalg.norm(
        train.scaled[train_indices] - test.scaled.repeat(25, axis=0), axis=1
    )
    np.testing.assert_allclose(actual["distance"], true_distances, atol=1e-9)

    squared_norms = (train.scaled**2).sum(axis=1)
    radii = np.sqrt(
        [
            np.partition(squared_norms - 2 * (train.scaled @ p), 24)[24] + p @ p
            for p in test.scaled
        ]
    )
    assert np.mean(true_distances <= radii.repeat(25) + 1e-9) > 0.95


def _make_neighbours_df(spark, points, labels, folds):
    ids = np.arange(len(points))
    df = samples.columns(
        spark,
        customer_id=ids,
        label=labels,
        features=points.tolist(),
        folds=folds.tolist(),
    )
    return df.selectExpr(
        "customer_id", "int(label) AS label", "features", "cast(folds AS array<int>)"
    )


def _measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()

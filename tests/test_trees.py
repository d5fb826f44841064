import shutil
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from patronage.queries import models
from tests import brute_force, samples


def _make_training_df(spark, points, labels):
    features = np.array(points, float).tolist()
    labels = np.array(labels, np.int32)
    return samples.columns(
        spark, customer_id=np.arange(len(labels)), label=labels, features=features
    )


def test_tuning_and_prediction_f1_are_comparable_to_exhaustive_split_search(
    spark, large_dir
):
    train, test, _ = brute_force.read_sides(large_dir)
    cv_results = models.tree_tune(spark, large_dir).toPandas().sort_values("max_depth")
    assert (
        np.abs(cv_results["mean_f1"] - brute_force.tree_cv_scores(train)).mean() < 0.01
    )

    (best_depth,) = cv_results["max_depth"][cv_results["is_best"]]
    actual = models.tree_predict(spark, large_dir).toPandas().sort_values("customer_id")
    assert set(zip(actual["best_depth"], actual["max_depth"], strict=True)) == {
        (best_depth, best_depth + 2)
    }
    exact_predictions = brute_force.tree_predictions(
        train.raw, train.labels, test.raw, best_depth + 2
    )[:, -1]
    assert (
        brute_force.f1(test.labels, actual["prediction"])
        > brute_force.f1(test.labels, exact_predictions) - 0.02
    )

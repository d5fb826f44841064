import shutil

import numpy as np
import pandas as pd
import pytest
from patronage.queries import models
from tests import brute_force, samples


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_logistic_fit_matches_reference_solution(spark, data_dir):
    train, test, feature_cols = brute_force.read_sides(data_dir)
    expected = brute_force.fit_logistic_regression(train)

    actual = (
        models.logistic_coefficients(spark, data_dir)
        .toPandas()
        .set_index("term")
        .loc[[*feature_cols, "intercept"]]
    )
    np.testing.assert_allclose(actual["weight"], expected, atol=1e-5)
    np.testing.assert_allclose(actual["odds_ratio"], np.exp(expected), rtol=1e-4)

    scored = (
        models.logistic_predict(spark, data_dir).toPandas().sort_values("customer_id")
    )
    assert list(scored["customer_id"]) == list(test.ids)
    probabilities = np.exp(
        -np.logaddexp(0, -(test.scaled @ expected[:-1] + expected[-1]))
    )
    np.testing.assert_allclose(
        scored["probability"], probabilities, rtol=1e-3, atol=1e-200
    )
    assert list(scored["prediction"]) == list(scored["probability"] > 0.5)


def test_lasso_path_and_scores_match_coordinate_descent(spark, data_dir):
    train, test, feature_cols = brute_force.read_sides(data_dir)
    max_penalty = np.abs(
        train.scaled.T @ (train.labels - train.labels.mean())
    ).max() / len(train.ids)
    penalties = max_penalty * 10 ** (-3 * np.arange(100) / 99)
    folds = brute_force.assign_folds(np.zeros(len(train.ids)))
    errors = np.zeros(100)
    for val_mask in (folds == fold for fold in range(3)):
        path = brute_force.lasso_path(
            train.scaled[~val_mask], train.labels[~val_mask], penalties
        )
        errors += [
            np.mean((train.scaled[val_mask] @ w + b - train.labels[val_mask]) ** 2) / 3
            for w, b in path
        ]

    actual = models.lasso_penalty_path(spark, data_dir).toPandas().sort_values("step")
    np.testing.assert_allclose(actual["penalty"], penalties, rtol=1e-9)
    np.testing.assert_allclose(actual["cv_mse"], errors, rtol=1e-4)
    assert list(np.flatnonzero(actual["is_best"])) == [errors.argmin()]

    weights, intercept = brute_force.lasso_path(
        train.scaled, train.labels, penalties[: errors.argmin() + 1]
    )[-1]
    scored = (
        models.lasso_cv_predict(spark, data_dir).toPandas().sort_values("customer_id")
    )
    np.testing.assert_allclose(scored["penalty"], penalties[errors.argmin()])
    np.testing.assert_allclose(
        scored["score"], test.scaled @ weights + intercept, rtol=1e-4, atol=1e-4
    )

    terms = models.lasso_coefficients(spark, data_dir).toPandas().set_index("term")
    np.testing.assert_allclose(
        train.scaled @ terms["weight"][feature_cols], train.scaled @ weights, atol=1e-4
    )
    assert 0 < terms["selected"][feature_cols].sum() < len(feature_cols)


def test_threshold_tuning_ignores_test_labels(spark, data_dir, tmp_path):
    shutil.copyfile(
        f"{data_dir}/train_customers.parquet", tmp_path / "train_customers.parquet"
    )
    test = spark.read.parquet(f"{data_dir}/test_customers.parquet")
    test.withColumn("churn", 1 - test["churn"]).write.parquet(
        f"{tmp_path}/test_customers.parquet"
    )
    actual, flipped = (
        models.lasso_threshold_on_training(spark, path)
        .toPandas()
        .set_index(["side", "customer_id"])
        .sort_index()
        for path in (data_dir, str(tmp_path))
    )
    pd.testing.assert_frame_equal(
        actual.loc[:, "penalty":"prediction"], flipped.loc[:, "penalty":"prediction"]
    )

    expected = (
        models.lasso_cv_predict(spark, data_dir).toPandas().sort_values("customer_id")
    )
    np.testing.assert_allclose(actual.loc["test", "score"], expected["score"])
    assert set(actual["threshold"]) == {
        brute_force.best_threshold(
            *actual.loc["train", ["churn", "score"]].to_numpy().T
        )
    }
    assert list(actual["prediction"]) == list(actual["score"] > actual["threshold"])
    for _, split in actual.groupby("side"):
        np.testing.assert_allclose(
            split["f1"], brute_force.f1(split["churn"], split["prediction"])
        )
        np.testing.assert_allclose(
            split["precision"], split["churn"][split["prediction"] == 1].mean()
        )


@pytest.mark.parametrize(
    "query",
    [
        models.logistic_predict,
        models.logistic_coefficients,
        models.lasso_penalty_path,
        models.lasso_coefficients,
        models.naive_bayes_predict,
    ],
)
def test_single_class_data_returns_no_rows(spark, tmp_path, query):
    non_churners = [{**row, "churn": 0} for row in samples.random_customers(20, seed=2)]
    assert (
        query(
            spark,
            samples.write_tables(
                tmp_path, train_customers=non_churners, test_customers=non_churners
            ),
        ).count()
        == 0
    )


def test_lasso_predicts_constant_for_single_class_data(spark, tmp_path):
    churners = [{**row, "churn": 1} for row in samples.random_customers(10, seed=2)]
    data_dir = samples.write_tables(
        tmp_path, train_customers=churners, test_customers=churners
    )
    assert (
        models.lasso_cv_predict(spark, data_dir).select("penalty", "score").collect()
        == [(0, 1)] * 10
    )
    assert [
        row[2:] for row in models.lasso_threshold_on_training(spark, data_dir).collect()
    ] == [(1, 0, 1, 199 * 0.005, 1, 1, 1)] * 20


def test_threshold_tuning_returns_no_rows_without_training_data(spark, tmp_path):
    data_dir = samples.write_tables(
        tmp_path, test_customers=samples.random_customers(10, seed=2)
    )
    assert models.lasso_threshold_on_training(spark, data_dir).isEmpty()


def test_random_baseline_matches_churn_rate_in_each_class(spark, large_dir):
    rows = models.baseline_predictions(spark, large_dir).toPandas()
    churn_rate = round(rows["churn"].mean(), 4)
    assert set(
        zip(rows["churn_rate"], rows["always_zero"], rows["always_one"], strict=True)
    ) == {(churn_rate, 0, 1)}
    for _, class_rows in rows.groupby("churn"):
        assert abs(class_rows["random_guess"].mean() - churn_rate) < 2 / np.sqrt(
            len(class_rows)
        )

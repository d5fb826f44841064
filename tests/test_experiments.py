import math

import numpy as np
import pytest
from patronage.operators.features import build_customer_features
from patronage.plans.scoring import train_and_score, train_churn_model
from patronage.queries import models
from patronage.sources.storage import read_published
from patronage.sources.tables import read_train_test, read_table
from tests import brute_force
from tests.compare import assert_same_rows


def _stored(spark, output_dir, table):
    return read_published(spark, f"{output_dir}/{table}").toPandas()


def _logistic_margins(train, features):
    weights = brute_force.fit_logistic_regression(train)
    return features @ weights[:-1] + weights[-1]


def test_experiments_on_empty_tables(spark, empty_dir):
    assert [row[1:] for row in models.model_comparison(spark, empty_dir).collect()] == [
        (0,) * 8
    ] * 8
    assert models.holdout_churn_study(spark, empty_dir).isEmpty()
    assert models.nested_cross_validation(spark, empty_dir).isEmpty()


def test_saved_model_scores_current_customers(spark, medium_dir, tmp_path):
    train_df = read_table(spark, medium_dir, "train_customers")
    purchases = read_table(spark, medium_dir, "purchases")
    result = train_and_score(train_df, purchases, str(tmp_path))
    assert_same_rows(
        read_published(spark, f"{tmp_path}/scores").toArrow(), result.toArrow()
    )

    scores, customers = (
        df.toPandas().sort_values("customer_id")
        for df in (result, build_customer_features(purchases))
    )
    train, _, feature_cols = brute_force.read_sides(medium_dir)
    scaled = (
        customers[feature_cols].to_numpy(float) - train.raw.mean(axis=0)
    ) / train.raw.std(axis=0)
    margins = _logistic_margins(train, scaled)
    np.testing.assert_allclose(
        scores["probability"], (1 + np.tanh(margins / 2)) / 2, atol=1e-5
    )
    np.testing.assert_array_equal(scores["prediction"], scores["probability"].round())
    np.testing.assert_array_equal(scores["cltv"], customers["cltv"])
    assert list(scores["scored"]) == list(~np.isnan(margins))
    assert not scores["scored"].all()


def test_training_rejects_single_class_data(spark, awkward_dir, tmp_path):
    with pytest.raises(ValueError, match="customers who churned"):
        train_churn_model(
            read_table(spark, awkward_dir, "train_customers").where("churn = 0"),
            str(tmp_path),
        )

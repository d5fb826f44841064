"""Test score and model diagnostics against hand-computed values and reference implementations."""

from dataclasses import replace
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from patronage.models.data import Split
from patronage.models.importance import group_features, compute_feature_importance
from patronage.operators.calibration import compute_calibration
from patronage.operators.cohorts import compute_cohort_retention
from patronage.plans.preparation import backtest_lifetime_values
from patronage.queries import models
from patronage.sources.storage import read_published
from patronage.sources.tables import read_train_test
from tests import brute_force, samples


def _roc_auc(labels, scores):
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2


def _metrics(labels, predictions, scores):
    precision = labels @ predictions / max(predictions.sum(), 1)
    return np.array(
        [
            precision,
            brute_force.f1(labels, predictions),
            _roc_auc(labels, predictions),
            _roc_auc(labels, scores),
        ]
    )


def _jackknife(paired):
    """Return both models' metrics and the jackknife variance of their difference, using brute-force leave-one-out."""
    a, b = (
        paired[["label", f"prediction_{suffix}", f"score_{suffix}"]].to_numpy()
        for suffix in "xy"
    )
    loo_diffs = [
        _metrics(*np.delete(a, i, 0).T) - _metrics(*np.delete(b, i, 0).T)
        for i in range(len(paired))
    ]
    return _metrics(*a.T), _metrics(*b.T), (len(paired) - 1) * np.var(loo_diffs, axis=0)


def test_boundary_scores_use_upper_bin_and_ties_share_rank_bin(spark):
    outputs = samples.columns(
        spark, score=[-1.0, 0.3, 0.3, 0.3, 2.0], label=[0, 0, 0, 1, 1]
    )
    actual = compute_calibration(
        outputs.selectExpr("0 AS fold", "'m' AS model", "*")
    ).collect()
    expected = [(1, 0, -1, 0, 0.42), (3, 1, 0.3, 1 / 3, 0.42), (1, 1, 2, 1, 0.42)] * 2
    bins = [
        ("rank", 0),
        ("rank", 2),
        ("rank", 8),
        ("score", 0),
        ("score", 3),
        ("score", 9),
    ]
    assert {row[2:4]: row[4:] for row in actual} == dict(
        zip(bins, map(pytest.approx, expected), strict=True)
    )


def _make_purchases_df(spark, *purchases):
    rows = [
        {
            "txn_id": n,
            "customer_id": customer_id,
            "purchase_ts": datetime.fromisoformat(ts),
            "total_amount": amount,
        }
        for n, (customer_id, ts, amount) in enumerate(purchases)
    ]
    return samples.make_df(
        spark, "purchases", [row | {"returned": 0.0} for row in rows]
    )


def test_cohorts_cover_all_complete_months_when_last_purchase_is_anonymous(spark):
    visits = [
        (1, "2021-01-31"),
        (1, "2021-02-01"),
        (1, "2021-02-02"),
        (2, "2021-01-01"),
        (3, "2021-03-09"),
    ]
    purchases = _make_purchases_df(
        spark,
        *[
            (*visit, None)
            for visit in [*visits, (None, "2020-05-05"), (None, "2021-04-01")]
        ],
    )
    assert sorted(compute_cohort_retention(purchases).collect()) == [
        ("2021-01", 0, 2, 2, 1.0),
        ("2021-01", 1, 2, 1, 0.5),
        ("2021-01", 2, 2, 0, 0.0),
        ("2021-03", 0, 1, 1, 1.0),
    ]


def test_backtest_ranks_on_history_only_and_rerun_overwrites_output(spark, tmp_path):
    history = [
        (1, "2020-01-01", 50),
        (2, "2020-01-01", 50),
        (3, "2020-02-29 23:59:59", 9),
        (4, "2020-01-01", None),
    ]
    holdout = [
        (3, "2020-03-01", 900),
        (1, "2021-02-28", -300),
        (2, "2020-06-01", None),
        (5, "2020-06-01", 7),
    ]
    backtest_lifetime_values(_make_purchases_df(spark, *history), str(tmp_path))
    lift = backtest_lifetime_values(
        _make_purchases_df(spark, *history, *holdout, (2, "2021-03-01", 10**6)),
        str(tmp_path),
    )
    assert sorted(lift.collect()) == [
        ("cltv", 0, 3, 3, 600, 1.0),
        ("total_spend", 0, 2, 2, -300, -0.75),
        ("total_spend", 6, 1, 1, 900, 4.5),
    ]
    customers = read_published(spark, f"{tmp_path}/customers").drop(
        "cltv", "cltv_tenth"
    )
    assert sorted(customers.collect()) == [
        (1, 50, 0, 1, -300),
        (2, 50, 0, 1, 0),
        (3, 9, 6, 1, 900),
    ]


def test_importance_matches_independently_fitted_models(spark, medium_dir):
    train, test, feature_cols = brute_force.read_sides(medium_dir)
    groups = {"none": [], **group_features(feature_cols)}
    expected = {}
    assert len(groups) == 17 and [
        len(groups[name]) for name in ("age", "category", "payment")
    ] == [3, 4, 3]
    for group, dropped_cols in groups.items():
        feature_idx = [
            i for i, name in enumerate(feature_cols) if name not in dropped_cols
        ]
        weights = brute_force.fit_logistic_regression(
            replace(train, scaled=train.scaled[:, feature_idx])
        )
        margins = test.scaled[:, feature_idx] @ weights[:-1] + weights[-1]
        loss = np.mean(np.logaddexp(0, margins) - test.labels * margins)
        expected[group] = (
            len(feature_idx),
            loss,
            loss - expected["none"][1] if expected else 0,
            _roc_auc(test.labels, margins),
        )
    actual = models.churn_input_importance(spark, medium_dir).collect()
    assert {row[0]: pytest.approx(row[1:], abs=1e-6) for row in actual} == expected


def test_importance_requires_both_classes_for_fit_and_auc(spark, small_dir):
    train, test = read_train_test(spark, small_dir)
    assert compute_feature_importance(
        Split.of(train.where("churn = 0"), test)
    ).isEmpty()
    assert compute_feature_importance(Split.of(train, test.limit(0)), {}).isEmpty()
    actual = compute_feature_importance(
        Split.of(train, test.where("churn = 0")), {"value": ["cltv", "mean_spend"]}
    )
    assert sorted(actual.select("left_out", "n_inputs", "auc").collect()) == [
        ("none", 23, None),
        ("value", 21, None),
    ]

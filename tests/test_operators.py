"""Test the general-purpose operators against NumPy, pandas and exact arithmetic."""

from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from patronage.functions.numbers import rounded_ratio
from patronage.operators import bloom, distributions, evaluation, quality, skew
from patronage.operators.correlation import compute_correlation_matrix
from patronage.operators.scaling import Standardizer
from patronage.sources.schemas import FLAGS, MEASURES
from patronage.sources.tables import read_table
from tests.samples import columns


def test_rounded_ratio_uses_exact_half_even_rounding(spark):
    pairs = [(n, d) for d in (1, 8, 200, 400) for n in range(0, 420, 3)] + [
        (10**14 + 5, 1000),
        (201, 200),
    ]
    ratios_df = columns(
        spark, n=[n for n, _ in pairs] + [1], d=[d for _, d in pairs] + [0]
    )
    actual = [
        row[0]
        for row in ratios_df.select(rounded_ratio(F.col("n"), F.col("d"), 2)).collect()
    ]
    assert actual == [float(round(Fraction(n, d), 2)) for n, d in pairs] + [None]


def test_whiskers_end_at_last_value_within_iqr_fences(spark):
    counts_df = distributions.materialize_value_counts(
        columns(spark, x=[1, 2, 3, 4, 100]), ["x"]
    )
    assert distributions.compute_box_stats(counts_df).first() == (
        "x",
        5,
        2,
        3,
        4,
        1,
        4,
        0,
        1,
    )


@pytest.mark.parametrize(
    ("values", "wanted"),
    [
        pytest.param(
            list(range(16)), [1] * 14 + [2], id="the maximum is in the last bin"
        ),
        pytest.param([n / 4 for n in range(16)], [1] * 14 + [2], id="fractions"),
        pytest.param([5, 5], [0] * 7 + [2] + [0] * 7, id="a constant is in the middle"),
        pytest.param(
            [0, 6 * 10**17 - 1, 6 * 10**17, 9 * 10**18],
            [2, 1] + [0] * 12 + [1],
            id="beyond doubles",
        ),
    ],
)
def test_histogram(spark, values, wanted):
    bins_df = distributions.compute_histogram(
        distributions.materialize_value_counts(columns(spark, x=values), ["x"])
    ).orderBy("bin")
    assert [row["n"] for row in bins_df.collect()] == wanted


@pytest.mark.parametrize("n_more_columns", [0, 12])
def test_correlations_handle_all_null_column_and_large_values(
    spark, small_dir, n_more_columns
):
    names = [*MEASURES, *FLAGS]
    extra_columns = {f"x{i}": F.hash("txn_id", F.lit(i)) for i in range(n_more_columns)}
    overrides = {
        "returned": F.lit(None).cast("double"),
        "quantity": F.col("quantity") + 10**9,
    }
    purchases_df = (
        read_table(spark, small_dir, "purchases")
        .withColumns(overrides | extra_columns)
        .repartition(3)
    )
    values = purchases_df.select(names).toPandas().astype(float)

    def compute_expected(a, b):
        pairs = values[[a, b]].dropna().to_numpy()
        return len(pairs), (
            pytest.approx(np.corrcoef(pairs.T)[0, 1], abs=2e-7) if len(pairs) else None
        )

    actual = {
        row[:2]: row[2:]
        for row in compute_correlation_matrix(
            purchases_df, [*names, *extra_columns]
        ).collect()
    }
    assert [actual[a, b] for a in names for b in names] == [
        compute_expected(a, b) for a in names for b in names
    ]
    assert actual["quantity", "quantity"][1] == 1


def test_attribute_consistency_counts_singletons_and_inconsistent_keys(spark):
    df = columns(spark, key=[1, 1, 1, 2, 2, 2, 2, 3], name=list("AABAABBC"))
    assert quality.compute_attribute_consistency(df, "key", ["name"]).collect() == [
        ("name", 1, 2)
    ]


def test_split_heavy_keys_isolates_skew_without_losing_rows(spark, monkeypatch):
    skewed_df = spark.range(300_000).selectExpr("IF(id < 200000, id % 2, id) AS key")
    assert [df.count() for df in skew.split_heavy_keys(skewed_df, "key")] == [
        100_000,
        200_000,
    ]
    assert skew.split_heavy_keys(skewed_df.where("key > 1"), "key")[1] is None

    monkeypatch.setattr(skew, "HEAVY_KEYS", 1)
    monkeypatch.setattr(skew, "OVERSIZE_ROWS", 50_000)
    assert [df.count() for df in skew.split_heavy_keys(skewed_df, "key")] == [
        0,
        300_000,
    ]


def test_standardizer_uses_population_stddev_of_training_data(spark):
    scaler = Standardizer.fit(
        columns(spark, x=[1, 3], constant=[0.1, 0.1]), ["x", "constant"]
    )
    assert scaler.apply(columns(spark, x=[1, 5], constant=[0.1, 2.1])).collect() == [
        (-1, 0),
        (3, 2),
    ]


@pytest.fixture
def outputs(spark):
    df = columns(
        spark,
        label=[1, 0, 1, 0, 0, 1],
        score=[0.902, 0.702, 0.602, 0.302, 0.102, 0.402],
    )
    return df.selectExpr("0 AS fold", "'m' AS model", "*")


def test_threshold_tuning_breaks_ties_by_largest_threshold(outputs):
    best = (
        evaluation.select_best_outcomes(outputs)
        .withColumn("auc", evaluation.decision_auc())
        .first()
    )
    assert best[2:] == pytest.approx((0.4, 2, 1, 0, 3, 0.75, 6 / 7, 5 / 6))
    assert evaluation.score_auc(outputs).first()["score_auc"] == pytest.approx(7 / 9)


def test_threshold_can_be_tuned_on_separate_dataframe(outputs):
    predictions = evaluation.with_predictions(
        outputs, tuned_on=outputs.where("score > 0.7")
    ).collect()
    assert {
        (row["threshold"], row["prediction"] == (row["score"] > 0.9))
        for row in predictions
    } == {(0.9, True)}


def test_mean_roc_pads_fold_with_constant_scores(outputs):
    folds_df = outputs.unionByName(
        outputs.withColumns({"fold": F.lit(1), "score": F.lit(0.0)})
    )
    roc_df = (
        evaluation.mean_roc(evaluation.select_best_outcomes(folds_df))
        .orderBy("point")
        .select("mean_fpr", "mean_tpr")
    )
    np.testing.assert_allclose(roc_df.collect(), [(0, 0), (2 / 3, 1), (1, 1)])


@pytest.mark.parametrize(
    ("max_pages", "most_others"), [(bloom.MAX_PAGES, 0.01), (2, 0.3)]
)
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch, max_pages, most_others
):
    monkeypatch.setattr(bloom, "MAX_PAGES", max_pages)
    candidates, unmatched = bloom.split_by_bloom_filter(
        spark.range(100_000), spark.range(0, 100_000, 5), F.xxhash64("id")
    )
    assert (
        "hashpartitioning"
        not in unmatched._jdf.queryExecution().executedPlan().toString()
    )
    candidates, unmatched = (
        df.toArrow()["id"].to_numpy() for df in (candidates, unmatched)
    )
    assert sorted([*candidates, *unmatched]) == list(range(100_000)) and all(
        unmatched % 5
    )
    assert len(candidates) - 20_000 < most_others * 80_000

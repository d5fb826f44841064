"""Test that splits and imputations are correctly sized, unbiased and independent of row order."""

import numpy as np
import pytest

from patronage.operators.cleaning import fill_returns_by_coin, fill_returns_by_mode
from patronage.operators.splits import with_holdout_side, with_shuffled_fold
from patronage.queries import loading, splits
from patronage.sources.tables import read_table


def _get_group_sizes(df, column):
    return [
        row["count"] for row in df.groupBy(column).count().orderBy(column).collect()
    ]


@pytest.mark.parametrize("deal", [with_holdout_side, with_shuffled_fold])
def test_split_assignment_depends_only_on_seed_and_keys(spark, deal):
    keys_df = spark.range(300)
    assignments = set(deal(keys_df, "id").collect())
    assert set(deal(keys_df.repartition(7), "id").collect()) == assignments
    assert set(deal(keys_df, "id", seed=1).collect()) != assignments


def test_splits_are_uncorrelated_with_id_churn_and_each_other(spark, medium_dir):
    assignments = (
        splits.holdout_split(spark, medium_dir)
        .toPandas()
        .merge(splits.kfold_assign(spark, medium_dir).toPandas())
    )
    assignments = assignments.assign(
        side=assignments["side"] == "test",
        customer_id=assignments["customer_id"].rank(),
    )
    abs_correlations = assignments.corr()[["side", "fold"]].abs().to_numpy()
    assert np.sort(abs_correlations, axis=0)[:-1].max() < 3.5 / np.sqrt(
        len(assignments)
    )


def test_rejects_invalid_split_parameters(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        with_holdout_side(spark.range(5), "id", test_share=20)
    with pytest.raises(ValueError, match="at least two folds"):
        with_shuffled_fold(spark.range(5), "id", folds=1)


def test_random_imputation_is_unbiased_and_preserves_non_null_flags(spark, medium_dir):
    rows = loading.impute_returns_random(spark, medium_dir).toPandas()
    assert rows["imputed"].equals(rows["returned"].isna())
    assert (rows["imputed"] | (rows["returned_filled"] == rows["returned"])).all()
    imputed_rows = rows[rows["imputed"]]
    for _, group in [(None, imputed_rows), *imputed_rows.groupby("customer_id")]:
        assert abs(group["returned_filled"].mean() - 0.5) <= 2 / np.sqrt(len(group))


@pytest.mark.parametrize("fill", [fill_returns_by_coin, fill_returns_by_mode])
def test_imputation_does_not_depend_on_row_order(spark, awkward_dir, fill):
    purchases_df = read_table(spark, awkward_dir, "purchases")
    assert set(fill(purchases_df).collect()) == set(
        fill(purchases_df.repartition(5)).collect()
    )

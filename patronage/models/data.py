"""Prepare training and test examples from customer tables."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators.ordering import with_row_numbers
from patronage.operators.scaling import Standardizer
from patronage.operators.splits import fold_index, union_train_test
from patronage.sources.schemas import numeric_columns, require_columns

# Fold id reserved for test rows, which are never used for training.
TEST_FOLD = -1


def get_input_columns(customers: DataFrame) -> list[str]:
    """Return the feature columns: all numeric columns except the id and the label."""
    require_columns(customers, ["customer_id", "churn"], "the customer table")
    return numeric_columns(customers, exclude=["customer_id", "churn"])


def select_complete_rows(
    customers: DataFrame, feature_cols: Sequence[str] | None = None
) -> DataFrame:
    """Select the id, label and feature columns, dropping rows with missing values."""
    columns = ["customer_id", "churn", *(feature_cols or get_input_columns(customers))]
    return (
        require_columns(customers, columns, "the customer table")
        .select(*columns)
        .dropna()
    )


def fit_scaler(
    customers: DataFrame, feature_cols: Sequence[str] | None = None
) -> Standardizer:
    """Fit a standardizer to the feature columns, using complete rows only."""
    feature_cols = feature_cols or get_input_columns(customers)
    return Standardizer.fit(select_complete_rows(customers, feature_cols), feature_cols)


def build_examples(customers: DataFrame, scaler: Standardizer) -> DataFrame:
    """Convert complete rows to ``customer_id``, ``label`` and scaled ``features``."""
    complete_rows = select_complete_rows(customers, scaler.columns)
    customer_id = F.col("customer_id").cast("long")
    label = F.col("churn").cast("int")
    return complete_rows.select(
        customer_id, label.alias("label"), scaler.vector().alias("features")
    )


def standardize_train_test(
    train: DataFrame, test: DataFrame, own_statistics: bool = False
) -> DataFrame:
    """Standardize and union both sets' complete rows, using training statistics unless ``own_statistics`` is set."""
    scaler = fit_scaler(train)
    test_scaler = fit_scaler(test, scaler.columns) if own_statistics else scaler
    return union_train_test(
        scaler.apply(select_complete_rows(train, scaler.columns)),
        test_scaler.apply(select_complete_rows(test, scaler.columns)),
    )


@dataclass(frozen=True)
class Split:
    """Training and test examples, with the scaler fitted on the training set."""

    train: DataFrame
    test: DataFrame
    scaler: Standardizer

    @classmethod
    def of(
        cls, train: DataFrame, test: DataFrame, own_statistics: bool = False
    ) -> "Split":
        """Build a split from two customer tables. The test set uses the training scaler unless ``own_statistics``."""
        scaler = fit_scaler(train)
        test_scaler = fit_scaler(test, scaler.columns) if own_statistics else scaler
        return cls(
            build_examples(train, scaler), build_examples(test, test_scaler), scaler
        )


@dataclass(frozen=True)
class Folded:
    """Training examples with an inner cross-validation ``fold`` for tuning, plus the row count, the number of folds
    and the fold assignment expression (``rule``).
    """

    rows: DataFrame
    size: int
    folds: int
    rule: Column

    @classmethod
    def of(
        cls, train: DataFrame, n_folds: int = 3, stratified: bool = True
    ) -> "Folded":
        """Assign examples to folds by contiguous id range, within each label if ``stratified``.

        Only the ids are ranked. Rows are then compared with each fold's first id, which avoids shuffling full rows.
        """
        stratum = "label" if stratified else "0"
        ranked = with_row_numbers(
            train.selectExpr("customer_id", f"{stratum} AS group"),
            ["group"],
            ["customer_id"],
        )
        fold, prev_fold = (
            fold_index(rank, "group_size", n_folds)
            for rank in ("place", "greatest(place - 1, 1)")
        )
        fold_starts = ranked.filter(
            (F.col("place") == 1) | (fold != prev_fold)
        ).collect()

        indicators = [
            f"int({stratum} = {row['group']} AND customer_id >= {row['customer_id']})"
            for row in fold_starts
        ]
        n_rows = sum(row["group_size"] for row in fold_starts if row["place"] == 1)
        fold_expr = F.expr(" + ".join(["-1", *indicators]))
        return cls(train.withColumn("fold", fold_expr), n_rows, n_folds, fold_expr)


def append_test_fold(train: DataFrame, test: DataFrame | None) -> DataFrame:
    """Append the test examples, if any, to the training folds as ``TEST_FOLD``."""
    return (
        train
        if test is None
        else train.unionByName(test.withColumn("fold", F.lit(TEST_FOLD)))
    )


def feature_matrix(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of feature arrays to a matrix with one row per example."""
    if isinstance(features, pa.ChunkedArray):
        features = features.combine_chunks()
    return features.flatten().to_numpy().reshape(len(features), -1)


def parameter_table(spark: SparkSession, **columns: np.ndarray) -> DataFrame:
    """Create a DataFrame from arrays of model parameters or tuning metrics."""
    return spark.createDataFrame(pa.table(columns))

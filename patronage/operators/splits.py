"""Train/test splits and cross-validation fold assignment for customers.

Split sizes are exact, and assignment depends only on the seed and the set of keys, never on row order or partitioning.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.draws import DEFAULT_SEED, shuffle_key
from patronage.functions.numbers import percent, rounded_ratio
from patronage.operators.ordering import with_row_numbers


def fold_index(row_number: str, n_rows: str, folds: int) -> Column:
    """Map a 1-based row number to a 0-based contiguous fold. For example, 10 rows give folds of 4, 3 and 3 rows."""
    if folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, got {folds}")
    row_index = f"({row_number} - 1)"
    base_size = f"({n_rows} DIV {folds})"
    remainder = f"({n_rows} % {folds})"
    large_fold = f"{row_index} DIV ({base_size} + 1)"
    small_fold = f"({row_index} - {remainder}) DIV {base_size}"
    return F.expr(f"int(IF({large_fold} < {remainder}, {large_fold}, {small_fold}))")


def _with_random_row_numbers(
    df: DataFrame, key: str, seed: int, purpose: str
) -> DataFrame:
    return with_row_numbers(df, [], [shuffle_key(key, seed, purpose), key])


def with_holdout_side(
    df: DataFrame, key: str, test_share: float = 0.2, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``side``: ``test`` for a random ``test_share`` of the rows, rounded up, and ``train`` for the rest."""
    if not 0 < test_share < 1:
        raise ValueError(f"the test share must lie between 0 and 1, got {test_share}")
    fraction = Fraction(test_share).limit_denominator(10_000)
    is_test = (F.col("place") - 1) * fraction.denominator < F.col(
        "group_size"
    ) * fraction.numerator
    split = F.when(is_test, "test").otherwise("train")
    return _with_random_row_numbers(df, key, seed, "holdout").select(
        *df.columns, split.alias("side")
    )


def with_shuffled_fold(
    df: DataFrame, key: str, folds: int = 3, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a random, unstratified ``fold``."""
    fold = fold_index("place", "group_size", folds)
    return _with_random_row_numbers(df, key, seed, "folds").select(
        *df.columns, fold.alias("fold")
    )


def with_stratified_fold(
    df: DataFrame, key: str, label: str, folds: int = 3
) -> DataFrame:
    """Add a ``fold`` stratified by ``label``. Each class is split into contiguous folds in key order."""
    fold = fold_index("place", "group_size", folds)
    return with_row_numbers(df, [label], [key]).select(*df.columns, fold.alias("fold"))


def union_train_test(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union the train and test sets, adding a leading ``side`` column that identifies the split."""
    return train.selectExpr("'train' AS side", "*").unionByName(
        test.selectExpr("'test' AS side", "*")
    )


def compute_split_balance(df: DataFrame, label: str = "churn") -> DataFrame:
    """Return the size and churn rate of the train and test splits. An empty split still gets a row."""

    def summarize_split(split: str) -> Column:
        in_split = F.col("side") == split
        n_labelled = F.count_if(in_split & F.isnotnull(label))
        return F.struct(
            F.lit(split).alias("side"),
            F.count_if(in_split).alias("n_customers"),
            percent(F.count_if(in_split), F.count("*")).alias("pct"),
            n_labelled.alias("n_labelled"),
            rounded_ratio(
                F.count_if(in_split & (F.col(label) == 1)), n_labelled, 4
            ).alias("churn_rate"),
        )

    return df.agg(
        F.array(summarize_split("train"), summarize_split("test")).alias("sides")
    ).select(F.inline("sides"))

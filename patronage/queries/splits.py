"""Queries for train/test splits, cross-validation folds and feature scaling."""

from pyspark.sql import DataFrame, SparkSession

from patronage.models.data import select_complete_rows, standardize_train_test
from patronage.operators import splits
from patronage.operators.cleaning import filter_usable_purchases
from patronage.operators.rollup import compute_customer_totals
from patronage.queries.shared_sql import round_half_even_sql
from patronage.sources.schemas import CUSTOMERS
from patronage.sources.tables import read_train_test, read_table

_MODEL_INPUTS = [
    name
    for name in CUSTOMERS.names
    if name not in ("customer_id", "churn", "first_ts", "last_ts")
]


def _load_labelled_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_customer_totals(
        filter_usable_purchases(read_table(spark, data_dir, "purchases"))
    ).select("customer_id", "churn")


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers in the purchase log to a reproducible random 80/20 train/test split."""
    return splits.with_holdout_side(
        _load_labelled_customers(spark, data_dir), "customer_id"
    )


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers in the purchase log to three reproducible random folds of equal size."""
    return splits.with_shuffled_fold(
        _load_labelled_customers(spark, data_dir), "customer_id"
    )


def stratified_kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign training customers to three unshuffled folds, stratified by churn."""
    customers = select_complete_rows(
        read_table(spark, data_dir, "train_customers")
    ).select("customer_id", "churn")
    return splits.with_stratified_fold(customers, "customer_id", "churn")


STRATIFIED_KFOLD_ASSIGN_SQL = """
SELECT customer_id, churn, (ntile(3) OVER (PARTITION BY churn ORDER BY customer_id) - 1)::INT AS fold
FROM train_customers WHERE COLUMNS(*) IS NOT NULL"""


def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and churn rate of the training and test sets."""
    return splits.compute_split_balance(
        splits.union_train_test(*read_train_test(spark, data_dir))
    )


SPLIT_BALANCE_SQL = f"""
SELECT side, n_customers, 100 * n_customers / nullif(sum(n_customers) OVER (), 0) AS pct, n_labelled,
       {round_half_even_sql("churners", "n_labelled", 4)} AS churn_rate
FROM (SELECT 'train' AS side, count(*) AS n_customers, count(churn) AS n_labelled, sum(churn) AS churners
      FROM train_customers
      UNION ALL SELECT 'test', count(*), count(churn), sum(churn) FROM test_customers)"""


def _standard_scale_sql(window: str) -> str:
    scaled_columns = ", ".join(
        f"({name} - avg({name}) {window}) / if(min({name}) {window} < max({name}) {window}, stddev_pop({name}) {window}, 1)"
        f" AS {name}"
        for name in _MODEL_INPUTS
    )
    return f"""
    SELECT side, customer_id, churn, {scaled_columns}
    FROM (SELECT 'train' AS side, * FROM train_customers UNION ALL BY NAME SELECT 'test' AS side, * FROM test_customers)
    WHERE COLUMNS(*) IS NOT NULL"""


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the training and test sets using the training set's statistics."""
    return standardize_train_test(*read_train_test(spark, data_dir))


STANDARD_SCALE_SQL = _standard_scale_sql("FILTER (side = 'train') OVER ()")


def standard_scale_per_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the training and test sets independently, each using its own statistics."""
    return standardize_train_test(
        *read_train_test(spark, data_dir), own_statistics=True
    )


STANDARD_SCALE_PER_SIDE_SQL = _standard_scale_sql("OVER (PARTITION BY side)")

"""Queries that train, evaluate and compare the churn models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.models import knn, trees
from patronage.models.baselines import with_baselines
from patronage.models.bayes import fit_bayes
from patronage.models.data import (
    Folded,
    Split,
    select_complete_rows,
    build_examples,
    fit_scaler,
    get_input_columns,
)
from patronage.models.importance import compute_feature_importance
from patronage.models.lasso import fit_lasso, penalty_table
from patronage.models.linear import weight_table
from patronage.models.logistic import fit_logistic, with_probability
from patronage.models.search import APPROXIMATE
from patronage.operators.evaluation import predict_with_training_threshold
from patronage.operators.scaling import Standardizer
from patronage.operators.splits import union_train_test
from patronage.plans import experiments
from patronage.plans.scoring import train_and_score
from patronage.queries.splits import STANDARD_SCALE_SQL
from patronage.sources.scratch import new_run_dir
from patronage.sources.tables import read_train_test, read_table


def _load_training_examples(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Standardizer]:
    customers = read_table(spark, data_dir, "train_customers")
    scaler = fit_scaler(customers)
    return build_examples(customers, scaler), scaler


def _load_split(spark: SparkSession, data_dir: str) -> Split:
    return Split.of(*read_train_test(spark, data_dir))


def _load_unscaled_split(spark: SparkSession, data_dir: str) -> Split:
    train, test = read_train_test(spark, data_dir)
    identity_scaler = Standardizer.identity(get_input_columns(train))
    return Split(
        build_examples(train, identity_scaler),
        build_examples(test, identity_scaler),
        identity_scaler,
    )


def _to_customer_output(df: DataFrame) -> DataFrame:
    return df.drop("features").withColumnRenamed("label", "churn")


def baseline_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three baseline predictions for each test customer."""
    customers = select_complete_rows(read_table(spark, data_dir, "test_customers"))
    return with_baselines(customers.select("customer_id", "churn"), "churn")


def logistic_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test customer's churn probability with logistic regression.

    The result is empty unless the training set contains both classes.
    """
    split = _load_split(spark, data_dir)
    model = fit_logistic(split.train, len(split.scaler.columns))
    if model is None:
        return spark.createDataFrame(
            [], "customer_id long, churn int, probability double, prediction int"
        )
    return _to_customer_output(with_probability(split.test, model))


def churn_input_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drop in test performance when the logistic model is refitted without each feature group."""
    return compute_feature_importance(_load_split(spark, data_dir))


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's logistic regression coefficient and churn odds ratio per standard deviation."""
    train, scaler = _load_training_examples(spark, data_dir)
    weights = weight_table(
        spark, fit_logistic(train, len(scaler.columns)), scaler.columns
    )
    return weights.withColumn("odds_ratio", F.exp("weight"))


def lasso_penalty_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cross-validated error of the sparse linear model at each of 100 penalties."""
    train, _ = _load_training_examples(spark, data_dir)
    return penalty_table(spark, fit_lasso(Folded.of(train, stratified=False)))


def lasso_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lasso coefficients at the tuned penalty, flagging features with non-zero weights as selected."""
    train, scaler = _load_training_examples(spark, data_dir)
    fit = fit_lasso(Folded.of(train, stratified=False))
    weights = weight_table(spark, fit.model if fit.penalties else None, scaler.columns)
    return weights.withColumn("selected", F.col("weight") != 0)


def lasso_cv_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every test customer's score under the sparse linear model at its cross-validated penalty."""
    split = _load_split(spark, data_dir)
    fit = fit_lasso(Folded.of(split.train, stratified=False))
    return _to_customer_output(
        split.test.withColumns(
            {"penalty": F.lit(fit.penalty), "score": fit.model.output()}
        )
    )


def lasso_threshold_on_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lasso predictions, precision and F1 for both splits, using a threshold tuned on the training set only."""
    split = _load_split(spark, data_dir)
    fit = fit_lasso(Folded.of(split.train, stratified=False))
    scored = union_train_test(split.train, split.test).select(
        "side",
        "customer_id",
        "label",
        F.lit(fit.penalty).alias("penalty"),
        fit.model.output().alias("score"),
    )
    return _to_customer_output(predict_with_training_threshold(scored))


def naive_bayes_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test customer's log odds of churn with naive Bayes.

    The result is empty unless the training set contains both classes.
    """
    split = _load_split(spark, data_dir)
    model = fit_bayes(split.train)
    scored = split.test.withColumns(
        {"log_odds": model.log_odds(), "prediction": model.prediction()}
    )
    return _to_customer_output(scored.filter(F.lit(model.knows_both_labels)))


NAIVE_BAYES_PREDICT_SQL = f"""
WITH long AS (UNPIVOT ({STANDARD_SCALE_SQL}) ON COLUMNS(* EXCLUDE (side, customer_id, churn)) INTO NAME input VALUE x),
normals AS (
    SELECT input, churn AS label, count(*) AS n, avg(x) AS mean, var_pop(x) + 1e-9 AS variance
    FROM long WHERE side = 'train' GROUP BY ALL),
odds AS (
    SELECT customer_id, churn,
           ln(one.n / zero.n) + sum(ln(zero.variance / one.variance) + pow(x - zero.mean, 2) / zero.variance
                                    - pow(x - one.mean, 2) / one.variance) / 2 AS log_odds
    FROM long JOIN normals zero USING (input) JOIN normals one USING (input)
    WHERE side = 'test' AND zero.label = 0 AND one.label = 1
    GROUP BY customer_id, churn, zero.n, one.n)
SELECT *, (log_odds > 0)::INT AS prediction FROM odds"""


def knn_tune(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cross-validated F1 of a vote of 1 to 25 nearest customers."""
    train, _ = _load_training_examples(spark, data_dir)
    return knn.tune_knn(Folded.of(train)).table(spark, "k")


def knn_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict churn for each test customer using exact k-NN with the tuned k."""
    split = _load_split(spark, data_dir)
    _, predictions = knn.predict_knn(Folded.of(split.train), split.test)
    return _to_customer_output(predictions)


def nearest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each test customer's 25 exact nearest training neighbours, on which k-NN predictions are based."""
    split = _load_split(spark, data_dir)
    return knn.similar_customers(split.train, split.test)


def approx_nearest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each test customer's 25 nearest training neighbours with an approximate search, which may miss a few."""
    split = _load_split(spark, data_dir)
    return knn.similar_customers(split.train, split.test, reach=APPROXIMATE)


def tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rules of a depth-3 decision tree on unscaled features, with training and test counts per node."""
    return trees.tree_rules(_load_unscaled_split(spark, data_dir))


def tree_tune(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cross-validated F1 of a churn tree at the depths 1 to 35."""
    customers = read_table(spark, data_dir, "train_customers")
    train = build_examples(
        customers, Standardizer.identity(get_input_columns(customers))
    )
    return trees.tune_tree(Folded.of(train)).table(spark, "max_depth")


def tree_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict churn for each test customer using a decision tree two levels deeper than the tuned depth."""
    split = _load_unscaled_split(spark, data_dir)
    _, predictions = trees.predict_tree(Folded.of(split.train), split.test)
    return _to_customer_output(predictions)


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return confusion matrix counts, precision and F1 for eight tuned models on the provided train/test split."""
    return experiments.compare_models(
        *read_train_test(spark, data_dir), new_run_dir(spark, "comparison")
    )


def holdout_churn_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train six models from the purchase log and return their predictions for a random 20% holdout of customers."""
    return experiments.holdout_study(
        read_table(spark, data_dir, "purchases"), new_run_dir(spark, "holdout")
    )


def nested_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold predictions per customer from eight models tuned on the purchase log in three outer folds."""
    predictions = experiments.cross_validate(
        read_table(spark, data_dir, "purchases"), new_run_dir(spark, "nested")
    )
    return predictions.select(
        "model", "customer_id", "fold", "label", "score", "prediction"
    )


def score_current_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on historical customers and publish each current customer's churn risk and lifetime value."""
    train = read_table(spark, data_dir, "train_customers")
    purchases = read_table(spark, data_dir, "purchases")
    return train_and_score(train, purchases, new_run_dir(spark, "scoring"))

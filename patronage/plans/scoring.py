"""Jobs that train a churn model on a customer table and use it to score current customers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.models.data import build_examples, fit_scaler, get_input_columns
from patronage.models.linear import LinearModel
from patronage.models.logistic import fit_logistic, with_probability
from patronage.models.store import load_model, save_model
from patronage.operators.drift import compute_distribution_drift
from patronage.operators.features import (
    MODEL_FEATURES,
    FeatureSpec,
    build_customer_features,
)
from patronage.session import run_concurrently
from patronage.sources.schemas import require_columns
from patronage.sources.storage import publish


def train_churn_model(customers: DataFrame, model_path: str) -> None:
    """Fit the logistic model on a customer table's complete rows, and save it with its scaling statistics."""
    scaler = fit_scaler(customers)
    model = fit_logistic(build_examples(customers, scaler), len(scaler.columns))
    if model is None:
        raise ValueError(
            "a churn model needs complete training rows of customers who churned and of some who did not"
        )
    save_model(customers.sparkSession, model_path, scaler, model)


def score_customers(customers: DataFrame, model_path: str) -> DataFrame:
    """Return each customer's lifetime value and churn risk from a saved model. Rows missing an input are not scored."""
    scaler, model = load_model(customers.sparkSession, model_path, LinearModel)
    require_columns(customers, scaler.columns, "the customer table")
    scored = with_probability(customers.withColumn("features", scaler.vector()), model)
    return scored.select(
        "customer_id",
        "cltv",
        F.isnotnull("probability").alias("scored"),
        "probability",
        "prediction",
    )


def train_and_score(
    train: DataFrame,
    purchases: DataFrame,
    output: str,
    spec: FeatureSpec = MODEL_FEATURES,
) -> DataFrame:
    """Publish a model as ``<output>/model`` and the scores of the log's customers as ``<output>/scores``."""
    model_path = f"{output}/model"
    tasks = {
        "model": lambda: train_churn_model(train, model_path),
        "customers": lambda: build_customer_features(purchases, spec),
    }
    customers = run_concurrently(train.sparkSession, tasks)["customers"]
    return publish(score_customers(customers, model_path), f"{output}/scores")


def compute_input_drift(
    train: DataFrame, purchases: DataFrame, spec: FeatureSpec = MODEL_FEATURES
) -> DataFrame:
    """Compute each model input's distribution drift between the training data and the log's customers."""
    input_columns = get_input_columns(train)
    current_features = require_columns(
        build_customer_features(purchases, spec), input_columns, "the customer table"
    )
    return compute_distribution_drift(train, current_features, input_columns)

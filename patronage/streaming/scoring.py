"""Score a stream of customers with a saved naive Bayes model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from patronage.models.bayes import BayesModel, fit_bayes
from patronage.models.data import build_examples, fit_scaler
from patronage.models.store import load_model, save_model
from patronage.operators.evaluation import outcome_counts, with_precision_and_f1
from patronage.sources.storage import append_once, list_committed_versions
from patronage.streaming.runner import start, sum_batch_counts

_COUNTS_SCHEMA = "n_dropped long, tn long, fp long, fn long, tp long"


def train_if_missing(train_df: DataFrame, output: str) -> None:
    """Fit and save ``<output>/model`` unless it exists, so that scoring stays consistent across restarts."""
    model_path = f"{output}/model"
    if not list_committed_versions(train_df.sparkSession, model_path):
        scaler = fit_scaler(train_df)
        save_model(
            train_df.sparkSession,
            model_path,
            scaler,
            fit_bayes(build_examples(train_df, scaler)),
        )


def start_scoring(
    customers: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Append each complete customer's prediction to ``<output>/predictions``, and batch counts to ``outcomes``."""
    scaler, model = load_model(customers.sparkSession, f"{output}/model", BayesModel)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        predictions = build_examples(batch_df, scaler).select(
            "customer_id", "label", model.prediction().alias("prediction")
        )
        saved_predictions = append_once(predictions, f"{output}/predictions", batch_id)
        n_dropped = (batch_df.count() - F.count("*")).alias("n_dropped")
        outcomes = saved_predictions.agg(n_dropped, *outcome_counts())
        append_once(outcomes, f"{output}/outcomes", batch_id)

    return start(customers.writeStream.foreachBatch(score_batch), output, every)


def read_running_metrics(spark: SparkSession, output: str) -> DataFrame:
    """Return one row of cumulative metrics: incomplete records dropped, confusion matrix counts, precision and F1."""
    return with_precision_and_f1(
        sum_batch_counts(spark, f"{output}/outcomes", _COUNTS_SCHEMA)
    )

"""Queries that evaluate an experiment's saved model outputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators import evaluation
from patronage.operators.calibration import compute_calibration
from patronage.operators.differences import compute_paired_differences
from patronage.operators.evaluation import RUN_KEYS
from patronage.plans.results import evaluate_outputs
from patronage.sources.scratch import new_run_dir
from patronage.sources.tables import read_table


def _read_model_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_outputs")


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute F1 at 200 thresholds for each model with continuous scores."""
    return evaluation.sweep_thresholds(_read_model_outputs(spark, data_dir))


THRESHOLD_SWEEP_SQL = """
WITH graded AS (FROM model_outputs QUALIFY bool_or(score NOT IN (0, 1)) OVER (PARTITION BY fold, model)),
tried AS (SELECT *, step * 0.005::DOUBLE AS threshold FROM (SELECT *, unnest(range(200))::INT AS step FROM graded))
SELECT fold, model, step, threshold, count(*) FILTER (label = 1 AND score > threshold) AS tp,
       count(*) FILTER (label = 0 AND score > threshold) AS fp,
       count(*) FILTER (label = 1 AND score <= threshold) AS fn,
       if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1
FROM tried GROUP BY fold, model, step, threshold"""


def apply_best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a churn prediction to each model output using the threshold that maximizes F1."""
    return evaluation.with_predictions(_read_model_outputs(spark, data_dir))


APPLY_BEST_THRESHOLD_SQL = f"""
SELECT fold, model, customer_id, label, score, threshold, coalesce((score > threshold)::INT, score)::INT AS prediction
FROM model_outputs
LEFT JOIN (SELECT fold, model, last(threshold ORDER BY f1, step) AS threshold FROM ({THRESHOLD_SWEEP_SQL}) GROUP BY ALL)
USING (fold, model)"""

_FOLD_METRICS_SQL = f"""(
SELECT fold, model, count(threshold) > 0 AS thresholded, count(*) AS n,
       coalesce(avg(label) FILTER (prediction = 1), 0) AS precision,
       coalesce(2 * sum(label * prediction) / nullif(sum(label) + sum(prediction), 0), 0) AS f1,
       avg(prediction) FILTER (label = 0) AS fpr, avg(prediction) FILTER (label = 1) AS tpr,
       (1 + tpr - fpr) / 2 AS auc, count(DISTINCT prediction) AS n_cutoffs
FROM ({APPLY_BEST_THRESHOLD_SQL}) GROUP BY fold, model)"""


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the churn confusion matrix for each fold and model."""
    return evaluation.build_confusion_matrices(
        evaluation.select_best_outcomes(_read_model_outputs(spark, data_dir))
    )


CONFUSION_MATRICES_SQL = f"""
SELECT fold, model, actual, predicted, count(*) FILTER (label = actual AND prediction = predicted) AS n
FROM (SELECT *, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted FROM ({APPLY_BEST_THRESHOLD_SQL}))
GROUP BY fold, model, actual, predicted"""


def score_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precision and F1 of the churn class for each fold and model."""
    outcomes = evaluation.select_best_outcomes(_read_model_outputs(spark, data_dir))
    derived_columns = ["threshold IS NOT NULL AS thresholded", "tn + fp + fn + tp AS n"]
    return outcomes.selectExpr(*RUN_KEYS, *derived_columns, "precision", "f1")


SCORE_MATRIX_SQL = (
    f"SELECT fold, model, thresholded, n, precision, f1 FROM {_FOLD_METRICS_SQL}"
)


def roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC curves for each fold and model, from both binary predictions and raw scores."""
    outputs = _read_model_outputs(spark, data_dir)
    prediction_roc_df = evaluation.compute_decision_roc(
        evaluation.select_best_outcomes(outputs)
    ).withColumn("basis", F.lit("prediction"))
    score_roc_df = evaluation.compute_score_roc(outputs).withColumn(
        "basis", F.lit("score")
    )
    return prediction_roc_df.unionByName(score_roc_df).select(
        *RUN_KEYS, "basis", "point", "cutoff", "fpr", "tpr"
    )


ROC_CURVES_SQL = f"""
WITH cutoffs AS (
    SELECT fold, model, basis, cutoff, sum(1 - label) AS stayers, sum(label) AS churners
    FROM (SELECT *, unnest(['prediction', 'score']) AS basis, unnest([prediction, score]) AS cutoff
          FROM ({APPLY_BEST_THRESHOLD_SQL}))
    GROUP BY ALL)
SELECT fold, model, basis, row_number() OVER down - 1 AS point, cutoff,
       sum(stayers) OVER down / nullif(sum(stayers) OVER curve, 0) AS fpr,
       sum(churners) OVER down / nullif(sum(churners) OVER curve, 0) AS tpr
FROM (FROM cutoffs UNION SELECT fold, model, basis, NULL, 0, 0 FROM cutoffs)
WINDOW curve AS (PARTITION BY fold, model, basis),
       down AS (PARTITION BY fold, model, basis ORDER BY cutoff DESC NULLS FIRST)"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC for each fold and model, from both binary predictions and raw scores."""
    outputs = _read_model_outputs(spark, data_dir)
    prediction_auc_df = evaluation.select_best_outcomes(outputs).select(
        *RUN_KEYS, evaluation.decision_auc().alias("auc")
    )
    return prediction_auc_df.join(evaluation.score_auc(outputs), RUN_KEYS)


ROC_AUC_SQL = f"""
SELECT fold, model, sum(strip) FILTER (basis = 'prediction') AS auc, sum(strip) FILTER (basis = 'score') AS score_auc
FROM (SELECT *, (fpr - lag(fpr) OVER along) * (tpr + lag(tpr) OVER along) / 2 AS strip
      FROM ({ROC_CURVES_SQL}) WINDOW along AS (PARTITION BY fold, model, basis ORDER BY point))
GROUP BY fold, model"""


def mean_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each model's ROC curve across folds."""
    return evaluation.mean_roc(
        evaluation.select_best_outcomes(_read_model_outputs(spark, data_dir))
    )


MEAN_ROC_SQL = f"""
WITH curves AS (SELECT *, max(n_cutoffs) OVER (PARTITION BY model) AS longest FROM {_FOLD_METRICS_SQL} WHERE auc IS NOT NULL)
SELECT model, point,
       avg(CASE WHEN point = 0 THEN 0 WHEN point < n_cutoffs THEN fpr ELSE 1 END) AS mean_fpr,
       avg(CASE WHEN point = 0 THEN 0 WHEN point < n_cutoffs THEN tpr ELSE 1 END) AS mean_tpr,
       count(*)::INT AS n_folds
FROM (SELECT *, unnest(range(longest + 1))::INT AS point FROM curves) GROUP BY model, point"""


def evaluate_saved_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write evaluation tables for the saved outputs and return each model's mean precision, F1 and AUC."""
    return evaluate_outputs(
        _read_model_outputs(spark, data_dir), new_run_dir(spark, "evaluation")
    )


EVALUATE_SAVED_RESULTS_SQL = f"""
SELECT model, count(*)::INT AS n_folds, avg(precision) AS mean_precision, avg(f1) AS mean_f1,
       if(count(auc) = count(*), avg(auc), NULL) AS mean_auc
FROM {_FOLD_METRICS_SQL} GROUP BY model"""


def churn_score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed churn per fold and model, in ten equal-width score bins and by score decile."""
    return compute_calibration(_read_model_outputs(spark, data_dir))


CHURN_SCORE_CALIBRATION_SQL = """
WITH placed AS (
    SELECT *, len([edge FOR edge IN range(1, 10) IF edge / 10 <= score]) AS by_score,
           10 * (rank() OVER (PARTITION BY fold, model ORDER BY score) - 1)
           // count(*) OVER (PARTITION BY fold, model) AS by_rank
    FROM model_outputs),
binned AS (
    SELECT fold, model, basis, bin, count(*) AS n, count(*) FILTER (label = 1) AS n_churn, avg(score) AS mean_score
    FROM (SELECT *, unnest(['score', 'rank']) AS basis, unnest([by_score, by_rank])::INT AS bin FROM placed)
    GROUP BY ALL)
SELECT *, n_churn / n AS churn_rate,
       sum(n * abs(mean_score - n_churn / n)) OVER bins / sum(n) OVER bins AS calibration_error
FROM binned WINDOW bins AS (PARTITION BY fold, model, basis)"""


def paired_model_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare precision, F1 and AUCs per model pair on the same customers, with each difference's standard error."""
    return compute_paired_differences(
        evaluation.with_predictions(_read_model_outputs(spark, data_dir))
    )


PAIRED_MODEL_DIFFERENCES_SQL = f"""
WITH decided AS ({APPLY_BEST_THRESHOLD_SQL}),
sides AS (
    SELECT fold, a.model AS model_a, b.model AS model_b, customer_id, label, unnest([1, -1]) AS side,
           unnest([a.score, b.score]) AS value, unnest([a.prediction, b.prediction]) AS decision
    FROM decided a JOIN decided b USING (fold, customer_id, label) WHERE a.model < b.model),
ranked AS (
    SELECT *, sum(label) OVER run AS churners, sum(1 - label) OVER run AS stayers,
           if(label = 1, sum(1 - label) OVER (run ORDER BY value) - sum(1 - label) OVER ties / 2,
              sum(label) OVER (run ORDER BY value DESC) - sum(label) OVER ties / 2) AS wins
    FROM sides
    WINDOW run AS (PARTITION BY fold, model_a, model_b, side),
           ties AS (PARTITION BY fold, model_a, model_b, side, value)
    QUALIFY least(churners, stayers) >= 2),
counted AS (
    SELECT *, sum(label * decision) OVER run - gone * label * decision AS tp,
           sum((1 - label) * decision) OVER run - gone * (1 - label) * decision AS fp,
           churners - gone * label AS p, stayers - gone * (1 - label) AS q,
           sum(label * wins) OVER run - gone * wins AS won
    FROM (SELECT *, unnest([0, 1]) AS gone FROM ranked)
    WINDOW run AS (PARTITION BY fold, model_a, model_b, side, gone)),
measured AS (
    SELECT *, unnest(['precision', 'f1', 'auc', 'score_auc']) AS metric,
           unnest([if(tp = 0, 0, tp / (tp + fp)), 2 * tp / (tp + fp + p), (1 + tp / p - fp / q) / 2, won / p / q]) AS x
    FROM counted),
customers AS (
    SELECT fold, model_a, model_b, metric, customer_id, sum(side * x) FILTER (gone = 1) AS difference,
           max(x) FILTER (gone = 0 AND side = 1) AS a, max(x) FILTER (gone = 0 AND side = -1) AS b
    FROM measured GROUP BY ALL),
folds AS (
    SELECT fold, model_a, model_b, metric, count(*) AS n, max(a) AS a, max(b) AS b,
           (count(*) - 1) * var_pop(difference) AS variance
    FROM customers GROUP BY ALL)
SELECT model_a, model_b, metric, count(*)::INT AS n_folds, sum(n)::BIGINT AS n_customers, avg(a) AS mean_a,
       avg(b) AS mean_b, sqrt(sum(variance)) / count(*) AS std_error
FROM folds GROUP BY model_a, model_b, metric"""

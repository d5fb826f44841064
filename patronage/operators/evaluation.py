"""Evaluate churn models from their outputs: ``fold``, ``model``, a 0/1 ``label`` and a ``score``.

One aggregation reduces the outputs to at most 201 score buckets per fold and model. Thresholds, confusion matrices,
precision, F1 and the decision ROC are all derived from the bucket counts; only the raw-score ROC needs finer data.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.numbers import f1, flag, precision, total
from patronage.operators.joins import broadcast_if_small
from patronage.operators.ordering import with_running_totals
from patronage.sources.scratch import materialize

RUN_KEYS = ["fold", "model"]
OUTCOMES = ["tn", "fp", "fn", "tp"]

# The candidate thresholds are 0, 0.005, ..., 0.995.
THRESHOLD_STEP = 0.005
THRESHOLD_COUNT = 200


def outcome_counts(weight: Column | int = 1) -> list[Column]:
    """Return the ``tn``, ``fp``, ``fn`` and ``tp`` aggregates over the ``label`` and ``prediction`` columns."""
    outcome_index = F.expr("label * 2 + prediction")
    return [
        total(F.when(outcome_index == index, weight)).alias(name)
        for index, name in enumerate(OUTCOMES)
    ]


def with_precision_and_f1(outcomes: DataFrame) -> DataFrame:
    """Add ``precision`` and ``f1`` of the churn class to rows of outcome counts."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return outcomes.withColumns({"precision": precision(tp, fp), "f1": f1(tp, fp, fn)})


def _count_thresholds_below(score: Column) -> Column:
    """Count the thresholds strictly below a score. Only the nearest is ambiguous, so it is compared exactly."""
    clamped = F.least(
        F.greatest(score, F.lit(0.0)), F.lit((THRESHOLD_COUNT - 1) * THRESHOLD_STEP)
    )
    nearest_step = F.rint(clamped / THRESHOLD_STEP)
    return nearest_step.cast("int") + flag(score > nearest_step * THRESHOLD_STEP)


def _count_outcomes_by_threshold(outputs: DataFrame) -> DataFrame:
    """Count outcomes per fold, model and candidate threshold, and flag whether the scores need thresholding."""
    counts_df = outputs.groupBy(
        *RUN_KEYS, _count_thresholds_below(F.col("score")).alias("cleared")
    ).agg(
        F.expr("count_if(label = 1) AS churners"),
        F.expr("count_if(label = 0) AS stayers"),
        F.expr("bool_or(score != 0 AND score != 1) AS thresholded"),
    )
    runs_df = counts_df.groupBy(*RUN_KEYS).agg(
        F.expr(
            "map_from_entries(collect_list(struct(cleared, struct(churners, stayers)))) AS by_cleared"
        ),
        F.expr("sum(churners) AS churners"),
        F.expr("sum(stayers) AS stayers"),
        F.expr("bool_or(thresholded) AS thresholded"),
    )
    # Scores that exceed exactly `step` thresholds are predicted negative from that step on.
    window_sql = "OVER (PARTITION BY fold, model ORDER BY step)"
    negatives_df = runs_df.selectExpr(
        "*", f"explode(sequence(0, {THRESHOLD_COUNT - 1})) AS step"
    ).selectExpr(
        "* EXCEPT (by_cleared)",
        f"sum(coalesce(by_cleared[step].stayers, 0)) {window_sql} AS tn",
        f"sum(coalesce(by_cleared[step].churners, 0)) {window_sql} AS fn",
    )
    outcomes_df = negatives_df.selectExpr(
        "*", "stayers - tn AS fp", "churners - fn AS tp"
    )
    return with_precision_and_f1(outcomes_df).withColumn(
        "threshold", F.col("step") * THRESHOLD_STEP
    )


def sweep_thresholds(outputs: DataFrame) -> DataFrame:
    """Compute F1 of ``score > threshold`` at every candidate threshold, for folds and models with non-binary scores."""
    sweep_df = _count_outcomes_by_threshold(outputs).filter("thresholded")
    return sweep_df.select(*RUN_KEYS, "step", "threshold", "tp", "fp", "fn", "f1")


def select_best_outcomes(outputs: DataFrame) -> DataFrame:
    """Return outcome counts, precision and F1 per fold and model, at the largest ``threshold`` that maximises F1.

    Binary scores are already predictions. They give the same counts at every candidate, so their threshold is null.
    """
    f1_window = Window.partitionBy(*RUN_KEYS).orderBy(F.desc("f1"), F.desc("step"))
    best_df = (
        _count_outcomes_by_threshold(outputs)
        .withColumn("place", F.row_number().over(f1_window))
        .filter("place = 1")
    )
    return best_df.selectExpr(
        *RUN_KEYS,
        "IF(thresholded, threshold, NULL) AS threshold",
        *OUTCOMES,
        "precision",
        "f1",
    )


def with_predictions(
    outputs: DataFrame, tuned_on: DataFrame | None = None
) -> DataFrame:
    """Add the best ``threshold`` for each fold and model, and the resulting 0/1 ``prediction``.

    By default the threshold is tuned on the same rows it is applied to, which biases metrics upwards. Pass the same
    models' outputs for other customers as ``tuned_on`` to avoid this leakage.
    """
    thresholds_df = select_best_outcomes(
        outputs if tuned_on is None else tuned_on
    ).select(*RUN_KEYS, "threshold")
    prediction = flag(F.col("score") > F.coalesce("threshold", F.lit(0.5)))
    joined_df = outputs.join(
        broadcast_if_small(materialize(thresholds_df)), RUN_KEYS, "left"
    )
    return joined_df.select(
        *outputs.columns, "threshold", prediction.alias("prediction")
    )


def predict_with_training_threshold(outputs: DataFrame) -> DataFrame:
    """Add the best ``threshold`` on the ``train`` split, each row's ``prediction``, and per-split ``precision`` and ``f1``.
    Expects one model's ``side`` (the split), ``label`` and ``score``. The result is empty without training rows.
    """
    sweep_df = materialize(
        _count_outcomes_by_threshold(
            outputs.selectExpr("0 AS fold", "side AS model", "label", "score")
        )
    )
    best_step = (
        sweep_df.filter("model = 'train'")
        .agg(F.max(F.struct("f1", "step"))["step"])
        .scalar()
    )
    metrics_df = sweep_df.filter(F.col("step") == best_step).selectExpr(
        "model AS side", "threshold", "precision", "f1"
    )
    prediction = flag(F.col("score") > F.col("threshold")).alias("prediction")
    return outputs.join(F.broadcast(metrics_df), "side").select(
        *outputs.columns, "threshold", prediction, "precision", "f1"
    )


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Compute outcome counts, precision and F1 of the ``prediction`` column for each fold and model."""
    return with_precision_and_f1(predictions.groupBy(*RUN_KEYS).agg(*outcome_counts()))


def build_confusion_matrices(outcomes: DataFrame) -> DataFrame:
    """Unpivot outcome counts into four rows of ``actual`` versus ``predicted``, including zero counts."""
    return outcomes.selectExpr(
        *RUN_KEYS,
        "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (actual, predicted, n)",
    )


def decision_auc() -> Column:
    """Return the ROC AUC of binary predictions from their outcome counts, or null if either class is absent."""
    return F.expr("(1 + try_divide(tp, tp + fn) - try_divide(fp, fp + tn)) / 2")


def average_fold_metrics(outcomes: DataFrame) -> DataFrame:
    """Average each model's precision, F1 and AUC across folds, weighting folds equally regardless of size."""
    auc = decision_auc()
    return outcomes.groupBy("model").agg(
        F.count("*").cast("int").alias("n_folds"),
        F.avg("precision").alias("mean_precision"),
        F.avg("f1").alias("mean_f1"),
        F.when(F.count(auc) == F.count("*"), F.avg(auc)).alias("mean_auc"),
    )


def _build_roc_points(cutoffs: DataFrame) -> DataFrame:
    """Build ROC points from ranked cutoffs with cumulative label counts. The first cutoff also emits the origin."""
    point = "named_struct('point', point, 'cutoff', cutoff, 'fp', stayers_so_far, 'tp', churners_so_far)"
    origin = "named_struct('point', 0L, 'cutoff', double(NULL), 'fp', 0L, 'tp', 0L)"
    points_df = cutoffs.selectExpr(
        *RUN_KEYS,
        "stayers_total",
        "churners_total",
        f"inline(IF(point = 1, array({origin}, {point}), array({point})))",
    )
    rate_exprs = [
        "try_divide(fp, stayers_total) AS fpr",
        "try_divide(tp, churners_total) AS tpr",
    ]
    return points_df.selectExpr(*RUN_KEYS, "point", "cutoff", *rate_exprs)


def compute_decision_roc(outcomes: DataFrame) -> DataFrame:
    """Compute ROC curves of binary predictions from outcome counts: three points, or two for a constant predictor."""
    cutoffs_df = outcomes.selectExpr(
        *RUN_KEYS,
        "tn + fp AS stayers_total",
        "fn + tp AS churners_total",
        """stack(2,
                 1D, fp + tp, 1L, fp, tp,
                 0D, tn + fn, IF(fp + tp > 0, 2L, 1L), tn + fp, fn + tp
           ) AS (cutoff, n, point, stayers_so_far, churners_so_far)""",
    )
    return _build_roc_points(cutoffs_df.filter("n > 0"))


def _compute_score_cutoffs(outputs: DataFrame) -> DataFrame:
    """Rank distinct scores in descending order, with cumulative label counts at or above each score."""
    counts_df = outputs.groupBy(*RUN_KEYS, F.col("score").alias("cutoff")).agg(
        F.expr("count_if(label = 1) AS churners"),
        F.expr("count_if(label = 0) AS stayers"),
    )
    ranked_df = with_running_totals(
        counts_df,
        RUN_KEYS,
        [F.desc("cutoff")],
        churners="churners",
        stayers="stayers",
        points="1",
    )
    return ranked_df.withColumnRenamed("points_so_far", "point")


def compute_score_roc(outputs: DataFrame) -> DataFrame:
    """Compute ROC curves of raw scores, with one point per distinct score."""
    return _build_roc_points(_compute_score_cutoffs(outputs))


def score_auc(outputs: DataFrame) -> DataFrame:
    """Compute ``score_auc``, the ROC AUC of raw scores with ties counting half. It is null if either class is absent."""
    concordant_pairs = "sum(stayers * (churners_so_far - churners / 2))"
    auc = F.expr(
        f"try_divide({concordant_pairs}, double(sum(stayers)) * sum(churners))"
    )
    return (
        _compute_score_cutoffs(outputs).groupBy(*RUN_KEYS).agg(auc.alias("score_auc"))
    )


def mean_roc(outcomes: DataFrame) -> DataFrame:
    """Average each model's decision ROC curves pointwise across the folds that contain both classes.

    Curves shorter than the model's longest are padded with (1, 1).
    """
    curves_df = compute_decision_roc(outcomes.filter(decision_auc().isNotNull()))
    points_df = curves_df.groupBy(
        "model", F.col("point").cast("int").alias("point")
    ).agg(F.count("*").alias("n"), F.sum("fpr").alias("fpr"), F.sum("tpr").alias("tpr"))
    return points_df.withColumn(
        "n_folds", F.max("n").over(Window.partitionBy("model")).cast("int")
    ).selectExpr(
        "model",
        "point",
        "(fpr + (n_folds - n)) / n_folds AS mean_fpr",
        "(tpr + (n_folds - n)) / n_folds AS mean_tpr",
        "n_folds",
    )

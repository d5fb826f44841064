"""Measure how well model scores are calibrated as churn probabilities."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.numbers import flag
from patronage.operators.evaluation import RUN_KEYS
from patronage.operators.ordering import with_running_totals


def compute_calibration(predictions: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compute mean score and churn rate by fold, model, ``basis`` and ``bin``, and the calibration error per basis.

    The error is the mean absolute gap between the two, weighted by bin size. The ``score`` basis uses equal-width bins
    over [0, 1], with out-of-range scores in the outer bins. The ``rank`` basis uses roughly equal-frequency bins, with
    tied scores in the same bin. Only each run's distinct scores are ranked, in slices, so neither a large fold nor a
    constant model ends up in a single task.
    """
    score_counts = predictions.groupBy(*RUN_KEYS, "score").agg(
        F.count("*").alias("n"), F.expr("count_if(label = 1) AS n_churn")
    )
    ranked = with_running_totals(score_counts, RUN_KEYS, ["score"], n="n")
    bin_exprs = {
        "score": sum(
            (flag(F.col("score") >= edge / n_bins) for edge in range(1, n_bins)),
            F.lit(0),
        ),
        "rank": F.expr(f"int({n_bins} * (n_so_far - n) div n_total)"),
    }
    bins = F.array(
        *[
            F.struct(F.lit(basis).alias("basis"), expr.alias("bin"))
            for basis, expr in bin_exprs.items()
        ]
    )
    agg_exprs = [
        "sum(n) AS n",
        "sum(n_churn) AS n_churn",
        "sum(score * n) / sum(n) AS mean_score",
    ]
    binned = (
        ranked.select("*", F.inline(bins))
        .groupBy(*RUN_KEYS, "basis", "bin")
        .agg(*map(F.expr, agg_exprs))
    )

    basis_window = Window.partitionBy(*RUN_KEYS, "basis")
    error = F.expr("sum(n * abs(mean_score - churn_rate))").over(basis_window) / F.sum(
        "n"
    ).over(basis_window)
    return binned.withColumn("churn_rate", F.expr("n_churn / n")).withColumn(
        "calibration_error", error
    )

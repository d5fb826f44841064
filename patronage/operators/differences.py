"""Paired model comparisons, with jackknife standard errors over the customers that both models scored.

Metrics are not recomputed for each left-out customer. Precision, F1 and decision AUC depend only on a customer's
outcome group: the label and the two predictions. Score AUC loses only the customer's concordant pairs, which a single
ranking gives for all customers. Each comparison therefore reduces to eight rows of counts, means and sums of squares.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.numbers import f1, precision
from patronage.operators.ordering import with_running_totals

_MODEL_PAIR_KEYS = ["model_a", "model_b"]
_COMPARISON_KEYS = ["fold", *_MODEL_PAIR_KEYS]
_OUTCOME_KEYS = ["label", "prediction_a", "prediction_b"]
_PAIRED_OUTPUT_KEYS = [*_COMPARISON_KEYS, *_OUTCOME_KEYS, "score_a", "score_b"]


def _count_paired_outputs(predictions: DataFrame) -> DataFrame:
    """Count shared customers (``n``) by fold, model pair, label and both models' outputs."""
    outputs = F.sort_array(
        F.collect_list(F.struct("model", "prediction", "score"))
    ).alias("outputs")
    customers_df = predictions.groupBy("fold", "customer_id", "label").agg(outputs)
    model_a_df = customers_df.selectExpr("*", "posexplode(outputs) AS (place, a)")
    pairs_df = model_a_df.selectExpr(
        "fold", "label", "a", "explode(slice(outputs, place + 2, size(outputs))) AS b"
    )
    side_exprs = [
        f"{side}.{name} AS {name}_{side}"
        for name in ("model", "prediction", "score")
        for side in "ab"
    ]
    return (
        pairs_df.selectExpr("fold", "label", *side_exprs)
        .groupBy(*_PAIRED_OUTPUT_KEYS)
        .agg(F.count("*").alias("n"))
    )


def _with_rank_points(paired_counts: DataFrame) -> DataFrame:
    """Add each model's rank ``points``: two per opposite-label customer with a lower score, and one per tie.

    Non-churners are duplicated to sort both before and after tied churners, so running totals give ties half weight.
    """
    stacked_df = paired_counts.selectExpr(
        "*",
        "stack(2, 'a', score_a, score_b, 'b', score_b, score_a) AS (side, score, other)",
    )
    exploded_df = stacked_df.selectExpr(
        "*", "explode(IF(label = 1, array(1), array(0, 2))) AS turn"
    )
    order_by = ["score", "turn", "other"]
    weights = {"churners": "n * label", "stayers": "n * (1 - label)"}
    ranked_df = with_running_totals(
        exploded_df, [*_COMPARISON_KEYS, "side"], order_by, **weights
    )
    points = [
        f"sum(IF(label = 1, stayers_so_far, churners_so_far)) FILTER (WHERE side = '{side}')"
        for side in "ab"
    ]
    return ranked_df.groupBy(*_PAIRED_OUTPUT_KEYS, "n").agg(
        F.expr(f"{points[0]} AS points_a"), F.expr(f"{points[1]} AS points_b")
    )


def _aggregate_by_outcome(paired_counts: DataFrame) -> DataFrame:
    """Aggregate ``n`` and each model's mean count of opposite-label customers ``below``, per comparison and outcome.

    ``spread`` is the centred sum of squares of the difference in those counts. Integer arithmetic avoids cancellation.
    """
    diff = "cast(points_a - points_b AS decimal(38, 0))"
    sum_exprs = [
        f"sum({diff} * n) AS leads",
        f"sum({diff} * {diff} * n) AS squares",
        "sum(n) AS n",
    ]
    mean_exprs = [
        f"sum(double(points_{side}) * n) / sum(2 * n) AS below_{side}" for side in "ab"
    ]
    agg_df = paired_counts.groupBy(*_COMPARISON_KEYS, *_OUTCOME_KEYS).agg(
        *map(F.expr, [*mean_exprs, *sum_exprs])
    )
    sum_sq_about_int_mean = "squares - (leads div n) * (leads + leads % n)"
    return agg_df.withColumn(
        "spread",
        F.expr(f"(double({sum_sq_about_int_mean}) - pow(leads % n, 2) / n) / 4"),
    )


def _sum_over_comparison(value: Column) -> Column:
    return F.sum(value).over(Window.partitionBy(*_COMPARISON_KEYS))


def _leave_out_metrics(side: str, n_left_out: int) -> dict[str, Column]:
    """Return a model's metrics without ``n_left_out`` customers of the row's outcome group (group mean for score AUC)."""

    def count_remaining(indicator: Column) -> Column:
        return _sum_over_comparison(F.col("n") * indicator) - n_left_out * indicator

    label = F.col("label")
    predicted = F.col(f"prediction_{side}")
    below = F.col(f"below_{side}")
    tp, fp, positives, negatives = map(
        count_remaining, [label * predicted, (1 - label) * predicted, label, 1 - label]
    )
    concordant = F.when(label == 1, below).otherwise(positives - below)
    return {
        "precision": precision(tp, fp),
        "f1": f1(tp, fp, positives - tp),
        "auc": (1 + tp / positives - fp / negatives) / 2,
        "score_auc": (
            _sum_over_comparison(F.col("n") * label * below) - n_left_out * concordant
        )
        / positives
        / negatives,
    }


def _jackknife_by_fold(outcome_stats: DataFrame) -> DataFrame:
    """Compute values ``a`` and ``b`` and the jackknife ``variance`` of their difference, per comparison and metric."""
    minority_count = F.least(
        *[
            _sum_over_comparison(F.expr(f"IF(label = {label}, n, 0)"))
            for label in (0, 1)
        ]
    )
    eligible_df = outcome_stats.withColumn("rarer", minority_count).filter("rarer >= 2")
    (a, b), (loo_a, loo_b) = (
        [_leave_out_metrics(side, n_left_out) for side in "ab"] for n_left_out in (0, 1)
    )
    class_count = F.sum("n").over(Window.partitionBy(*_COMPARISON_KEYS, "label"))
    remaining_pairs = (class_count - 1.0) * (
        _sum_over_comparison(F.col("n")) - class_count
    )
    metrics = [
        F.struct(
            F.lit(name).alias("metric"),
            a[name].alias("a"),
            b[name].alias("b"),
            (loo_a[name] - loo_b[name]).alias("difference"),
            (
                F.col("spread") / remaining_pairs**2
                if name == "score_auc"
                else F.lit(0.0)
            ).alias("within"),
        )
        for name in a
    ]
    long_df = eligible_df.withColumn("metrics", F.array(*metrics)).select(
        *_COMPARISON_KEYS, "n", F.inline("metrics")
    )

    metric_window = Window.partitionBy(*_COMPARISON_KEYS, "metric")
    mean = F.expr("sum(n * difference)").over(metric_window) / F.sum("n").over(
        metric_window
    )
    variance = (
        "(1 - 1 / sum(n)) * sum(n * pow(difference - mean, 2) + within) AS variance"
    )
    agg_exprs = ["max(a) AS a", "max(b) AS b", variance, "sum(n) AS n"]
    return (
        long_df.withColumn("mean", mean)
        .groupBy(*_COMPARISON_KEYS, "metric")
        .agg(*map(F.expr, agg_exprs))
    )


def compute_paired_differences(predictions: DataFrame) -> DataFrame:
    """Compute both means across folds and the standard error of their difference, per model pair and ``metric``.

    ``predictions`` has one row per fold, model and customer, with ``label``, ``score`` and ``prediction``. Two models
    are compared on the customers they share with matching labels, in folds where those include at least two churners
    and two non-churners. Cost grows with the number of customers and quadratically with the number of models.
    """
    agg_exprs = [
        "int(count(*)) AS n_folds",
        "sum(n) AS n_customers",
        "avg(a) AS mean_a",
        "avg(b) AS mean_b",
        "sqrt(sum(variance)) / count(*) AS std_error",
    ]
    fold_stats_df = _jackknife_by_fold(
        _aggregate_by_outcome(_with_rank_points(_count_paired_outputs(predictions)))
    )
    return fold_stats_df.groupBy(*_MODEL_PAIR_KEYS, "metric").agg(
        *map(F.expr, agg_exprs)
    )

"""Drop-column feature importance for churn prediction: refit the logistic model without each feature group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.models.data import Split
from patronage.models.logistic import fit_logistic_models
from patronage.operators.evaluation import score_auc
from patronage.operators.joins import with_table_stats
from patronage.sources.scratch import materialize

NO_GROUP = "none"

# Features sharing one of these prefixes are redundant, so dropping just one of them would lose no information.
_FEATURE_FAMILIES = ("age", "category", "payment")

_IMPORTANCE_SCHEMA = (
    "left_out string, n_inputs int, log_loss double, loss_increase double, auc double"
)


def group_features(feature_cols: Sequence[str]) -> dict[str, list[str]]:
    """Group the age, category share and payment share columns by prefix. Every other feature is its own group."""
    groups: dict[str, list[str]] = {}
    for name in feature_cols:
        prefix = name.partition("_")[0]
        groups.setdefault(prefix if prefix in _FEATURE_FAMILIES else name, []).append(
            name
        )
    return groups


def compute_feature_importance(
    split: Split, groups: Mapping[str, Sequence[str]] | None = None
) -> DataFrame:
    """Compute test ``log_loss``, its increase and ROC AUC for each ``left_out`` group and the all-features baseline.

    All models share each pass over the training set, so they need about as many passes as a single model. The result
    is empty if there are no test examples or the training set lacks either class.
    """
    feature_cols = split.scaler.columns
    ablations = {
        NO_GROUP: [],
        **(group_features(feature_cols) if groups is None else groups),
    }
    feature_subsets = {
        group: [i for i, name in enumerate(feature_cols) if name not in excluded]
        for group, excluded in ablations.items()
    }
    models = fit_logistic_models(
        split.train, len(feature_cols), list(feature_subsets.values())
    )
    if models is None:
        return split.test.sparkSession.createDataFrame([], _IMPORTANCE_SCHEMA)

    # Log odds give the same ranking as probabilities, but avoid ties where probabilities round to 0 or 1.
    log_odds = split.test.select(
        "label", *[model.output().alias(str(i)) for i, model in enumerate(models)]
    )
    predictions = log_odds.unpivot("label", None, "model", "score").withColumn(
        "fold", F.lit(0)
    )
    loss_sql = "greatest((1 - 2 * label) * score, 0) + log1p(exp(-abs(score)))"
    losses = materialize(
        predictions.groupBy("model").agg(F.expr(f"avg({loss_sql}) AS log_loss"))
    )
    losses_with_baseline = with_table_stats(
        losses, complete=F.expr("max(log_loss) FILTER (WHERE model = '0')")
    )

    model_index = F.col("model").cast("int")
    return losses_with_baseline.join(score_auc(predictions), "model").select(
        F.get(F.lit(list(feature_subsets)), model_index).alias("left_out"),
        F.get(
            F.lit([len(indices) for indices in feature_subsets.values()]), model_index
        ).alias("n_inputs"),
        "log_loss",
        F.expr("log_loss - complete AS loss_increase"),
        F.col("score_auc").alias("auc"),
    )

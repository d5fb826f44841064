"""Brute-force reference implementations of the models, for validating results on small datasets."""

from dataclasses import dataclass

import numpy as np
import pandas as pd


@dataclass
class DataSplit:
    ids: np.ndarray
    labels: np.ndarray
    raw: np.ndarray
    scaled: np.ndarray


def read_sides(data_dir: str) -> tuple[DataSplit, DataSplit, list[str]]:
    """Return the train and test splits, sorted by id and excluding rows with nulls, and the feature names."""
    tables = [
        pd.read_parquet(f"{data_dir}/{split}_customers.parquet").dropna()
        for split in ("train", "test")
    ]
    return prepare_splits(*tables)


def prepare_splits(
    train: pd.DataFrame, test: pd.DataFrame, scale_separately: bool = False
) -> tuple[DataSplit, DataSplit, list[str]]:
    feature_names = [
        name
        for name in train.columns
        if name not in ("customer_id", "churn", "first_ts", "last_ts")
    ]

    def build_split(df: pd.DataFrame, fit_data: pd.DataFrame) -> DataSplit:
        df = df.sort_values("customer_id")
        fit_data = fit_data[feature_names].to_numpy(float)
        raw = df[feature_names].to_numpy(float)
        scaled = (raw - fit_data.mean(axis=0)) / np.where(
            np.ptp(fit_data, axis=0) > 0, fit_data.std(axis=0), 1
        )
        return DataSplit(
            df["customer_id"].to_numpy(), df["churn"].to_numpy(int), raw, scaled
        )

    return (
        build_split(train, train),
        build_split(test, test if scale_separately else train),
        feature_names,
    )


def f1(labels: np.ndarray, predictions: np.ndarray) -> float:
    return 2 * (labels * predictions).sum() / max(labels.sum() + predictions.sum(), 1)


def assign_folds(strata: np.ndarray, n_folds: int = 3) -> np.ndarray:
    folds = np.zeros(len(strata), int)
    for stratum in set(strata):
        for fold, indices in enumerate(
            np.array_split(np.flatnonzero(strata == stratum), n_folds)
        ):
            folds[indices] = fold
    return folds


def find_nearest_neighbours(
    query_points: np.ndarray, train_points: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    distances = np.array(
        [np.linalg.norm(train_points - point, axis=1) for point in query_points]
    )
    indices = distances.round(10).argsort(axis=1, kind="stable")[:, :k]
    return indices, np.take_along_axis(distances, indices, axis=1)


def knn_cv_scores(train: DataSplit, max_k: int = 25) -> np.ndarray:
    folds = assign_folds(train.labels)
    scores = np.zeros(max_k)
    for val_mask in (folds == fold for fold in range(3)):
        neighbour_labels = train.labels[~val_mask][
            find_nearest_neighbours(
                train.scaled[val_mask], train.scaled[~val_mask], max_k
            )[0]
        ]
        scores += [
            f1(train.labels[val_mask], neighbour_labels[:, :k].mean(axis=1) > 0.5)
            for k in range(1, max_k + 1)
        ]
    return scores / 3


def knn_votes(train: DataSplit, test: DataSplit) -> tuple[int, np.ndarray]:
    k = int(knn_cv_scores(train).round(12).argmax()) + 1
    return k, train.labels[
        find_nearest_neighbours(test.scaled, train.scaled, k)[0]
    ].sum(axis=1)


def fit_logistic_regression(train: DataSplit) -> np.ndarray:
    """Minimise the L2-regularised log loss by gradient descent with momentum. The last weight is the intercept."""
    design = np.column_stack([train.scaled, np.ones(len(train.ids))])
    weights = np.zeros(design.shape[1])
    velocity = np.zeros(design.shape[1])
    learning_rate = 1 / (np.linalg.norm(design, 2) ** 2 / 4 + 1)
    for _ in range(5000):
        gradient = design.T @ (
            1 / (1 + np.exp(-design @ weights)) - train.labels
        ) + np.append(weights[:-1], 0)
        velocity = 0.95 * velocity - learning_rate * gradient
        weights = weights + velocity
    return weights


def lasso_path(
    features: np.ndarray, labels: np.ndarray, penalties: np.ndarray
) -> list[tuple[np.ndarray, float]]:
    """Compute the lasso weights and intercept for each penalty by coordinate descent."""
    centred = features - features.mean(axis=0)
    gram = centred.T @ centred / len(features)
    label_cov = centred.T @ labels / len(features)
    weights, path = np.zeros(features.shape[1]), []
    for penalty in penalties:
        for _ in range(2000):
            prev_weights = weights.copy()
            for j in np.flatnonzero(gram.diagonal() > 1e-12):
                residual_cov = (
                    label_cov[j] - gram[j] @ weights + gram[j, j] * weights[j]
                )
                weights[j] = (
                    np.sign(residual_cov)
                    * max(abs(residual_cov) - penalty, 0)
                    / gram[j, j]
                )
            if np.abs(weights - prev_weights).max() < 1e-7:
                break
        path.append((weights.copy(), labels.mean() - features.mean(axis=0) @ weights))
    return path


def weighted_gini(
    n_positive: np.ndarray | float, n_samples: np.ndarray | float
) -> np.ndarray | float:
    return 2 * n_positive * (n_samples - n_positive) / n_samples


def best_split(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, int, float] | None:
    """Return the gain, feature and threshold of the best split. Ties go to the first feature and threshold."""
    best, n_samples = None, len(labels)
    for feature, column in enumerate(features.T):
        order = column.argsort()
        values = column[order]
        cum_positives = labels[order].cumsum()
        candidates = np.flatnonzero(values[:-1] < values[1:])
        if len(candidates):
            left = weighted_gini(cum_positives[candidates], candidates + 1)
            right = weighted_gini(
                cum_positives[-1] - cum_positives[candidates],
                n_samples - candidates - 1,
            )
            gains = (weighted_gini(cum_positives[-1], n_samples) - left - right).round(
                9
            )
            if best is None or gains.max() > best[0]:
                split_idx = candidates[gains.argmax()]
                best = (
                    gains.max(),
                    feature,
                    (values[split_idx] + values[split_idx + 1]) / 2,
                )
    return best


def tree_predictions(
    features: np.ndarray, labels: np.ndarray, test_features: np.ndarray, max_depth: int
) -> np.ndarray:
    """Return one row per test sample, with its prediction at each depth limit from 0 to ``max_depth``."""
    predictions = np.full((len(test_features), max_depth + 1), int(labels.mean() > 0.5))
    split = (
        best_split(features, labels)
        if max_depth and len(test_features) and 0 < labels.mean() < 1
        else None
    )
    if split:
        _, feature, threshold = split
        for is_left in (True, False):
            train_mask = (features[:, feature] <= threshold) == is_left
            test_mask = (test_features[:, feature] <= threshold) == is_left
            predictions[test_mask, 1:] = tree_predictions(
                features[train_mask],
                labels[train_mask],
                test_features[test_mask],
                max_depth - 1,
            )
    return predictions


def tree_cv_scores(train: DataSplit, max_depth: int = 35) -> np.ndarray:
    folds = assign_folds(train.labels)
    scores = np.zeros(max_depth)
    for val_mask in (folds == fold for fold in range(3)):
        predictions_by_depth = tree_predictions(
            train.raw[~val_mask],
            train.labels[~val_mask],
            train.raw[val_mask],
            max_depth,
        )
        scores += [
            f1(train.labels[val_mask], predictions)
            for predictions in predictions_by_depth.T[1:]
        ]
    return scores / 3


def best_threshold(labels: np.ndarray, scores: np.ndarray) -> float:
    return max(
        (f1(labels, scores > step * 0.005), step * 0.005) for step in range(200)
    )[1]


def tuned_tree_predictions(
    train: DataSplit, test: DataSplit, extra_depth: int
) -> np.ndarray:
    depth = int(tree_cv_scores(train).round(12).argmax()) + 1 + extra_depth
    return tree_predictions(train.scaled, train.labels, test.scaled - 1e-12, depth)[
        :, -1
    ]


def tuned_lasso_scores(train: DataSplit, test: DataSplit, n_folds: int) -> np.ndarray:
    max_penalty = np.abs(
        train.scaled.T @ (train.labels - train.labels.mean())
    ).max() / len(train.ids)
    penalties = max_penalty * 10 ** (-3 * np.arange(100) / 99)
    errors = np.zeros(100)
    folds = assign_folds(np.zeros(len(train.ids)), n_folds)
    for val_mask in (folds == fold for fold in range(n_folds)):
        path = lasso_path(train.scaled[~val_mask], train.labels[~val_mask], penalties)
        errors += [
            np.mean((train.scaled[val_mask] @ w + b - train.labels[val_mask]) ** 2)
            for w, b in path
        ]
    weights, intercept = lasso_path(
        train.scaled, train.labels, penalties[: errors.argmin() + 1]
    )[-1]
    return test.scaled @ weights + intercept


def bayes_predictions(train: DataSplit, test: DataSplit) -> np.ndarray:
    def log_posterior(class_samples: np.ndarray) -> np.ndarray:
        variance = class_samples.var(axis=0) + 1e-9
        nll_terms = (
            np.log(variance)
            + (test.scaled - class_samples.mean(axis=0)) ** 2 / variance
        )
        return np.log(len(class_samples)) - nll_terms.sum(axis=1) / 2

    return log_posterior(train.scaled[train.labels == 1]) > log_posterior(
        train.scaled[train.labels == 0]
    )


def mean_roc(folds: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Compute (fpr, tpr) points from each fold's labels and 0/1 predictions, pad with ones and average by position."""
    curves = [
        [
            [0, 0],
            *(
                [(predictions[labels == label] >= threshold).mean() for label in (0, 1)]
                for threshold in np.unique(predictions)[::-1]
            ),
        ]
        for labels, predictions in folds
    ]
    return np.mean(
        [curve + [[1, 1]] * (max(map(len, curves)) - len(curve)) for curve in curves],
        axis=0,
    )

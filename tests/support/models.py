"""NumPy reference for logistic regression (solved to machine precision) and evaluation metrics."""

import numpy as np
import pandas as pd

from dockledger.ml.scoring import MODEL_INPUTS


def _design_matrix(df: pd.DataFrame) -> np.ndarray:
    return np.column_stack([np.ones(len(df)), df[list(MODEL_INPUTS)].to_numpy(float)])


def predict_probabilities(weights: np.ndarray, df: pd.DataFrame) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -_design_matrix(df) @ weights))


def objective(weights: np.ndarray, df: pd.DataFrame, c: float = 1.0) -> float:
    losses = np.logaddexp(
        0, (_design_matrix(df) @ weights) * (1 - 2 * df["label"].to_numpy())
    )
    return c * losses.sum() + (weights[1:] ** 2).sum() / 2


def fit_reference_weights(df: pd.DataFrame, c: float = 1.0) -> np.ndarray:
    """Return the intercept and weights that minimize `objective`, using damped Newton steps."""
    design = _design_matrix(df)
    weights = np.zeros(design.shape[1])
    ridge = np.diag([0.0] + [1.0] * len(MODEL_INPUTS))
    for _ in range(80):
        probs = predict_probabilities(weights, df)
        gradient = c * design.T @ (probs - df["label"].to_numpy()) + ridge @ weights
        step = np.linalg.solve(
            c * (design.T * probs * (1 - probs)) @ design + ridge, gradient
        )
        weights = weights - 0.7 * step
    assert abs(gradient @ step) < 1e-12
    return weights


def roc_auc(labels, scores) -> float:
    """Compute ROC AUC by comparing the scores of every positive-negative pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
    )


def reference_classification_report(labels, predictions) -> list[tuple]:
    labels, predictions = np.asarray(labels), np.asarray(predictions)
    correct = labels == predictions
    class_metrics = []
    for label in (0, 1):
        precision, recall = (
            correct[values == label].mean() if label in values else 0.0
            for values in (predictions, labels)
        )
        class_metrics.append(
            [precision, recall, 2 * precision * recall / ((precision + recall) or 1)]
        )
    support = np.bincount(labels, minlength=2)
    report_rows = [
        ("0", support[0], class_metrics[0]),
        ("1", support[1], class_metrics[1]),
        ("macro", len(labels), np.mean(class_metrics, axis=0)),
        ("weighted", len(labels), np.average(class_metrics, axis=0, weights=support)),
    ]
    return [
        (scope, int(n_rows), *map(float, metrics), float(correct.mean()))
        for scope, n_rows, metrics in report_rows
    ]

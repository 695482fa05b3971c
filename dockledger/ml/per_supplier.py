"""A separate late-shipment model for every supplier that has enough history.

A supplier has at most one feature row per calendar day, so each training set is small. Spark
distributes the suppliers across tasks, and each model is fitted locally in a few Newton steps.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from dockledger.ml import newton
from dockledger.ml.scoring import MODEL_INPUTS
from dockledger.ml.splits import TRAIN, in_split

# Pickle these modules by value so executors need only NumPy and PyArrow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(newton)

MIN_ROWS_PER_CLASS = 10

_RESULT_SCHEMA = pa.schema(
    [
        ("supplier_id", pa.int64()),
        ("train_rows", pa.int64()),
        ("train_positives", pa.int64()),
        ("fitted", pa.bool_()),
        ("objective", pa.float64()),
        ("probability", pa.float64()),
        ("intercept", pa.float64()),
        ("weights", pa.struct([(name, pa.float64()) for name in MODEL_INPUTS])),
    ]
)


def fit_per_supplier(split_df: DataFrame) -> DataFrame:
    """Fit ``target_late`` on each supplier's training rows and score the supplier's latest row.

    Uses the same objective as the global logistic model. A supplier with fewer than
    `MIN_ROWS_PER_CLASS` training rows in either class is returned with ``fitted`` set to false.
    """
    examples = split_df.select(
        "supplier_id",
        "date",
        in_split(TRAIN).alias("is_train"),
        "target_late",
        *[col(name).cast("double") for name in MODEL_INPUTS],
    )
    return examples.groupBy("supplier_id").applyInArrow(
        _fit_supplier, from_arrow_schema(_RESULT_SCHEMA)
    )


def _fit_supplier(history: pa.Table) -> pa.Table:
    history = history.sort_by("date")
    is_train = history["is_train"].to_numpy()
    labels = history["target_late"].to_numpy()[is_train]
    n_positives = int(labels.sum())
    result = {
        "supplier_id": history["supplier_id"][0].as_py(),
        "train_rows": len(labels),
        "train_positives": n_positives,
        "fitted": min(n_positives, len(labels) - n_positives) >= MIN_ROWS_PER_CLASS,
    }
    if result["fitted"]:
        features = np.column_stack([history[name].to_numpy() for name in MODEL_INPUTS])
        solver = _minimise(features[is_train], labels)
        intercept, *weights = solver.weights
        result |= {
            "objective": solver.objective,
            "probability": _sigmoid(intercept + features[-1] @ weights),
            "intercept": intercept,
            "weights": dict(zip(MODEL_INPUTS, weights, strict=True)),
        }
    return pa.Table.from_pylist([result], _RESULT_SCHEMA)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _minimise(features: np.ndarray, labels: np.ndarray) -> newton.NewtonSearch:
    centre = np.median(features, axis=0)
    # Negate on-time rows so ``signed_features @ trial`` is the log odds of each row's true label.
    signed_features = (
        np.column_stack([np.ones(len(features)), features - centre])
        * (2 * labels - 1)[:, None]
    )
    solver = newton.NewtonSearch(centre)
    while not solver.is_done:
        log_odds = signed_features @ solver.trial
        error_prob = _sigmoid(-log_odds)
        solver.advance(
            loss=np.logaddexp(0, -log_odds).sum(),
            gradient=-error_prob @ signed_features,
            curvature=(signed_features.T * (error_prob * (1 - error_prob)))
            @ signed_features,
        )
    return solver

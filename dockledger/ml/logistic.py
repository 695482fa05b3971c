"""The logistic late-shipment model: training with Spark aggregates, persistence and scoring.

The L2 penalty applies to the weights of unscaled features, which range from fractions to millions.
MLlib's solver stops short of the optimum when a few orders are very large, and stalls when a rate
is almost constant. Newton's method is insensitive to feature scale. It needs about six passes over
the data, each returning a few dozen sums, and several models can share the same pass.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date
from itertools import combinations_with_replacement
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exp, expr, from_json, inline, lit

from dockledger.errors import ModelMissingError
from dockledger.ml.newton import NewtonSearch
from dockledger.ml.scoring import MODEL_INPUTS, require_both_classes
from dockledger.runtime import files

TERMS = ("intercept", *MODEL_INPUTS)


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model of the log odds of lateness, with one weight for each of the `TERMS`."""

    weights: dict[str, float]
    train_rows: int

    def with_probability(self, df: DataFrame) -> DataFrame:
        contributions = [col(name) * self.weights[name] for name in MODEL_INPUTS]
        log_odds = sum(contributions, start=self.weights["intercept"])
        return df.withColumn("probability", 1 / (1 + exp(-log_odds)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as JSON, overwriting any existing file at `path`."""
        files.write_text(spark, path, json.dumps(asdict(self), indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        model_json = files.read_text(spark, path)
        if not model_json:
            raise ModelMissingError(
                f"There is no saved model at {path}. Run train_late_model."
            )
        return cls(**json.loads(model_json))


class FitConfig(NamedTuple):
    """Settings for one fit: inverse regularisation strength `c` and inclusive cutoff `through`."""

    c: float = 1.0
    through: date = date.max


def fit_logistic(train: DataFrame, c: float = 1.0) -> LogisticModel:
    """Minimise `c` times the summed log loss of ``label`` plus half the sum of squared weights."""
    return fit_logistic_models(train, [FitConfig(c)])[0]


def fit_logistic_models(
    train: DataFrame, configs: Sequence[FitConfig]
) -> list[LogisticModel]:
    """Do several `fits` in the same passes over a stored table. Each needs both classes."""
    # Centre each feature on its value nearest zero: robust to outliers and exact for constants.
    n_rows, n_positives, *centre = train.selectExpr(
        "count(*)",
        "count_if(label = 1)",
        *[f"min_by(double({name}), abs(double({name})))" for name in MODEL_INPUTS],
    ).first()
    require_both_classes(n_rows, n_positives)

    # Negate on-time rows so a weighted sum of the terms is the log odds of each row's true label.
    label_sign = (2 * col("label") - 1).cast("double")
    centred = [
        col(name) - value for name, value in zip(MODEL_INPUTS, centre, strict=True)
    ]
    examples = train.select(
        "date", label_sign, *[label_sign * value for value in centred]
    ).toDF("date", *TERMS)

    solvers = [NewtonSearch(np.array(centre), config.c) for config in configs]
    train_rows = [0] * len(configs)
    while trials := [
        {
            "fit": index,
            "through": str(configs[index].through),
            "point": solver.trial.tolist(),
        }
        for index, solver in enumerate(solvers)
        if not solver.is_done
    ]:
        for stats in _aggregate_log_loss(examples, trials).collect():
            derivatives = np.array(stats.gradient), _to_symmetric_matrix(
                stats.curvature
            )
            solvers[stats.fit].advance(stats.loss, *derivatives)
            train_rows[stats.fit] = stats.rows
    return [
        LogisticModel(dict(zip(TERMS, solver.weights, strict=True)), n_rows)
        for solver, n_rows in zip(solvers, train_rows, strict=True)
    ]


def _aggregate_log_loss(examples: DataFrame, trials: list[dict]) -> DataFrame:
    """Compute the summed log loss, its gradient and its Hessian's upper triangle for each trial."""
    # Pass the trial points as a single array value so every pass reuses the same generated code.
    trial_points = from_json(
        lit(json.dumps(trials)),
        "array<struct<fit int, through date, point array<double>>>",
    )
    log_odds_sql = " + ".join(
        f"point[{index}] * {term}" for index, term in enumerate(TERMS)
    )
    gradient_sql = ", ".join(f"sum(-miss * {term})" for term in TERMS)
    hessian_sql = ", ".join(
        f"sum(doubt * {term_i} * {term_j})"
        for term_i, term_j in combinations_with_replacement(TERMS, 2)
    )
    return (
        examples.select("*", inline(trial_points))
        .filter("date <= through")
        .selectExpr("*", f"{log_odds_sql} AS log_odds")
        .selectExpr("*", "1 / (1 + exp(log_odds)) AS miss")
        .selectExpr("*", "miss * (1 - miss) AS doubt")
        .groupBy("fit")
        .agg(
            expr("count(*) AS rows"),
            expr("sum(greatest(-log_odds, 0) + log1p(exp(-abs(log_odds)))) AS loss"),
            expr(f"array({gradient_sql}) AS gradient"),
            expr(f"array({hessian_sql}) AS curvature"),
        )
    )


def _to_symmetric_matrix(upper_triangle: list[float]) -> np.ndarray:
    matrix = np.zeros((len(TERMS), len(TERMS)))
    matrix[np.triu_indices(len(TERMS))] = upper_triangle
    return matrix + np.triu(matrix, 1).T

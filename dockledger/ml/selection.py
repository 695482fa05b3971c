"""Backtesting, regularisation tuning and comparison of late-shipment models."""

from collections.abc import Mapping, Sequence
from datetime import date
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from dockledger.ml import metrics
from dockledger.ml.logistic import FitConfig, fit_logistic_models
from dockledger.ml.scoring import RiskModel, score
from dockledger.ml.splits import TRAIN_FRACTION, DayCounts
from dockledger.operators.relational import union_all
from dockledger.runtime.session import create_literal_df

BACKTEST_QUANTILES = tuple(Fraction(tenths, 10) for tenths in range(5, 10))
C_GRID = (0.001, 0.01, 0.1, 1.0, 10.0)


class _Fold(NamedTuple):
    number: int
    cut: date
    end: date
    train: DayCounts
    test: DayCounts


def backtest(
    features: DataFrame, quantiles: Sequence[Fraction] = BACKTEST_QUANTILES
) -> DataFrame:
    """Run an expanding-window backtest with a cutoff at each of the date `quantiles`.

    Each fold trains on the rows through its cutoff and tests on those up to the next one. The label
    is always ``target_late``. ``roc_auc`` is null if a fold's train or test set lacks a class.
    """
    spark = features.sparkSession
    labelled = features.withColumn("label", col("target_late"))
    counts = DayCounts.of(labelled, "label")
    cutoffs = [counts.cut(quantile) for quantile in quantiles] if counts.rows else []
    folds = [
        _Fold(
            number,
            cutoff,
            end,
            counts.through(cutoff),
            counts.after(cutoff).through(end),
        )
        for number, (cutoff, end) in enumerate(pairwise([*cutoffs, date.max]), start=1)
    ]
    fold_sizes = create_literal_df(
        spark,
        [(f.number, f.cut, f.train.rows, f.test.rows, f.test.positives) for f in folds],
        "fold int, cut_date date, train_rows bigint, test_rows bigint, test_positives bigint",
    )
    valid_folds = [
        fold
        for fold in folds
        if fold.train.has_both_classes and fold.test.has_both_classes
    ]
    if not valid_folds:
        return fold_sizes.withColumn("roc_auc", lit(None).cast("double"))

    models = fit_logistic_models(
        labelled, [FitConfig(through=fold.cut) for fold in valid_folds]
    )
    scored = union_all(
        model.with_probability(labelled)
        .filter((col("date") > fold.cut) & (col("date") <= fold.end))
        .withColumn("fold", lit(fold.number))
        for fold, model in zip(valid_folds, models, strict=True)
    )
    return fold_sizes.join(
        metrics.roc_auc(scored, ["fold"]).select("fold", "roc_auc"), "fold", "left"
    )


def tune_regularization(
    train_df: DataFrame, c_values: Sequence[float] = C_GRID
) -> DataFrame:
    """Grid search ``c`` by fitting on earlier training rows and comparing log loss on later ones."""
    counts = DayCounts.of(train_df, "label")
    cutoff = counts.cut(TRAIN_FRACTION)
    fit_counts = counts.through(cutoff)
    validation_counts = counts.after(cutoff)

    losses = [None] * len(c_values)
    if fit_counts.has_both_classes and validation_counts.rows:
        models = fit_logistic_models(
            train_df, [FitConfig(c, through=cutoff) for c in c_values]
        )
        scored = _score_with_models(
            dict(enumerate(models)), train_df.filter(col("date") > cutoff)
        )
        for index, loss in (
            scored.groupBy("model").agg(metrics.mean_log_loss()).collect()
        ):
            losses[index] = loss

    trials = list(zip(losses, c_values, strict=True))
    best_trial = min(
        ((loss, c) for loss, c in trials if loss is not None), default=None
    )
    return create_literal_df(
        train_df.sparkSession,
        [
            (
                index,
                c,
                fit_counts.rows,
                validation_counts.rows,
                loss,
                (loss, c) == best_trial,
            )
            for index, (loss, c) in enumerate(trials, start=1)
        ],
        "candidate int, c double, fit_rows bigint, validation_rows bigint, "
        "log_loss double, is_best boolean",
    )


def _score_with_models(
    models: Mapping[int | str, RiskModel], df: DataFrame
) -> DataFrame:
    return union_all(
        score(model, df).withColumn("model", lit(name))
        for name, model in models.items()
    )


def compare_models(models: Mapping[str, RiskModel], test_df: DataFrame) -> DataFrame:
    """Return one row of metrics per model. Precision, recall and F1 are for the late class."""
    scored = _score_with_models(models, test_df)
    summary = scored.groupBy("model").agg(
        count("*").alias("test_rows"),
        metrics.mean_log_loss().alias("log_loss"),
        metrics.accuracy().alias("accuracy"),
        *[metric.alias(name) for name, metric in metrics.class_metrics(1).items()],
    )
    return summary.join(
        metrics.roc_auc(scored, ["model"]).select("model", "roc_auc"), "model"
    )

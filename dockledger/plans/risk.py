"""Jobs that train, evaluate and apply the late-shipment risk model."""

import logging

from pyspark.sql import DataFrame, SparkSession

from dockledger.ml import metrics, selection, splits
from dockledger.ml.boosted import fit_boosted
from dockledger.ml.logistic import TERMS, LogisticModel, fit_logistic
from dockledger.ml.per_supplier import fit_per_supplier
from dockledger.ml.scoring import (
    MODEL_INPUTS,
    RecentLatenessBaseline,
    rank_by_risk,
    score,
)
from dockledger.ml.splits import TEST, TRAIN, in_split
from dockledger.operators.features import DAY_KEY
from dockledger.operators.sketches import estimate_column_quantiles
from dockledger.plans.common import resolve_output_folder
from dockledger.plans.features import build_features, write_features
from dockledger.runtime.files import child
from dockledger.runtime.session import map_concurrently, create_literal_df
from dockledger.runtime.workspace import materialize, store
from dockledger.sources.tables import InputTables

log = logging.getLogger(__name__)

TEST_SCORES_TABLE = "test_scores"

_MODELS_FOLDER = "models"
_LABEL_COLUMNS = (*DAY_KEY, "split", "label", "label_fallback")


def model_path(folder: str) -> str:
    """Return the path of the logistic late-shipment model under `folder`."""
    return child(folder, _MODELS_FOLDER, "late_shipment.json")


def fit_and_save(features: DataFrame, folder: str) -> tuple[LogisticModel, DataFrame]:
    """Fit the model on the train split of the stored `features` and save it.

    Return the model and the feature rows with their split assignments.
    """
    split_df = splits.split_by_time(features)
    model = fit_logistic(split_df.filter(in_split(TRAIN)))
    model.save(features.sparkSession, model_path(folder))
    return model, split_df


def train_and_report(features: DataFrame, folder: str) -> DataFrame:
    """Fit and save the model, write and log its test metrics, and return its stored test scores."""
    model, split_df = fit_and_save(features, folder)
    scored_df = score(model, split_df.filter(in_split(TEST)))
    scores = store(
        scored_df.select(
            *DAY_KEY, "label", "probability", "prediction", "label_fallback"
        ),
        child(folder, _MODELS_FOLDER, TEST_SCORES_TABLE),
    )
    report = store(
        metrics.evaluation_report(scores), child(folder, _MODELS_FOLDER, "test_metrics")
    )
    for row in report.collect():
        log.info("Test metrics: %s", row.asDict())
    return scores


def _build_and_write_features(
    spark: SparkSession, data_dir: str, folder: str
) -> DataFrame:
    return write_features(build_features(InputTables(spark, data_dir)), folder)


def _materialize_features(
    spark: SparkSession, data_dir: str, *inputs: str
) -> DataFrame:
    """The label and `inputs` of every feature row, computed once for a job that stores nothing."""
    features = build_features(InputTables(spark, data_dir))
    return materialize(features.select(*DAY_KEY, "target_late", *inputs))


def _build_baseline_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.split_by_time(
        _materialize_features(spark, data_dir, "roll_on_time_7")
    )


def _build_model_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.split_by_time(_materialize_features(spark, data_dir, *MODEL_INPUTS))


def _score_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    split_df = _build_model_splits(spark, data_dir)
    model = fit_logistic(split_df.filter(in_split(TRAIN)))
    return score(model, split_df.filter(in_split(TEST)))


def time_split_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature row's split and label, using one cutoff date for all suppliers."""
    return _build_baseline_splits(spark, data_dir).select(*_LABEL_COLUMNS)


def supplier_split_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature row's split and label, using a separate cutoff per supplier."""
    split_df = splits.split_per_supplier(build_features(InputTables(spark, data_dir)))
    return splits.label_per_supplier(split_df).select(*_LABEL_COLUMNS)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate feature quantiles per split to detect drift between train and test."""
    return estimate_column_quantiles(
        _build_model_splits(spark, data_dir), "split", MODEL_INPUTS
    )


def baseline_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of the recent-lateness baseline for each split."""
    scored_df = score(RecentLatenessBaseline(), _build_baseline_splits(spark, data_dir))
    return metrics.roc_auc(scored_df, ["split"])


def baseline_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classification report of the recent-lateness baseline on the test split."""
    test_df = _build_baseline_splits(spark, data_dir).filter(in_split(TEST))
    return metrics.classification_report(score(RecentLatenessBaseline(), test_df))


def train_late_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save the model using a time-based split, and score the test split."""
    folder = resolve_output_folder(spark, out_dir, "train_late_model")
    scores = train_and_report(
        _build_and_write_features(spark, data_dir, folder), folder
    )
    return scores.drop("label_fallback")


def late_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the model and return its ROC AUC and classification report on the test split."""
    return metrics.evaluation_report(_score_test_split(spark, data_dir))


def late_model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's calibration curve on the test split, using ten probability bins."""
    return metrics.calibration_curve(_score_test_split(spark, data_dir))


def late_model_coefficients(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save the model, then reload it and return its coefficients."""
    folder = resolve_output_folder(spark, out_dir, "late_model_coefficients")
    fit_and_save(_build_and_write_features(spark, data_dir, folder), folder)
    model = LogisticModel.load(spark, model_path(folder))
    return create_literal_df(
        spark,
        [
            (term, index, model.weights[term], model.train_rows)
            for index, term in enumerate(TERMS)
        ],
        "term string, term_no int, weight double, train_rows bigint",
    )


def score_supplier_risk(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save the model, then reload it and rank suppliers by current risk score."""
    folder = resolve_output_folder(spark, out_dir, "score_supplier_risk")
    features = _build_and_write_features(spark, data_dir, folder)
    fit_and_save(features, folder)
    return rank_by_risk(LogisticModel.load(spark, model_path(folder)), features)


def late_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a walk-forward backtest: retrain at five cutoffs and test each fit on the next period."""
    return selection.backtest(_materialize_features(spark, data_dir, *MODEL_INPUTS))


def late_model_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the regularization strength within the train split, keeping the test split held out."""
    return selection.tune_regularization(
        _build_model_splits(spark, data_dir).filter(in_split(TRAIN))
    )


def late_model_boosted(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save boosted trees, and compare test metrics with logistic and baseline models."""
    folder = resolve_output_folder(spark, out_dir, "late_model_boosted")
    split_df = _build_model_splits(spark, data_dir)
    train_df = split_df.filter(in_split(TRAIN))
    boosted, logistic = map_concurrently(
        spark, lambda fit: fit(train_df), [fit_boosted, fit_logistic]
    )
    boosted.save(child(folder, _MODELS_FOLDER, "late_shipment_boosted"))
    models = {
        "boosted_trees": boosted,
        "logistic": logistic,
        "recent_lateness": RecentLatenessBaseline(),
    }
    return selection.compare_models(models, split_df.filter(in_split(TEST)))


def supplier_late_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save a model for each supplier with enough history, and score its latest day."""
    folder = resolve_output_folder(spark, out_dir, "supplier_late_models")
    models_df = fit_per_supplier(
        splits.split_per_supplier(build_features(InputTables(spark, data_dir)))
    )
    return store(models_df, child(folder, _MODELS_FOLDER, "per_supplier")).drop(
        "intercept", "weights"
    )

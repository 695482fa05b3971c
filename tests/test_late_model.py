"""Tests that compare late-shipment models with an exact NumPy fit on reference SQL features."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import PipelineModel

from dockledger.errors import ModelMissingError, SingleClassError
from dockledger.ml import newton
from dockledger.ml.logistic import LogisticModel, fit_logistic
from dockledger.ml.per_supplier import fit_per_supplier
from dockledger.ml.scoring import MODEL_INPUTS, score
from dockledger.plans import risk
from dockledger.runtime.workspace import materialize
from tests.support import models
from tests.support.tables import (
    to_sorted_pandas,
    assert_matches_reference_sql,
    assert_rows_equal,
    run_reference_sql,
    collect_rows,
    write_tables,
)

KEY = ["supplier_id", "date"]
LOAD_TIMESTAMP = datetime(2025, 1, 1)


def load_reference_examples(data_dir):
    return (
        run_reference_sql(data_dir, "labelled_features")
        .to_pandas()
        .sort_values(KEY, ignore_index=True)
    )


@pytest.fixture(scope="module")
def examples(sample_dir):
    return load_reference_examples(sample_dir)


@pytest.fixture(scope="module")
def train(examples):
    return examples[examples.split == "train"]


@pytest.fixture(scope="module")
def test(examples):
    return examples[examples.split == "test"]


@pytest.fixture(scope="module")
def exact(train):
    return models.fit_reference_weights(train)


@pytest.fixture(scope="module")
def orders_only_dir(tmp_path_factory):
    """Write two days of orders with no deliveries, giving one class even with fallback labels."""
    orders = [
        (n, 1, date(2024, 1, n), 5, Decimal(1), None, LOAD_TIMESTAMP) for n in (1, 2)
    ]
    return write_tables(tmp_path_factory.mktemp("orders_only"), purchase_orders=orders)


@pytest.fixture(scope="module")
def short_histories_dir(tmp_path_factory):
    """Write three days per supplier, too few for any late labels without fallback labelling."""
    rng = np.random.default_rng(5)
    suppliers = [(n, f"Firm {n}", "US", 3, 0.9, LOAD_TIMESTAMP) for n in range(40)]
    shipments = []
    for supplier_id in range(40):
        for offset in rng.choice(30, size=3, replace=False).tolist():
            delivered_date = date(2024, 2, 1) + timedelta(offset)
            for transit_days in rng.integers(1, 7, size=3).tolist():
                shipped_date = delivered_date - timedelta(transit_days)
                shipments.append(
                    (
                        "note",
                        1,
                        supplier_id,
                        shipped_date,
                        delivered_date,
                        transit_days,
                        1,
                        LOAD_TIMESTAMP,
                    )
                )
    data_dir = tmp_path_factory.mktemp("short_histories")
    return write_tables(data_dir, suppliers=suppliers, shipments=shipments)


def test_training_scores_test_split_and_saves_artifacts(
    spark, sample_dir, test, exact, tmp_path
):
    scored = to_sorted_pandas(risk.train_late_model(spark, sample_dir, tmp_path), *KEY)

    assert (
        scored[[*KEY, "label"]].values.tolist() == test[[*KEY, "label"]].values.tolist()
    )
    assert (
        np.abs(scored.probability - models.predict_probabilities(exact, test)).max()
        < 1e-3
    )
    assert (scored.prediction == (scored.probability >= 0.5)).all()

    auc = models.roc_auc(scored.label, scored.probability)
    expected = [
        (*row, auc)
        for row in models.reference_classification_report(
            scored.label, scored.prediction
        )
    ]
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "models" / "test_metrics")), expected
    )

    features = spark.read.parquet(
        str(tmp_path / "feature_store" / "supplier_daily_features")
    )
    reloaded_model = LogisticModel.load(spark, risk.model_path(tmp_path))
    rescored = scored[KEY].merge(
        to_sorted_pandas(score(reloaded_model, features), *KEY)
    )
    assert rescored.probability.tolist() == scored.probability.tolist()


def test_metrics(spark, sample_dir, test, exact):
    probabilities = models.predict_probabilities(exact, test)
    auc = models.roc_auc(test.label, probabilities)
    expected = models.reference_classification_report(
        test.label, (probabilities >= 0.5).astype(int)
    )
    actual = sorted(collect_rows(risk.late_model_metrics(spark, sample_dir)))
    assert actual == [pytest.approx((*row, auc), abs=1e-3) for row in expected]


def test_calibration(spark, sample_dir, test, exact):
    scored = test.assign(chance=models.predict_probabilities(exact, test))
    bins = scored.groupby((scored.chance * 10).astype(int) + 1)
    assert sorted(collect_rows(risk.late_model_calibration(spark, sample_dir))) == [
        pytest.approx(
            (bin_id, len(rows), rows.chance.mean(), rows.label.mean()), rel=0.01
        )
        for bin_id, rows in bins
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "messy_dir", "short_histories_dir"])
def test_saved_weights_minimize_objective(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = load_reference_examples(data_dir).query("split == 'train'")
    actual = to_sorted_pandas(risk.late_model_coefficients(spark, data_dir), "term_no")

    assert actual.term.tolist() == ["intercept", *MODEL_INPUTS]
    assert set(actual.train_rows) == {len(rows)}
    min_objective = models.objective(models.fit_reference_weights(rows), rows)
    assert models.objective(actual.weight.to_numpy(), rows) == pytest.approx(
        min_objective, rel=1e-6
    )


def with_a_huge_order(rows, label):
    rows.loc[rows.index[rows.label == label][0], ["qty_ordered", "order_value"]] = (
        10**9,
        3e10,
    )


def with_a_steady_defect_rate(rows):
    rows["roll_defect_7"] = np.resize([0.1, np.nextafter(0.1, 1)], len(rows))


def with_one_standing_order(rows):
    rows[["qty_ordered", "order_value"]] = 500, 12_500.0


@pytest.mark.parametrize(
    "distort",
    [
        partial(with_a_huge_order, label=0),
        partial(with_a_huge_order, label=1),
        with_a_steady_defect_rate,
        with_one_standing_order,
    ],
)
def test_fits_converge_on_poorly_scaled_features(spark, train, distort):
    rows = train.head(3000)[
        [*KEY, *MODEL_INPUTS, "label", "target_late", "split"]
    ].copy()
    rows["supplier_id"] = 1
    distort(rows)
    train_df = materialize(
        spark.createDataFrame(pa.Table.from_pandas(rows, preserve_index=False))
    )
    min_objective = pytest.approx(
        models.objective(models.fit_reference_weights(rows), rows), rel=1e-9
    )

    assert (
        models.objective(np.array([*fit_logistic(train_df).weights.values()]), rows)
        == min_objective
    )
    assert fit_per_supplier(train_df).first().objective == min_objective


def test_risk_ranking(spark, sample_dir, examples, exact):
    latest = examples.groupby("supplier_id").tail(1)
    actual = to_sorted_pandas(
        risk.score_supplier_risk(spark, sample_dir), "supplier_id"
    )

    assert actual[KEY].values.tolist() == latest[KEY].values.tolist()
    assert (
        np.abs(actual.probability - models.predict_probabilities(exact, latest)).max()
        < 1e-3
    )
    by_risk = actual.sort_values(
        ["probability", "supplier_id"], ascending=[False, True]
    )
    assert by_risk.risk_rank.tolist() == list(range(1, len(latest) + 1))


def test_backtest(spark, sample_dir, examples):
    rows = examples.assign(label=examples.target_late)
    dates = sorted(rows.date)
    cutoffs = [dates[decile * (len(dates) - 1) // 10] for decile in range(5, 10)] + [
        date.max
    ]
    actual = sorted(collect_rows(risk.late_model_backtest(spark, sample_dir)))

    assert len(actual) == 5
    for index, fold in enumerate(actual):
        train_df = rows[rows.date <= cutoffs[index]]
        test_df = rows[(rows.date > cutoffs[index]) & (rows.date <= cutoffs[index + 1])]
        assert fold[:5] == (
            index + 1,
            cutoffs[index],
            len(train_df),
            len(test_df),
            test_df.label.sum(),
        )
        probabilities = models.predict_probabilities(
            models.fit_reference_weights(train_df), test_df
        )
        assert fold[5] == pytest.approx(
            models.roc_auc(test_df.label, probabilities), rel=1e-4
        )


def test_tuning(spark, tiny_dir):
    rows = load_reference_examples(tiny_dir).query("split == 'train'")
    cutoff = sorted(rows.date)[4 * (len(rows) - 1) // 5]
    train_df = rows[rows.date <= cutoff]
    validation_df = rows[rows.date > cutoff]
    actual = to_sorted_pandas(risk.late_model_tuning(spark, tiny_dir), "candidate")

    assert actual.c.tolist() == [0.001, 0.01, 0.1, 1, 10]
    assert (
        actual.is_best.tolist() == (actual.index == actual.log_loss.idxmin()).tolist()
    )
    for trial in actual.itertuples():
        probabilities = models.predict_probabilities(
            models.fit_reference_weights(train_df, trial.c), validation_df
        )
        true_class_probs = np.where(
            validation_df.label == 1, probabilities, 1 - probabilities
        )
        loss = -np.log(true_class_probs.clip(1e-6, 1 - 1e-6)).mean()
        assert (trial.fit_rows, trial.validation_rows) == (
            len(train_df),
            len(validation_df),
        )
        assert trial.log_loss == pytest.approx(loss, rel=1e-4)


def test_boosted_trees_are_competitive_with_baselines_on_test_split(
    spark, sample_dir, test, exact, tmp_path
):
    actual = to_sorted_pandas(
        risk.late_model_boosted(spark, sample_dir, tmp_path)
    ).set_index("model")

    assert set(actual.test_rows) == {len(test)}
    logistic_auc = models.roc_auc(test.label, models.predict_probabilities(exact, test))
    assert actual.roc_auc["logistic"] == pytest.approx(logistic_auc, rel=1e-4)
    assert actual.roc_auc["boosted_trees"] > actual.roc_auc["recent_lateness"] > 0.6
    assert actual.log_loss["boosted_trees"] < actual.log_loss["logistic"] * 1.02
    assert (
        PipelineModel.load(str(tmp_path / "models" / "late_shipment_boosted"))
        .stages[-1]
        .trees
    )


@pytest.mark.parametrize("tables", ["tiny_dir", "messy_dir"])
def test_models_per_supplier(spark, request, tables, tmp_path):
    data_dir = request.getfixturevalue(tables)
    supplier_splits = run_reference_sql(data_dir, "supplier_split_labels").to_pandas()[
        [*KEY, "split"]
    ]
    rows = (
        load_reference_examples(data_dir).drop(columns="split").merge(supplier_splits)
    )
    rows["label"] = rows.target_late
    summaries = risk.supplier_late_models(spark, data_dir, tmp_path).collect()
    actual = {row.supplier_id: row for row in summaries}
    saved_models = (
        spark.read.parquet(str(tmp_path / "models" / "per_supplier"))
        .where("fitted")
        .collect()
    )
    weights = {
        row.supplier_id: np.array([row.intercept, *row.weights]) for row in saved_models
    }

    assert set(actual) == set(rows.supplier_id)
    for supplier_id, history in rows.groupby("supplier_id"):
        train_df = history[history.split == "train"]
        positives = train_df.label.sum()
        expected = [supplier_id, len(train_df), positives, False, None, None]
        if 10 <= positives <= len(train_df) - 10:
            reference_weights = models.fit_reference_weights(train_df)
            latest_probability = models.predict_probabilities(
                reference_weights, history
            )[-1]
            expected[3:] = (
                True,
                models.objective(reference_weights, train_df),
                latest_probability,
            )
            assert weights[supplier_id] == pytest.approx(reference_weights, abs=1e-5)
        assert list(actual[supplier_id]) == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize("tables", ["short_histories_dir", "orders_only_dir"])
@pytest.mark.parametrize("job", [risk.time_split_labels, risk.baseline_roc_auc])
def test_single_class_splits_are_relabelled_and_logged(
    spark, request, tables, job, caplog
):
    data_dir = request.getfixturevalue(tables)
    assert_matches_reference_sql(job(spark, data_dir), data_dir, job.__name__)
    assert "train split has one class" in caplog.text


@pytest.mark.parametrize("tables", ["orders_only_dir", "empty_dir"])
def test_single_class_training_raises_and_saves_no_model(
    spark, request, tables, tmp_path
):
    with pytest.raises(SingleClassError, match="needs both classes"):
        risk.train_late_model(spark, request.getfixturevalue(tables), tmp_path)
    assert not (tmp_path / "models").exists()
    with pytest.raises(ModelMissingError):
        LogisticModel.load(spark, risk.model_path(tmp_path))


def test_reports_no_metrics_when_no_model_can_be_fitted(
    spark, orders_only_dir, empty_dir
):
    first_day = date(2024, 1, 1)
    expected_folds = [
        (fold, first_day, 1, int(fold == 5), 0, None) for fold in range(1, 6)
    ]
    assert_rows_equal(risk.late_model_backtest(spark, orders_only_dir), expected_folds)
    assert_rows_equal(risk.late_model_backtest(spark, empty_dir), [])
    assert_rows_equal(risk.supplier_late_models(spark, empty_dir), [])
    c_values = [0.001, 0.01, 0.1, 1.0, 10.0]
    expected_trials = [
        (candidate, c, 0, 0, None, False)
        for candidate, c in enumerate(c_values, start=1)
    ]
    assert_rows_equal(risk.late_model_tuning(spark, empty_dir), expected_trials)


def test_newton_search_warns_and_keeps_best_weights_at_max_iterations(monkeypatch):
    monkeypatch.setattr(newton, "MAX_ITERATIONS", 2)
    search = newton.NewtonSearch(centre=np.zeros(1))
    search.advance(5.0, np.ones(2), np.eye(2))
    with pytest.warns(RuntimeWarning, match="No convergence"):
        search.advance(9.0, np.ones(2), np.eye(2))
    assert (search.is_done, search.objective, search.weights) == (True, 5.0, [0.0, 0.0])

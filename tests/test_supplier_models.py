"""Tests for the correctness properties of supplier segments, lateness effects and rate forecasts."""

import math
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from dockledger.ml import forecasts
from dockledger.ml.seasonal import predict
from dockledger.ml.segments import SEGMENT_FEATURES, segment_suppliers
from dockledger.plans import deliveries, kpis, spend, suppliers
from tests.support import messy
from tests.support.tables import (
    to_sorted_pandas,
    assert_rows_equal,
    run_reference_sql,
    create_df,
    collect_rows,
    settings,
    write_tables,
)

PROFILES_SCHEMA = (
    "supplier_id bigint, on_time_rate double, fill_rate double, defect_rate double"
)
SERIES_SCHEMA = "supplier_id bigint, kpi string, month date, rate double"


@pytest.mark.parametrize("tables", ["sample_dir", "messy_dir"])
def test_segments_are_a_converged_kmeans_solution(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    segments = to_sorted_pandas(
        suppliers.supplier_segments(spark, data_dir), "supplier_id"
    )
    scorecards = (
        run_reference_sql(data_dir, "supplier_scorecard")
        .to_pandas()
        .set_index("supplier_id")
    )
    features = scorecards[list(SEGMENT_FEATURES)].dropna().clip(0, 1).sort_index()

    assert segments.supplier_id.tolist() == features.index.tolist()
    assert np.allclose(segments[list(SEGMENT_FEATURES)], features, rtol=0, atol=1e-12)
    assert segments.segment.drop_duplicates().tolist() == [1, 2, 3, 4]

    points = ((features - features.mean()) / features.std(ddof=0)).to_numpy()
    labels = segments.segment.to_numpy() - 1
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(4)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert np.allclose(
        segments.distance, distances[np.arange(len(labels)), labels], rtol=0, atol=1e-9
    )
    assert (distances.argmin(axis=1) == labels).all()


def test_segments_do_not_depend_on_row_order_or_partitions(spark):
    points = np.random.default_rng(1).random((60, 3)).tolist()
    rows = [(supplier_id, *point) for supplier_id, point in enumerate(points)]
    expected = collect_rows(segment_suppliers(create_df(spark, rows, PROFILES_SCHEMA)))
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_rows_equal(
            segment_suppliers(
                create_df(spark, rows[::-1], PROFILES_SCHEMA).repartition(5)
            ),
            expected,
        )


def test_fewer_distinct_points_than_segments(spark):
    rows = [
        (3, 0.1, 2.0, 0.1),
        (1, 0.7, 1.0, 0.1),
        (2, 0.1, 1.5, 0.1),
        (0, None, 1.0, 0.1),
    ]
    segments_df = segment_suppliers(create_df(spark, rows, PROFILES_SCHEMA)).drop(
        *SEGMENT_FEATURES
    )
    assert_rows_equal(segments_df, [(1, 1, 0.0), (2, 2, 0.0), (3, 2, 0.0)])


def test_all_segments_are_used_when_nearly_all_points_coincide(spark):
    rates = [0.3] * 500 + [0.1 + 0.2, 0.3 + 1e-9, 0.31, 1.0]
    rows = [(supplier_id, rate, 1.0, 0.0) for supplier_id, rate in enumerate(rates)]
    segments = to_sorted_pandas(
        segment_suppliers(create_df(spark, rows, PROFILES_SCHEMA)), "supplier_id"
    )
    assert segments.segment.tolist() == [1] * 501 + [2, 3, 4]


@pytest.mark.parametrize("tables", ["sample_dir", "messy_dir"])
def test_effects_equal_ridge_regression_on_indicator_columns(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    shipments = run_reference_sql(data_dir, "shipment_lateness").to_pandas()
    months = shipments.delivered_date.astype(str).str[:7]
    levels = {"supplier": shipments.supplier_id.astype(str), "month": months}
    indicators = pd.get_dummies(pd.DataFrame(levels), dtype=float)
    design = indicators.to_numpy()
    is_late = (shipments.days_late > 0).to_numpy(float)
    ridge_penalty = 10 * np.eye(design.shape[1])
    effects = np.linalg.solve(
        design.T @ design + ridge_penalty, design.T @ (is_late - is_late.mean())
    )
    assert_rows_equal(
        deliveries.lateness_effects(spark, data_dir),
        [
            (
                *name.split("_"),
                int(column.sum()),
                float(is_late[column == 1].mean()),
                float(effect),
            )
            for name, column, effect in zip(indicators, design.T, effects, strict=True)
        ],
    )


def test_forecast_captures_seasonality_and_trend_change(spark):
    def seasonal_rate(month):
        return 0.7 + 0.2 * math.sin(month * math.pi / 6)

    def declining_rate(month):
        return 0.95 - 0.02 * max(month - 24, 0)

    noise = np.random.default_rng(0).normal(0, 0.005, 36).tolist()
    month_starts = [date(2022 + month // 12, month % 12 + 1, 1) for month in range(36)]
    rows = [
        (supplier_id, "on_time", month_starts[month], rate_fn(month) + noise[month])
        for supplier_id, rate_fn in enumerate([seasonal_rate, declining_rate])
        for month in range(36)
        if month != 17
    ]
    predictions = sorted(
        forecasts.forecast_seasonal_rates(
            create_df(spark, rows, SERIES_SCHEMA)
        ).collect()
    )
    assert [(row.year_month, row.forecast) for row in predictions] == [
        (f"2025-0{step + 1}", pytest.approx(rate_fn(36 + step), abs=0.02))
        for rate_fn in (seasonal_rate, declining_rate)
        for step in range(3)
    ]


def test_forecast_accuracy_on_holdout_months(spark, sample_dir):
    series_df = forecasts.build_rate_series(
        kpis.kpi_on_time_rate(spark, sample_dir), kpis.kpi_fill_rate(spark, sample_dir)
    )
    holdout_start = date(2025, 10, 1)
    forecast_df = forecasts.forecast_seasonal_rates(
        series_df.where(col("month") < holdout_start)
    )

    actual = to_sorted_pandas(series_df, "month")
    actual["year_month"] = actual.month.astype(str).str[:7]
    train_rates = (
        actual[actual.month < holdout_start].groupby(["supplier_id", "kpi"]).rate
    )
    joined = (
        to_sorted_pandas(forecast_df)
        .merge(actual)
        .merge(train_rates.agg(["last", "mean"]).reset_index())
    )
    for _, kpi_rows in joined.groupby("kpi"):
        errors = kpi_rows[["forecast", "last", "mean"]].sub(kpi_rows.rate, axis="index")
        rmse = (errors**2).mean() ** 0.5
        assert rmse["forecast"] < rmse["last"]
        assert rmse["forecast"] < rmse["mean"] * 1.05
        assert 0.7 < kpi_rows.rate.between(kpi_rows.lower, kpi_rows.upper).mean() < 0.95


def test_batched_predictions_match_per_series_predictions():
    rng = np.random.default_rng(2)
    future_months = np.arange(30, 33)
    months = np.sort([rng.choice(30, 8, replace=False) for _ in range(5)] * 2)
    values = rng.random(months.shape)
    expected = [
        predict(months[[i]], values[[i]], future_months)[0] for i in range(len(months))
    ]
    assert np.allclose(predict(months, values, future_months), expected)


@pytest.mark.parametrize(
    "job", [suppliers.kpi_seasonal_forecast, spend.contract_outlook]
)
def test_mistyped_year_does_not_affect_forecasts(spark, messy_dir, tmp_path, job):
    mistyped_date = date(2052, 3, 1)
    received_at = datetime(2025, 3, 1)
    write_tables(tmp_path, **messy.generate_tables(seed=7))
    data_dir = write_tables(
        tmp_path,
        "mistyped",
        purchase_orders=[(1, 1, mistyped_date, 5, Decimal(9), 1, received_at)],
        shipments=[("1-z", 1, 1, mistyped_date, mistyped_date, 5, 0, received_at)],
    )
    expected = collect_rows(job(spark, messy_dir))
    assert expected
    assert_rows_equal(job(spark, data_dir), expected)


def test_every_series_has_three_forecast_months_within_prediction_intervals(
    spark, messy_dir
):
    predictions = to_sorted_pandas(suppliers.kpi_seasonal_forecast(spark, messy_dir))
    series = run_reference_sql(messy_dir, "supplier_rate_series").to_pandas()
    observed = series.dropna().query("supplier_id != 'All'")
    month_counts = predictions.groupby(
        [predictions.supplier_id.astype(str), "kpi"]
    ).year_month.nunique()
    assert month_counts.to_dict() == dict.fromkeys(
        zip(observed.supplier_id, observed.kpi, strict=True), 3
    )
    assert predictions.eval("0 <= lower <= forecast <= upper <= 1").all()


@pytest.mark.parametrize(
    "job",
    [
        suppliers.supplier_segments,
        suppliers.kpi_seasonal_forecast,
        deliveries.lateness_effects,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert_rows_equal(job(spark, empty_dir), [])

"""Monthly forecasts per supplier: a linear trend for demand and a seasonal model for KPI rates."""

import sys
from collections.abc import Iterator
from functools import partial
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    sequence,
    sort_array,
    sqrt,
    struct,
)

from dockledger.functions.measures import clip, safe_divide
from dockledger.functions.months import month_from_number, month_label, month_number
from dockledger.ml import seasonal
from dockledger.operators.dashboard import select_monthly_rates
from dockledger.operators.relational import union_all
from dockledger.runtime.workspace import materialize

# Pickle these modules by value so executors need only NumPy, pandas and PyArrow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(seasonal)

HORIZON_MONTHS = 3
MIN_DEMAND_HISTORY_MONTHS = 6
INTERVAL_COVERAGE = 0.8

_MATRIX_CELLS_PER_CHUNK = 200_000


def forecast_demand(orders: DataFrame, horizon: int = HORIZON_MONTHS) -> DataFrame:
    """Forecast each supplier's monthly ordered units by extrapolating a least-squares linear trend.

    Each series runs from the supplier's first month to the latest month across all orders. Months
    without orders count as 0; they do not affect the sums, so no gap filling is needed.
    """
    valid_orders = orders.dropna(subset=["supplier_id", "order_date", "qty_ordered"])
    supplier_stats = (
        valid_orders.groupBy("supplier_id", month_number("order_date").alias("month"))
        .agg(F.sum("qty_ordered").cast("decimal(20,0)").alias("units"))
        .groupBy("supplier_id")
        .agg(
            F.min("month").alias("first"),
            F.sum("units").alias("units"),
            F.sum(col("units") * col("month")).alias("moment"),
        )
        .withColumn(
            "last", valid_orders.agg(month_number(F.max("order_date"))).scalar()
        )
    )
    n_months = col("last") - col("first") + 1
    twice_midpoint = col("first") + col("last")
    slope = 6 * safe_divide(
        2 * col("moment") - twice_midpoint * col("units"), n_months**3 - n_months
    )
    predicted_qty = safe_divide("units", n_months) + slope * (
        col("month") - twice_midpoint / 2
    )
    return (
        supplier_stats.where(n_months >= MIN_DEMAND_HISTORY_MONTHS)
        .withColumn("month", explode(sequence(col("last") + 1, col("last") + horizon)))
        .select(
            "supplier_id",
            month_label(month_from_number(col("month"))).alias("year_month"),
            n_months.alias("history_months"),
            slope.alias("slope"),
            greatest(predicted_qty, lit(0.0)).alias("forecast_qty"),
        )
    )


def build_rate_series(on_time: DataFrame, fill_rate: DataFrame) -> DataFrame:
    """Combine both KPIs into one ``rate`` per supplier, ``kpi`` and ``month``, clipped to 0..1."""
    kpis = {
        "on_time": select_monthly_rates(on_time, "on_time_rate", "supplier_id"),
        "fill_rate": select_monthly_rates(fill_rate, "fill_rate", "supplier_id"),
    }
    return (
        union_all(rates.withColumn("kpi", lit(kpi)) for kpi, rates in kpis.items())
        .where(col("rate").isNotNull())
        .groupBy("supplier_id", "kpi", "month")
        .agg(clip(avg("rate")).alias("rate"))
    )


def forecast_seasonal_rates(
    series: DataFrame,
    horizon: int = HORIZON_MONTHS,
    coverage: float = INTERVAL_COVERAGE,
) -> DataFrame:
    """Forecast each series from `build_rate_series`, starting after the latest month in any series.

    A single supplier's history is too noisy to estimate the shared seasonality, so the mean across
    suppliers is forecast once and each supplier's deviation from it is forecast separately.
    ``lower`` and ``upper`` bound a prediction interval with the given nominal `coverage`.
    """
    observations = materialize(series.withColumn("month", month_number("month")))
    monthly_means = sorted(observations.groupBy("kpi", "month").avg("rate").collect())
    overall = pd.DataFrame(monthly_means, columns=["kpi", "month", "rate"])
    predictions = (
        observations.groupBy("supplier_id", "kpi")
        .agg(sort_array(collect_list(struct("month", "rate"))).alias("history"))
        .select("supplier_id", "kpi", "history.month", "history.rate")
        .mapInPandas(
            partial(_forecast_batches, overall=overall, horizon=horizon),
            "supplier_id bigint, kpi string, history_months int, month int, "
            "trend double, seasonal double, variance double",
        )
    )
    point_forecast = col("trend") + col("seasonal")
    margin = sqrt("variance") * NormalDist().inv_cdf((1 + coverage) / 2)
    return predictions.select(
        "supplier_id",
        "kpi",
        month_label(month_from_number(col("month"))).alias("year_month"),
        "history_months",
        clip(point_forecast).alias("forecast"),
        clip(point_forecast - margin).alias("lower"),
        clip(point_forecast + margin).alias("upper"),
        "trend",
        "seasonal",
    )


def _forecast_batches(
    batches: Iterator[pd.DataFrame], overall: pd.DataFrame, horizon: int
) -> Iterator[pd.DataFrame]:
    future_months = overall["month"].max() + np.arange(1, horizon + 1)
    overall_series = {
        kpi: (group["month"].values, group["rate"].values)
        for kpi, group in overall.groupby("kpi")
    }
    overall_forecasts = {
        kpi: seasonal.predict(months[None], rates[None], future_months)
        for kpi, (months, rates) in overall_series.items()
    }

    def forecast_chunk(kpi: str, chunk: pd.DataFrame) -> pd.DataFrame:
        months = np.stack(chunk["month"])
        rates = np.stack(chunk["rate"])
        deviation_forecasts = seasonal.predict(
            months, rates - np.interp(months, *overall_series[kpi]), future_months
        )
        components = (overall_forecasts[kpi] + deviation_forecasts).reshape(-1, 3).T
        return pd.DataFrame(
            {
                "supplier_id": np.repeat(chunk["supplier_id"].to_numpy(), horizon),
                "kpi": kpi,
                "history_months": months.shape[1],
                "month": np.tile(future_months, len(chunk)),
                **dict(zip(("trend", "seasonal", "variance"), components, strict=True)),
            }
        )

    for batch in batches:
        for (kpi, n_months), group in batch.groupby(["kpi", batch["month"].map(len)]):
            chunk_size = _MATRIX_CELLS_PER_CHUNK // (n_months + horizon) ** 2 + 1
            for start in range(0, len(group), chunk_size):
                yield forecast_chunk(kpi, group.iloc[start : start + chunk_size])

"""Decomposition of late delivery rates into supplier effects and month effects."""

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    map_from_arrays,
    map_from_entries,
    struct,
    transform,
    try_element_at,
)

from dockledger.functions.measures import safe_divide
from dockledger.functions.months import label_months
from dockledger.runtime.session import create_empty_df, create_literal_df
from dockledger.runtime.workspace import materialize

RIDGE_PENALTY = 10.0

_EFFECTS_SCHEMA = "factor string, factor_level string, deliveries bigint, late_rate double, effect double"


def fit_lateness_effects(
    monthly_lateness: DataFrame, penalty: float = RIDGE_PENALTY
) -> DataFrame:
    """Fit ``late = overall rate + supplier effect + month effect`` by closed-form ridge regression.

    Given the month effects, each supplier effect is a shrunken mean of that supplier's residuals.
    Substituting it leaves one equation per calendar month, regardless of the number of suppliers.
    """
    spark = monthly_lateness.sparkSession
    supplier_months = materialize(label_months(monthly_lateness).drop("days_late"))
    count_aggs = [
        F.sum("deliveries").alias("deliveries"),
        F.sum("late_shipments").alias("late"),
    ]
    monthly_totals = sorted(
        supplier_months.groupBy("year_month").agg(*count_aggs).collect()
    )
    if not monthly_totals:
        return create_empty_df(spark, _EFFECTS_SCHEMA)

    month_labels, deliveries, late_counts = (
        list(column) for column in zip(*monthly_totals, strict=True)
    )
    overall_rate = sum(late_counts) / sum(deliveries)
    excess_late = col("late_shipments") - col("deliveries") * overall_rate
    coupling, rhs_correction = _compute_supplier_corrections(
        supplier_months.withColumn("excess", excess_late), month_labels, penalty
    )
    month_effects = np.linalg.solve(
        np.diag(np.add(deliveries, penalty)) - coupling,
        np.subtract(late_counts, np.multiply(deliveries, overall_rate))
        - rhs_correction,
    ).tolist()

    month_effect = map_from_arrays(lit(month_labels), lit(month_effects))[
        col("year_month")
    ]
    residual = F.sum(excess_late - col("deliveries") * month_effect)
    supplier_effects = (
        supplier_months.groupBy("supplier_id")
        .agg(*count_aggs, residual.alias("residual"))
        .select(
            lit("supplier").alias("factor"),
            col("supplier_id").cast("string").alias("factor_level"),
            "deliveries",
            safe_divide("late", "deliveries").alias("late_rate"),
            (col("residual") / (col("deliveries") + penalty)).alias("effect"),
        )
    )
    month_rows = [
        (
            "month",
            month.year_month,
            month.deliveries,
            month.late / month.deliveries,
            effect,
        )
        for month, effect in zip(monthly_totals, month_effects, strict=True)
    ]
    return supplier_effects.unionByName(
        create_literal_df(spark, month_rows, _EFFECTS_SCHEMA)
    )


def _compute_supplier_corrections(
    supplier_months: DataFrame, month_labels: list[str], penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the matrix and vector that eliminate supplier effects from the normal equations.

    The matrix is the weighted Gram matrix of the suppliers' monthly delivery counts. Its rows are
    summed as vectors within each task, so a task outputs only months x months values.
    """

    def get_delivery_count(year_month: Column) -> Column:
        return coalesce(try_element_at("by_month", year_month), lit(0))

    deliveries_by_month = map_from_entries(
        collect_list(struct("year_month", "deliveries"))
    )
    rows = (
        supplier_months.groupBy("supplier_id")
        .agg(
            deliveries_by_month.alias("by_month"),
            (F.sum("deliveries") + penalty).alias("mass"),
            F.sum("excess").alias("excess"),
        )
        .withColumn(
            "profile", array_to_vector(transform(lit(month_labels), get_delivery_count))
        )
        .select("*", explode("by_month").alias("year_month", "deliveries"))
        .withColumn("share", col("deliveries") / col("mass"))
        .groupBy("year_month")
        .agg(
            Summarizer.sum(col("profile"), col("share")).alias("coupling"),
            F.sum(col("share") * col("excess")).alias("absorbed"),
        )
        .collect()
    )
    rows.sort(key=lambda row: row.year_month)
    coupling = np.array([row.coupling.toArray() for row in rows])
    return coupling, np.array([row.absorbed for row in rows])

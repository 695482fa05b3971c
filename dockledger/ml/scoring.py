"""Feature columns and scoring helpers shared by all late-shipment models."""

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from dockledger.errors import SingleClassError
from dockledger.functions.measures import round_for_comparison
from dockledger.operators.features import ROLLING_MEANS, get_latest_supplier_days
from dockledger.operators.ordering import SlicedWindow

# The model's feature columns and the probability threshold for predicting lateness.
MODEL_INPUTS = (*ROLLING_MEANS, "qty_ordered", "qty_delivered", "order_value")
THRESHOLD = 0.5


class RiskModel(Protocol):
    def with_probability(self, df: DataFrame) -> DataFrame:
        """Add the ``probability`` of an upcoming late shipment to each feature row."""


class RecentLatenessBaseline:
    """Naive baseline that predicts the recent late rate. A useful model must outperform it."""

    def with_probability(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "probability", round_for_comparison(1 - col("roll_on_time_7"))
        )


def require_both_classes(n_rows: int, n_positives: int) -> None:
    if not 0 < n_positives < n_rows:
        raise SingleClassError(
            "The late-shipment model needs both classes among its train labels, "
            f"but {n_positives} of the {n_rows} train rows are labelled late."
        )


def score(model: RiskModel, df: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Add the ``probability`` of lateness and a ``prediction`` that is 1 at or above `threshold`."""
    is_predicted_late = col("probability") >= threshold
    return model.with_probability(df).withColumn(
        "prediction", is_predicted_late.cast("int")
    )


def rank_by_risk(model: RiskModel, features: DataFrame) -> DataFrame:
    """Score each supplier's latest feature row and rank the suppliers by descending risk."""
    scored = score(model, get_latest_supplier_days(features))
    window = SlicedWindow([], [-col("probability"), "supplier_id"])
    return window.with_columns(
        scored.select("supplier_id", "date", "probability", "prediction"),
        risk_rank=window.row_number(),
    )

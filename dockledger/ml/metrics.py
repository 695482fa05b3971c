"""Exact classification metrics from ``label``, ``probability`` and ``prediction`` columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    floor,
    inline,
    least,
    lit,
    ln,
    struct,
    when,
)

from dockledger.functions.measures import clip, safe_divide, divide_or_zero
from dockledger.operators.ordering import SlicedWindow

_CLASSES = (0, 1)
_PROBABILITY_FLOOR = 1e-6


def roc_auc(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ROC AUC: the fraction of positive-negative pairs ranked correctly (ties count half).

    To avoid a cross join, the positives at each score are multiplied by the running total of
    negatives with lower scores. The result is null unless both classes are present.
    """
    counts_by_score = scored.groupBy(*group_cols, "probability").agg(
        count_if(col("label") == 1).alias("positives"),
        count_if(col("label") == 0).alias("negatives"),
    )
    window = SlicedWindow(group_cols, ["probability"])
    negatives_below = col("negatives_so_far") - col("negatives") / 2
    n_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return (
        window.with_columns(
            counts_by_score, negatives_so_far=window.running_total("negatives")
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
            safe_divide(F.sum(col("positives") * negatives_below), n_pairs).alias(
                "roc_auc"
            ),
        )
    )


def mean_log_loss() -> Column:
    """Return an aggregate for mean natural log loss, clipping probabilities away from 0 and 1."""
    probability = clip("probability", _PROBABILITY_FLOOR, 1 - _PROBABILITY_FLOOR)
    return avg(-ln(when(col("label") == 1, probability).otherwise(1 - probability)))


def accuracy() -> Column:
    """Return an aggregate for the fraction of correct predictions, which is 0 for empty input."""
    return divide_or_zero(count_if(col("prediction") == col("label")), count("*"))


def class_metrics(label: int) -> dict[str, Column]:
    """Return aggregates for one class's precision, recall and F1. Undefined ratios are 0."""
    is_actual = col("label") == label
    is_predicted = col("prediction") == label
    true_positives = count_if(is_actual & is_predicted)
    return {
        "precision": divide_or_zero(true_positives, count_if(is_predicted)),
        "recall": divide_or_zero(true_positives, count_if(is_actual)),
        "f1": divide_or_zero(
            2 * true_positives, count_if(is_predicted) + count_if(is_actual)
        ),
    }


def classification_report(scored: DataFrame) -> DataFrame:
    """Report `class_metrics` for both classes, their macro and weighted averages, and accuracy."""
    n_rows = count("*")
    support = [count_if(col("label") == label) for label in _CLASSES]
    on_time, late = (class_metrics(label) for label in _CLASSES)
    macro = {name: (on_time[name] + late[name]) / 2 for name in late}
    weighted = {
        name: divide_or_zero(
            on_time[name] * support[0] + late[name] * support[1], n_rows
        )
        for name in late
    }

    def build_row(
        scope: str, support_count: Column, metrics: dict[str, Column]
    ) -> Column:
        metric_cols = [value.alias(name) for name, value in metrics.items()]
        return struct(
            lit(scope).alias("scope"), support_count.alias("support"), *metric_cols
        )

    report_rows = array(
        build_row("0", support[0], on_time),
        build_row("1", support[1], late),
        build_row("macro", n_rows, macro),
        build_row("weighted", n_rows, weighted),
    )
    summary = scored.agg(report_rows.alias("lines"), accuracy().alias("accuracy"))
    return summary.select(inline("lines"), "accuracy")


def calibration_curve(scored: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compute the mean predicted probability and observed late rate per equal-width bin."""
    bin_number = least(floor(col("probability") * n_bins) + 1, lit(n_bins)).cast("int")
    return scored.groupBy(bin_number.alias("band")).agg(
        count("*").alias("row_count"),
        avg("probability").alias("mean_probability"),
        avg("label").alias("late_share"),
    )


def evaluation_report(scored: DataFrame) -> DataFrame:
    """Return the `classification_report` with the overall `roc_auc` added to every row."""
    auc = roc_auc(scored).select("roc_auc").scalar()
    return classification_report(scored).withColumn("roc_auc", auc)

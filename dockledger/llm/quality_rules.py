"""Quality rules with cutoffs calibrated to bound the false rejection rate.

One third of the labelled documents is used to propose a cutoff per rule that best separates bad
from good. The rest is a holdout set for calibration in each stratum: all cutoffs are relaxed
together until an exact binomial test shows that the false rejection rate is low enough. The steps
are nested, which allows fixed-sequence testing, and a Bonferroni correction splits the error
probability across strata. See Angelopoulos et al., "Learn then Test" (2021).
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    ceil,
    col,
    desc,
    exp,
    expr,
    floor,
    greatest,
    lead,
    lit,
    log,
    log1p,
    pmod,
    sequence,
    size,
    struct,
    when,
)

from dockledger.llm.documents import select_keyed_text
from dockledger.llm.text_measures import with_text_metrics
from dockledger.operators.relational import join_null_safe
from dockledger.runtime.workspace import materialize, working_tables

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Each rule is a (numerator, denominator) pair evaluated as a percentage. Higher is worse.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "non_letters": ("word_chars - n_letters", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "short_words": ("n_words", "word_chars"),
    "long_words": ("word_chars - n_words", "word_chars"),
}
NO_CUTOFF = 100

# A proposed cutoff must reject more than this many bad documents for each good one it rejects.
GOOD_DOCUMENT_WEIGHT = 10


def apply_quality_rules(
    docs_df: DataFrame,
    labels_df: DataFrame,
    stratum: str | None = "lang",
    max_false_rejection: float = 0.05,
    error_probability: float = 0.05,
) -> DataFrame:
    """Compute metrics for each document and flag whether it passes the quality rules.

    Returns the columns of `compute_document_metrics` plus ``broken_rules`` and ``kept``. A document
    is rejected if ``base_failed`` is true (as for null and empty texts) or if it exceeds a cutoff
    from `calibrate_cutoffs` for its stratum. A value equal to a cutoff passes. Null is treated as a
    separate stratum. Strata with too few labels to guarantee the bound have no cutoffs.
    """
    metrics_df = compute_document_metrics(docs_df, stratum)
    cutoffs_df = calibrate_cutoffs(
        metrics_df, labels_df, max_false_rejection, error_probability
    )
    violations = [
        when(_rule_percent(rule) > col("cutoffs")[rule], rule) for rule in RULES
    ]
    return (
        join_null_safe(
            metrics_df, cutoffs_df.select("stratum", "cutoffs"), ["stratum"], "left"
        )
        .withColumn("broken_rules", array_compact(array(*violations)))
        .withColumn("kept", ~col("base_failed") & (size("broken_rules") == 0))
        .drop("cutoffs")
    )


def compute_document_metrics(
    docs_df: DataFrame, stratum: str | None = "lang"
) -> DataFrame:
    """Materialize each row's key, ``doc_id``, ``stratum`` and metrics, and add ``base_failed``."""
    stratum_col = col(stratum) if stratum else lit(None)
    metrics_df = with_text_metrics(
        select_keyed_text(docs_df, stratum_col.cast("string").alias("stratum"))
    )
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    return materialize(metrics_df).withColumn(
        "base_failed", (n_words < MIN_WORDS) | is_repetitive
    )


def calibrate_cutoffs(
    metrics_df: DataFrame,
    labels_df: DataFrame,
    max_false_rejection: float,
    error_probability: float,
) -> DataFrame:
    """Return ``cutoffs`` per ``stratum``, with the test statistics ``n_good, n_rejected, p_value``.

    With probability at least 1 - `error_probability`, jointly across strata, the cutoffs reject at
    most a fraction `max_false_rejection` of the good texts that pass the base rules. `labels_df`
    has ``doc_id`` and ``quality`` (1 is good). Nulls are ignored, and a text is good if any of its
    labels is 1.
    """
    if not (0 < max_false_rejection < 1 and 0 < error_probability < 0.5):
        raise ValueError(
            "max_false_rejection must lie in (0, 1), error_probability in (0, 0.5)."
        )
    with working_tables(metrics_df.sparkSession) as materialize_temp:
        examples_df = materialize_temp(_get_distinct_examples(metrics_df, labels_df))
        is_training = pmod("doc_hash", lit(3)) == 0
        proposed_cutoffs = _propose_cutoffs(examples_df.filter(is_training))
        rejection_counts_df = materialize_temp(
            _count_rejections_by_slack(
                examples_df.filter(~is_training & col("good")), proposed_cutoffs
            )
        )
        significance_level = error_probability / max(
            rejection_counts_df.select("stratum").distinct().count(), 1
        )
        p_value = binomial_p_value(
            col("n_rejected"), col("n_good"), max_false_rejection
        )
        relaxed_cutoffs = [
            (col("slack") + cutoff).alias(rule)
            for rule, cutoff in proposed_cutoffs.items()
        ]
        return materialize(
            rejection_counts_df.withColumn("p_value", p_value)
            .filter(col("p_value") <= significance_level)
            .groupBy("stratum")
            .agg(
                F.min(struct("slack", "n_good", "n_rejected", "p_value")).alias(
                    "strictest"
                )
            )
            .select("stratum", "strictest.*")
            .withColumn("cutoffs", struct(*relaxed_cutoffs))
        )


def binomial_p_value(n_events: Column, n_trials: Column, rate: float) -> Column:
    """Return the exact binomial CDF at `n_events`, or 1 if `n_events` is at or above the mean.

    Terms are summed in log space to avoid underflow for any number of trials.
    """

    def add_term(acc: Column, k: Column) -> Column:
        log_pmf = (
            acc["term"] + log((n_trials - k + 1) / k) + math.log(rate / (1 - rate))
        )
        log_total = greatest(acc["total"], log_pmf) + log1p(
            exp(-F.abs(acc["total"] - log_pmf))
        )
        return struct(log_pmf.alias("term"), log_total.alias("total"))

    log_pmf_zero = n_trials * math.log1p(-rate)
    initial_state = struct(log_pmf_zero.alias("term"), log_pmf_zero.alias("total"))
    log_cdf = aggregate(sequence(lit(1), n_events), initial_state, add_term)["total"]
    return exp(
        when(n_events >= n_trials * rate, 0.0)
        .when(n_events == 0, log_pmf_zero)
        .otherwise(log_cdf)
    )


def _rule_percent(rule: str) -> Column:
    numerator, denominator = map(expr, RULES[rule])
    return ceil(100 * numerator / greatest(denominator, lit(1))).cast("int")


def _get_distinct_examples(metrics_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Deduplicate labelled texts per stratum, since duplicates are not independent samples."""
    binary_labels_df = (
        labels_df.select("doc_id", (col("quality").cast("int") == 1).alias("good"))
        .dropna()
        .distinct()
    )
    return (
        metrics_df.filter(~col("base_failed"))
        .select(
            "doc_id",
            "doc_hash",
            "stratum",
            *[_rule_percent(rule).alias(rule) for rule in RULES]
        )
        .join(binary_labels_df, "doc_id")
        .groupBy("doc_hash", "stratum", *RULES)
        .agg(F.max("good").alias("good"))
    )


def _propose_cutoffs(examples_df: DataFrame) -> dict[str, int]:
    """Return the cutoff that maximizes the weighted rejection gain for each rule.

    Cutoffs are midpoints between adjacent observed values. At most one row per rule is collected.
    """
    rule_window = Window.partitionBy("rule").orderBy(desc("percent"))
    midpoint = floor((col("percent") + lead("percent").over(rule_window)) / 2)
    best_cutoffs_df = (
        examples_df.unpivot("good", list(RULES), "rule", "percent")
        .groupBy("rule", "percent")
        .agg(F.sum(when(col("good"), -GOOD_DOCUMENT_WEIGHT).otherwise(1)).alias("gain"))
        .select(
            "rule",
            F.sum("gain").over(rule_window).alias("gain"),
            midpoint.alias("cutoff"),
        )
        .filter((col("gain") > 0) & col("cutoff").isNotNull())
        .groupBy("rule")
        .agg(F.max(struct("gain", "cutoff"))["cutoff"])
    )
    return dict.fromkeys(RULES, NO_CUTOFF) | dict(best_cutoffs_df.collect())


def _count_rejections_by_slack(
    good_examples_df: DataFrame, proposed_cutoffs: Mapping[str, int]
) -> DataFrame:
    """Count good texts rejected per stratum when all cutoffs rise by ``slack`` percentage points."""
    required_slack = greatest(
        lit(0), *[col(rule) - cutoff for rule, cutoff in proposed_cutoffs.items()]
    )
    stratum_window = Window.partitionBy("stratum")
    n_good = F.sum("count").over(stratum_window)
    n_passed = F.sum("count").over(stratum_window.orderBy("slack"))
    return (
        good_examples_df.groupBy("stratum", required_slack.alias("slack"))
        .count()
        .select(
            "stratum",
            "slack",
            n_good.alias("n_good"),
            (n_good - n_passed).alias("n_rejected"),
        )
    )

"""Dashboard datasets: the supplier picker, trend lines, KPI cards and contract table.

A filter is one set of dashboard settings. All filters are processed together: each series is
computed once and then joined to the filters that select it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    lag,
    least,
    lit,
    max_by,
    sequence,
    size,
    struct,
    transform,
    when,
)

from dockledger.functions.measures import clip, format_percent, safe_divide
from dockledger.functions.months import month_from_label
from dockledger.functions.text import ALL, supplier_label
from dockledger.operators.relational import join_lookup, union_all
from dockledger.operators.star import dim_supplier
from dockledger.runtime.session import create_literal_df

CARDS = ("on_time", "fill_rate", "utilization", "leakage")

# The limits and defaults of the dashboard's settings, in months and in percent.
SMOOTHING_RANGE = (1, 6)
DEFAULT_SMOOTHING = 3
TARGET_PCT_RANGE = (50, 100)
DEFAULT_TARGET_PCT = 95

_MAX_SMOOTHING = SMOOTHING_RANGE[1]


def create_filter_df(
    spark: SparkSession,
    supplier_labels: Sequence[str] = (ALL,),
    smoothing_months: int = DEFAULT_SMOOTHING,
    on_time_target_pct: int = DEFAULT_TARGET_PCT,
    fill_target_pct: int = DEFAULT_TARGET_PCT,
    clip_rates: bool = True,
) -> DataFrame:
    """Create a single-row filter DataFrame for previewing unsaved settings."""
    return spark.range(0, 1, numPartitions=1).select(
        col("id").alias("filter_id"),
        lit(list(supplier_labels)).cast("array<string>").alias("supplier_labels"),
        lit(smoothing_months).alias("smoothing_months"),
        lit(on_time_target_pct).alias("on_time_target_pct"),
        lit(fill_target_pct).alias("fill_target_pct"),
        lit(clip_rates).alias("clip_rates"),
    )


def apply_filter_defaults(filters: DataFrame) -> DataFrame:
    """Fill null settings with defaults and clip numeric settings to their allowed ranges."""

    def resolve_setting(name: str, default: int, bounds: tuple[int, int]) -> Column:
        return clip(coalesce(name, lit(default)), *bounds)

    target_cols = ("on_time_target_pct", "fill_target_pct")
    return filters.withColumns(
        {
            "smoothing_months": resolve_setting(
                "smoothing_months", DEFAULT_SMOOTHING, SMOOTHING_RANGE
            ),
            "clip_rates": coalesce("clip_rates", lit(True)),
            **{
                name: resolve_setting(name, DEFAULT_TARGET_PCT, TARGET_PCT_RANGE)
                for name in target_cols
            },
        }
    )


def supplier_directory(suppliers: DataFrame) -> DataFrame:
    """Return the supplier dimension's ids, names and picker labels, sorted by id."""
    return (
        dim_supplier(suppliers)
        .select("supplier_id", "supplier_name", supplier_label().alias("label"))
        .orderBy(asc_nulls_last("supplier_id"))
    )


def resolve_filters(filters: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Return one row of settings per filter and selected supplier, with a string supplier id.

    A filter that selects ``All``, nothing, or only unknown labels gets a single ``All`` row.
    """
    label_lookup = suppliers.select(
        supplier_label().alias("label"), col("supplier_id").cast("string")
    ).distinct()
    selects_all = array_contains("supplier_labels", ALL).eqNullSafe(True)
    selected_labels = filters.filter(~selects_all).select(
        "filter_id", explode("supplier_labels").alias("label")
    )
    selected_suppliers = (
        join_lookup(selected_labels, label_lookup, "label").drop("label").distinct()
    )
    return (
        apply_filter_defaults(filters.drop("supplier_labels"))
        .join(selected_suppliers, "filter_id", "left")
        .withColumn("supplier_id", coalesce("supplier_id", lit(ALL)))
    )


def select_monthly_rates(
    kpi_df: DataFrame, rate_col: str, *extra_cols: str
) -> DataFrame:
    """Select `extra_cols`, ``month`` and ``rate`` from the KPI rows with a non-null month."""
    return kpi_df.filter(col("year_month").isNotNull()).select(
        *extra_cols,
        month_from_label("year_month").alias("month"),
        col(rate_col).alias("rate"),
    )


def build_kpi_series(kpi_df: DataFrame, rate_col: str) -> DataFrame:
    """Build each supplier's monthly series and the ``All`` series in a single pass over the KPI.

    ``All`` is the mean of a month's rates, not weighted by volume. Duplicate points in a supplier's
    series are collapsed into one row, with their count in ``copies``.
    """
    group_cols = ["month", "supplier_id", "own_rate"]
    is_all = col("supplier_id").isNull()
    return (
        select_monthly_rates(kpi_df, rate_col, "supplier_id")
        .withColumn("own_rate", col("rate"))
        .groupingSets([group_cols, ["month"]], *group_cols)
        .agg(avg("rate").alias("mean"), count("*").alias("rows"))
        .select(
            coalesce(col("supplier_id").cast("string"), lit(ALL)).alias("supplier_id"),
            "month",
            when(is_all, col("mean")).otherwise(col("own_rate")).alias("rate"),
            when(is_all, 1).otherwise(col("rows")).alias("copies"),
        )
    )


def _with_recent_rates(
    series: DataFrame, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``recent``, an array of current and lagged rates covering the widest smoothing window."""
    window = Window.partitionBy(*by).orderBy(*order)
    lagged_rates = [
        lag("rate", offset).over(window) for offset in range(1, _MAX_SMOOTHING)
    ]
    return series.withColumn("recent", array("rate", *lagged_rates))


def _trend_columns(window_size: Column, clip_rates: Column) -> list[Column]:
    """Return ``rate`` and its moving average over `window_size` rows, clipping before averaging."""
    recent = col("recent")
    display_rates = when(
        clip_rates, transform(recent, lambda rate: clip(rate))
    ).otherwise(recent)
    window_rates = array_compact(F.slice(display_rates, 1, window_size))
    rate_sum = aggregate(window_rates, lit(0.0), lambda acc, rate: acc + rate)
    return [
        display_rates[0].alias("rate"),
        safe_divide(rate_sum, size(window_rates)).alias("smooth"),
    ]


def build_filtered_trends(
    kpi_df: DataFrame, rate_col: str, selections: DataFrame, target_pct_col: str
) -> DataFrame:
    """Build a supplier KPI's trend line for each row returned by `resolve_filters`.

    The smoothing window is row-based, so months without data are skipped rather than filled.
    """
    # Duplicates beyond the maximum window size all have the same moving average. Collapse them
    # into one row for the window calculation and explode it again at the end.
    copy_numbers = sequence(lit(1), least("copies", lit(_MAX_SMOOTHING)))
    collapsed_count = when(
        col("copy") == _MAX_SMOOTHING, col("copies") - col("copy") + 1
    )
    series = _with_recent_rates(
        build_kpi_series(kpi_df, rate_col).withColumn("copy", explode(copy_numbers)),
        by=["supplier_id"],
        order=["month", "rate", "copy"],
    )
    points = join_lookup(selections, series, "supplier_id").select(
        "filter_id",
        "supplier_id",
        "month",
        *_trend_columns(col("smoothing_months"), col("clip_rates")),
        (col(target_pct_col) / 100).alias("target"),
        collapsed_count.otherwise(1).alias("copies"),
    )
    return points.withColumn("copies", explode(sequence(lit(1), "copies"))).drop(
        "copies"
    )


def build_detail_tables(
    on_time: DataFrame, fill_rate: DataFrame, selections: DataFrame
) -> DataFrame:
    """Return both KPIs' `build_filtered_trends` points, unsmoothed, with unclipped ``raw_rate``."""
    points = join_lookup(
        selections, _union_supplier_series(on_time, fill_rate), "supplier_id"
    )
    return points.withColumn("copies", explode(sequence(lit(1), "copies"))).select(
        "filter_id",
        "kpi",
        "supplier_id",
        "month",
        col("rate").alias("raw_rate"),
        when(col("clip_rates"), clip("rate")).otherwise(col("rate")).alias("rate"),
    )


def _union_supplier_series(on_time: DataFrame, fill_rate: DataFrame) -> DataFrame:
    return union_all(
        [
            build_kpi_series(on_time, "on_time_rate").withColumn("kpi", lit("on_time")),
            build_kpi_series(fill_rate, "fill_rate").withColumn(
                "kpi", lit("fill_rate")
            ),
        ]
    )


def build_leakage_trends(leakage: DataFrame, filters: DataFrame) -> DataFrame:
    """Build the leakage trend for each smoothing and clipping combination in use (at most 12)."""
    setting_cols = ["smoothing_months", "clip_rates"]
    distinct_settings = (
        apply_filter_defaults(filters).agg(collect_set(struct(*setting_cols))).scalar()
    )
    series = (
        select_monthly_rates(leakage, "leakage_rate")
        .withColumn("settings", distinct_settings)
        .select(inline("settings"), "month", "rate")
    )
    return _with_recent_rates(series, setting_cols, ["month"]).select(
        *setting_cols,
        "month",
        *_trend_columns(col("smoothing_months"), col("clip_rates")),
    )


def build_default_trends(
    on_time: DataFrame, fill_rate: DataFrame, leakage: DataFrame
) -> DataFrame:
    """Build the three all-supplier trends using default settings, with unclipped ``raw_rate``."""
    rates_by_kpi = {
        "on_time": select_monthly_rates(on_time, "on_time_rate"),
        "fill_rate": select_monthly_rates(fill_rate, "fill_rate"),
        "leakage": select_monthly_rates(leakage, "leakage_rate"),
    }
    series = (
        union_all(
            rates.withColumn("kpi", lit(kpi)) for kpi, rates in rates_by_kpi.items()
        )
        .groupBy("kpi", "month")
        .agg(avg("rate").alias("rate"))
    )
    return _with_recent_rates(series, ["kpi"], ["month"]).select(
        "kpi",
        "month",
        col("rate").alias("raw_rate"),
        *_trend_columns(lit(DEFAULT_SMOOTHING), lit(True)),
        when(col("kpi") != "leakage", DEFAULT_TARGET_PCT / 100).alias("target"),
    )


def build_kpi_cards(
    on_time: DataFrame,
    fill_rate: DataFrame,
    utilization: DataFrame,
    leakage: DataFrame,
    selections: DataFrame,
) -> DataFrame:
    """Build the four KPI cards for each filter in `resolve_filters`, without clipping or smoothing.

    On-time and fill rate use the selection's latest month, with ties broken by highest supplier id.
    Mean utilization and latest leakage are the same for every filter.
    """
    series = _union_supplier_series(on_time, fill_rate)
    supplier_kpis = ("on_time", "fill_rate")
    point = struct("month", col("supplier_id").try_cast("long").alias("id"), "rate")
    latest_points = series.groupBy("supplier_id").agg(
        *[F.max(when(col("kpi") == kpi, point)).alias(kpi) for kpi in supplier_kpis]
    )
    card_values = (
        join_lookup(selections, latest_points, "supplier_id", "left")
        .groupBy("filter_id")
        .agg(*[F.max(kpi)["rate"].alias(kpi) for kpi in supplier_kpis])
        .withColumns(
            {
                "utilization": utilization.agg(avg("utilization_ratio")).scalar(),
                "leakage": leakage.agg(max_by("leakage_rate", "year_month")).scalar(),
            }
        )
    )
    return _with_display_value(card_values.unpivot("filter_id", None, "kpi", "value"))


def build_default_kpi_cards(trends: DataFrame, utilization: DataFrame) -> DataFrame:
    """Build the four all-supplier cards, reusing `build_default_trends` to avoid a fact rescan."""
    latest_rates = trends.groupBy("kpi").agg(max_by("raw_rate", "month").alias("value"))
    mean_utilization = utilization.agg(
        lit("utilization").alias("kpi"), avg("utilization_ratio").alias("value")
    )
    cards = create_literal_df(
        trends.sparkSession, [(kpi,) for kpi in CARDS], "kpi string"
    )
    return _with_display_value(
        cards.join(latest_rates.unionByName(mean_utilization), "kpi", "left")
    )


def _with_display_value(cards: DataFrame) -> DataFrame:
    return cards.withColumn("display", coalesce(format_percent("value"), lit("—")))


def utilization_report(utilization: DataFrame) -> DataFrame:
    """Build the contract table sorted by id, with utilization formatted as a percentage."""
    return (
        utilization.withColumn("utilization_pct", format_percent("utilization_ratio"))
        .drop("utilization_ratio")
        .orderBy(asc_nulls_last("contract_id"))
    )

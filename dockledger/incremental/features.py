"""Incremental tables for daily supplier activity, features and risk scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    inline,
    lit,
    sort_array,
    struct,
)

from dockledger.functions.months import month_label
from dockledger.ml.scoring import RiskModel, score
from dockledger.operators import features
from dockledger.operators.features import (
    DAILY_TOTAL_COLUMNS,
    DAY_KEY,
    ROLLING_MEANS,
    ROLLING_ROWS,
)
from dockledger.operators.relational import union_all
from dockledger.runtime.sizing import repartition_by_key_range
from dockledger.sources.stores import MergeTable

_DAILY_ACTIVITY_SCHEMA = (
    "date date, qty_ordered bigint, order_value decimal(38,2), qty_delivered bigint, "
    "defect_units bigint, deliveries bigint, on_time_deliveries bigint"
)
_ROLLING_SCHEMA = ", ".join(f"{name} double" for name in ROLLING_MEANS)


class DailyActivity:
    """Daily order and delivery totals per supplier, updated from `build_activity_events`."""

    def __init__(self, suppliers: DataFrame, folder: str):
        self._suppliers = suppliers
        self._table = MergeTable(
            suppliers.sparkSession,
            folder,
            f"supplier_id bigint, {_DAILY_ACTIVITY_SCHEMA}, on_time double, year_month string",
            keys=DAY_KEY,
            partition="year_month",
        )

    def apply(self, load_id: str, events: DataFrame) -> None:
        totals = features.aggregate_daily_totals(events, self._suppliers)
        totals_with_month = totals.withColumn("year_month", month_label("date"))
        self._table.add_totals(load_id, totals_with_month, features.with_daily_ratios)

    def read(self) -> DataFrame:
        return self._table.read().select(*features.ACTIVITY_COLUMNS)


class FeatureStore:
    """The feature table, updated from orders and shipments.

    A load rewrites the affected days and any neighbouring rows whose label or rolling means depend
    on them. Historical shipments are reread only for suppliers with a new row.
    """

    def __init__(self, suppliers: DataFrame, folder: str):
        self._suppliers = suppliers
        self._table = MergeTable(
            suppliers.sparkSession,
            folder,
            f"supplier_id bigint, {_DAILY_ACTIVITY_SCHEMA}, on_time double, target_late int, "
            f"defect_rate double, fill_rate double, {_ROLLING_SCHEMA}, is_new boolean, "
            "load_id string",
            keys=DAY_KEY,
            sorted_by="supplier_id",
        )

    def apply(
        self,
        load_id: str,
        orders: DataFrame,
        shipments: DataFrame,
        *deferred_totals: DataFrame,
    ) -> None:
        """Apply a load, plus any `aggregate_daily_totals` results deferred from earlier loads."""
        is_full_load = self._table.is_new() and not deferred_totals

        def merge_updates(existing: DataFrame, updates: DataFrame) -> DataFrame:
            if is_full_load:
                # Shuffle once for both the windows and the table's sort order, before adding columns.
                daily_totals = repartition_by_key_range(updates, "supplier_id")
                changed = features.with_features(daily_totals).withColumn(
                    "is_new", lit(True)
                )
            else:
                changed = features.recompute_affected_features(existing, updates)
            return changed.withColumn("load_id", lit(load_id))

        totals = features.aggregate_daily_totals(
            features.build_activity_events(orders, shipments), self._suppliers
        )
        self._table.merge(
            load_id,
            union_all([totals, *deferred_totals]),
            merge_updates,
            on=["supplier_id"],
        )

    def read(self) -> DataFrame:
        return self._table.read().select(*features.FEATURE_COLUMNS)

    def effect_of(self, load_id: str) -> DataFrame:
        """Return the table with ``is_new`` flagging rows inserted by the most recent load."""
        is_new = col("is_new") & (col("load_id") == load_id)
        return self._table.read().select(
            *features.FEATURE_COLUMNS, is_new.alias("is_new")
        )


class SupplierRisk:
    """Each supplier's risk score on its latest active day, computed with a fixed model.

    Updated from `build_activity_events`. Scoring uses the last seven active days, so only their
    totals are retained. Activity is never retracted, so an evicted day cannot re-enter the window.
    """

    def __init__(self, model: RiskModel, suppliers: DataFrame, folder: str):
        self._model = model
        self._suppliers = suppliers
        self._table = MergeTable(
            suppliers.sparkSession,
            folder,
            f"supplier_id bigint, date date, {_ROLLING_SCHEMA}, probability double, "
            f"prediction int, recent_days array<struct<{_DAILY_ACTIVITY_SCHEMA}>>",
            keys=["supplier_id"],
        )

    def apply(self, load_id: str, events: DataFrame) -> None:
        self._table.merge(
            load_id,
            features.aggregate_daily_totals(events, self._suppliers),
            self._rescore,
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("recent_days")

    def _rescore(self, existing: DataFrame, updates: DataFrame) -> DataFrame:
        existing_totals = existing.select("supplier_id", inline("recent_days"))
        daily_totals = features.merge_daily_totals(existing_totals, updates)
        day_struct = struct("date", *DAILY_TOTAL_COLUMNS)
        latest_features = (
            features.with_daily_ratios(
                features.get_latest_supplier_days(daily_totals, ROLLING_ROWS)
            )
            .groupBy("supplier_id")
            .agg(
                sort_array(collect_list(day_struct), asc=False).alias("recent_days"),
                *[avg(rate).alias(name) for name, rate in ROLLING_MEANS.items()],
            )
            .select("*", inline(F.slice("recent_days", 1, 1)))
        )
        return score(self._model, latest_features)

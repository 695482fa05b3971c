"""Point-in-time KPIs as of each month-end close, and their later restatements."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, date_sub, lit, struct, when

from dockledger.functions.months import month_label, month_start
from dockledger.operators import kpis
from dockledger.operators.relational import join_null_safe, union_all

# A month closes when this many days of the next one have passed.
GRACE_DAYS = 5
FIGURE_KEY = ["kpi", "supplier_id", "year_month"]

_RESTATEMENT_TOLERANCE = 1e-9


def first_open_month(*tables: DataFrame) -> str | None:
    """Return the earliest month still open at the latest ``loaded_at``, as ``YYYY-MM``."""
    latest_load = union_all(tables).agg(F.max("loaded_at").alias("loaded_at"))
    return latest_load.select(month_label(_first_eligible_month())).first()[0]


def compute_current_figures(
    suppliers: DataFrame, contracts: DataFrame, orders: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Compute the mean ``rate`` per `FIGURE_KEY` from all rows. Leakage has a null supplier id."""
    return _combine_kpis(
        kpis.on_time_rate(shipments, suppliers, orders),
        kpis.fill_rate(orders, shipments, suppliers),
        kpis.spend_leakage(orders, contracts),
    )


def compute_closing_figures(
    suppliers: DataFrame, contracts: DataFrame, orders: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Compute each month's figures using only the rows received before its close.

    All months are computed together. Join keys include the month, so each month's facts join to a
    snapshot of the suppliers, contracts and orders known at its close.
    """
    placed = _filter_received_before_close(orders, "order_date")
    delivered = _filter_received_before_close(shipments, "delivered_date")
    suppliers = _get_records_as_of_close(
        union_all([placed, delivered]), suppliers, "supplier_id"
    )
    contracts = _get_records_as_of_close(placed, contracts, "contract_id")
    orders = _get_records_as_of_close(delivered, orders, "order_id")
    placed = _with_month_scoped_keys(placed, "supplier_id", "contract_id")
    delivered = _with_month_scoped_keys(delivered, "supplier_id", "order_id")
    return _combine_kpis(
        kpis.on_time_rate(delivered, suppliers, orders),
        kpis.fill_rate(placed, delivered, suppliers),
        kpis.spend_leakage(placed, contracts),
    ).withColumn("supplier_id", col("supplier_id.id"))


def detect_restatements(closed: DataFrame, current: DataFrame) -> DataFrame:
    """Mark each `current` figure as ``added``, ``unchanged`` or ``restated`` against `closed`."""
    closed_rate = col("closed_rate")
    current_rate = col("current_rate")
    status = (
        when(col("was_closed").isNull(), "added")
        .when(
            closed_rate.eqNullSafe(current_rate)
            | (F.abs(closed_rate - current_rate) <= _RESTATEMENT_TOLERANCE),
            "unchanged",
        )
        .otherwise("restated")
    )
    closed_figures = closed.withColumnRenamed("rate", "closed_rate").withColumn(
        "was_closed", lit(True)
    )
    current_figures = current.withColumnRenamed("rate", "current_rate")
    joined = join_null_safe(current_figures, closed_figures, FIGURE_KEY, "left")
    return joined.select(*FIGURE_KEY, closed_rate, current_rate, status.alias("status"))


def _first_eligible_month() -> Column:
    """Return the earliest month that was still open when the row was received."""
    return month_start(date_sub(col("loaded_at").cast("date"), GRACE_DAYS))


def _filter_received_before_close(facts: DataFrame, date_col: str) -> DataFrame:
    return facts.withColumn("closing", month_start(date_col)).filter(
        _is_received_before_close()
    )


def _is_received_before_close() -> Column:
    return _first_eligible_month() <= col("closing")


def _get_records_as_of_close(
    facts: DataFrame, records: DataFrame, join_key: str
) -> DataFrame:
    """Replicate each record for every month that references it and closed after it was received."""
    referenced_keys = facts.select(join_key, "closing").distinct()
    return _with_month_scoped_keys(
        records.join(referenced_keys, join_key).filter(_is_received_before_close()),
        join_key,
    )


def _with_month_scoped_keys(df: DataFrame, *keys: str) -> DataFrame:
    scoped_keys = {key: struct(col(key).alias("id"), "closing") for key in keys}
    return df.withColumns(
        {key: when(col(key).isNotNull(), scoped_keys[key]) for key in keys}
    )


def _combine_kpis(
    on_time: DataFrame, fill_rate: DataFrame, leakage: DataFrame
) -> DataFrame:
    rates_by_kpi = {
        "on_time": on_time.withColumnRenamed("on_time_rate", "rate"),
        "fill_rate": fill_rate.withColumnRenamed("fill_rate", "rate"),
        "leakage": leakage.withColumnRenamed("leakage_rate", "rate"),
    }
    combined = union_all(
        df.withColumn("kpi", lit(kpi)) for kpi, df in rates_by_kpi.items()
    )
    return combined.groupBy(*FIGURE_KEY).agg(avg("rate").alias("rate"))

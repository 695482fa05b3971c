"""Jobs that compute the dashboard, for its default view and for every saved filter."""

from pyspark.sql import DataFrame, SparkSession

from dockledger.operators import dashboard, kpis
from dockledger.plans.common import resolve_output_folder
from dockledger.plans.kpis import (
    kpi_contract_utilization,
    kpi_fill_rate,
    kpi_on_time_rate,
)
from dockledger.plans.warehouse import WAREHOUSE_FOLDER
from dockledger.runtime.files import child
from dockledger.runtime.workspace import store_all
from dockledger.sources.tables import InputTables
from dockledger.sources.warehouse import (
    FILL_RATE_VIEW,
    LEAKAGE_VIEW,
    ON_TIME_VIEW,
    UTILIZATION_VIEW,
    UnpublishedViews,
    Warehouse,
)

DASHBOARD_FOLDER = "dashboard"
FILTERED_PANELS = ("headlines", "on_time", "fill_rate", "leakage", "details")


def publish_dashboard(
    warehouse: Warehouse | UnpublishedViews, folder: str
) -> dict[str, DataFrame]:
    """Write the default panels: trends, KPI cards, supplier directory and contract utilization."""
    on_time, fill_rate, leakage = map(
        warehouse.read, (ON_TIME_VIEW, FILL_RATE_VIEW, LEAKAGE_VIEW)
    )
    utilization = warehouse.read(UTILIZATION_VIEW)
    suppliers = warehouse.read("dim_supplier")
    panels = store_all(
        {
            "trends": dashboard.build_default_trends(on_time, fill_rate, leakage),
            "supplier_directory": dashboard.supplier_directory(suppliers),
            "contract_utilization": dashboard.utilization_report(utilization),
        },
        folder,
    )
    kpi_cards = dashboard.build_default_kpi_cards(panels["trends"], utilization)
    return panels | store_all({"headlines": kpi_cards}, folder)


def build_filtered_panels(
    warehouse: Warehouse, filters: DataFrame
) -> dict[str, DataFrame]:
    """Build the `FILTERED_PANELS` for `filters` from an existing warehouse without writing them."""
    on_time, fill_rate, leakage = map(
        warehouse.read, (ON_TIME_VIEW, FILL_RATE_VIEW, LEAKAGE_VIEW)
    )
    selections = dashboard.resolve_filters(filters, warehouse.read("dim_supplier"))
    panels = (
        dashboard.build_kpi_cards(
            on_time, fill_rate, warehouse.read(UTILIZATION_VIEW), leakage, selections
        ),
        dashboard.build_filtered_trends(
            on_time, "on_time_rate", selections, "on_time_target_pct"
        ),
        dashboard.build_filtered_trends(
            fill_rate, "fill_rate", selections, "fill_target_pct"
        ),
        dashboard.build_leakage_trends(leakage, filters),
        dashboard.build_detail_tables(on_time, fill_rate, selections),
    )
    return dict(zip(FILTERED_PANELS, panels, strict=True))


def refresh_dashboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the dashboard's default view, and return its trend lines.

    If `out_dir` is given, the KPI views are read from the existing warehouse there, which is not
    modified. Otherwise, they are computed from `data_dir`.
    """
    folder = resolve_output_folder(spark, out_dir, "refresh_dashboard")
    if out_dir:
        warehouse = Warehouse(spark, child(folder, WAREHOUSE_FOLDER))
    else:
        warehouse = UnpublishedViews(InputTables(spark, data_dir))
    return publish_dashboard(warehouse, child(folder, DASHBOARD_FOLDER))["trends"]


def _load_filter_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = InputTables(spark, data_dir)
    return dashboard.resolve_filters(tables.dashboard_filters, tables.suppliers)


def supplier_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return suppliers and their display labels for the supplier picker, ordered by id."""
    return dashboard.supplier_directory(InputTables(spark, data_dir).suppliers)


def resolve_supplier_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the supplier ids selected by each saved filter, or ``All``."""
    return _load_filter_selections(spark, data_dir).select("filter_id", "supplier_id")


def on_time_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return smoothed monthly on-time trends and their target for each saved filter."""
    on_time = kpi_on_time_rate(spark, data_dir)
    selections = _load_filter_selections(spark, data_dir)
    return dashboard.build_filtered_trends(
        on_time, "on_time_rate", selections, "on_time_target_pct"
    )


def fill_rate_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return smoothed monthly fill-rate trends and their target for each saved filter."""
    fill_rate = kpi_fill_rate(spark, data_dir)
    selections = _load_filter_selections(spark, data_dir)
    return dashboard.build_filtered_trends(
        fill_rate, "fill_rate", selections, "fill_target_pct"
    )


def dashboard_detail_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chart detail tables for each saved filter, with both raw and plotted rates."""
    on_time = kpi_on_time_rate(spark, data_dir)
    fill_rate = kpi_fill_rate(spark, data_dir)
    return dashboard.build_detail_tables(
        on_time, fill_rate, _load_filter_selections(spark, data_dir)
    )


def leakage_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly spend leakage trend for each smoothing and clipping setting in use."""
    tables = InputTables(spark, data_dir)
    leakage = kpis.spend_leakage(tables.orders, tables.contracts)
    return dashboard.build_leakage_trends(leakage, tables.dashboard_filters)


def kpi_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four KPI cards for each saved filter, as numeric values and display text."""
    tables = InputTables(spark, data_dir)
    return dashboard.build_kpi_cards(
        kpi_on_time_rate(spark, data_dir),
        kpi_fill_rate(spark, data_dir),
        kpi_contract_utilization(spark, data_dir),
        kpis.spend_leakage(tables.orders, tables.contracts),
        _load_filter_selections(spark, data_dir),
    )


def utilization_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contracts ordered by id, with utilization shown as a percentage."""
    return dashboard.utilization_report(kpi_contract_utilization(spark, data_dir))

"""End-to-end tests for the published warehouse, dashboard tables and CSV exports."""

import csv
from datetime import date, datetime
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import udf

from dockledger.errors import WarehouseMissingError
from dockledger.incremental.warehouse import apply_load
from dockledger.plans import dashboard, features, kpis, warehouse
from dockledger.plans.common import cast_money_to_double
from dockledger.schemas import ENTITIES, ORDERS
from dockledger.sources import warehouse as warehouse_module
from dockledger.sources.tables import InputTables
from dockledger.sources.warehouse import Warehouse, control_totals
from tests.support import messy
from tests.support.faults import get_parquet_mtimes, count_scanned_rows, stopped_at
from tests.support.tables import (
    LARGE_DATA_SETTINGS,
    assert_matches_reference_sql,
    assert_rows_equal,
    run_reference_sql,
    create_df,
    collect_rows,
    settings,
    write_tables,
)


def test_new_session_reads_rebuilt_warehouse(spark, tiny_dir, messy_dir, tmp_path):
    out_dir = tmp_path / "site's data"
    warehouse.build_warehouse(spark, tiny_dir, out_dir).collect()
    rebuilt_df = warehouse.build_warehouse(spark, messy_dir, out_dir)
    assert_matches_reference_sql(rebuilt_df, messy_dir, "build_warehouse")

    new_session = spark.newSession()
    assert (
        len(
            Warehouse(
                new_session, str(out_dir / "warehouse"), schema="elsewhere"
            ).register()
        )
        == 15
    )
    assert_matches_reference_sql(
        new_session.sql("SELECT * FROM elsewhere.dim_supplier"),
        messy_dir,
        "dim_supplier",
    )
    assert_matches_reference_sql(
        new_session.table("v_kpi_supplier_ontime"), messy_dir, "kpi_on_time_rate"
    )


@pytest.fixture(scope="module")
def built(spark, messy_dir, tmp_path_factory):
    out_dir = tmp_path_factory.mktemp("built")
    warehouse.build_warehouse(spark, messy_dir, out_dir)
    Warehouse(spark, str(out_dir / "warehouse"), schema="served").register()
    return out_dir


@pytest.mark.parametrize(
    ("view", "job"),
    [
        ("v_kpi_supplier_ontime", "kpi_on_time_rate"),
        ("v_kpi_supplier_fillrate", "kpi_fill_rate"),
        ("v_kpi_contract_utilization", "kpi_contract_utilization"),
        ("v_kpi_spend_leakage", "kpi_spend_leakage"),
    ],
)
def test_kpi_views_are_queryable_from_sql_only_session(
    spark, built, messy_dir, view, job
):
    kpi_df = spark.newSession().sql(f"SELECT * FROM served.{view}")
    assert_matches_reference_sql(cast_money_to_double(kpi_df), messy_dir, job)


def test_month_filter_prunes_partitions(spark, built):
    month_df = spark.sql("SELECT * FROM served.fact_order WHERE year_month = '2024-11'")
    assert count_scanned_rows(month_df) == month_df.count() > 0


def test_failed_rebuild_preserves_previous_warehouse(spark, built, messy_dir, tiny_dir):
    with stopped_at(warehouse_module, "store", after=True):
        warehouse.build_warehouse(spark, tiny_dir, built)
    new_session = spark.newSession()
    Warehouse(new_session, str(built / "warehouse"), schema="served").register()
    assert_matches_reference_sql(
        control_totals(new_session, "served"), messy_dir, "build_warehouse"
    )


def test_incremental_loads_match_full_builds_after_failure(spark, tmp_path):
    def serve_warehouse():
        return warehouse.serve_sql_warehouse(
            spark, data_dir, tmp_path / "out", "by_load"
        )

    def get_full_build_totals(load_no, input_dir):
        return [
            (load_no, *row)
            for row in collect_rows(run_reference_sql(input_dir, "build_warehouse"))
        ]

    start = datetime(2025, 1, 1)
    end = datetime(2025, 12, 1)
    expected = []
    for load_no, period in enumerate([(end, start), (end,), (datetime.max,)], start=1):
        data_dir = write_tables(
            tmp_path / f"to-{load_no}", **messy.generate_tables_for_period(7, *period)
        )
        expected += get_full_build_totals(load_no, data_dir)
    with stopped_at(Warehouse, "publish"):
        serve_warehouse()
    assert_rows_equal(serve_warehouse(), expected)

    facts_dir = tmp_path / "out" / "serve_sql_warehouse" / "warehouse" / "loaded"
    mtimes_before = get_parquet_mtimes(facts_dir)
    write_tables(
        tmp_path / "to-3", "later", **messy.generate_tables_for_period(8, start)
    )
    assert_rows_equal(serve_warehouse(), expected + get_full_build_totals(4, data_dir))
    assert mtimes_before.items() < get_parquet_mtimes(facts_dir).items()


@pytest.mark.parametrize("tables", ["messy_dir", "empty_dir"])
def test_fact_table_and_staging_view_share_one_scan(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    sql_warehouse = Warehouse(spark, str(tmp_path), "one_scan")
    apply_load(sql_warehouse, "all", InputTables(spark, data_dir).by_entity(*ENTITIES))
    sql_warehouse.register()

    totals_df = control_totals(spark.newSession(), sql_warehouse.schema)
    for fact in warehouse_module.FACT_DATE_COLUMNS:
        n_kpis = sum(
            fact in inputs for _, inputs in warehouse_module.KPI_VIEWS.values()
        )
        n_rows = sql_warehouse.read(fact).count()
        assert n_rows <= count_scanned_rows(totals_df, fact) <= (1 + n_kpis) * n_rows
    assert_matches_reference_sql(totals_df, data_dir, "build_warehouse")


def test_load_is_read_once_for_order_fact_and_date_dimension(
    spark, empty_dir, tmp_path
):
    n_read = spark.sparkContext.accumulator(0)

    @udf("boolean")
    def count_read(_):
        n_read.add(1)
        return True

    sql_warehouse = Warehouse(spark, str(tmp_path))
    empty_inputs = InputTables(spark, empty_dir)
    for load_id, order_days, expected_days in [
        ("empty", [], []),
        ("07", [5, 5, None, 6], [5, 6]),
        ("7", [3], [3, 4, 5, 6]),
    ]:
        rows = [
            (1, None, day and date(2024, 1, day), None, None, None)
            for day in order_days
        ]
        orders_df, n_read.value = (
            create_df(spark, rows, ORDERS.schema).filter(count_read("order_id")),
            0,
        )
        apply_load(
            sql_warehouse,
            load_id,
            empty_inputs.by_entity(*ENTITIES) | {ORDERS: orders_df},
        )
        assert n_read.value == len(order_days)
        assert_rows_equal(
            sql_warehouse.read("dim_date").select(F.day("date")), zip(expected_days)
        )


def test_dashboard_rejects_missing_or_incomplete_warehouse(spark, empty_dir, tmp_path):
    with pytest.raises(WarehouseMissingError, match="build_warehouse"):
        dashboard.refresh_dashboard(spark, empty_dir, tmp_path)
    with stopped_at(warehouse_module, "store", after=True):
        warehouse.build_warehouse(spark, empty_dir, tmp_path)
    with pytest.raises(WarehouseMissingError):
        dashboard.refresh_dashboard(spark, empty_dir, tmp_path)
    assert not (tmp_path / "dashboard").exists()


def test_dashboard_without_output_dir_does_not_copy_facts_or_modify_catalog(
    spark, built, tiny_dir
):
    files_before = spark.table("analytics.fact_order").inputFiles()
    with mock.patch.object(warehouse_module, "store") as mock_store:
        dashboard.refresh_dashboard(spark, tiny_dir)
    mock_store.assert_not_called()
    assert spark.table("analytics.fact_order").inputFiles() == files_before


def test_dashboard_writes_all_panels_without_modifying_warehouse(
    spark, built, messy_dir, empty_dir
):
    mtimes_before = get_parquet_mtimes(built / "warehouse")
    trends_df = dashboard.refresh_dashboard(spark, empty_dir, built)
    assert_matches_reference_sql(trends_df, messy_dir, "refresh_dashboard")
    assert get_parquet_mtimes(built / "warehouse") == mtimes_before

    def read_panel(name):
        return cast_money_to_double(spark.read.parquet(str(built / "dashboard" / name)))

    assert_matches_reference_sql(
        read_panel("supplier_directory"), messy_dir, "supplier_directory"
    )
    assert_matches_reference_sql(
        read_panel("contract_utilization"), messy_dir, "utilization_report"
    )
    supplier_filters = collect_rows(
        run_reference_sql(messy_dir, "resolve_supplier_filters")
    )
    all_filter_id = next(
        filter_id for filter_id, selection in supplier_filters if selection == "All"
    )
    expected = [
        row[1:]
        for row in collect_rows(run_reference_sql(messy_dir, "kpi_headlines"))
        if row[0] == all_filter_id
    ]
    assert_rows_equal(read_panel("headlines"), expected)


@pytest.mark.parametrize(
    "job", [dashboard.supplier_directory, dashboard.utilization_report]
)
def test_reports_are_sorted_by_id_with_nulls_last(spark, messy_dir, job):
    ids = [row[0] for row in job(spark, messy_dir).collect()]
    assert ids[-1] is None
    assert ids == sorted(ids, key=lambda value: (value is None, value))


def test_exports_are_globally_sorted_and_overwritten(
    spark, tiny_dir, messy_dir, tmp_path
):
    kpis.export_kpi_files(spark, tiny_dir, tmp_path)
    with settings(spark, LARGE_DATA_SETTINGS):
        exported_df = kpis.export_kpi_files(spark, messy_dir, tmp_path)
    assert_matches_reference_sql(exported_df, messy_dir, "export_kpi_files")

    for name, rate_column in {
        "on_time": "on_time_rate",
        "fill_rate": "fill_rate",
    }.items():
        part_files = sorted((tmp_path / "exports" / name).glob("*.csv"))
        rows = [
            row
            for path in part_files
            for row in csv.DictReader(path.read_text().splitlines())
        ]
        sort_keys = [
            (row["year_month"] or "last", int(row["supplier_id"])) for row in rows
        ]
        assert len(part_files) > 1
        assert list(rows[0]) == ["supplier_id", "year_month", rate_column]
        assert sort_keys == sorted(sort_keys)
        assert rows[-1]["year_month"] == ""


def test_export_distinguishes_null_from_zero(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, purchase_orders=[(*[None] * 6, datetime(2024, 1, 1))]
    )
    exported_df = kpis.export_kpi_files(spark, data_dir)
    assert_rows_equal(exported_df, [("leakage", None, None, None, 0.0, None, None)])


@pytest.mark.parametrize("job", [warehouse.fact_order, features.build_feature_store])
def test_rerun_overwrites_table(spark, tiny_dir, messy_dir, tmp_path, job):
    job(spark, tiny_dir, tmp_path)
    assert_matches_reference_sql(
        job(spark, messy_dir, tmp_path), messy_dir, job.__name__
    )

"""Tests that incrementally loaded tables match a full rebuild."""

import os
import random
from contextlib import nullcontext
from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import partial
from itertools import pairwise
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from dockledger.errors import DockledgerError
from dockledger.incremental.features import FeatureStore
from dockledger.incremental.kpis import MonthlyOnTime
from dockledger.incremental.orders import MonthlyOrderFact
from dockledger.incremental.records import CurrentShipments, SupplierHistory
from dockledger.operators.features import (
    aggregate_delivery_totals,
    build_supplier_features,
)
from dockledger.plans import incremental
from dockledger.plans.common import cast_money_to_double
from dockledger.runtime.workspace import materialize
from dockledger.schemas import ORDERS, SHIPMENTS, SUPPLIERS
from dockledger.sources import stores
from dockledger.sources.stores import AppendTable, MergeTable
from dockledger.sources.tables import InputTables
from tests.support import messy
from tests.support.faults import (
    get_parquet_mtimes,
    count_scanned_rows,
    count_shuffled_rows,
    stopped_at,
)
from tests.support.tables import (
    LARGE_DATA_SETTINGS,
    assert_matches_reference_sql,
    assert_rows_equal,
    run_reference_sql,
    create_df,
    query,
    collect_rows,
    settings,
    write_tables,
)


def read_rows_in_random_order(data_dir, entity):
    rows = collect_rows(query(data_dir, f"FROM {entity.name}"))
    random.Random(2).shuffle(rows)
    return rows


# Maps each job to the result columns that describe the latest load rather than the table.
LOAD_COLUMNS = {
    incremental.upsert_shipments: [],
    incremental.supplier_history: [],
    incremental.reload_late_order_months: ["rows_before", "touched"],
    incremental.incremental_fill_rate: ["change_type"],
    incremental.incremental_feature_store: ["is_new"],
}


@pytest.mark.parametrize("job", LOAD_COLUMNS)
def test_loads_out_of_order_files_and_recovers_from_interruption(spark, tmp_path, job):
    tables = messy.generate_tables(seed=11)
    inputs = {
        entity.name: tables[entity.name] for entity in (SUPPLIERS, ORDERS, SHIPMENTS)
    }
    for rows in inputs.values():
        random.Random(3).shuffle(rows)
        rows[0] = (*rows[0][:-1], datetime(2099, 1, 1))
    is_append_job = job is incremental.reload_late_order_months
    write_method = (AppendTable, "append") if is_append_job else (MergeTable, "upsert")

    for part in range(3):
        batch = {name: rows[part::3] for name, rows in inputs.items()}
        data_dir = write_tables(tmp_path / "site's data", f"part-{9 - part}", **batch)
        with stopped_at(*write_method, after=True) if part == 1 else nullcontext():
            result = job(spark, data_dir, tmp_path / "out")
    expected = run_reference_sql(data_dir, job.__name__).drop_columns(LOAD_COLUMNS[job])
    assert_rows_equal(result.drop(*LOAD_COLUMNS[job]), collect_rows(expected))


def test_loads_backdated_file_and_rejects_modified_or_missing_files(spark, tmp_path):
    def write_and_upsert(part, *shipment_ids):
        rows = [
            (shipment_id, *[None] * 6, datetime(2025, 12, 20))
            for shipment_id in shipment_ids
        ]
        data_dir = write_tables(tmp_path / "data", part, shipments=rows)
        if part == "restored":
            os.utime(f"{data_dir}/shipments.parquet/{part}.parquet", (1e9, 1e9))
        return incremental.upsert_shipments(spark, data_dir, tmp_path / "out").select(
            "shipment_id"
        )

    write_and_upsert("fresh", "A")
    assert_rows_equal(write_and_upsert("restored", "B"), [("A",), ("B",)])
    with pytest.raises(DockledgerError, match="fresh.parquet has changed"):
        write_and_upsert("fresh", "A", "C")
    with pytest.raises(DockledgerError, match="or gone"):
        incremental.upsert_shipments(
            spark, write_tables(tmp_path / "rewritten"), tmp_path / "out"
        )


def test_late_record_between_identical_records_adds_two_versions(spark, tmp_path):
    history = SupplierHistory(spark, str(tmp_path))
    for name, days in {"Alder": [1, 3], "Birch": [2]}.items():
        records = [(1, name, "US", 5, 0.9, datetime(2024, 1, day)) for day in days]
        history.apply(name, create_df(spark, records, SUPPLIERS.loaded_schema))
    versions = history.read().select("version_no", "supplier_name")
    assert_rows_equal(versions, [(1, "Alder"), (2, "Birch"), (3, "Alder")])


@pytest.mark.parametrize("kind", [CurrentShipments, FeatureStore, MonthlyOnTime])
def test_small_load_scans_small_fraction_of_large_table(spark, tmp_path, kind):
    num_rows, day = 40_000, date(2024, 1, 1)
    column_exprs = {"shipment_id": col("id").cast("string"), "shipped_date": lit(day)}
    column_exprs |= dict.fromkeys(["order_id", "supplier_id"], col("id"))
    column_exprs |= dict.fromkeys(["order_date", "delivered_date"], lit(day))
    df = spark.range(num_rows).withColumns(column_exprs)
    suppliers = df.to(SUPPLIERS.loaded_schema)
    orders = df.to(ORDERS.loaded_schema)
    shipments = df.to(SHIPMENTS.loaded_schema)

    with settings(spark, {"parquet.page.row.count.limit": "100"}):
        if kind is FeatureStore:
            apply = partial(
                FeatureStore(suppliers, str(tmp_path)).apply, orders=orders.limit(0)
            )
        elif kind is MonthlyOnTime:
            apply = MonthlyOnTime(
                suppliers.limit(9), materialize(orders), str(tmp_path)
            ).apply
        else:
            apply = CurrentShipments(spark, str(tmp_path)).apply
        apply("bulk", shipments=shipments)

    scan_counts = []
    with mock.patch.object(MergeTable, "upsert") as upsert:
        upsert.side_effect = lambda _, merged: scan_counts.append(
            count_scanned_rows(merged)
        )
        apply(
            "small", shipments=shipments.filter(col("order_id") % (num_rows // 10) == 7)
        )
    assert 10 <= sum(scan_counts) <= num_rows / 20


@pytest.fixture(scope="module")
def order_history(spark):
    """Return one order per day for each of 400 suppliers over the 100 days ending 2024-01-01."""
    orders = spark.range(40_000).selectExpr(
        "id % 400 AS supplier_id",
        "date'2024-01-01' - int(id / 400) AS order_date",
        "id % 7 AS qty_ordered",
    )
    return materialize(orders.to(ORDERS.loaded_schema))


def count_shuffled_days(store, load_id, orders, shipments, column="deliveries"):
    """Apply a load and count the supplier-day rows with `column` that its writes shuffle."""
    counts, original_overwrite = [], stores._overwrite

    def count_and_write(df, *args):
        counts.append(count_shuffled_rows(df, column))
        original_overwrite(df, *args)

    with mock.patch.object(stores, "_overwrite", count_and_write):
        store.apply(load_id, orders, shipments)
    return sum(counts)


def test_initial_feature_load_writes_ordered_files_with_one_shuffle(
    spark, order_history, empty_dir, tmp_path
):
    empty = InputTables(spark, empty_dir)
    store = FeatureStore(empty.suppliers, str(tmp_path))
    with settings(spark, LARGE_DATA_SETTINGS):
        assert (
            count_shuffled_days(store, "history", order_history, empty.shipments)
            == 40_000
        )
        second_store = FeatureStore(empty.suppliers, str(tmp_path / "again"))
        assert (
            count_shuffled_days(
                second_store, "history", order_history, empty.shipments, "roll_fill_7"
            )
            == 0
        )

    by_file = spark.read.parquet(str(tmp_path / "part=0")).groupBy(
        "_metadata.file_name"
    )
    key_ranges = [
        row[1:]
        for row in collect_rows(by_file.agg(F.min("supplier_id"), F.max("supplier_id")))
    ]
    assert len(key_ranges) > 1 and all(
        prev[1] < curr[0] for prev, curr in pairwise(sorted(key_ranges))
    )


@pytest.mark.parametrize(
    ("chosen", "stored_days"), [(LARGE_DATA_SETTINGS, 40_000), ({}, 20_000)]
)
def test_incremental_feature_load_shuffles_snapshot_at_most_once(
    spark, order_history, empty_dir, tmp_path, chosen, stored_days
):
    empty = InputTables(spark, empty_dir)
    store = FeatureStore(empty.suppliers, str(tmp_path))
    store.apply("history", order_history, empty.shipments)
    late_orders = order_history.filter(
        "order_date = '2024-01-01' AND supplier_id % 2 = 0"
    )
    with settings(spark, chosen):
        shuffled_count = count_shuffled_days(
            store, "late", late_orders, empty.shipments
        )

    # Per supplier, the load aggregates 14 stored days plus the late day and sorts 8 changed rows.
    assert shuffled_count <= stored_days + 200 * (15 + 8)
    full_rebuild = build_supplier_features(
        order_history.union(late_orders), empty.shipments, empty.suppliers
    )
    assert_rows_equal(store.read(), collect_rows(full_rebuild))


@pytest.mark.parametrize("tables", ["messy_dir", "empty_dir"])
def test_feature_loads_too_large_to_broadcast_match_reference_sql(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    with settings(spark, LARGE_DATA_SETTINGS):
        result = incremental.incremental_feature_store(spark, data_dir)
        assert_matches_reference_sql(result, data_dir, "incremental_feature_store")


def test_initial_feature_load_includes_additional_totals(spark, messy_dir, tmp_path):
    tables = InputTables(spark, messy_dir)
    store = FeatureStore(tables.suppliers, str(tmp_path))
    delivery_totals = aggregate_delivery_totals(tables.shipments, tables.suppliers)
    store.apply("first", tables.orders, tables.shipments.limit(0), delivery_totals)
    assert_matches_reference_sql(
        cast_money_to_double(store.read()), messy_dir, "build_feature_store"
    )


def test_month_close_uses_data_as_of_cutoff_and_is_idempotent(
    spark, messy_dir, tmp_path
):
    def get_reference_kpis(data_dir):
        return {
            row[:3]: row[3]
            for row in collect_rows(run_reference_sql(data_dir, "monthly_kpi_figures"))
        }

    current, closed = get_reference_kpis(messy_dir), {}
    for month in {key[2] for key in current}:
        cutoff = (datetime.fromisoformat(f"{month}-28") + timedelta(4)).replace(day=6)
        tables_at_close = messy.generate_tables_for_period(seed=7, before=cutoff)
        kpis_at_close = get_reference_kpis(
            write_tables(tmp_path / month, **tables_at_close)
        )
        closed |= {key: rate for key, rate in kpis_at_close.items() if key[2] == month}

    def get_expected_status(key):
        if key not in closed:
            return "added"
        return (
            "unchanged"
            if closed[key] == pytest.approx(current[key], abs=1e-9)
            else "restated"
        )

    expected = [
        (*key, closed.get(key), rate, get_expected_status(key))
        for key, rate in current.items()
    ]
    assert {row[-1] for row in expected} == {"added", "unchanged", "restated"}
    assert_rows_equal(
        incremental.close_kpi_months(spark, messy_dir, tmp_path / "out"), expected
    )
    mtimes_before = get_parquet_mtimes(tmp_path / "out")
    incremental.close_kpi_months(spark, messy_dir, tmp_path / "out")
    assert mtimes_before and get_parquet_mtimes(tmp_path / "out") == mtimes_before


def test_month_closes_at_start_of_sixth_day_of_next_month(spark, tmp_path):
    cutoff = datetime(2024, 2, 6)
    orders = [
        (
            1,
            None,
            date(2024, 1, 9),
            1,
            Decimal(10),
            None,
            cutoff - timedelta.resolution,
        ),
        (2, None, date(2024, 1, 9), 3, Decimal(10), 5, cutoff),
        (3, None, date(2024, 2, 1), 1, Decimal(10), None, cutoff),
    ]
    contract = (
        5,
        1,
        date(2024, 1, 1),
        date(2024, 1, 31),
        None,
        None,
        datetime(2024, 1, 1),
    )
    data_dir = write_tables(tmp_path, purchase_orders=orders, contracts=[contract])
    closed = incremental.close_kpi_months(spark, data_dir)
    assert_rows_equal(closed, [("leakage", None, "2024-01", 1.0, 0.25, "restated")])


@pytest.mark.parametrize("job", LOAD_COLUMNS)
def test_job_is_idempotent(spark, tiny_dir, tmp_path, job):
    job(spark, tiny_dir, tmp_path)
    assert_matches_reference_sql(job(spark, tiny_dir, tmp_path), tiny_dir, job.__name__)


def test_reruns_load_only_new_rows_when_data_arrives_after_interruption(
    spark, tiny_dir, tmp_path
):
    def run():
        cutoff = date(2024, 6, 1)
        return incremental.incremental_fill_rate(
            spark, data_dir, tmp_path / "out", cutoff
        )

    def write_input_batch(start, end):
        predicate = f"loaded_at::VARCHAR >= '{start}' AND loaded_at::VARCHAR < '{end}'"
        batch = {
            name: collect_rows(query(tiny_dir, f"FROM {name} WHERE {predicate}"))
            for name in (ORDERS.name, SHIPMENTS.name)
        }
        write_tables(tmp_path / "data", f"from-{start}", **batch)

    data_dir = write_tables(
        tmp_path / "data", suppliers=read_rows_in_random_order(tiny_dir, SUPPLIERS)
    )
    write_input_batch("2023", "2024-03")
    run()
    write_input_batch("2024-03", "2025-03-15")
    with stopped_at(MergeTable, "upsert", after=True):
        run()
    write_input_batch("2025-03-15", "2027")
    expected = run_reference_sql(tiny_dir, "incremental_fill_rate").drop_columns(
        "change_type"
    )
    assert_rows_equal(run().drop("change_type"), collect_rows(expected))


def test_rejects_rows_with_null_loaded_at(spark, tmp_path):
    data_dir = write_tables(tmp_path, shipments=[("1-1", *[None] * 7)])
    with pytest.raises(DockledgerError, match="no loaded_at"):
        incremental.upsert_shipments(spark, data_dir)


def test_shipment_upsert_handles_overlapping_and_out_of_order_loads(
    spark, messy_dir, tmp_path
):
    rows = read_rows_in_random_order(messy_dir, SHIPMENTS)
    shipments = CurrentShipments(spark, str(tmp_path))
    for index, batch in enumerate(
        [rows[1200:], rows[:700], rows[500:1300], rows[:700]]
    ):
        shipments.apply(
            f"load-{index}", create_df(spark, batch, SHIPMENTS.loaded_schema)
        )
    assert_matches_reference_sql(shipments.read(), messy_dir, "upsert_shipments")


def test_supplier_history_matches_reference_sql_after_multiple_loads(
    spark, messy_dir, tmp_path
):
    rows = read_rows_in_random_order(messy_dir, SUPPLIERS)
    cutoffs = [
        datetime.min,
        datetime(2024, 12, 31, 12),
        datetime(2025, 6, 1),
        datetime.max,
    ]
    history = SupplierHistory(spark, str(tmp_path))
    for index, period in enumerate([0, 1, 2, 2]):
        batch = [
            row for row in rows if cutoffs[period] <= row[-1] < cutoffs[period + 1]
        ]
        history.apply(f"load-{index}", create_df(spark, batch, SUPPLIERS.loaded_schema))
    assert_matches_reference_sql(history.read(), messy_dir, "supplier_history")


def test_late_rows_recompute_only_affected_feature_windows(spark, tiny_dir, tmp_path):
    orders = read_rows_in_random_order(tiny_dir, ORDERS)
    shipments = read_rows_in_random_order(tiny_dir, SHIPMENTS)
    store = FeatureStore(InputTables(spark, tiny_dir).suppliers, str(tmp_path))
    loads = {"bulk": slice(20, None), "late": slice(10), "later": slice(10, 20)}
    for load_id, row_slice in loads.items():
        mtimes_before = get_parquet_mtimes(tmp_path)
        store.apply(
            load_id,
            create_df(spark, orders[row_slice], ORDERS.loaded_schema),
            create_df(spark, shipments[row_slice], SHIPMENTS.loaded_schema),
        )

    assert_matches_reference_sql(
        cast_money_to_double(store.read()), tiny_dir, "build_feature_store"
    )
    mtimes_after = get_parquet_mtimes(tmp_path)
    assert mtimes_before.items() < mtimes_after.items()
    rewritten_count = spark.read.parquet(
        *map(str, mtimes_after.keys() - mtimes_before.keys())
    ).count()
    assert rewritten_count <= 20 * (7 + 1 + 6)


def test_late_orders_write_only_to_affected_month_partition(spark, tiny_dir, tmp_path):
    orders = InputTables(spark, tiny_dir).orders
    fact = MonthlyOrderFact(spark, str(tmp_path))
    fact.apply("bulk", orders)
    mtimes_before = get_parquet_mtimes(tmp_path)
    fact.apply(
        "late", orders.filter(col("order_date").between("2024-05-01", "2024-05-31"))
    )

    mtimes_after = get_parquet_mtimes(tmp_path)
    assert mtimes_before.items() < mtimes_after.items()
    assert {path.parts[-3] for path in mtimes_after.keys() - mtimes_before.keys()} == {
        "year_month=2024-05"
    }

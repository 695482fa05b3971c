"""Tests on a small synthetic dataset with hand-calculated expected results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from dockledger.functions.measures import format_percent
from dockledger.operators import dashboard, features
from dockledger.plans import kpis, risk
from dockledger.sources.tables import InputTables
from tests.support.tables import (
    assert_rows_equal,
    create_df,
    collect_rows,
    write_tables,
)


def date_in_2024(month, day):
    return date(2024, month, day)


INPUT_ROWS_BY_TABLE = {
    "suppliers": [
        (1, "Alder", "US", 5, 0.9),
        (2, "Birch", "DE", 2, 0.8),
        (3, "Cedar", "MX", 0, 0.95),  # no orders or shipments
    ],
    "contracts": [
        (10, 1, date_in_2024(1, 10), date_in_2024(1, 31), Decimal(1000), "USD"),
        (11, 2, date_in_2024(1, 1), date_in_2024(12, 31), Decimal(0), "USD"),
        (12, 3, date_in_2024(1, 1), date_in_2024(12, 31), Decimal(500), "USD"),
        (
            13,
            9,
            date_in_2024(1, 1),
            date_in_2024(12, 31),
            Decimal(100),
            "USD",
        ),  # unknown supplier
    ],
    "purchase_orders": [
        (1, 1, date_in_2024(1, 10), 10, Decimal(10), 10),  # on the contract start date
        (2, 1, date_in_2024(1, 31), 30, Decimal(10), 10),  # on the contract end date
        (
            3,
            1,
            date_in_2024(2, 1),
            10,
            Decimal(80),
            10,
        ),  # a day after the contract ends
        (4, 2, date_in_2024(1, 15), 20, Decimal(5), None),
        (5, 2, date_in_2024(2, 10), 40, Decimal(5), 11),
        (6, 2, date_in_2024(3, 5), 0, Decimal(5), 99),  # unknown contract
    ],
    "shipments": [
        (
            "1-1",
            1,
            1,
            date_in_2024(1, 15),
            date_in_2024(1, 20),
            6,
            0,
        ),  # on the deadline
        ("1-2", 1, 1, date_in_2024(1, 15), date_in_2024(1, 21), 4, 1),  # a day late
        ("2-1", 2, 1, date_in_2024(2, 1), date_in_2024(2, 1), 30, 3),
        ("4-1", 4, 2, date_in_2024(2, 1), date_in_2024(2, 5), 20, 2),
        (
            "5-1",
            5,
            2,
            date_in_2024(4, 1),
            date_in_2024(4, 2),
            40,
            0,
        ),  # in a month without orders
        (
            "77-1",
            77,
            1,
            date_in_2024(2, 10),
            date_in_2024(2, 20),
            5,
            0,
        ),  # unknown order
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    tables = {
        name: [(*row, datetime(2024, 6, 1)) for row in rows]
        for name, rows in INPUT_ROWS_BY_TABLE.items()
    }
    return write_tables(tmp_path_factory.mktemp("example"), **tables)


def resolved_filters(spark, data_dir, **filter_options):
    filter_df = dashboard.create_filter_df(spark, **filter_options)
    return dashboard.resolve_filters(filter_df, InputTables(spark, data_dir).suppliers)


def test_on_time_rate(spark, data_dir):
    assert_rows_equal(
        kpis.kpi_on_time_rate(spark, data_dir).drop("supplier_name"),
        [
            (1, "2024-01", 0.5),
            (1, "2024-02", 1.0),
            (2, "2024-02", 0.0),
            (2, "2024-04", 1.0),
        ],
    )


def test_fill_rate(spark, data_dir):
    alder_rows = [(1, "2024-01", 0.25), (1, "2024-02", 3.5)]
    birch_rows = [(2, "2024-01", 0.0), (2, "2024-02", 0.5), (2, "2024-03", None)]
    assert_rows_equal(
        kpis.kpi_fill_rate(spark, data_dir).drop("supplier_name"),
        alder_rows + birch_rows,
    )


def test_contract_utilization(spark, data_dir):
    utilization_df = kpis.kpi_contract_utilization(spark, data_dir)
    assert_rows_equal(
        utilization_df.select("contract_id", "actual_spend", "utilization_ratio"),
        [(10, 1200.0, 1.2), (11, 200.0, None), (12, 0.0, 0.0)],
    )


def test_spend_leakage(spark, data_dir):
    assert collect_rows(kpis.kpi_spend_leakage(spark, data_dir)) == [
        ("2024-01", 400.0, 100.0, 500.0, 0.2),
        ("2024-02", 200.0, 800.0, 1000.0, 0.8),
        ("2024-03", 0.0, 0.0, 0.0, None),
    ]


def test_all_suppliers_trend_is_averaged_then_clipped_then_smoothed(spark, data_dir):
    fill_rate_df = kpis.kpi_fill_rate(spark, data_dir)
    default_filters = resolved_filters(spark, data_dir)
    trend_df = dashboard.build_filtered_trends(
        fill_rate_df, "fill_rate", default_filters, "fill_target_pct"
    )
    assert_rows_equal(
        trend_df.select("month", "rate", "smooth"),
        [
            (date_in_2024(1, 1), 0.125, 0.125),
            (date_in_2024(2, 1), 1.0, 0.5625),
            (date_in_2024(3, 1), None, 0.5625),
        ],
    )


@pytest.mark.parametrize(
    ("labels", "fill_rate"), [([], "—"), (["1 — Alder"], "350.0%")]
)
def test_kpi_card_display_values(spark, data_dir, labels, fill_rate):
    cards_df = dashboard.build_kpi_cards(
        kpis.kpi_on_time_rate(spark, data_dir),
        kpis.kpi_fill_rate(spark, data_dir),
        kpis.kpi_contract_utilization(spark, data_dir),
        kpis.kpi_spend_leakage(spark, data_dir),
        resolved_filters(spark, data_dir, supplier_labels=labels),
    )
    expected = {
        "on_time": "100.0%",
        "fill_rate": fill_rate,
        "utilization": "60.0%",
        "leakage": "—",
    }
    assert_rows_equal(cards_df.select("kpi", "display"), expected.items())


def test_label_fallback_applies_only_to_single_class_test_split(spark, data_dir):
    relabelled_df = risk.time_split_labels(spark, data_dir).filter(
        "label_fallback OR split = 'test'"
    )
    assert_rows_equal(
        relabelled_df,
        [
            (2, date_in_2024(3, 5), "test", 1, True),
            (2, date_in_2024(4, 2), "test", 0, True),
        ],
    )


def test_mean_equal_to_threshold_is_not_labelled_late(spark):
    on_time_rates = [0.0, 1.0, 1.0, 1.0, 1.0, 0.0]
    rows = [
        (1, date_in_2024(1, 1) + timedelta(40 * i), rate)
        for i, rate in enumerate(on_time_rates)
    ]
    daily_df = create_df(spark, rows, "supplier_id long, date date, on_time double")
    labelled_df = features.with_late_label(daily_df)
    assert [row.target_late for row in labelled_df.orderBy("date").collect()] == [
        0,
        1,
        1,
        0,
        0,
        0,
    ]


def test_format_percent(spark):
    expected = {
        0.0625: "6.2%",
        0.0635: "6.4%",
        0.0045: "0.4%",
        0.06250001: "6.3%",
        -0.0004: "0.0%",
        -0.0: "0.0%",
        -0.255: "-25.5%",
        1e12: "100000000000000.0%",
        None: None,
    }
    ratios_df = create_df(spark, [(ratio,) for ratio in expected], "share double")
    assert (
        dict(collect_rows(ratios_df.select("share", format_percent(col("share")))))
        == expected
    )

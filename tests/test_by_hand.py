"""Hand-computed test cases for nulls, ties and boundaries in the data quality and analytics jobs."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from dockledger.catalog import JOBS
from tests.support.tables import SCHEMAS, assert_rows_equal, write_tables

EARLY = datetime(2024, 6, 1)
LATE = datetime(2024, 7, 1)
NAN = float("nan")


def jan(day):
    return date(2024, 1, day)


def table(columns, *rows):
    """Build row dicts keyed by `columns`. `loaded_at` defaults to `EARLY`, other columns to null."""
    return [
        {"loaded_at": EARLY} | dict(zip(columns.split(), row, strict=True))
        for row in rows
    ]


@pytest.fixture
def run(spark, tmp_path):
    def coerce_value(value, field):
        is_money = field.dataType.typeName() == "decimal" and value is not None
        return Decimal(value) if is_money else value

    def run_job(job_name, **tables):
        rows_by_table = {
            name: [
                [coerce_value(row.get(field.name), field) for field in SCHEMAS[name]]
                for row in rows
            ]
            for name, rows in tables.items()
        }
        return JOBS[job_name](spark, write_tables(tmp_path, **rows_by_table))

    return run_job


def test_null_counts_include_nan_but_not_empty_strings(run):
    suppliers = table(
        "supplier_name quality_score", ("", NAN), (None, None), *[("A", 0.0)] * 2
    )
    result = run("dq_null_counts", suppliers=suppliers)
    assert_rows_equal(
        result.filter("column_name IN ('supplier_name', 'quality_score', 'sku')"),
        [
            ("suppliers", "supplier_name", 4, 1, 0.25),
            ("suppliers", "quality_score", 4, 2, 0.5),
            ("inventory", "sku", 0, 0, None),
        ],
    )


def test_negative_samples_are_sorted_by_id_then_value_with_null_ids_last(run):
    quantities = [
        (None, -9),
        (10, -1),
        (9, -1),
        (9, -2),
        (9, -2),
        (1, 0),
        (2, None),
        (11, -3),
    ]
    result = run(
        "dq_negative_samples",
        purchase_orders=table("order_id qty_ordered", *quantities),
        suppliers=table("supplier_id quality_score", (1, NAN), (None, -0.5)),
    )
    assert_rows_equal(
        result.select("sample_no", "record_id", "bad_value", "violations"),
        [
            *[
                (1, "9", -2.0, 6),
                (2, "9", -2.0, 6),
                (3, "9", -1.0, 6),
                (4, "10", -1.0, 6),
            ],
            *[(5, "11", -3.0, 6), (1, None, -0.5, 1)],
        ],
    )


def test_null_foreign_key_is_reported_missing_unless_optional(run):
    orders = table("supplier_id contract_id", (1, None), (None, 7), (2, 7), (2, None))
    suppliers = table("supplier_id", [1], [None])
    result = run("dq_missing_keys", suppliers=suppliers, purchase_orders=orders)
    assert_rows_equal(
        result.drop("child_table"),
        [("supplier_id", None, 1), ("supplier_id", 2, 2), ("contract_id", 7, 2)],
    )


def test_duplicate_key_check_distinguishes_exact_duplicates_from_versions(run):
    inventory = table(
        "date sku on_hand loaded_at",
        *[
            (jan(1), "A", None, EARLY),
            (jan(1), "A", None, LATE),
            (jan(1), "a", 1, EARLY),
        ],
        *[(jan(2), "A", 1, EARLY), (jan(2), "A", 2, EARLY), (jan(2), "A", 2, EARLY)],
        *[(None, "A", 1, EARLY)] * 2,
    )
    expected = [
        ("inventory", "2024-01-01|A", 2, 1),
        ("inventory", "2024-01-02|A", 3, 2),
    ]
    assert_rows_equal(run("dq_repeated_keys", inventory=inventory), expected)


def test_shipments_are_validated_against_all_order_versions(run):
    versions = [(1, 5, jan(10)), (1, 6, jan(5)), (2, None, None)]
    orders = table("order_id supplier_id order_date", *versions)
    shipments = table(
        "order_id supplier_id shipped_date delivered_date qty_delivered defect_units",
        (1, 5, jan(5), jan(5), 3, 3),
        (1, 7, jan(4), jan(3), 3, 4),
        (2, 7, jan(1), None, None, 4),
        (1, None, jan(4), jan(9), 1, 0),
    )
    assert_rows_equal(
        run("dq_shipment_consistency", purchase_orders=orders, shipments=shipments),
        [(5, 1, 0, 0, 0, 0), (7, 2, 1, 1, 1, 1), (None, 1, 0, 0, 1, 0)],
    )


ORDER_TABLES = {
    "suppliers": table("supplier_id lead_time_days", (5, 2), (5, 4)),
    "purchase_orders": table(
        "order_id supplier_id order_date qty_ordered loaded_at",
        *[
            (1, 5, jan(1), 99, EARLY),
            (1, 5, jan(1), 10, LATE),
            (1, 5, jan(1), None, LATE),
        ],
        *[
            (2, 5, jan(31), 10, EARLY),
            (3, 5, jan(2), 0, EARLY),
            (None, 5, jan(1), 1, EARLY),
        ],
        *[(4, None, date(2024, 2, 9), 7, EARLY), (5, 5, jan(3), 1, EARLY)],
    ),
    "shipments": table(
        "shipment_id order_id shipped_date delivered_date qty_delivered loaded_at",
        *[("1a", 1, jan(1), jan(5), 10, EARLY), ("1b", 1, jan(5), jan(5), -4, EARLY)],
        *[("1c", 1, jan(6), None, None, EARLY), ("1c", 1, jan(6), jan(8), 4, LATE)],
        *[
            ("2a", 2, None, jan(31), 10, EARLY),
            ("2b", 2, None, date(2024, 2, 1), -3, EARLY),
        ],
        *[("3a", 3, jan(2), jan(3), 2, EARLY), (None, 4, jan(1), jan(2), 7, EARLY)],
        *[("5a", 5, jan(3), jan(8), 1, EARLY)] * 2,
    ),
}


def test_order_completes_on_first_day_that_ends_fully_delivered(run):
    assert_rows_equal(
        run("order_fulfilment", **ORDER_TABLES).drop("supplier_id", "order_date"),
        [
            (1, 10, 10, "complete", jan(8)),
            (2, 10, 7, "partial", None),
            (3, 0, 2, "void", None),
            (4, 7, 0, "open", None),
            (5, 1, 1, "complete", jan(8)),
        ],
    )


def test_tied_shipment_versions_are_deduplicated_across_orders(run):
    orders = table("order_id qty_ordered", (1, 5), (2, 5))
    shipments = table(
        "shipment_id delivered_date qty_delivered defect_units shipped_date order_id supplier_id",
        *[("a", jan(5), 1, 0, None, 1, 5), ("a", jan(5), 1, None, jan(1), 2, 5)],
        *[("b", jan(6), 4, 0, jan(2), 1, 5), ("b", jan(6), 4, 0, jan(1), 2, 5)],
        *[("c", jan(7), 2, 0, jan(1), 2, None), ("c", jan(7), 2, 0, jan(1), None, 9)],
        *[
            ("", jan(8), 1, 0, jan(1), 2, supplier_id)
            for supplier_id in (None, 5, 5, 6)
        ],
        (None, jan(9), 9, 0, jan(1), 2, 5),
    )
    result = run("order_fulfilment", purchase_orders=orders, shipments=shipments)
    expected = [(1, 5, 5, "complete", jan(6)), (2, 5, 3, "partial", None)]
    assert_rows_equal(result.drop("supplier_id", "order_date"), expected)


def test_return_reopens_order_fulfilled_at_month_end(run):
    month_end = date(2024, 2, 29)
    expected = [(5, month_end, 1, 3, 29), (None, month_end, 1, 7, 20)]
    assert_rows_equal(run("open_order_backlog", **ORDER_TABLES), expected)


def test_on_time_in_full_includes_last_day_of_max_lead_time(run):
    assert_rows_equal(
        run("on_time_in_full", **ORDER_TABLES), [(5, "2024-01", 3, 2, 1, 1 / 3)]
    )


SPEND_TABLES = {
    "contracts": table(
        "contract_id supplier_id start_date end_date committed_value",
        *[
            (1, 5, jan(2), jan(10), 30),
            (1, 5, jan(20), jan(25), 20),
            (2, 5, jan(3), jan(4), 0),
        ],
        *[
            (3, 5, jan(11), jan(12), None),
            (4, 5, jan(18), jan(14), 9),
            (5, 5, jan(13), None, 9),
        ],
    ),
    "purchase_orders": table(
        "order_id supplier_id contract_id order_date qty_ordered unit_price",
        *[(1, 5, 1, jan(1), 1, 1), (2, 5, 1, jan(10), 1, 2), (3, 5, 1, jan(13), 1, 4)],
        *[(4, 5, 1, jan(12), 1, 7), (5, 5, 1, date(2024, 2, 1), 1, 16)],
        *[
            (6, 5, 9, jan(19), 1, None),
            (7, 5, None, jan(25), -1, 32),
            (8, None, 2, None, 1, 64),
        ],
    ),
}


def test_coverage_gaps_include_only_days_between_valid_contract_terms(run):
    assert_rows_equal(
        run("contract_coverage_gaps", **SPEND_TABLES),
        [(5, jan(13), jan(19), 7, 2, 4.0)],
    )


def test_each_off_contract_order_has_one_leakage_reason(run):
    assert_rows_equal(
        run("leakage_by_reason", **SPEND_TABLES),
        [
            (5, "2024-01", "not_started", 1, 1.0),
            (5, "2024-01", "other", 2, 11.0),
            (5, "2024-02", "expired", 1, 16.0),
            (5, "2024-01", "unknown_contract", 1, 0.0),
            (5, "2024-01", "no_contract", 1, -32.0),
            (None, None, "other", 1, 64.0),
        ],
    )


def test_avoidable_leakage_includes_end_date_of_alternative_contract(run):
    expected = [(4, 5, jan(12), 1, 7.0, 1, 3), (7, 5, jan(25), None, -32.0, 1, 1)]
    assert_rows_equal(run("avoidable_leakage", **SPEND_TABLES), expected)


def test_commitment_is_exhausted_when_spend_equals_committed_value(run):
    expected = [
        (1, "2024-01", 14.0, 14.0, 14 / 30, False),
        (1, "2024-02", 16.0, 30.0, 1.0, True),
    ]
    assert_rows_equal(run("contract_burn_down", **SPEND_TABLES), expected)


def test_contract_outlook_extrapolates_run_rate_as_of_latest_plausible_order(run):
    contracts = table(
        "contract_id start_date end_date committed_value",
        *[(1, jan(6), jan(25), 100), (2, jan(1), jan(10), 0), (3, jan(1), jan(9), 100)],
    )
    order_rows = [
        (1, day, 1, 10) for day in (jan(5), jan(6), jan(10), date(2052, 1, 1))
    ]
    orders = table("contract_id order_date qty_ordered unit_price", *order_rows)
    assert_rows_equal(
        run("contract_outlook", contracts=contracts, purchase_orders=orders).drop(
            "supplier_id"
        ),
        [
            (1, jan(25), 15, 100.0, 20.0, 80.0, 0.8),
            (2, jan(10), 0, 0.0, 0.0, 0.0, None),
        ],
    )


def test_abc_class_boundaries_are_exactly_80_and_95_percent(run):
    supplier_spend = [(1, 80), (3, 5), (2, 5), (4, 10), (5, -1), (6, 0), (None, 500)]
    order_rows = [(*spend, 1, jan(1)) for spend in supplier_spend]
    orders = table("supplier_id unit_price qty_ordered order_date", *order_rows)
    assert_rows_equal(
        run("spend_concentration", purchase_orders=orders).drop("year", "spend"),
        [(1, 1, 0.8, "A"), (4, 2, 0.9, "B"), (2, 3, 0.95, "B"), (3, 4, 1.0, "C")],
    )


def test_spend_calendar_fills_missing_dates_and_resets_monthly(run):
    orders = table(
        "supplier_id order_date qty_ordered unit_price",
        *[(5, jan(25), 1, 3)] * 2,
        *[(None, date(2024, 2, 1), 1, 10), (5, None, 1, 99)],
    )
    assert_rows_equal(
        run("daily_spend_calendar", purchase_orders=orders),
        [
            (jan(25), 2, 1, 6.0, 6.0, 6.0),
            *[(jan(day), 0, 0, 0.0, 6.0, 6.0) for day in range(26, 32)],
            (date(2024, 2, 1), 1, 0, 10.0, 10.0, 10.0),
        ],
    )


INVENTORY_COUNTS = table(
    "sku date on_hand backorder loaded_at",
    *[
        ("A", jan(1), 9, 0, EARLY),
        ("A", jan(1), 0, None, LATE),
        ("A", jan(2), None, 50, EARLY),
    ],
    *[
        ("A", jan(5), -2, 3, EARLY),
        ("A", jan(6), 0, 0, EARLY),
        ("A", jan(6), 12, 0, EARLY),
    ],
    *[
        ("A", jan(7), 8, 0, EARLY),
        ("A", jan(8), 8, 0, EARLY),
        ("A", jan(10), 4, 0, EARLY),
    ],
    *[
        ("a", jan(1), 0, None, EARLY),
        ("a", jan(2), None, None, EARLY),
        (None, jan(1), 0, 0, EARLY),
    ],
)


def test_missing_inventory_counts_do_not_end_stockout(run):
    expected = [
        ("A", jan(1), jan(5), 2, 3, jan(6)),
        ("a", jan(1), jan(1), 1, None, None),
    ]
    assert_rows_equal(run("stockout_episodes", inventory=INVENTORY_COUNTS), expected)


def test_monthly_closing_stock_uses_last_non_null_count(run):
    expected = [
        ("A", "2024-01", 7, 5.0, 2, 50, 4),
        ("a", "2024-01", 2, 0.0, 1, None, 0),
    ]
    assert_rows_equal(
        run("inventory_monthly_health", inventory=INVENTORY_COUNTS), expected
    )


def test_usage_is_measured_only_between_consecutive_days_without_stock_increase(run):
    expected = [("A", jan(10), 4, 2, 2.0, 2.0), ("a", jan(1), 0, 0, None, 0.0)]
    assert_rows_equal(
        run("inventory_days_of_cover", inventory=INVENTORY_COUNTS), expected
    )


def test_supplier_survival_curve_includes_open_shipments(run):
    # At-risk counts are 5, 3 and 2 on days 2, 4 and 6, so survival is 4/5, 8/15 and 4/15.
    shipments = table(
        "shipment_id supplier_id shipped_date delivered_date",
        *[("a", 5, jan(1), jan(3)), ("b", 5, jan(1), jan(5)), ("c", 5, jan(1), jan(7))],
        *[
            ("new", 5, jan(10), None),
            ("due", 5, jan(7), jan(11)),
            ("old", 5, jan(1), None),
        ],
        *[("backwards", 5, jan(9), jan(8)), ("mistyped", 5, date(2052, 1, 1), None)],
    )
    suppliers = table("supplier_id lead_time_days", (5, 4))
    result = run("predict_open_shipments", shipments=shipments, suppliers=suppliers)
    assert_rows_equal(
        result.select("shipment_id", "age_days", "late_probability", "expected_date"),
        [
            ("new", 0, 8 / 15, jan(16)),
            ("due", 3, 2 / 3, jan(13)),
            ("old", 9, 1.0, None),
        ],
    )

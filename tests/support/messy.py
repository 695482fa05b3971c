"""Small synthetic tables with frequent data quality issues of every kind.

Values are drawn from short lists so that ties, duplicates and conflicting versions are common. Any
column may be null, and keys are skewed: ID 1 accounts for about a third of the rows.
"""

import random
from collections.abc import Callable
from datetime import date, datetime, timedelta
from decimal import Decimal

NAMES = [
    "Alder",
    "alder",
    " ALDER  ",
    "B & Co",
    'C, "East"',
    "Dąb",
    "DĄB",
    "榆树",
    "",
    "x" * 3000,
]
COUNTRIES = ["US", "us", " de ", "", "é", "All"]


def generate_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    choice = rng.choice

    def random_key(max_id: int) -> int:
        return 1 if rng.random() < 1 / 3 else rng.randint(-1, max_id)

    def random_date(range_days: int = 200) -> date:
        return date(2024, 10, 1) + timedelta(rng.randrange(range_days))

    def random_load_time() -> datetime:
        days = choice([0, 30, 91, 92, 150, 425, 426, 440])
        seconds = choice([0, 86399])
        return datetime(2024, 10, 1) + timedelta(days, seconds)

    def generate_rows(count: int, make_row: Callable[[], tuple]) -> list[tuple]:
        base_rows = [
            tuple(None if rng.random() < 0.06 else v for v in make_row())
            for _ in range(count)
        ]
        loaded_rows = [
            (*row, random_load_time())
            for row in base_rows + rng.sample(base_rows, count // 8)
        ]
        return loaded_rows + rng.sample(loaded_rows, count // 8)

    def make_supplier() -> tuple:
        supplier_id = random_key(24)
        name = choice(NAMES) if rng.random() < 0.4 else f"Firm {supplier_id}"
        lead_time = choice([-2, 0, 3, 3, 5, 5, 9, 9, 9])
        return (
            supplier_id,
            name,
            choice(COUNTRIES),
            lead_time,
            choice([0.0, 0.9, -0.5, float("nan")]),
        )

    def make_contract() -> tuple:
        start = random_date()
        end = (
            start + timedelta(choice([-5, 0, 1, 10, 30, 90]))
            if rng.random() < 0.97
            else date.max
        )
        ids = random_key(40), random_key(26)
        return (
            *ids,
            start,
            end,
            Decimal(choice([-100, 0, 160, 1600, 9000])),
            choice(["USD", "usd"]),
        )

    def make_order() -> tuple:
        price = Decimal(choice(["-1.50", "0.00", "0.10", "2.50", "19.99"]))
        return (
            random_key(400),
            random_key(26),
            random_date(),
            choice([-10, 0, 10, 10, 20, 45]),
            price,
            random_key(44),
        )

    def make_shipment() -> tuple:
        order_id = random_key(420)
        shipped_date = random_date()
        shipment_id = f"{order_id}-{choice(['a', 'A', 'a ', rng.randrange(40)])}"
        delivered_date = shipped_date + timedelta(
            choice([-1, 0, 1, 2, 3, 3, 4, 5, 6, 10, 12])
        )
        supplier_id = random_key(26)
        units = choice([-10, 0, 5, 10, 10, 20])
        defects = choice([0] * 9 + [1, 30])
        return (
            shipment_id,
            order_id,
            supplier_id,
            shipped_date,
            delivered_date,
            units,
            defects,
        )

    def make_inventory_row() -> tuple:
        skus = ["A-1", "A-1", "a-1", "A-1 ", "B-2", ""]
        return (
            random_date(70),
            choice(skus),
            choice([-3, 0, 0, 8, 40]),
            choice([0, 2, 7]),
        )

    suppliers = generate_rows(60, make_supplier) + [
        (25, "Patient", "US", 2**31 - 1, 1.0, random_load_time())
    ]
    labels = [f"{row[0]} — {row[1]}" for row in suppliers] + [
        "All",
        "all",
        None,
        "1 - Alder",
    ]
    filters = [
        (
            filter_id,
            choice([None, [], rng.choices(labels, k=1), rng.choices(labels, k=6)]),
            choice([None, -1, 1, 2, 6, 9]),
            choice([None, 10, 80, 120]),
            choice([None, 50, 100]),
            choice([None, True, False]),
        )
        for filter_id in range(40)
    ]
    return {
        "suppliers": suppliers,
        "contracts": generate_rows(80, make_contract),
        "purchase_orders": generate_rows(700, make_order),
        "shipments": generate_rows(1600, make_shipment),
        "inventory": generate_rows(400, make_inventory_row),
        "dashboard_filters": filters,
    }


def generate_tables_for_period(
    seed: int, before: datetime, since: datetime = datetime.min
) -> dict[str, list[tuple]]:
    """Return the five entity tables from `generate_tables`, with rows loaded in [since, before)."""
    entity_tables = {
        name: rows
        for name, rows in generate_tables(seed).items()
        if name != "dashboard_filters"
    }
    return {
        name: [row for row in rows if since <= row[-1] < before]
        for name, rows in entity_tables.items()
    }

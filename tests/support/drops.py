"""Synthetic CSV drops for tests, most of them intentionally malformed or invalid."""

import random
from collections import defaultdict
from pathlib import Path

VALID_CSV_LINES = {
    "suppliers": [
        "supplier_id,supplier_name,country,lead_time_days,quality_score",
        "1,Alder,US,5,0.9",
    ],
    "contracts": [
        "contract_id,supplier_id,start_date,end_date,committed_value,currency",
        "10,1,2024-01-01,2024-12-31,-1000,USD",
    ],
    "orders": [
        "order_id,supplier_id,order_date,qty_ordered,unit_price,contract_id",
        "1,1,2024-01-10,10,2.50,10.0",
        "",
        "2,1,2024-01-11,0,,",
    ],
    "shipments": [
        "shipment_id,order_id,supplier_id,shipped_date,delivered_date,qty_delivered,defect_units",
        "1-1,1,99,2024-01-12,2024-01-14,10,-1",
    ],
    "inventory": ["date,sku,on_hand,backorder"],
}

EDGE_CASE_FIELDS = [
    *[
        "",
        '""',
        " ",
        "0",
        "-0",
        "007",
        "+1",
        "1 ",
        "-",
        "1.",
        ".5",
        "1e3",
        "１２",
        "12\n",
        "NaN",
    ],
    *["12.0", '"12.0"', "12.00", "12.5", "-3.25", "1.234", "0" * 50 + "1", "9" * 400],
    *["2147483647", "2147483648", "-9223372036854775808", "9223372036854775808.0"],
    *["9999999999999999.99", "10000000000000000"],
    *[
        "2024-02-29",
        "2023-02-29",
        "2024-1-5",
        "0000-01-01",
        "1582-10-10",
        "2024-01-01 00:00:00",
    ],
    *[
        '"a,b"',
        '"say ""hi"""',
        '""""',
        '"open',
        'in"side',
        '"a"b',
        ' "a"',
        "back\\",
        '"\\"',
        "榆树",
    ],
    '"' + 'long, ""name"" ' * 3000 + '"',
]


def drop(drop_id: int, **overrides: list[str] | None) -> list[tuple]:
    """Return the lines of a valid drop with per-file overrides applied. None omits a file."""
    return [
        (drop_id, f"{name}.csv", line_number, text)
        for name, file_lines in (VALID_CSV_LINES | overrides).items()
        for line_number, text in enumerate(file_lines or [], start=1)
    ]


def _with_line(name: str, text: str) -> dict[str, list[str]]:
    return {name: [*VALID_CSV_LINES[name], text]}


def _make_edge_case_lines(name: str) -> list[str]:
    header = VALID_CSV_LINES[name][0]
    valid_fields = VALID_CSV_LINES[name][1].split(",")
    return [header] + [
        ",".join([*valid_fields[:index], field, *valid_fields[index + 1 :]])
        for index in range(len(valid_fields))
        for field in EDGE_CASE_FIELDS
    ]


def make_edge_case_drops() -> list[tuple]:
    rng = random.Random(3)
    fuzzed_lines = [
        "".join(rng.choices('",,a1', k=rng.randint(1, 9))) for _ in range(400)
    ]
    reordered = [
        '"note",contract_id,unit_price,qty_ordered,order_date,supplier_id,order_id,order_id',
        '"x,y",10.0,"1.5",3,2024-03-01,1,7,not a number',
    ]
    variants = [
        {},
        {"orders": reordered, "notes": ['ignored"']},
        {"inventory": None},
        {"inventory": ["", "2024-01-01,A,1,0"]},
        {"inventory": ['date,"sku,on_hand,backorder', 'broken"']},
        {"inventory": ["date,SKU,on_hand,backorder", "someday,A,x,0"]},
        {"orders": [*reordered, "x,ten,1.555,3,2024-03-01,1,7,8"]},
        _with_line("orders", VALID_CSV_LINES["orders"][0]),
        _with_line("suppliers", ",Birch,US,5,0.9"),
        _with_line("suppliers", '2,"",US,5,0.9'),
        _with_line("suppliers", "2, ,,,-0.0"),
        _with_line("suppliers", "2,Birch,US,-1,0.9"),
        _with_line("suppliers", "2,Birch,US,1,-0.1"),
        _with_line("orders", "3,1,2024-01-10,-1,1,"),
        _with_line("orders", "3,1,2024-01-10,1,-0.01,"),
        _with_line("orders", "3,2,2024-01-10,1,1,"),
        _with_line("orders", "3,,2024-01-10,1,1,"),
        _with_line("shipments", "1-2,1,1,,,-5,"),
        _with_line("shipments", "1-2,1,1,,,-5,") | _with_line("contracts", "too,few"),
        {name: _make_edge_case_lines(name) for name in ("suppliers", "orders")},
        {"inventory": [VALID_CSV_LINES["inventory"][0], *fuzzed_lines]},
        {
            "inventory": [
                "a,b,c,d,e,",
                "1,1,2024-01-01,2024-01-01,,x",
                "-20,2.5,2024-02-29,3,,",
            ]
        },
        dict.fromkeys(VALID_CSV_LINES) | {"readme": ["nothing else came"]},
    ]
    return [
        line
        for drop_id, overrides in enumerate(variants)
        for line in drop(drop_id, **overrides)
    ]


def write_files(base_dir: Path, lines: list[tuple], newline: str = "\n") -> str:
    """Write lines to ``<base_dir>/<drop id>/<file name>``."""
    lines_by_path = defaultdict(list)
    for drop_id, name, _, text in sorted(lines):
        lines_by_path[base_dir / str(drop_id) / name].append(text + newline)
    for path, text in lines_by_path.items():
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("".join(text).encode())
    return str(base_dir)

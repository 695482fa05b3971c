"""Pure-Python reference implementation of CSV parsing and the per-drop data quality gate."""

import math
from collections import defaultdict
from datetime import date
from decimal import Decimal
from typing import NamedTuple

from dockledger.schemas import ENTITIES

COLUMN_TYPES_BY_FILE = {
    entity.file_name: {
        column.name: column.dataType.simpleString() for column in entity.schema
    }
    for entity in ENTITIES
}


def split(line: str) -> list[str] | None:
    fields, field, state = [], "", "start"
    for char in line:
        if state == "quoted":
            state, field = (
                ("closed", field) if char == '"' else ("quoted", field + char)
            )
        elif char == ",":
            fields = [*fields, field]
            field = ""
            state = "start"
        elif char == '"' and state in ("start", "closed"):
            state, field = "quoted", field + '"' * (state == "closed")
        elif char == '"' or state == "closed":
            return None
        else:
            state, field = "plain", field + char
    return None if state == "quoted" else [*fields, field]


def _is_digits(text: str) -> bool:
    return text.isascii() and text.isdigit()


def _is_number(text: str) -> bool:
    integer_part, point, fraction = text.removeprefix("-").partition(".")
    return _is_digits(integer_part) and (not point or _is_digits(fraction))


def value(text: str, data_type: str):
    """Parse a field as `data_type`. Return None if it is empty; raise ValueError if invalid."""
    if text == "" or data_type == "string":
        return text or None
    if data_type == "date":
        parts = text.split("-")
        if [len(part) for part in parts] != [4, 2, 2] or not _is_digits("".join(parts)):
            raise ValueError(text)
        return date(*map(int, parts))
    fraction = text.partition(".")[2]
    if _is_number(text):
        number = Decimal(text)
        bits = {"int": 31, "bigint": 63}.get(data_type)
        if bits and fraction in ("", "0") and -(2**bits) <= number < 2**bits:
            return int(number)
        if data_type == "decimal(18,2)" and len(fraction) <= 2 and abs(number) < 10**16:
            return float(number)
        if data_type == "double" and math.isfinite(float(number)):
            return float(number)
    raise ValueError(text)


def _matches_type(text: str, data_type: str) -> bool:
    try:
        value(text, data_type)
    except ValueError:
        return False
    return True


class CsvFile(NamedTuple):
    drop_id: int
    name: str
    header: list[str]
    lines: dict[int, str]

    @property
    def is_complete(self) -> bool:
        return set(COLUMN_TYPES_BY_FILE[self.name]) <= set(self.header)

    def fault(self, text: str) -> tuple[str, str | None] | None:
        fields = split(text)
        if fields is None:
            return "quoting", None
        if len(fields) != len(self.header):
            return "field_count", None
        for name in self.header:
            if not _matches_type(
                fields[self.header.index(name)],
                COLUMN_TYPES_BY_FILE[self.name].get(name, "string"),
            ):
                return "value", name
        return None

    def records(self) -> dict[int, dict]:
        return {
            line_number: {
                name: value(split(text)[self.header.index(name)], data_type)
                for name, data_type in COLUMN_TYPES_BY_FILE[self.name].items()
            }
            for line_number, text in self.lines.items()
            if self.is_complete and not self.fault(text)
        }


def parse_files(lines: list[tuple]) -> list[CsvFile]:
    lines_by_file = defaultdict(dict)
    for drop_id, name, line_number, text in lines:
        if name in COLUMN_TYPES_BY_FILE and text:
            lines_by_file[drop_id, name][line_number] = text
    return [
        CsvFile(*key, header, file_lines)
        for key, file_lines in lines_by_file.items()
        if 1 in file_lines and (header := split(file_lines.pop(1)))
    ]


def typed_rows(lines: list[tuple], file_name: str) -> list[tuple]:
    return [
        (file.drop_id, line_number, *record.values())
        for file in parse_files(lines)
        if file.name == file_name
        for line_number, record in file.records().items()
    ]


def malformed_lines(lines: list[tuple]) -> list[tuple]:
    return [
        (file.drop_id, file.name, line_number, text, *error)
        for file in parse_files(lines)
        for line_number, text in file.lines.items()
        if (error := file.fault(text))
    ]


def inferred_schemas(lines: list[tuple]) -> list[tuple]:
    type_checks = {
        "empty": lambda text: False,
        "integer": lambda text: _is_digits(text.removeprefix("-")),
        "float": _is_number,
        "date": lambda text: _matches_type(text, "date"),
        "text": lambda text: True,
    }
    columns = []
    for file in parse_files(lines):
        split_lines = map(split, file.lines.values())
        rows = [row for row in split_lines if row and len(row) == len(file.header)]
        for index, name in enumerate(file.header):
            non_empty = [row[index] for row in rows if row[index]]
            inferred_type = next(
                type_name
                for type_name, check in type_checks.items()
                if all(map(check, non_empty))
            )
            counts = len(non_empty), len(rows) - len(non_empty)
            columns.append(
                (file.drop_id, file.name, index + 1, name, *counts, inferred_type)
            )
    return columns


def _get_drop_status(files: dict[str, CsvFile]) -> str:
    if len(files) < len(COLUMN_TYPES_BY_FILE) or not all(
        file.is_complete for file in files.values()
    ):
        return "incomplete"
    if any(file.fault(text) for file in files.values() for text in file.lines.values()):
        return "malformed"
    suppliers, orders, shipments = (
        list(files[name].records().values())
        for name in ("suppliers.csv", "orders.csv", "shipments.csv")
    )
    non_negative_columns = (
        "lead_time_days",
        "quality_score",
        "qty_ordered",
        "unit_price",
        "qty_delivered",
    )
    supplier_ids = {row["supplier_id"] for row in suppliers}
    amounts = [
        row.get(name) or 0
        for row in suppliers + orders + shipments
        for name in non_negative_columns
    ]
    is_invalid = (
        any(None in (row["supplier_id"], row["supplier_name"]) for row in suppliers)
        or any(amount < 0 for amount in amounts)
        or any(row["supplier_id"] not in supplier_ids for row in orders)
    )
    return "invalid" if is_invalid else "published"


def gate(lines: list[tuple]) -> list[tuple]:
    all_files, summary = parse_files(lines), []
    for drop_id in {line[0] for line in lines}:
        files = {file.name: file for file in all_files if file.drop_id == drop_id}
        status, counts = _get_drop_status(files), [0] * 6
        if status == "published":
            orders = files["orders.csv"].records().values()
            n_with_contract = sum(row["contract_id"] is not None for row in orders)
            counts = [
                *(len(files[name].lines) for name in COLUMN_TYPES_BY_FILE),
                n_with_contract,
            ]
        summary.append((drop_id, status, *counts))
    return summary

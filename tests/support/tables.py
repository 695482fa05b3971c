"""Helpers to write input tables from Python rows, query them with DuckDB, and compare results."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from dockledger import definitions, schemas

SCHEMAS = {entity.name: entity.loaded_schema for entity in schemas.ENTITIES} | {
    "csv_lines": schemas.CSV_LINES,
    "dashboard_filters": schemas.DASHBOARD_FILTERS,
}


def create_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str | StructType
) -> DataFrame:
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(rows, spark_schema), spark_schema)


def write_tables(folder: Path, part: str = "part-0", **tables: Iterable[tuple]) -> str:
    """Add one Parquet file to every input table in `folder`. Omitted tables get an empty file."""
    for name, schema in SCHEMAS.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            table_dir / f"{part}.parquet",
        )
    return str(folder)


def query(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            pattern = str(path / "*.parquet" if path.is_dir() else path)
            conn.read_parquet(pattern, union_by_name=True).create_view(name)
        return pa.table(conn.sql(sql))


def run_reference_sql(data_dir: str, name: str) -> pa.Table:
    """Run the named reference SQL query against the tables in `data_dir`."""
    return query(data_dir, definitions.render_sql(name))


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(
        zip(*[column.to_pylist() for column in arrow_table.columns], strict=True)
    )


def to_sorted_pandas(df: DataFrame, *sort_columns: str) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(list(sort_columns), ignore_index=True)


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [value for value in row if isinstance(value, float)]
    null_flags = [value is None for value in row]
    return (
        null_flags,
        non_floats,
        [math.inf if math.isnan(value) else round(value, 9) for value in floats],
    )


def assert_rows_equal(
    actual: DataFrame | Sequence[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates, within floating-point tolerance."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        if actual_row != expected_row:
            approx_row = [
                (
                    pytest.approx(value, rel=1e-9, abs=1e-9, nan_ok=True)
                    if isinstance(value, float)
                    else value
                )
                for value in expected_row
            ]
            assert (
                list(actual_row) == approx_row
            ), f"found {actual_row}, wanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def assert_matches_reference_sql(
    actual_df: DataFrame, data_dir: str, name: str
) -> None:
    """Assert that column names, types and rows match the result of the named reference SQL query."""
    actual = actual_df.toArrow()
    expected = run_reference_sql(data_dir, name)
    assert actual.schema.names == expected.schema.names, (
        actual.schema.names,
        expected.schema.names,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema.types,
        expected.schema.types,
    )
    assert_rows_equal(collect_rows(actual), collect_rows(expected))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


# Disable automatic broadcast joins and partition coalescing so small inputs run like large ones.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

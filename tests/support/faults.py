"""Helpers for fault injection and for inspecting a job's scans, shuffles and output files."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrame


@contextmanager
def stopped_at(owner, name: str, after: bool = False) -> Iterator[None]:
    """Inject a failure at the first call to `owner.name` and assert that the block raises it.

    If `after` is true, the original function runs before the failure is raised.
    """
    original = getattr(owner, name)

    def inject_failure(*args, **kwargs):
        if after:
            original(*args, **kwargs)
        raise RuntimeError("stopped on purpose")

    with mock.patch.object(owner, name, inject_failure), pytest.raises(
        Exception, match="on purpose"
    ):
        yield


def get_parquet_mtimes(directory: Path) -> dict[Path, int]:
    """Map each Parquet file under `directory` to its modification time in nanoseconds."""
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}


def count_scanned_rows(df: DataFrame, table: str = "") -> int:
    """Execute `df` and count the rows read by its Parquet scans, optionally for one `table`."""
    return sum(
        node.longMetric("numOutputRows").value()
        for node in _get_executed_plan_nodes(df)
        if node.nodeName().startswith("Scan parquet")
        and node.nodeName().endswith(table)
    )


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute `df` and count the rows written by shuffles whose schema includes `column`."""
    return sum(
        node.longMetric("shuffleRecordsWritten").value()
        for node in _get_executed_plan_nodes(df)
        if node.nodeName() == "Exchange" and column in list(node.schema().fieldNames())
    )


def _get_executed_plan_nodes(df: DataFrame) -> list:
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    nodes_by_id = {}
    while stack:
        node = stack.pop()
        nodes_by_id[node.id()] = node
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName() == "InMemoryTableScan":
            stack.append(node.relation().cachedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        for subplans in (node.children(), node.subqueries()):
            stack += [subplans.apply(index) for index in range(subplans.size())]
    return list(nodes_by_id.values())

"""Test that stored tables apply each load exactly once across job failures and retries."""

import random
from collections import Counter

import pytest

from dockledger.errors import DockledgerError
from dockledger.runtime import files
from dockledger.runtime.manifest import Manifest
from dockledger.sources import stores
from dockledger.sources.stores import AppendTable, MergeTable
from tests.support.faults import get_parquet_mtimes, stopped_at
from tests.support.tables import assert_rows_equal, create_df

SCHEMA = "item bigint, units bigint, month string"


def create_totals_table(spark, table_dir, partition_column=None):
    return MergeTable(
        spark, str(table_dir), SCHEMA, ["item", "month"], partition_column
    )


def add(spark, table, load_id, rows):
    table.add_totals(
        load_id, create_df(spark, rows, SCHEMA), lambda totals_df: totals_df
    )


@pytest.mark.parametrize("partition", [None, "month"])
def test_totals_are_correct_across_compaction_failures_and_retries(
    spark, tmp_path, monkeypatch, partition
):
    items = [None, 1, 2]
    months = [None, "2024-01", "2024-02"]
    monkeypatch.setattr(stores, "MAX_PARTS", 3)
    rng, expected = random.Random(1), Counter()

    def assert_totals_match():
        rows = [(item, units, month) for (item, month), units in expected.items()]
        assert_rows_equal(create_totals_table(spark, tmp_path, partition).read(), rows)

    for load_no, n_rows in enumerate([0, 6, 6, 6, 0, 6, 6, 6]):
        table = create_totals_table(spark, tmp_path, partition)
        load_rows = [
            (rng.choice(items), rng.randint(-5, 5), rng.choice(months))
            for _ in range(n_rows)
        ]
        if load_no in (0, 2, 3):
            with stopped_at(files, "write_text"):
                add(
                    spark, table, "abandoned", [(1, 1000, "2024-01"), (9, 9, "2030-01")]
                )
            assert_totals_match()
        for _ in range(2):
            add(spark, table, f"load-{load_no}", load_rows)
        for item, units, month in load_rows:
            expected[item, month] += units
        assert_totals_match()

    assert len(list(tmp_path.glob("part=*"))) <= 2 * 3


def test_load_writes_only_affected_keys(spark, tmp_path):
    table = create_totals_table(spark, tmp_path)
    add(spark, table, "first", [(item, 1, "2024-01") for item in range(100)])
    mtimes_before = get_parquet_mtimes(tmp_path)
    add(spark, table, "second", [(7, 2, "2024-01")])

    mtimes_after = get_parquet_mtimes(tmp_path)
    assert mtimes_before.items() < mtimes_after.items()
    assert_rows_equal(
        spark.read.parquet(*map(str, mtimes_after.keys() - mtimes_before.keys())),
        [(7, 3, "2024-01")],
    )


def test_small_loads_are_compacted_without_rewriting_large_snapshot(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stores, "MAX_PARTS", 3)
    table = MergeTable(
        spark, str(tmp_path), SCHEMA, ["item", "month"], sorted_by="item"
    )
    add(
        spark, table, "first", [(item, 1, "2024-01") for item in [None, *range(20_000)]]
    )
    snapshot_mtimes = get_parquet_mtimes(tmp_path)
    for load_no in range(4):
        add(
            spark,
            table,
            f"load-{load_no}",
            [(load_no % 2, 1, "2024-01"), (None, 1, "2024-01")],
        )

    assert snapshot_mtimes.items() < get_parquet_mtimes(tmp_path).items()
    assert_rows_equal(
        table.read().filter("units > 1").drop("month"), [(0, 3), (1, 3), (None, 5)]
    )


def test_committed_load_is_not_reapplied_if_job_fails_before_writing_marker(
    spark, tmp_path
):
    table = create_totals_table(spark, tmp_path)
    with stopped_at(Manifest, "write", after=True):
        add(spark, table, "first", [(1, 1, None)])
    for load_id in ("first", "second", "first"):
        add(spark, table, load_id, [(1, 1, None)])
    assert_rows_equal(table.read(), [(1, 2, None)])


def test_existing_table_with_missing_manifest_raises(spark, tmp_path):
    files.write_text(spark, str(tmp_path / "loads" / "first"))
    with pytest.raises(DockledgerError, match="no manifest"):
        add(spark, create_totals_table(spark, tmp_path), "first", [])


def test_truncated_manifest_falls_back_to_previous_version(spark, tmp_path):
    manifest = Manifest(spark, str(tmp_path))
    manifest.write(state="whole")
    files.write_text(spark, str(tmp_path / "_manifest-0.json"), '{"version": 2, "sta')
    assert manifest.read() == {"version": 1, "state": "whole"}


def test_appending_same_load_is_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "table"), SCHEMA, ["month"])
    assert_rows_equal(table.read(), [])
    table.append("007", create_df(spark, [(1, 1, "2024-01")], SCHEMA))
    for _ in range(2):
        table.append(
            "late", create_df(spark, [(1, 1, "2024-01"), (2, 2, None)], SCHEMA)
        )
    expected = [
        (1, 1, "2024-01", "007"),
        (1, 1, "2024-01", "late"),
        (2, 2, None, "late"),
    ]
    assert_rows_equal(table.read(), expected)


@pytest.mark.parametrize("load_id", ["", "../elsewhere", "_hidden"])
def test_rejects_invalid_load_ids(spark, tmp_path, load_id):
    with pytest.raises(ValueError, match="file name"):
        add(spark, create_totals_table(spark, tmp_path), load_id, [])

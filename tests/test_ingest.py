"""Tests for raw CSV ingestion, the quality gate, and quarantine."""

import json
from datetime import date
from decimal import Decimal
from functools import partial

import pytest

from dockledger.errors import DockledgerError
from dockledger.plans import ingest, quality
from dockledger.schemas import ENTITIES
from dockledger.sources import curation
from dockledger.sources.raw_files import read_raw_lines
from tests.support import csv_rules, drops
from tests.support.faults import stopped_at
from tests.support.tables import (
    LARGE_DATA_SETTINGS,
    assert_rows_equal,
    query,
    collect_rows,
    settings,
    write_tables,
)

parametrize_csv_jobs = pytest.mark.parametrize(
    ("job", "plain_version"),
    [
        pytest.param(job, plain_version, id=job.__name__)
        for job, plain_version in [
            (
                ingest.read_order_files,
                partial(csv_rules.typed_rows, file_name="orders.csv"),
            ),
            (
                ingest.read_supplier_files,
                partial(csv_rules.typed_rows, file_name="suppliers.csv"),
            ),
            (ingest.csv_malformed_lines, csv_rules.malformed_lines),
            (ingest.infer_csv_schemas, csv_rules.inferred_schemas),
            (ingest.curate_csv_drops, csv_rules.gate),
        ]
    ],
)


@parametrize_csv_jobs
def test_job_matches_reference_on_sample_drops(spark, sample_dir, job, plain_version):
    assert_rows_equal(
        job(spark, sample_dir),
        plain_version(collect_rows(query(sample_dir, "FROM csv_lines"))),
    )


@parametrize_csv_jobs
def test_job_matches_reference_on_edge_case_drops(spark, tmp_path, job, plain_version):
    lines = drops.make_edge_case_drops()
    with settings(spark, LARGE_DATA_SETTINGS):
        assert_rows_equal(
            job(spark, write_tables(tmp_path, csv_lines=lines)), plain_version(lines)
        )


@parametrize_csv_jobs
def test_job_matches_reference_on_empty_input(spark, empty_dir, job, plain_version):
    assert_rows_equal(job(spark, empty_dir), plain_version([]))


@pytest.mark.parametrize("newline", ["\n", "\r\n"])
def test_line_numbers_are_preserved_across_input_splits(
    spark, tiny_dir, tmp_path, newline
):
    lines = collect_rows(query(tiny_dir, "FROM csv_lines"))
    raw_dir = drops.write_files(tmp_path / "raw exports", lines, newline)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        assert_rows_equal(read_raw_lines(spark, raw_dir), lines)


def test_supplier_read_prunes_other_files_and_uses_whole_stage_codegen(
    spark, tmp_path, capsys
):
    suppliers = ingest.read_supplier_files(
        spark, drops.write_files(tmp_path, drops.drop(1))
    )
    assert len(suppliers.collect()) == 1
    input_files = [
        path.rpartition("/")[2]
        for path in suppliers.inputFiles()
        if path.endswith(".csv")
    ]
    assert input_files == ["suppliers.csv"]

    suppliers.explain()
    final_plan = capsys.readouterr().out.partition("Initial Plan")[0]
    regex_nodes = [node for node in final_plan.splitlines() if "RLIKE" in node]
    assert regex_nodes and all("*(" in node for node in regex_nodes)


def test_line_numbering_fails_if_input_splits_change(spark, tmp_path):
    lines = read_raw_lines(spark, drops.write_files(tmp_path, drops.drop(1)))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "40"}):
        with pytest.raises(Exception, match="cut into other blocks"):
            lines.collect()


def test_rejects_partially_overwritten_curated_tables(spark, tmp_path):
    raw_dir = write_tables(tmp_path / "raw", csv_lines=drops.drop(1))
    with stopped_at(curation, "store_all", after=True):
        ingest.curate_csv_drops(spark, raw_dir, tmp_path)
    with pytest.raises(DockledgerError, match="partly replaced"):
        quality.dq_null_counts(spark, str(tmp_path / "curated"))


def test_top_level_csv_files_are_read_as_one_drop(spark, tmp_path, caplog):
    drops.write_files(tmp_path, drops.drop(8))
    drops.write_files(tmp_path / "8" / "archive", drops.drop(9))
    csv_with_bom = tmp_path / "8" / "suppliers.csv"
    csv_with_bom.write_text(csv_with_bom.read_text(), encoding="utf-8-sig")

    summary = ingest.curate_csv_drops(spark, str(tmp_path / "8"))
    assert_rows_equal(summary, [(0, "published", 1, 1, 2, 1, 0, 1)])
    assert "5 CSV files belong to no drop" in caplog.text


def test_quality_gate_records_rejection_reasons_and_rerun_overwrites_tables(
    spark, tmp_path
):
    out_dir = tmp_path / "out"
    ingest.curate_csv_drops(
        spark, write_tables(tmp_path / "first", csv_lines=drops.drop(1)), out_dir
    )
    invalid_drop = drops.drop(
        3,
        inventory=None,
        orders=[*drops.VALID_CSV_LINES["orders"], "3,5,,-1,,", "4,1,soon,,,"],
    )
    raw_dir = write_tables(tmp_path / "second", csv_lines=drops.drop(2) + invalid_drop)
    ingest.curate_csv_drops(spark, raw_dir, out_dir)

    assert_rows_equal(
        spark.read.parquet(str(out_dir / "curated" / "stg_orders")),
        [
            (2, 2, 1, 1, date(2024, 1, 10), 10, Decimal("2.50"), 10),
            (2, 4, 2, 1, date(2024, 1, 11), 0, None, None),
        ],
    )
    assert_rows_equal(
        spark.read.parquet(str(out_dir / "drop_findings")),
        [
            (3, "incomplete", "inventory.csv", "no_file_or_header", None, 1),
            (3, "malformed", "orders.csv", "value", "order_date", 1),
            (3, "invalid", "orders.csv", "not_negative", "qty_ordered", 1),
            (3, "invalid", "orders.csv", "known_supplier", "supplier_id", 1),
        ],
    )


def test_curated_and_quarantined_rows_reconcile_with_input_after_rerun(
    spark, tiny_dir, messy_dir, tmp_path
):
    ingest.curate_with_quarantine(spark, tiny_dir, tmp_path)
    ingest.curate_with_quarantine(spark, messy_dir, tmp_path)
    for entity in ENTITIES:
        curated = spark.read.parquet(str(tmp_path / "curated" / entity.curated_name))
        quarantined = spark.read.parquet(str(tmp_path / "quarantine" / entity.name))
        combined = curated.unionByName(quarantined.drop("reason"))
        assert_rows_equal(
            combined, collect_rows(query(messy_dir, f"FROM {entity.name}"))
        )


def test_curation_does_not_overwrite_its_input(spark, tmp_path):
    with pytest.raises(DockledgerError, match="their own input"):
        ingest.curate_with_quarantine(spark, f"{tmp_path}/./curated/", tmp_path)


def test_negative_samples_store_full_record(spark, messy_dir, tmp_path):
    quality.dq_negative_samples(spark, messy_dir, tmp_path)
    columns_by_table = {
        entity.name: entity.loaded_schema.fieldNames() for entity in ENTITIES
    }
    samples = spark.read.parquet(str(tmp_path / "negative_samples")).collect()
    assert len(samples) == 25
    for sample in samples:
        record = json.loads(sample.record)
        assert list(record) == columns_by_table[sample.table_name]
        assert record[sample.column_name] == sample.bad_value

"""End-to-end tests for the pipeline, from raw CSV drops to the trained model, and its CLI."""

import re
from datetime import datetime
from decimal import Decimal

import pytest

from dockledger import cli
from dockledger.catalog import JOBS
from dockledger.ml.logistic import LogisticModel
from dockledger.plans.end_to_end import run_end_to_end
from dockledger.schemas import ENTITIES, MONEY
from tests.support import csv_rules, drops
from tests.support.faults import stopped_at
from tests.support.tables import (
    assert_matches_reference_sql,
    assert_rows_equal,
    run_reference_sql,
    query,
    collect_rows,
    write_tables,
)


def write_published_tables(lines, output_dir) -> str:
    """Write input tables containing only rows from drops that pass the quality gate."""
    published_drop_ids = {
        row[0] for row in csv_rules.gate(lines) if row[1] == "published"
    }
    published_lines = [line for line in lines if line[0] in published_drop_ids]
    tables = {}
    for entity in ENTITIES:
        rows = csv_rules.typed_rows(published_lines, entity.file_name)
        tables[entity.name] = [
            (*map(as_stored, row[2:], entity.schema), datetime(2024, 1, 1))
            for row in rows
        ]
    return write_tables(output_dir, **tables)


def as_stored(value, column):
    return (
        Decimal(str(value)) if column.dataType == MONEY and value is not None else value
    )


def expected_counts(data_dir) -> list[tuple]:
    counts = {
        row[0]: row[2]
        for row in collect_rows(run_reference_sql(data_dir, "build_warehouse"))
    }
    splits = run_reference_sql(data_dir, "time_split_labels")["split"].to_pylist()
    return [
        *[
            ("curate", entity.curated_name, counts.pop(entity.staging_view))
            for entity in ENTITIES
        ],
        *[("warehouse", name, row_count) for name, row_count in counts.items()],
        ("features", "supplier_daily_features", len(splits)),
        ("model", "test_scores", splits.count("test")),
    ]


def test_restarted_run_produces_each_output_exactly_once(spark, sample_dir, tmp_path):
    with stopped_at(LogisticModel, "save", after=True):
        run_end_to_end(spark, sample_dir, tmp_path / "out")
    lines = collect_rows(query(sample_dir, "FROM csv_lines"))
    published_dir = write_published_tables(lines, tmp_path / "published")
    assert_rows_equal(
        run_end_to_end(spark, sample_dir, tmp_path / "out"),
        expected_counts(published_dir),
    )


def test_nothing_is_written_if_no_drop_passes_quality_gate(spark, tmp_path, caplog):
    raw_dir = drops.write_files(tmp_path / "raw", drops.drop(1, shipments=None))
    assert_rows_equal(run_end_to_end(spark, raw_dir, tmp_path / "out"), [])
    assert "Stage curate failed" in caplog.text
    assert "no_file_or_header in shipments.csv" in caplog.text
    assert cli.main(["run", raw_dir, str(tmp_path / "out")]) == 1
    assert not (tmp_path / "out").exists()


def test_failed_run_logs_path_to_all_findings(spark, tmp_path, caplog):
    lines = [
        line for drop_id in range(60) for line in drops.drop(drop_id, shipments=None)
    ]
    run_end_to_end(
        spark, write_tables(tmp_path / "raw", csv_lines=lines), tmp_path / "out"
    )
    findings_path = re.search(
        r"Stage curate failed.* All 60 findings are in .* (\S+)", caplog.text
    )[1]
    findings = spark.read.parquet(findings_path).select("drop_id", "problem")
    assert_rows_equal(
        findings, [(drop_id, "no_file_or_header") for drop_id in range(60)]
    )
    assert not (tmp_path / "out").exists()


def test_upstream_outputs_are_preserved_if_model_training_fails(
    spark, tmp_path, caplog
):
    lines = drops.drop(1)
    result = run_end_to_end(
        spark, write_tables(tmp_path / "raw", csv_lines=lines), tmp_path / "out"
    )
    assert_rows_equal(
        result,
        expected_counts(write_published_tables(lines, tmp_path / "published"))[:-1],
    )
    assert "Stage model failed" in caplog.text
    assert not (tmp_path / "out" / "models").exists()


def test_cli_runs_from_csv_files_to_sql_dashboard_and_scores(
    spark, tiny_dir, tmp_path, capsys
):
    lines = collect_rows(query(tiny_dir, "FROM csv_lines"))
    published_dir = write_published_tables(lines, tmp_path / "published")
    out_dir = str(tmp_path / "out")
    summary_path = str(tmp_path / "saved")

    assert (
        cli.main(
            [
                "run",
                drops.write_files(tmp_path / "raw", lines),
                out_dir,
                "--save",
                summary_path,
            ]
        )
        == 0
    )
    assert_rows_equal(spark.read.parquet(summary_path), expected_counts(published_dir))
    result_path = str(tmp_path / "answer")
    assert (
        cli.main(
            [
                "sql",
                out_dir,
                "SELECT * FROM v_kpi_supplier_fillrate",
                "--save",
                result_path,
            ]
        )
        == 0
    )
    assert_matches_reference_sql(
        spark.read.parquet(result_path), published_dir, "kpi_fill_rate"
    )
    scorecard = JOBS["supplier_scorecard"](spark, f"{out_dir}/curated")
    assert_matches_reference_sql(scorecard, published_dir, "supplier_scorecard")

    supplier_id, name, *_ = collect_rows(
        run_reference_sql(published_dir, "kpi_fill_rate")
    )[0]
    label = f"{supplier_id} — {name}"
    for arguments, expected_output in [
        (["sql", out_dir, "SELECT max(year) AS last_year FROM dim_date"], "last_year"),
        (["dashboard", out_dir], "utilization"),
        (
            ["view", out_dir, "fill_rate", "--supplier", label, "--target", "80"],
            f"{supplier_id}|20",
        ),
        (["score", f"{out_dir}/curated", out_dir], "risk_rank"),
        (
            ["job", "stream_spend_leakage", tiny_dir, "--out-dir", out_dir],
            "leakage_rate",
        ),
    ]:
        assert cli.main(arguments) == 0
        assert expected_output in capsys.readouterr().out


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["dashboard", "{folder}"], "no complete warehouse"),
        (["score", "{folder}", "{folder}"], "no saved model"),
        (["job", "dim_date", "{folder}/mistyped"], "does not exist"),
        (["job", "dim_date", "{folder}", "--save", "{folder}"], "already exists"),
        (["job", "dim_date", "{folder}", "--out-dir", "{folder}"], "stores nothing"),
        (["job", "fact_order", "{folder}", "--every", "1 minute"], "not a stream"),
    ],
)
def test_cli_reports_errors_on_stderr(spark, empty_dir, capsys, arguments, message):
    assert cli.main([argument.format(folder=empty_dir) for argument in arguments]) == 1
    assert message in capsys.readouterr().err


def test_cli_lists_all_jobs_with_descriptions(capsys):
    assert cli.main(["jobs"]) == 0
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(listed_jobs) == list(JOBS)

"""Tests that task count scales with input size, keeping tasks bounded and results unchanged."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, spark_partition_id

from dockledger.catalog import JOBS
from dockledger.ml.boosted import fit_boosted
from dockledger.ml.scoring import MODEL_INPUTS
from dockledger.operators.features import (
    DAILY_TOTAL_COLUMNS,
    _select_days_for_recompute,
    build_activity_events,
    aggregate_daily_totals,
    get_latest_supplier_days,
    recompute_affected_features,
)
from dockledger.operators.quality import find_duplicate_keys
from dockledger.plans.features import build_features
from dockledger.runtime.sizing import TASK_BYTES_SETTING, spread_by
from dockledger.runtime.workspace import materialize
from dockledger.sources.stores import AppendTable, MergeTable
from dockledger.sources.tables import InputTables
from tests.support.faults import get_parquet_mtimes
from tests.support.tables import (
    LARGE_DATA_SETTINGS,
    assert_matches_reference_sql,
    assert_rows_equal,
    create_df,
    collect_rows,
    settings,
)

# Exceeds both the session's shuffle partition count and its number of file splits.
TARGET_TASK_COUNT = 24

ADVISORY_PARTITION_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
UNITS_SCHEMA = "item bigint, units bigint, month string"


def get_input_bytes(df: DataFrame) -> int:
    return sum(
        Path(uri.removeprefix("file://")).stat().st_size for uri in df.inputFiles()
    )


def task_size_settings(df: DataFrame) -> dict[str, str]:
    """Return the config that splits the file-backed `df` into `TARGET_TASK_COUNT` tasks."""
    return {TASK_BYTES_SETTING: str(get_input_bytes(df) // TARGET_TASK_COUNT)}


def count_rows_per_partition(df: DataFrame) -> list[int]:
    return [
        row_count for _, row_count in df.groupBy(spark_partition_id()).count().collect()
    ]


def count_rows_per_file(directory: Path) -> list[int]:
    """Return the row count of each Parquet file. A task writes one file per month in its data."""
    return [pq.read_metadata(path).num_rows for path in get_parquet_mtimes(directory)]


def create_single_month_df(spark: SparkSession, n_items: int) -> DataFrame:
    items_df = spark.range(0, n_items, numPartitions=TARGET_TASK_COUNT)
    return items_df.selectExpr(
        "id AS item", "pmod(xxhash64(id), 99) AS units", "'2024-01' AS month"
    )


def next_job_id(spark: SparkSession) -> int:
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    spark.range(0, 1, numPartitions=1).collect()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return sc.statusTracker().getJobIdsForGroup(job_group)[0]


@contextmanager
def a_task_per_share(spark: SparkSession, data_dir: str) -> Iterator[None]:
    """Assert that the block runs a stage with at least `TARGET_TASK_COUNT` tasks.

    Within the block, the task size is set to split the shipments into that many partitions.
    """
    shipments_df = spark.read.parquet(f"{data_dir}/shipments.parquet")
    tracker = spark.sparkContext.statusTracker()
    first_job_id = next_job_id(spark)
    with settings(spark, task_size_settings(shipments_df)):
        yield
    jobs = map(tracker.getJobInfo, range(first_job_id, next_job_id(spark)))
    stages = [
        tracker.getStageInfo(stage_id)
        for job in jobs
        if job
        for stage_id in job.stageIds
    ]
    assert (
        max(stage.numCompletedTasks for stage in stages if stage) >= TARGET_TASK_COUNT
    )


def test_task_count_scales_with_input_unless_size_is_small_or_unknown(spark):
    df = materialize(spark.range(0, 6_000, numPartitions=1))
    unknown_size_df = spark.createDataFrame(
        [(1, "a"), (2, "b")], "id long, note string"
    )
    assert count_rows_per_partition(spread_by(df, "id")) == [6_000]
    with settings(spark, task_size_settings(df)):
        assert count_rows_per_partition(spread_by(unknown_size_df, "id")) == [2]
        for input_df in (df, df.union(df.select(col("id") + 6_000))):
            assert (
                max(count_rows_per_partition(spread_by(input_df, "id")))
                < 1.5 * 6_000 / TARGET_TASK_COUNT
            )


def test_backfill_recomputes_features_in_small_tasks(spark):
    daily_df = spark.range(0, 24_000, numPartitions=1).selectExpr(
        "id % 2400 AS supplier_id",
        "date'2024-01-01' + int(id / 2400) AS date",
        *[f"pmod(xxhash64(id), 99) AS {name}" for name in DAILY_TOTAL_COLUMNS],
    )
    stored_df = materialize(daily_df)
    batch_df = materialize(daily_df.filter("date = '2024-01-04'"))
    expected = collect_rows(recompute_affected_features(stored_df, batch_df))
    with settings(spark, LARGE_DATA_SETTINGS | task_size_settings(stored_df)):
        recomputed_df = recompute_affected_features(stored_df, batch_df)
        for df in (_select_days_for_recompute(batch_df, stored_df), recomputed_df):
            assert max(count_rows_per_partition(df)) < 1.5 * 24_000 / TARGET_TASK_COUNT
        assert_rows_equal(recomputed_df, expected)


def test_large_supplier_table_is_partitioned_instead_of_broadcast(
    spark, messy_dir, capsys
):
    tables = InputTables(spark, messy_dir)
    broadcast_conf = {
        "spark.sql.autoBroadcastJoinThreshold": str(
            2 * get_input_bytes(tables.suppliers)
        )
    }
    events_df = build_activity_events(tables.orders, tables.shipments)
    expected = collect_rows(aggregate_daily_totals(events_df, tables.suppliers))
    with settings(spark, broadcast_conf | task_size_settings(tables.shipments)):
        totals_df = aggregate_daily_totals(events_df, tables.suppliers)
        assert_rows_equal(totals_df, expected)
        assert totals_df.rdd.getNumPartitions() >= TARGET_TASK_COUNT
        totals_df.explain()
    assert "BroadcastExchange" not in capsys.readouterr().out


def test_large_month_partition_is_written_in_small_tasks(spark, tmp_path):
    batch_df = create_single_month_df(spark, 24_000)
    merge_table = MergeTable(
        spark, str(tmp_path / "merged"), UNITS_SCHEMA, ["item", "month"], "month"
    )
    append_table = AppendTable(
        spark, str(tmp_path / "appended"), UNITS_SCHEMA, ["month"]
    )
    with settings(spark, task_size_settings(materialize(batch_df))):
        merge_table.upsert("first", batch_df)
        append_table.append("first", batch_df)
    assert max(count_rows_per_file(tmp_path)) < 1.5 * 24_000 / TARGET_TASK_COUNT
    for table in (merge_table, append_table):
        assert_rows_equal(
            table.read().select(*batch_df.columns), collect_rows(batch_df)
        )


def test_incremental_write_task_count_scales_with_batch_size(spark, tmp_path):
    batch_df = create_single_month_df(spark, 24_000)
    table = MergeTable(spark, str(tmp_path), UNITS_SCHEMA, ["item", "month"], "month")
    table.upsert("first", batch_df)
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(TARGET_TASK_COUNT),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
    }
    with settings(spark, shuffle_conf | task_size_settings(materialize(batch_df))):
        table.add_totals("backlog", batch_df, lambda totals_df: totals_df)
        table.add_totals(
            "trickle", batch_df.filter("item < 10"), lambda totals_df: totals_df
        )
    assert (
        max(count_rows_per_file(tmp_path / "part=1")) < 1.5 * 24_000 / TARGET_TASK_COUNT
    )
    assert count_rows_per_file(tmp_path / "part=2") == [10]
    expected_df = batch_df.withColumn("units", expr("units * if(item < 10, 3, 2)"))
    assert_rows_equal(table.read(), collect_rows(expected_df))


@pytest.mark.parametrize("chosen", [{}, {ADVISORY_PARTITION_SIZE_SETTING: "1g"}])
def test_write_restores_session_config_even_on_failure(spark, tmp_path, chosen):
    batch_df = create_single_month_df(spark, 10)
    table = AppendTable(spark, str(tmp_path), UNITS_SCHEMA, ["month"])
    with settings(spark, chosen):
        original_conf = spark.conf.getAll
        table.append("whole", batch_df)
        assert spark.conf.getAll == original_conf
        with pytest.raises(Exception, match="on purpose"):
            table.append(
                "broken", batch_df.filter("assert_true(item < 5, 'on purpose') IS NULL")
            )
        assert spark.conf.getAll == original_conf


def test_write_respects_smaller_advisory_partition_size(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), UNITS_SCHEMA, ["month"])
    with settings(spark, {ADVISORY_PARTITION_SIZE_SETTING: "4k"}):
        table.append("first", create_single_month_df(spark, 24_000))
    assert max(count_rows_per_file(tmp_path)) < 1.5 * 24_000 / TARGET_TASK_COUNT


def test_latest_supplier_days_are_selected_without_sorting(spark, messy_dir, capsys):
    features_df = materialize(build_features(InputTables(spark, messy_dir)))
    sorted_rows = sorted(features_df.collect(), key=lambda row: row.date)
    latest_df = get_latest_supplier_days(features_df)
    assert_rows_equal(
        latest_df, {row.supplier_id: tuple(row) for row in sorted_rows}.values()
    )
    latest_df.explain()
    assert "Sort" not in capsys.readouterr().out


def test_skewed_key_duplicates_are_counted_exactly_in_small_tasks(spark):
    nan = float("nan")
    edge_case_rows = [(1, score) for score in (0.0, -0.0, nan, -nan, None, None)]
    skewed_rows = [(0, float(i % 2_000)) for i in range(3_000)]
    duplicates = [(key, 1.0) for key in range(2, 2_402)] * 2
    null_key_rows = [(None, 1.0)] * 2
    df = materialize(
        create_df(
            spark,
            edge_case_rows + skewed_rows + duplicates + null_key_rows,
            "id long, score double",
        )
    )
    with settings(spark, task_size_settings(df)):
        duplicate_keys_df = find_duplicate_keys(df, ["id"], ["id", "score"])
        assert (
            max(count_rows_per_partition(duplicate_keys_df))
            < 1.5 * 2_400 / TARGET_TASK_COUNT
        )
        expected_duplicates = [(str(key), 2, 1) for key in range(2, 2_402)]
        assert_rows_equal(
            duplicate_keys_df, [("0", 3_000, 2_000), ("1", 6, 3), *expected_duplicates]
        )


def test_boosted_trees_train_on_all_rows_with_bounded_task_size(spark):
    feature_exprs = [f"double(id % 7) AS {name}" for name in MODEL_INPUTS]
    train_df = spark.range(0, 600_000, numPartitions=1).selectExpr(
        *feature_exprs, "int(id % 2) AS label"
    )
    with mock.patch.object(Pipeline, "fit") as mock_fit:
        fit_boosted(train_df)
    assert count_rows_per_partition(*mock_fit.call_args.args) == [200_000] * 3


@pytest.mark.parametrize(
    "name",
    [
        "incremental_feature_store",
        "dq_repeated_keys",
        "stream_daily_activity",
        "reconcile_totals",
        "build_feature_store",
    ],
)
def test_job_matches_reference_sql_with_many_small_tasks(spark, messy_dir, name):
    with a_task_per_share(spark, messy_dir):
        assert_matches_reference_sql(JOBS[name](spark, messy_dir), messy_dir, name)


@pytest.mark.parametrize(
    "name",
    [
        "stream_supplier_risk",
        "late_model_coefficients",
        "score_supplier_risk",
        "train_late_model",
        "approx_feature_quantiles",
        "late_model_backtest",
        "late_model_calibration",
        "late_model_metrics",
        "late_model_tuning",
        "supplier_late_models",
    ],
)
def test_model_job_builds_features_in_many_small_tasks(spark, messy_dir, name):
    with a_task_per_share(spark, messy_dir):
        assert JOBS[name](spark, messy_dir).collect()

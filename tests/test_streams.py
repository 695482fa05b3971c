"""Test that streaming jobs match batch results despite out-of-order data, failures and restarts."""

import os
import random
import shutil
import threading
import time
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import numpy as np
import pytest

from dockledger.errors import DockledgerError
from dockledger.operators.features import ROLLING_MEANS
from dockledger.plans import risk
from dockledger.runtime import files
from dockledger.sources.stores import AppendTable, MergeTable
from dockledger.streaming import jobs
from dockledger.streaming.runner import Pace
from tests.support import messy, models
from tests.support.faults import stopped_at
from tests.support.tables import (
    assert_matches_reference_sql,
    assert_rows_equal,
    run_reference_sql,
    write_tables,
)

LOAD_TIMESTAMP = datetime(2025, 1, 1)


def run_incrementally_with_failures(spark, job, data_path, out_dir):
    """Run the job on the messy tables in three shuffled batches.

    Inject one failure during a write and another just after a write.
    """
    tables = messy.generate_tables(seed=7)
    static_tables = ["suppliers", "contracts"]
    if job is jobs.stream_on_time_rate:
        static_tables.append("purchase_orders")
    data_dir = write_tables(
        data_path, **{name: tables.pop(name) for name in static_tables}
    )
    for rows in tables.values():
        random.Random(4).shuffle(rows)
    if job is jobs.stream_order_intake:
        failure_points = [(AppendTable, "append", False), (AppendTable, "append", True)]
    else:
        failure_points = [(files, "write_text", False), (MergeTable, "upsert", True)]
    for batch_no in range(3):
        batch = {name: rows[batch_no::3] for name, rows in tables.items()}
        write_tables(data_path, f"more-{batch_no}", **batch)
        if batch_no:
            with stopped_at(*failure_points[batch_no - 1]):
                job(spark, data_dir, out_dir)
        result_df = job(spark, data_dir, out_dir)
    return result_df


@pytest.mark.parametrize(
    "job",
    [
        jobs.stream_order_intake,
        jobs.stream_on_time_rate,
        jobs.stream_spend_leakage,
        jobs.stream_daily_activity,
        jobs.stream_contract_overruns,
        jobs.stream_order_shipment_match,
        jobs.stream_inventory_position,
        jobs.stream_late_delivery_bursts,
    ],
)
def test_batches_are_processed_exactly_once_across_failures(
    spark, messy_dir, tmp_path, job
):
    result_df = run_incrementally_with_failures(
        spark, job, tmp_path / "data", tmp_path / "out"
    )
    assert_matches_reference_sql(result_df, messy_dir, job.__name__)


def assert_risk_of_latest_days(actual_df, data_dir):
    examples = run_reference_sql(data_dir, "labelled_features").to_pandas()
    latest = (
        examples.sort_values(["supplier_id", "date"]).groupby("supplier_id").tail(1)
    )
    columns = ["supplier_id", "date", *ROLLING_MEANS]
    assert_rows_equal(
        actual_df.select(*columns), latest[columns].itertuples(index=False, name=None)
    )
    scores = actual_df.toArrow().to_pandas().sort_values("supplier_id")
    expected = models.predict_probabilities(
        models.fit_reference_weights(examples[examples.split == "train"]), latest
    )
    assert np.abs(scores.probability - expected).max() < 1e-3
    assert (scores.prediction == (scores.probability >= 0.5)).all()


def test_risk_stream_trains_model_if_missing(spark, sample_dir):
    assert_risk_of_latest_days(jobs.stream_supplier_risk(spark, sample_dir), sample_dir)


def test_risk_stream_scores_batches_with_saved_model(spark, messy_dir, tmp_path):
    out_dir = tmp_path / "out"
    risk.train_late_model(spark, messy_dir, out_dir)
    model_mtime = Path(risk.model_path(out_dir)).stat().st_mtime_ns
    actual_df = run_incrementally_with_failures(
        spark, jobs.stream_supplier_risk, tmp_path / "data", out_dir
    )
    assert_risk_of_latest_days(actual_df, messy_dir)
    assert Path(risk.model_path(out_dir)).stat().st_mtime_ns == model_mtime


def test_accepted_and_quarantined_orders_are_stored_separately(
    spark, messy_dir, tmp_path
):
    intake_df = jobs.stream_order_intake(spark, messy_dir, tmp_path)
    outcomes = [row.outcome for row in intake_df.collect()]

    def read_reasons(destination):
        partition_dir = (
            tmp_path / "stream_order_intake" / "orders" / f"destination={destination}"
        )
        return spark.read.parquet(str(partition_dir)).select("reason")

    assert_rows_equal(read_reasons("curated"), [(None,)] * outcomes.count("accepted"))
    assert_rows_equal(
        read_reasons("quarantine"),
        [(outcome,) for outcome in outcomes if outcome != "accepted"],
    )


def test_file_with_old_mtime_is_ingested(spark, tmp_path):
    def ingest_sku(sku):
        inventory_row = (date(2024, 1, 1), sku, 1, 0, LOAD_TIMESTAMP)
        data_dir = write_tables(tmp_path / "data", sku, inventory=[inventory_row])
        if sku == "restored":
            os.utime(f"{data_dir}/inventory.parquet/{sku}.parquet", (1e9, 1e9))
        return jobs.stream_inventory_position(spark, data_dir, tmp_path / "out").select(
            "sku"
        )

    ingest_sku("fresh")
    assert_rows_equal(ingest_sku("restored"), [("fresh",), ("restored",)])


def test_table_rejects_stream_after_checkpoint_reset(spark, messy_dir, tmp_path):
    jobs.stream_inventory_position(spark, messy_dir, tmp_path / "out")
    ignore_checkpoint = shutil.ignore_patterns("checkpoint")
    shutil.copytree(tmp_path / "out", tmp_path / "reset", ignore=ignore_checkpoint)
    with pytest.raises(DockledgerError, match="was reset"):
        jobs.stream_inventory_position(spark, messy_dir, tmp_path / "reset")


def test_credit_clears_overrun_alert(spark, tmp_path):
    def ingest_order(part_name, quantity):
        order = (1, 1, date(2024, 1, 1), quantity, Decimal(10), 5, LOAD_TIMESTAMP)
        data_dir = write_tables(tmp_path / "data", part_name, purchase_orders=[order])
        return jobs.stream_contract_overruns(spark, data_dir, tmp_path / "out")

    write_tables(
        tmp_path / "data",
        contracts=[(5, 1, None, None, Decimal(100), "USD", LOAD_TIMESTAMP)],
    )
    assert_rows_equal(ingest_order("order", 11), [(5, 100.0, 110.0, 10.0, 1)])
    assert_rows_equal(ingest_order("credit", -1), [])


def test_late_arriving_record_merges_two_bursts(spark, tmp_path):
    def make_late_shipments(*days):
        return [
            ("note", 1, 1, date(2024, 1, 1), date(2024, 1, day), 1, 0, LOAD_TIMESTAMP)
            for day in days
        ]

    supplier = (1, "Alder", "US", 2, 0.9, LOAD_TIMESTAMP)
    write_tables(
        tmp_path, suppliers=[supplier], shipments=make_late_shipments(10, 16, 20)
    )
    write_tables(tmp_path, "late", shipments=make_late_shipments(13))
    bursts_df = jobs.stream_late_delivery_bursts(
        spark, str(tmp_path), pace=Pace(max_files=1)
    )
    assert_rows_equal(bursts_df, [(1, date(2024, 1, 10), date(2024, 1, 16), 3, 13)])


def test_interval_trigger_ingests_new_files_until_stopped(spark, tmp_path):
    def write_inventory_and_wait(batch_id, on_hand):
        inventory_row = (date(2024, 1, 1 + batch_id), "A-1", on_hand, 0, LOAD_TIMESTAMP)
        write_tables(
            tmp_path / "outbox", f"count-{batch_id}", inventory=[inventory_row]
        )
        relative_path = f"inventory.parquet/count-{batch_id}.parquet"
        (tmp_path / "data" / relative_path).hardlink_to(
            tmp_path / "outbox" / relative_path
        )
        deadline = time.monotonic() + 120
        while not list((tmp_path / "out").glob(f"*/loads/batch-{batch_id}")):
            assert time.monotonic() < deadline
            time.sleep(0.1)

    (tmp_path / "data" / "inventory.parquet").mkdir(parents=True)
    job_args = spark, str(tmp_path / "data"), tmp_path / "out"
    trigger = Pace(interval="1 second")
    stream_thread = threading.Thread(
        target=jobs.stream_inventory_position, args=(*job_args, trigger)
    )
    stream_thread.start()
    try:
        write_inventory_and_wait(0, on_hand=5)
        write_inventory_and_wait(1, on_hand=0)
    finally:
        for stream in spark.streams.active:
            stream.stop()
        stream_thread.join()
    assert_rows_equal(
        jobs.stream_inventory_position(*job_args),
        [("A-1", date(2024, 1, 2), 0, 0, True)],
    )

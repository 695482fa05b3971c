"""Test that the scalable operators return exact results and distribute work across partitions."""

import random
import re
import statistics
from datetime import date
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, lead, row_number

from dockledger.errors import DockledgerError
from dockledger.ml.splits import exact_median
from dockledger.operators import components
from dockledger.operators.ordering import SLICE_COLUMN, SlicedWindow, with_shared_rank
from dockledger.operators.relational import join_lookup
from dockledger.operators.timelines import join_timeline, build_term_timeline
from dockledger.plans import deliveries, features, kpis
from dockledger.runtime.workspace import materialize, get_shared_folder, working_tables
from dockledger.sources.tables import InputTables
from tests.support.tables import (
    LARGE_DATA_SETTINGS,
    assert_rows_equal,
    create_df,
    collect_rows,
    settings,
)

LOW_SKEW_THRESHOLD_SETTINGS = LARGE_DATA_SETTINGS | {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def hot_facts(spark):
    """Return a skewed fact table in which a third of the rows have key 0."""
    return spark.range(0, 30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key",
        "date'2024-01-01' + int(id % 300) AS day",
        "xxhash64(id) AS payload",
    )


def test_join_with_aggregate_splits_skewed_partition(spark, hot_facts, plan_of):
    with settings(spark, LOW_SKEW_THRESHOLD_SETTINGS):
        joined_df = join_lookup(
            hot_facts, hot_facts.groupBy("key").count(), "key", "left"
        )
        assert len(joined_df.collect()) == 30_000
        assert "skew=true" in plan_of(joined_df)


def test_timeline_join_splits_skewed_partition(spark, hot_facts, plan_of):
    terms_df = hot_facts.selectExpr("key", "day AS start_date", "day + 5 AS end_date")
    with settings(spark, LOW_SKEW_THRESHOLD_SETTINGS):
        joined_df = join_timeline(
            hot_facts, build_term_timeline(terms_df, ["key"]), "key", "day"
        )
        rows = joined_df.collect()
        assert "skew=true" in plan_of(joined_df)
    assert len(rows) == 30_000
    hot_key_day_rows = [
        row for row in rows if (row.key, row.day) == (0, date(2024, 1, 31))
    ]
    assert {(row.covering, row.terms) for row in hot_key_day_rows} == {(200, 10_000)}


def test_timeline_above_broadcast_threshold_is_shuffled(spark, hot_facts, plan_of):
    terms_df = materialize(
        hot_facts.selectExpr("key", "day AS start_date", "day + 5 AS end_date")
    )
    size_bytes = sum(
        Path(uri.removeprefix("file://")).stat().st_size
        for uri in terms_df.inputFiles()
    )
    results = []
    for threshold, expect_broadcast in (
        (2 * size_bytes, False),
        (100 * size_bytes, True),
    ):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": str(threshold)}):
            joined_df = join_timeline(
                hot_facts, build_term_timeline(terms_df, ["key"]), "key", "day", "left"
            )
            results.append(joined_df.collect())
            assert ("BroadcastExchange" in plan_of(joined_df)) == expect_broadcast
    assert_rows_equal(*results)
    with settings(spark, LOW_SKEW_THRESHOLD_SETTINGS):
        joined_df = join_timeline(
            hot_facts, build_term_timeline(terms_df, ["key"]), "key", "day", "left"
        )
        assert len(joined_df.collect()) == 30_000
        assert "skew=true" in plan_of(joined_df)


def test_sliced_window_matches_native_window_and_splits_large_group(spark):
    rng = random.Random(5)
    teams = ["big", "big", "big", None, "small"]
    notes = [None, "a", "b"]
    rows = [
        (rng.choice(teams), position, rng.randint(-9, 9), rng.choice(notes))
        for position in range(400)
    ]
    df = create_df(spark, rows, "team string, position int, amount int, note string")
    sliced_window = SlicedWindow(["team"], [-col("position")])
    team_window = Window.partitionBy("team")
    ordered_window = team_window.orderBy(desc("position"))
    with settings(spark, LARGE_DATA_SETTINGS):
        sliced_df = sliced_window.slice(df)
        actual_df = sliced_window.evaluate(
            sliced_df,
            number=sliced_window.row_number(),
            so_far=sliced_window.running_total("amount"),
            whole=sliced_window.group_total("amount"),
            before=sliced_window.previous("note"),
            after=sliced_window.next("note"),
        )
    expected_df = df.select(
        "*",
        row_number().over(ordered_window),
        F.sum("amount").over(ordered_window),
        F.sum("amount").over(team_window),
        lag("note").over(ordered_window),
        lead("note").over(ordered_window),
    )
    assert_rows_equal(actual_df.drop(SLICE_COLUMN), collect_rows(expected_df))
    assert (
        max(size for _, size in sliced_df.groupBy(SLICE_COLUMN).count().collect()) < 100
    )


def test_ranks_and_medians_with_ties_that_span_slices(spark):
    values = [0.0] * 90 + [float(i % 37) for i in range(110)]
    df = create_df(spark, enumerate(values), "id int, value double")
    with settings(spark, LARGE_DATA_SETTINGS):
        ranked_df = with_shared_rank(df, "value", "id", "rank").select("id", "rank")
        expected_ranks = [
            1 + sum(other > value for other in values) for value in values
        ]
        assert_rows_equal(ranked_df, enumerate(expected_ranks))
        for size in (1, 186, 199, 200):
            subset_df = df.filter(col("id") < size)
            assert exact_median(subset_df, col("value")) == statistics.median(
                values[:size]
            )


@pytest.mark.parametrize("shuffled", [False, True])
def test_connected_components_converge_in_few_iterations_on_long_chain(spark, shuffled):
    chain = random.Random(6).sample(range(500), 500) if shuffled else list(range(500))
    star_edges = [(2000, leaf) for leaf in range(1000, 1100)]
    edges_df = create_df(
        spark, [*pairwise(chain), *star_edges, (7000, 7000)], "node long, parent long"
    )
    materialize_spy = mock.Mock(wraps=materialize)
    roots_df = components.find_connected_components(edges_df, materialize_spy)
    expected_chain = [(node, 0) for node in range(1, 500)]
    expected_star = [(node, 1000) for node in [*range(1001, 1100), 2000]]
    assert_rows_equal(roots_df, expected_chain + expected_star)
    assert 1 < materialize_spy.call_count <= 25


def test_supplier_filter_is_pushed_down_to_kpi_scans(spark, tiny_dir, plan_of):
    plan = plan_of(kpis.kpi_on_time_rate(spark, tiny_dir).filter("supplier_id = 1000"))
    assert plan.count("EqualTo(supplier_id,1000)") == 2
    assert not re.search(r"ReadSchema: .*(loaded_at|qty_|shipment_id)", plan)


def test_features_shuffle_facts_and_aggregates_once_each(spark, tiny_dir, plan_of):
    plan = plan_of(features.build_features(InputTables(spark, tiny_dir)))
    shuffles = re.findall(r"Arguments: hashpartitioning\((.*?)\)", plan)
    assert len([keys for keys in shuffles if "lead_time_days" not in keys]) == 2
    assert len(re.findall(r"\(\d+\) Window\b", plan)) == 1


def test_fulfilment_prunes_columns_and_preaggregates_before_shuffle(
    spark, messy_dir, plan_of
):
    plan = plan_of(deliveries.order_fulfilment(spark, messy_dir))
    assert re.search(r"hashpartitioning\(shipment_id#\d+, \d+\)", plan)
    assert "supplier_id" not in re.search(r"ReadSchema: struct<shipment_id.*", plan)[0]
    # Partial aggregation still reduces skewed shipment and order keys before the shuffle.
    assert (
        "partial_max(struct(loaded_at" in plan and "partial_sum(qty_delivered" in plan
    )


def session_stub(master, checkpoint_dir=None):
    context = mock.Mock(master=master, **{"getCheckpointDir.return_value": None})
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_workspace_requires_shared_dir_except_in_local_mode():
    assert get_shared_folder(session_stub("yarn", "hdfs:///shared")) == "hdfs:///shared"
    with pytest.raises(DockledgerError, match="spark.checkpoint.dir"):
        get_shared_folder(session_stub("yarn"))
    local_session = session_stub("local[2]")
    assert Path(get_shared_folder(local_session)).is_dir()
    local_session.sparkContext.setCheckpointDir.assert_not_called()


def test_working_tables_are_deleted_on_exit_and_results_are_retained(spark):
    with working_tables(spark) as materialize_temp:
        temp_df = materialize_temp(spark.range(3))
        paths = [Path(uri.removeprefix("file://")) for uri in temp_df.inputFiles()]
        assert paths and all(path.exists() for path in paths)
        result_df = materialize(temp_df)
    assert not any(path.exists() for path in paths)
    assert_rows_equal(result_df, [(0,), (1,), (2,)])

"""Test that approximate results match exact results within their stated error bounds."""

import numpy as np
import pytest

from dockledger.ml.scoring import MODEL_INPUTS
from dockledger.plans import deliveries, risk
from tests.support.tables import (
    assert_rows_equal,
    run_reference_sql,
    query,
    collect_rows,
    write_tables,
)

parametrize_datasets = pytest.mark.parametrize(
    "tables", ["sample_dir", "messy_dir", "many_ids_dir", "empty_dir"]
)


@pytest.fixture(scope="module")
def many_ids_dir(spark, tmp_path_factory):
    """Shipments whose monthly ID cardinality far exceeds the sketch capacity.

    Fifteen suppliers each account for 0.1% to 1.5% of the rows.
    """
    data_dir = write_tables(tmp_path_factory.mktemp("many_ids"))
    spark.range(0, 200_000, numPartitions=8).selectExpr(
        "id div 3 AS order_id",
        "if(id % 1000 < 120, -floor((sqrt(8 * (id % 1000) + 1) + 1) / 2), id) AS supplier_id",
        "date'2024-12-01' + int(id % 61) AS shipped_date",
        "shipped_date AS delivered_date",
    ).write.parquet(f"{data_dir}/shipments.parquet", mode="append")
    return data_dir


@parametrize_datasets
def test_distinct_counts_are_within_error_bounds(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_counts = query(
        data_dir,
        """SELECT period, count(*), count(DISTINCT order_id), count(DISTINCT supplier_id)
           FROM (SELECT *, unnest([day[:7], day[:4], 'All']) AS period
                 FROM (SELECT *, delivered_date::VARCHAR AS day FROM shipments WHERE day NOT NULL))
           GROUP BY 1 ORDER BY 1""",
    )
    assert sorted(
        collect_rows(deliveries.approx_distinct_activity(spark, data_dir))
    ) == [
        (
            period,
            row_count,
            *(pytest.approx(count, rel=0.05, abs=2) for count in distinct_counts),
        )
        for period, row_count, *distinct_counts in collect_rows(exact_counts)
    ]


@parametrize_datasets
def test_supplier_heavy_hitters_are_within_error_bounds(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_counts = query(
        data_dir,
        """SELECT strftime(shipped_date, '%Y-%m') AS month, supplier_id, count(*),
                  (sum(count(*)) OVER (PARTITION BY month))::BIGINT
           FROM shipments WHERE supplier_id NOT NULL AND shipped_date NOT NULL GROUP BY 1, 2""",
    )
    heavy_hitters_df = deliveries.approx_heavy_suppliers(spark, data_dir)
    actual = {row[:2]: row[2:] for row in collect_rows(heavy_hitters_df)}
    for month, supplier_id, row_count, month_total in collect_rows(exact_counts):
        if estimate := actual.pop((month, supplier_id), None):
            assert row_count >= 0.005 * month_total
            assert estimate == (
                pytest.approx(row_count, abs=0.001 * month_total),
                month_total,
            )
        else:
            assert row_count < 0.01 * month_total
    assert not actual


@pytest.mark.parametrize("tables", ["sample_dir", "messy_dir"])
def test_feature_quantiles_are_within_error_bounds(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    examples = run_reference_sql(data_dir, "labelled_features").to_pandas()
    actual = collect_rows(risk.approx_feature_quantiles(spark, data_dir))

    assert len({row[:3] for row in actual}) == len(actual) == 2 * len(MODEL_INPUTS) * 5
    for split, feature, percentile, row_count, value in actual:
        values = examples.loc[examples.split == split, feature].to_numpy()
        assert row_count == len(values)
        assert np.abs(values - value).min() < 1e-9
        assert (values < value - 1e-9).mean() <= percentile / 100 + 0.001
        assert (values <= value + 1e-9).mean() >= percentile / 100 - 0.001


def test_feature_quantiles_are_empty_for_empty_input(spark, empty_dir):
    assert_rows_equal(risk.approx_feature_quantiles(spark, empty_dir), [])

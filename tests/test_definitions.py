"""Check that every job with a reference SQL query returns the same result as that query."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from dockledger import definitions
from dockledger.catalog import JOBS
from tests.support.tables import (
    LARGE_DATA_SETTINGS,
    assert_matches_reference_sql,
    settings,
)

JOBS_WITH_REFERENCE_SQL = sorted(set(JOBS) & set(definitions.names()))
SETTINGS_BY_DATASET = {
    "sample_dir": {},
    "messy_dir": LARGE_DATA_SETTINGS,
    "empty_dir": {},
}


@pytest.fixture(scope="module", params=SETTINGS_BY_DATASET)
def comparisons(request, spark) -> dict[str, Future]:
    """Return a comparison future per selected job on one dataset. Jobs are small, so run concurrently."""
    data_dir = request.getfixturevalue(request.param)
    selected_tests = {item.name for item in request.session.items}

    def compare_to_reference(name):
        assert_matches_reference_sql(JOBS[name](spark, data_dir), data_dir, name)

    with settings(spark, SETTINGS_BY_DATASET[request.param]), ThreadPoolExecutor(
        6
    ) as pool:
        return {
            name: pool.submit(compare_to_reference, name)
            for name in JOBS_WITH_REFERENCE_SQL
            if f"test_job[{request.param}-{name}]" in selected_tests
        }


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job(comparisons, name):
    comparisons[name].result()

"""Every job with a reference SQL statement returns the same rows as that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lapsewatch.jobs import JOBS
from lapsewatch.statements import load_statement, list_statement_names
from tests.support import LARGE_DATA_CONF, assert_matches_sql, sql_settings


@pytest.fixture(scope="module", params=["tiny_dir", "awkward_dir", "empty_dir"])
def comparisons(spark, request):
    """Compare the selected jobs with their SQL concurrently on one dataset. Edge-case data is split across many tasks."""
    data_dir = request.getfixturevalue(request.param)
    selected_jobs = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }

    def assert_job_matches_sql(name):
        assert_matches_sql(JOBS[name](spark, data_dir), load_statement(name), data_dir)

    with sql_settings(
        spark, LARGE_DATA_CONF if request.param == "awkward_dir" else {}
    ), ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(assert_job_matches_sql, name)
            for name in sorted(selected_jobs, reverse=True)
        }


@pytest.mark.parametrize(
    "name", [name for name in list_statement_names() if name in JOBS]
)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()

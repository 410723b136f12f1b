"""Tests that each job with a reference SQL query returns the same rows as that query does in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from claimdesk.jobs import JOBS
from claimdesk.maintenance.dashboard import refresh_daily_dashboard
from claimdesk.operators.quality import QualityError
from claimdesk.plans.stations import build_stations_dim
from claimdesk.plans.time_dimension import build_time_dim
from claimdesk.statements import STATEMENTS
from tests.support.comparison import assert_same_rows, run_named_statement

JOBS_WITH_SQL = [job for job in JOBS if job.__name__ in STATEMENTS]

# For each input dataset, the jobs that must fail quality checks without publishing anything.
EXPECTED_FAILING_JOBS = {
    "small_sample": [],
    "awkward": [build_stations_dim],
    "empty": [build_stations_dim, build_time_dim, refresh_daily_dashboard],
}


@pytest.fixture(scope="module")
def runs(request, spark):
    """Submit the selected cases to a thread pool ahead of their tests, as jobs may run concurrently in one session."""

    def run_job(job, data_dir):
        return job(spark, data_dir).toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [(params["job"], params["data"]) for params in selected_params]
    pool = ThreadPoolExecutor(5)
    yield {
        (job, data): pool.submit(run_job, job, request.getfixturevalue(data))
        for job, data in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", EXPECTED_FAILING_JOBS)
@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_output_matches_reference_sql(request, runs, job, data):
    if job in EXPECTED_FAILING_JOBS[data]:
        assert isinstance(runs[job, data].exception(), QualityError)
        return
    expected = run_named_statement(job.__name__, request.getfixturevalue(data))
    assert expected.num_rows > 0 or data == "empty"
    assert_same_rows(runs[job, data].result(), expected)

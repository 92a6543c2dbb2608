"""Tests that each job's output matches its SQL definition, if it has one."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from ridemill.catalog import JOBS, REPORTS
from ridemill.definitions import get_job_sql
from tests.comparing import assert_matches_sql_definition

JOBS_WITH_SQL_DEFINITION = [job for job in JOBS if get_job_sql(job)]


@pytest.fixture(scope="module")
def started(spark, request) -> Iterator[dict[str, Future]]:
    """Run the selected tests' jobs concurrently, since each is too small to saturate the cores."""

    def run_job(job: Callable, data_dir: str) -> pa.Table:
        return job(spark, data_dir).toArrow()

    pool, futures = ThreadPoolExecutor(4), {}
    for item in request.session.items:
        if item.module is request.module:
            params = item.callspec.params
            data_dir = request.getfixturevalue(params["folder"])
            futures[item.name] = pool.submit(run_job, params["job"], data_dir)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(started, request) -> pa.Table:
    """Return the output of the current test's ``job`` for its ``folder`` dataset."""
    return started[request.node.name].result()


@pytest.mark.parametrize("folder", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("job", JOBS_WITH_SQL_DEFINITION)
def test_job_matches_sql_definition(result, request, job, folder):
    assert_matches_sql_definition(result, job, request.getfixturevalue(folder))


@pytest.mark.parametrize("folder", ["warehouse"])
@pytest.mark.parametrize(
    "job", [job for job in REPORTS if job in JOBS_WITH_SQL_DEFINITION]
)
def test_report_on_warehouse_matches_sql_definition_on_raw_data(
    result, awkward, job, folder
):
    assert_matches_sql_definition(result, job, awkward)


@pytest.mark.parametrize("folder", ["empty"])
@pytest.mark.parametrize(
    "job", [job for job in JOBS if job not in JOBS_WITH_SQL_DEFINITION]
)
def test_job_without_sql_definition_returns_no_rows_for_empty_input(
    result, job, folder
):
    assert result.num_rows == 0

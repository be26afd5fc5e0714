"""Compare every job that can be expressed in plain SQL against its reference query."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from afterbell.cli import discover_jobs
from afterbell.plans.plain_sql import list_sql_jobs
from tests.comparing import assert_matches_sql, to_sorted_rows
from tests.planning import plans_for_large_data

JOBS = discover_jobs()


def run_jobs_concurrently(spark, request, data_dir: str) -> dict[str, Future]:
    """Run the jobs for a fixture's selected tests concurrently, as a single job leaves cores idle."""
    selected_tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    with ThreadPoolExecutor(4) as pool:
        return {
            job: pool.submit(lambda name: JOBS[name](spark, data_dir).toArrow(), job)
            for job in (test.callspec.params["job"] for test in selected_tests)
        }


@pytest.fixture(scope="module")
def sample_runs(spark, request, sample_dir):
    return run_jobs_concurrently(spark, request, sample_dir)


@pytest.fixture(scope="module")
def unruly_runs(spark, request, unruly_dir):
    with plans_for_large_data(spark):
        return run_jobs_concurrently(spark, request, unruly_dir)


@pytest.fixture(scope="module")
def empty_runs(spark, request, empty_dir):
    return run_jobs_concurrently(spark, request, empty_dir)


@pytest.mark.parametrize("job", list_sql_jobs())
def test_job_matches_sql_on_sample_tables(sample_runs, sample_dir, job):
    assert_matches_sql(sample_runs[job].result(), job, sample_dir)


@pytest.mark.parametrize("job", list_sql_jobs())
def test_job_matches_sql_on_dirty_tables_with_large_data_plans(
    unruly_runs, unruly_dir, job
):
    assert_matches_sql(unruly_runs[job].result(), job, unruly_dir)


@pytest.mark.parametrize("job", JOBS)
def test_job_handles_empty_tables(empty_runs, empty_dir, job):
    result = empty_runs[job].result()
    if job in list_sql_jobs():
        assert_matches_sql(result, job, empty_dir)
    elif "row_count" in result.column_names:
        assert {
            name for name, row_count, *_ in to_sorted_rows(result) if row_count
        } <= {"volatility"}
    else:
        assert result.num_rows == 0

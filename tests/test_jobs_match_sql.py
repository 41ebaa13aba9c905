"""Tests that each job with a reference SQL query returns the same columns, types and rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import LARGE_DATA_CONF, assert_matches_sql
from tillhouse.jobs import expected_sql, find_jobs
from tillhouse.session import overridden

JOBS = {name: job for name, job in find_jobs().items() if expected_sql(job)}


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, odd_dir, empty_dir):
    """Yield a future for each selected test's comparison.

    Comparisons run concurrently because a single one would leave most cores idle.
    """
    scenarios = {
        "sample": (sample_dir, {}),
        "odd": (odd_dir, LARGE_DATA_CONF),
        "empty": (empty_dir, {}),
    }

    def compare(job, tables):
        session, (input_dir, conf) = spark.newSession(), scenarios[tables]
        with overridden(session, conf):
            assert_matches_sql(job, session, input_dir)

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {
            item: pool.submit(compare, **item.callspec.params)
            for item in selected_tests
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", JOBS.values(), ids=JOBS)
@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_job_matches_reference_sql(request, comparisons, job, tables):
    comparisons[request.node].result()

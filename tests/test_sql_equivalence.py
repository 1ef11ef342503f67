"""Test that each job with a SQL equivalent matches it on sample, edge-case and empty tables."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.support import NO_COALESCE_CONF, assert_matches_sql, settings
from tillbook.jobs import Job, get_all_jobs
from tillbook.sql import get_equivalent_sql

JOBS = [job for job in get_all_jobs().values() if get_equivalent_sql(job)]


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir", "empty_dir"])
def comparisons(request, spark) -> Iterator[dict[Job, Future]]:
    """Run the selected comparisons on one dataset concurrently, since each leaves cores idle."""
    data_dir = request.getfixturevalue(request.param)
    module_tests = (
        item for item in request.session.items if item.module is request.module
    )
    cases = (test.callspec.params for test in module_tests)
    selected_jobs = [
        case["job"] for case in cases if case["comparisons"] == request.param
    ]

    def compare_with_sql(job: Job) -> None:
        assert_matches_sql(job(spark, data_dir), job, data_dir)

    with (
        settings(spark, NO_COALESCE_CONF if request.param == "odd_dir" else {}),
        ThreadPoolExecutor(5) as pool,
    ):
        yield {job: pool.submit(compare_with_sql, job) for job in selected_jobs}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_equivalent_sql(comparisons, job):
    comparisons[job].result()

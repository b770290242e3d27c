"""Tests that every job with an exact result matches its reference SQL."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from moodtide.plans.registry import discover_jobs
from moodtide.plans.specifications import get_reference_sql
from tests.comparison import assert_same_table, run_reference_sql

JOBS_WITH_SPECIFICATIONS = {
    name: job for name, job in discover_jobs().items() if get_reference_sql(job)
}


@pytest.fixture(scope="module")
def comparisons(request, spark) -> Iterator[dict[str, Future]]:
    """Run the selected comparisons concurrently, since one small job leaves most cores idle."""

    def assert_matches_reference(job, input_dir):
        assert_same_table(
            job(spark.newSession(), input_dir), run_reference_sql(job, input_dir)
        )

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        item.name: pool.submit(
            assert_matches_reference,
            JOBS_WITH_SPECIFICATIONS[item.callspec.params["name"]],
            request.getfixturevalue(item.callspec.params["any_dir"]),
        )
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SPECIFICATIONS)
def test_job_matches_reference_sql(request, comparisons, any_dir, name):
    comparisons[request.node.name].result()

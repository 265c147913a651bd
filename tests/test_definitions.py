"""Check that every job with a reference SQL definition returns the same rows as that query."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from intentloop.cli import discover_jobs
from intentloop.definitions import has_definition
from intentloop.session import configured
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_same_rows,
    run_reference_sql,
    collect_rows,
)

JOBS_WITH_REFERENCE_SQL = {
    name: job for name, job in discover_jobs().items() if has_definition(name)
}


def run_selected_jobs(request, spark, source) -> dict[str, Future]:
    """Run the selected jobs and return futures of (rows, physical plan), keyed by job name.

    Jobs run concurrently because they spend most of their time waiting when inputs are small.
    """

    def run_job(name):
        result_df = JOBS_WITH_REFERENCE_SQL[name](spark, source)
        return (
            collect_rows(result_df),
            result_df._jdf.queryExecution().executedPlan().toString(),
        )

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    job_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_job, name) for name in job_names}


@pytest.fixture(scope="module")
def on_sample(request, spark, sample):
    return run_selected_jobs(request, spark, sample)


@pytest.fixture(scope="module")
def on_rough(request, spark, rough):
    with configured(spark, CLUSTER_LIKE_CONF):
        return run_selected_jobs(request, spark, rough)


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql_on_sample_data(on_sample, sample, name):
    rows, _ = on_sample[name].result()
    assert_same_rows(rows, run_reference_sql(sample, name))


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_large_data_plan_matches_reference_sql_on_dirty_data(on_rough, rough, name):
    rows, plan = on_rough[name].result()
    assert_same_rows(rows, run_reference_sql(rough, name))
    assert "Broadcast" not in plan
    assert "CartesianProduct" not in plan

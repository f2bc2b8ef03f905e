"""Compare each deterministic batch job with its reference SQL on sample, edge-case and empty data."""

from contextlib import ExitStack

import pytest

from riskloom.session import action_pool
from tests.statements import BATCH_SQL
from tests.support import (
    assert_tables_equal,
    run_sql,
    spark_options,
    force_large_table_paths,
)


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir, odd_dir):
    """Run the selected jobs concurrently. Edge-case data also uses large-table paths and a non-default time zone."""
    selected_jobs = {
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    }
    with ExitStack() as stack:
        if data_dir == odd_dir:
            stack.enter_context(force_large_table_paths(spark))
            stack.enter_context(
                spark_options(
                    spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}
                )
            )
        submit = stack.enter_context(action_pool(spark, at_once=4))
        yield {
            job: submit(lambda job: job(spark, data_dir).toArrow(), job)
            for job in BATCH_SQL
            if job in selected_jobs
        }


@pytest.mark.parametrize("job", BATCH_SQL)
def test_job_matches_reference_sql(job, data_dir, results):
    expected = run_sql(BATCH_SQL[job], data_dir)
    assert_tables_equal(results[job].result(), expected)

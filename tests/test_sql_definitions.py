"""Check that every job with an SQL definition exactly matches the result of running that SQL in DuckDB.

The sample dataset runs with the usual settings for small data. The messy dataset runs with cluster-like
settings, using shuffle joins and groups that span partitions.
"""

import re
from concurrent.futures import ThreadPoolExecutor
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from ledgerspark.jobs import discover_jobs
from ledgerspark.plans import sql_definition
from tests.comparing import assert_same_rows, query_duckdb

JOBS = discover_jobs()
JOBS_WITH_SQL_DEFINITION = [name for name, job in JOBS.items() if sql_definition(job)]
UNSCALABLE_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)


def with_plan_check(write_method):
    """Wrap a DataFrameWriter method to check the physical plan first, since most of a job's work runs in its writes."""

    def wrapper(writer, *args, **kwargs):
        assert not UNSCALABLE_OPERATOR_PATTERN.search(
            writer._df._jdf.queryExecution().sparkPlan().toString()
        )
        return write_method(writer, *args, **kwargs)

    return wrapper


@pytest.fixture(
    scope="module",
    params=[("spark", "sample_dir"), ("cluster_like", "messy_dir")],
    ids=["sample", "messy"],
)
def started(request):
    """Yield the input directory and a future per selected job. Jobs run concurrently because each mostly waits."""
    session, input_dir = map(request.getfixturevalue, request.param)
    selected_jobs = {
        item.callspec.params["job"]
        for item in request.session.items
        if "started" in item.fixturenames
    }

    def run_job(name):
        result = JOBS[name](session, input_dir)
        return (
            result.columns,
            result.collect(),
            result._jdf.queryExecution().executedPlan().toString(),
        )

    patched_methods = {
        name: with_plan_check(getattr(DataFrameWriter, name))
        for name in ("save", "parquet")
    }
    with patch.multiple(DataFrameWriter, **patched_methods), ThreadPoolExecutor(
        4
    ) as pool:
        yield input_dir, {
            name: pool.submit(run_job, name)
            for name in JOBS_WITH_SQL_DEFINITION
            if name in selected_jobs
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", JOBS_WITH_SQL_DEFINITION)
def test_job_matches_sql_definition(started, job):
    input_dir, futures = started
    expected_columns, expected = query_duckdb(input_dir, sql_definition(JOBS[job]))
    columns, actual, plan = futures[job].result()
    assert expected, "The books give this job nothing to do."
    assert columns == expected_columns
    assert_same_rows(actual, expected)
    assert not UNSCALABLE_OPERATOR_PATTERN.search(plan)

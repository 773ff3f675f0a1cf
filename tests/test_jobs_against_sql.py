"""Tests that every job with a reference SQL query returns exactly the same result as that query."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from gridtally import catalog
from gridtally.plans import sql
from tests.duck import assert_same_rows, run_reference_sql

JOBS = catalog.jobs()


@pytest.fixture(scope="module")
def started(request, spark):
    """Yield a future for each selected test case, keyed by test name.

    Jobs run concurrently in separate Spark sessions because a single small job leaves cores idle.
    """

    def run_job(name, data_dir):
        result_df = JOBS[name](spark.newSession(), data_dir)
        return result_df, result_df.toArrow()

    cases = {
        item.name: item.callspec.params
        for item in request.session.items
        if item.module is request.module
    }
    pool = ThreadPoolExecutor(4)
    yield {
        test_name: pool.submit(
            run_job, params["name"], request.getfixturevalue(params["inputs"])
        )
        for test_name, params in cases.items()
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("inputs", ["small_extract", "messy_extract"])
@pytest.mark.parametrize("name", sorted(JOBS.keys() & sql.names()))
def test_job_matches_reference_sql(request, started, capsys, name, inputs):
    result_df, actual = started[request.node.name].result()
    expected = run_reference_sql(name, request.getfixturevalue(inputs))
    assert result_df.columns == expected.column_names
    assert_same_rows(actual, expected)
    if inputs == "messy_extract":
        assert (
            expected.num_rows
        ), "the messy extract must give every job something to find"

    result_df.explain()
    assert not re.search("Cartesian|NestedLoop|EvalPython", capsys.readouterr().out)

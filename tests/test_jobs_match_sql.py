"""Tests that every job expressible in SQL matches its reference query on typical, edge-case and empty tables."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from comeback.cli import find_jobs
from tests.support import assert_same_table, run_sql


def collect_job_sql_pairs() -> dict[str, tuple]:
    """Pair each job with its reference query, the uppercase constant of the same name in the sibling ``_sql`` module."""
    pairs = {}
    for name, job in find_jobs().items():
        module_name = f"{job.__module__}_sql"
        if importlib.util.find_spec(module_name) and (
            sql := getattr(importlib.import_module(module_name), name.upper(), None)
        ):
            pairs[name] = job, sql
    return pairs


JOB_SQL_PAIRS = collect_job_sql_pairs()


def test_discovers_all_reference_queries():
    assert len(JOB_SQL_PAIRS) >= 59


@pytest.fixture(scope="module", params=["small_data", "awkward_data"])
def running_jobs(spark, request):
    """Run the selected jobs concurrently and yield the data directory and their futures, keyed by job name."""
    data_dir = request.getfixturevalue(request.param)
    selected_jobs = {
        test.callspec.params["name"]
        for test in request.session.items
        if "running_jobs" in test.fixturenames
    }

    def run_job(name: str):
        job, _ = JOB_SQL_PAIRS[name]
        return job(spark, data_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield data_dir, {
            name: pool.submit(run_job, name)
            for name in JOB_SQL_PAIRS
            if name in selected_jobs
        }


@pytest.mark.parametrize("name", JOB_SQL_PAIRS)
def test_job_matches_reference_sql(running_jobs, name):
    data_dir, futures = running_jobs
    _, sql = JOB_SQL_PAIRS[name]
    assert_same_table(futures[name].result(), run_sql(sql, data_dir))

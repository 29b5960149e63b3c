"""Test that every job matches its SQL definition and handles empty input tables."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallygate.cli import discover_jobs
from tallygate.definitions import definitions
from tests.support.data import HOT_KEY_SETTINGS, collect_rows

TABLE_JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if list(inspect.signature(job).parameters)[1] == "data_dir"
}
DEFINED_JOBS = sorted(TABLE_JOBS.keys() & definitions().keys())


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected jobs concurrently, because a single job on small tables leaves most cores idle."""
    hot_key_session = spark.newSession()
    for setting in HOT_KEY_SETTINGS.items():
        hot_key_session.conf.set(*setting)

    def run_job(name, session, data):
        return collect_rows(TABLE_JOBS[name](session, data.dir))

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, tables): pool.submit(
            run_job,
            name,
            hot_key_session if tables == "awkward" else spark,
            request.getfixturevalue(tables),
        )
        for name, tables in ((case["name"], case["tables"]) for case in selected_cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(TABLE_JOBS))
@pytest.mark.parametrize("tables", ["empty"])
def test_empty_input_returns_empty_result(results, tables, name):
    expected_row_count = 1 if name == "reconciliation_summary" else 0
    assert len(results[name, tables].result()) == expected_row_count

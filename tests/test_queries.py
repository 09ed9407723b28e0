"""Tests that each job matches its reference SQL on sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from lanelog.cli.reports import REPORTS
from tests.support import assert_matches_sql


def get_job_sql(job_name: str) -> str | None:
    """Return the SQL constant named after the job from its sibling `sql` module, if any."""
    module_name = REPORTS[job_name].__module__.replace(".queries", ".sql")
    return (
        getattr(import_module(module_name), job_name.upper(), None)
        if find_spec(module_name)
        else None
    )


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run all selected comparisons concurrently, since a single job leaves most cores idle."""

    def compare_with_sql(name: str, data_dir: str) -> None:
        assert_matches_sql(REPORTS[name](spark, data_dir), get_job_sql(name), data_dir)

    selected_cases = [
        (test.callspec.params["name"], test.callspec.params["folder"])
        for test in request.session.items
        if "comparisons" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (name, folder): pool.submit(
            compare_with_sql, name, request.getfixturevalue(folder)
        )
        for name, folder in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["sample_data", "awkward_data", "empty_data"])
@pytest.mark.parametrize("name", [name for name in REPORTS if get_job_sql(name)])
def test_job_matches_reference_sql(comparisons, name, folder):
    comparisons[name, folder].result()


@pytest.mark.parametrize("name", [name for name in REPORTS if not get_job_sql(name)])
def test_job_without_sql_returns_no_rows_for_empty_tables(spark, empty_data, name):
    assert REPORTS[name](spark, empty_data).collect() == []

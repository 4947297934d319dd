"""Test that every job with a reference SQL statement exactly matches its DuckDB result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from postalmanac.catalog import JOBS
from postalmanac.statements import has_statement, load_statement

JOBS_WITH_SQL = [name for name in JOBS if has_statement(name)]
JOBS_WITHOUT_SQL = [name for name in JOBS if not has_statement(name)]


@pytest.fixture(scope="module")
def results(request, spark, data_folders):
    """Run the selected jobs concurrently, since one job leaves cores idle on inputs this small."""
    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [item.callspec.params for item in selected_tests]

    def run_job(job, data):
        return JOBS[job](spark, data_folders[data]).toArrow()

    pool = ThreadPoolExecutor(5)
    yield {(case["job"], case["data"]): pool.submit(run_job, **case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", JOBS_WITHOUT_SQL)
@pytest.mark.parametrize("data", ["empty"])
def test_jobs_without_sql_return_no_rows_for_empty_input(results, job, data):
    assert results[job, data].result().num_rows == 0

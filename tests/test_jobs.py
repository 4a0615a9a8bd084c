"""Check that each job with reference SQL matches the SQL result on sample and dirty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from quayside.jobs import JOBS
from quayside.jobs.expected import has_expected_sql
from tests.support import assert_tables_equal, run_reference_sql


@pytest.fixture(scope="module")
def folders(sample_dir, dirty_dir):
    return {"sample": sample_dir, "dirty": dirty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected cases concurrently up front, as one small job leaves most cores idle."""

    def run_job(job, data):
        return JOBS[job](spark, folders[data]).toArrow()

    cases = [
        (item.callspec.params["job"], item.callspec.params["data"])
        for item in request.session.items
        if item.function is test_job_agrees_with_its_sql
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {case: pool.submit(run_job, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "dirty"])
@pytest.mark.parametrize("job", [name for name in JOBS if has_expected_sql(name)])
def test_job_agrees_with_its_sql(results, folders, job, data):
    assert_tables_equal(
        results[job, data].result(), run_reference_sql(folders[data], job)
    )


def test_scan_sorted_returns_rows_in_order(spark, dirty_dir):
    rows = JOBS["scan_sorted"](spark, dirty_dir).collect()
    sort_keys = [(row.target_table, row.position) for row in rows]
    assert sort_keys == sorted(sort_keys)

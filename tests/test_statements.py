"""Test that every job with a reference SQL statement returns exactly that statement's rows."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tallyworks.analytics import electorate, geography, parties, races
from tallyworks.marts import fact, reports, results, staging
from tallyworks.monitoring import batches, runs
from tallyworks.plans import corrections, loading, rebuild
from tallyworks.quality import checks, consistency, names, rows, sections
from tallyworks.statements import list_statement_names
from tallyworks.streaming import ingest, monitors
from tallyworks.streaming import results as live
from tests.compare import assert_matches_statement

MODULES = (
    *(staging, fact, results, reports),
    *(loading, rebuild, corrections),
    *(checks, consistency, rows, names, sections),
    *(runs, batches),
    *(races, geography, parties, electorate),
    *(ingest, monitors, live),
)
JOBS = {
    name: getattr(module, name)
    for module in MODULES
    for name in list_statement_names()
    if hasattr(module, name)
}


def test_every_statement_except_base_queries_has_a_job():
    base_queries = {"staged_rows", "counted_tallies", "voter_register"}
    assert set(list_statement_names()) - set(JOBS) == base_queries


def compare(spark: SparkSession, name: str, data: str) -> None:
    result_df = JOBS[name](spark, data)
    wall_clock_columns = [
        column for column in result_df.columns if column == "updated_at"
    ]
    if name == "audit_log_append":
        wall_clock_columns = ["execution_date", "start_time", "end_time"]
    assert_matches_statement(result_df, name, data, wall_clock_columns)


@pytest.fixture(scope="module")
def comparisons(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons concurrently, since one small job leaves most cores idle."""
    selected_cases = [
        (test.callspec.params["name"], test.callspec.params["folder"])
        for test in request.session.items
        if test.originalname == "test_job_matches_its_statement"
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, folder): pool.submit(
            compare, spark, name, request.getfixturevalue(folder)
        )
        for name, folder in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["small_data", "odd_data"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_its_statement(comparisons, name, folder):
    comparisons[name, folder].result()

"""Test that retrying partially completed tasks changes no results and leaves no extra output."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tallyworks.marts.fact import build_fact
from tallyworks.marts.staging import read_staged
from tallyworks.operators import ranking
from tallyworks.plans.loading import get_file_store, load_files
from tallyworks.sources import archives
from tallyworks.sources.csv_sources import StoreSource
from tallyworks.sources.task_io import map_files
from tallyworks.storage.warehouse import FACT
from tests import brute_force
from tests.compare import assert_matches_statement, assert_rows_equal


@pytest.fixture(autouse=True)
def quiet_failures(spark):
    spark.sparkContext.setLogLevel("OFF")
    yield
    spark.sparkContext.setLogLevel("ERROR")


def fail_first_task_attempts(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it yields one batch."""

    def inject_failure(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")

    return df.mapInArrow(inject_failure, df.schema)


def test_landing_and_loading_tolerate_retries(spark, odd_data, warehouse, monkeypatch):
    class FlakySource(StoreSource):
        def blocks(self, selected_files):
            return fail_first_task_attempts(super().blocks(selected_files))

    monkeypatch.setattr(
        archives, "map_files", lambda *args: fail_first_task_attempts(map_files(*args))
    )
    landed_df = archives.archive_landing(spark, odd_data, get_file_store(warehouse))
    load_files(warehouse.raw, FlakySource(get_file_store(warehouse)))

    members = brute_force.get_landed_members(odd_data)
    assert_rows_equal(landed_df.select("file_path"), [(path,) for path in members])
    expected = [row.values() for row in brute_force.load(members)]
    assert_rows_equal(warehouse.raw.read().drop("created_at"), expected)


def test_retries_do_not_inflate_single_source_row_count(spark, warehouse):
    votes_df = spark.range(30).selectExpr("'monday' AS file_path", "id AS qt_votos")
    source_df = votes_df.select("file_path").distinct()
    assert (
        warehouse.raw.load(
            source_df, fail_first_task_attempts(votes_df), one_source=True
        )
        == 30
    )
    assert warehouse.raw.read().count() == 30


def test_split_contest_ranking_tolerates_retries(
    spark, odd_data, warehouse, monkeypatch
):
    monkeypatch.setattr(ranking, "SMALL_GROUP_ROWS", 20)
    monkeypatch.setattr(ranking, "shuffle_width", lambda _: 100)
    fact_df = warehouse.replace(
        FACT,
        fail_first_task_attempts(
            build_fact(fail_first_task_attempts(read_staged(spark, odd_data)))
        ),
    )
    assert_matches_statement(fact_df, "fact_build", odd_data, ["updated_at"])

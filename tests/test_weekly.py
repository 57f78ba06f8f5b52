"""Tests for the weekly pipeline, from archives to validated marts, and its failure handling."""

import pytest

from tallyworks.plans.loading import get_file_store, load_in_batches
from tallyworks.plans.recovery import weekly_run_restart
from tallyworks.plans.weekly import WeeklyRun, weekly_run
from tallyworks.sources.csv_sources import StoreSource
from tallyworks.sources.tables import read_input
from tallyworks.storage.audit_log import TASKS
from tallyworks.storage.warehouse import CHECKS, FACT, MUNICIPAL, STAGING, STATE
from tests import brute_force, made_up
from tests.compare import assert_matches_statement, assert_rows_equal, collect_records


def build_expected_data_dir(data_dir: str, tmp_path) -> str:
    """Create a data directory with the raw table expected from the archives in `data_dir`."""
    rows = brute_force.load(brute_force.get_landed_members(data_dir))
    return made_up.write_tables(tmp_path / "expected", raw_votes=rows)


def get_attempt_outcomes(warehouse) -> list[tuple[str, str]]:
    """Return each attempt's (task, final status), asserting it directly follows a running entry."""
    entries = [
        (row["task_id"], row["status"])
        for row in collect_records(warehouse.log.read().sort("id"))
    ]
    assert entries[::2] == [(task, "running") for task, _ in entries[1::2]]
    return entries[1::2]


def test_weekly_run_builds_all_tables_and_is_idempotent(
    spark, small_data, warehouse, tmp_path
):
    expected_dir = build_expected_data_dir(small_data, tmp_path)
    for _ in range(2):
        national_df = weekly_run(spark, small_data, warehouse)
        assert_matches_statement(
            national_df, "national_results", expected_dir, ["updated_at"]
        )

    municipal_df = warehouse.read(MUNICIPAL)
    assert_matches_statement(
        municipal_df, "municipal_results", expected_dir, ["updated_at"]
    )
    assert_matches_statement(warehouse.read(CHECKS), "quality_checks", expected_dir)
    assert get_attempt_outcomes(warehouse) == [(task, "success") for task in TASKS] * 2
    entries = collect_records(
        warehouse.log.read().filter("status != 'running'").orderBy("id")
    )
    assert [entry["id"] for entry in entries] == list(range(2, 21, 2))
    assert all(entry["start_time"] <= entry["end_time"] for entry in entries)
    file_count = len(brute_force.land_archives(small_data))
    fact_count = warehouse.read(FACT).count()
    expected_counts = [
        file_count,
        warehouse.raw.read().count(),
        fact_count,
        fact_count,
        35,
        file_count,
        0,
        fact_count,
        fact_count,
        35,
    ]
    assert [entry["records_processed"] for entry in entries] == expected_counts


def test_interrupted_run_resumes_from_load_task(spark, odd_data, warehouse, tmp_path):
    class InterruptedRun(WeeklyRun):
        def load(self):
            next(
                load_in_batches(
                    warehouse.raw, StoreSource(get_file_store(warehouse)), min_batches=3
                )
            )
            raise KeyboardInterrupt

    archives_df = read_input(spark, odd_data, "vote_archives")
    with pytest.raises(KeyboardInterrupt):
        InterruptedRun(warehouse, archives_df, made_up.BASE_TIMESTAMP).run()
    members = brute_force.get_landed_members(odd_data)
    assert 0 < warehouse.raw.sources().count() < len(members)
    assert not warehouse.has(STAGING)
    assert_rows_equal(
        warehouse.log.read().filter("id > 2").select("status"), [("running",)]
    )

    WeeklyRun(warehouse, archives_df, made_up.BASE_TIMESTAMP).run()

    expected_rows = [row.values() for row in brute_force.load(members)]
    assert_rows_equal(warehouse.raw.read().drop("created_at"), expected_rows)
    expected_dir = build_expected_data_dir(odd_data, tmp_path)
    assert_matches_statement(
        warehouse.read(STATE), "state_results", expected_dir, ["updated_at"]
    )
    resumed_outcomes = [(task, "success") for task in TASKS[1:]]
    assert get_attempt_outcomes(warehouse) == [
        ("download", "success"),
        ("load", "failed"),
        *resumed_outcomes,
    ]


def test_restarted_run_matches_uninterrupted_run(spark, small_data, tmp_path):
    expected_dir = build_expected_data_dir(small_data, tmp_path)
    state_df = weekly_run_restart(spark, small_data)
    assert_matches_statement(state_df, "state_results", expected_dir, ["updated_at"])


def test_task_retries_once_and_final_failure_skips_downstream_tasks(spark, warehouse):
    outcomes = iter([OSError("first"), 3, OSError("second"), OSError("third")])

    class FlakyRun(WeeklyRun):
        def download(self):
            outcome = next(outcomes)
            if isinstance(outcome, Exception):
                raise outcome
            return outcome

        load = download

    with pytest.raises(OSError, match="third"):
        FlakyRun(warehouse, made_up.create_input_df(spark, "vote_archives", [])).run()

    expected_attempts = [
        (2, "download", "failed", None, "OSError: first"),
        (4, "download", "success", 3, None),
        (6, "load", "failed", None, "OSError: second"),
        (8, "load", "failed", None, "OSError: third"),
    ]
    columns = ["id", "task_id", "status", "records_processed", "error_message"]
    assert_rows_equal(
        warehouse.log.read().filter("status != 'running'").select(columns),
        expected_attempts,
    )

"""Test that streaming results are unaffected by restarts, replayed batches and arrival order."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyworks.storage.warehouse import Warehouse
from tallyworks.streaming import change_log, ingest, monitors, results
from tallyworks.streaming.job import replay_table, read_parquet_stream
from tests import brute_force, made_up
from tests.compare import assert_matches_statement, assert_rows_equal
from tests.made_up import BASE_TIMESTAMP, make_vote


class StreamFeeder:
    """Write batches of rows as input files and restart the streaming job for each batch."""

    def __init__(self, spark, job_type, table: str, folder: Path):
        self.spark = spark
        self.job_type = job_type
        self.table = table
        self.inbox = folder / "inbox"
        self.job_folder = folder / "job"
        self.inbox.mkdir()
        self.deliveries = 0

    def deliver(self, rows: list[dict]):
        self.deliveries += 1
        file_path = self.inbox / f"{self.deliveries}.parquet"
        pq.write_table(made_up.create_arrow_table(self.table, rows), file_path)
        stream_df = read_parquet_stream(self.spark, str(self.inbox), self.table)
        return self.job_type(self.spark, str(self.job_folder)).catch_up(stream_df)

    def deliver_with_a_crash(self, rows: list[dict]):
        """Deliver three randomized batches, simulating a crash between the second's write and its commit."""
        random.Random(5).shuffle(rows)
        self.deliver(rows[0::3])
        self.deliver(rows[1::3])
        for commit_file in (self.job_folder / "progress" / "commits").glob("*1*"):
            commit_file.unlink()
        return self.deliver(rows[2::3])


@pytest.mark.parametrize(
    ("job_type", "tables", "statement"),
    [
        (ingest.StagingStream, ["raw_votes"], "stream_staging"),
        (ingest.DeduplicatedTallyStream, ["raw_votes"], "stream_vote_dedup"),
        (monitors.LoadWindowStream, ["raw_votes"], "stream_load_windows"),
        (monitors.TaskStatusStream, ["run_log"], "stream_task_status"),
        (results.ScoreboardStream, ["raw_votes"], "stream_national_results"),
        (results.MatchedSwingStream, ["raw_votes"], "stream_matched_swing"),
        (
            results.MunicipalLeaderStream,
            ["raw_votes", "incoming_votes"],
            "stream_municipal_winners",
        ),
    ],
)
def test_stream_recovers_from_crash(
    spark, odd_data, tmp_path, monkeypatch, job_type, tables, statement
):
    monkeypatch.setattr(change_log, "SNAPSHOT_INTERVAL", 2)
    rows = [row for table in tables for row in brute_force.read_table(odd_data, table)]
    result_df = StreamFeeder(spark, job_type, tables[0], tmp_path).deliver_with_a_crash(
        rows
    )
    assert_matches_statement(result_df, statement, odd_data)


def test_files_are_loaded_exactly_once_after_crash(spark, odd_data, tmp_path):
    feeder = StreamFeeder(spark, ingest.FileLoadStream, "vote_files", tmp_path)
    feeder.deliver_with_a_crash(brute_force.read_table(odd_data, "vote_files"))
    raw_df = Warehouse(spark, str(feeder.job_folder)).raw.read()
    expected = brute_force.load(brute_force.landed_files(odd_data))
    assert_rows_equal(raw_df.drop("created_at"), [row.values() for row in expected])


def test_corrections_update_leader_and_can_retract_contest(spark, tmp_path):
    feeder = StreamFeeder(spark, results.MunicipalLeaderStream, "raw_votes", tmp_path)
    columns = ["numero_candidato", "votos_lider", "total_votos", "vencedor"]
    newer_ts = BASE_TIMESTAMP.replace(year=2026)
    stale_ts = BASE_TIMESTAMP.replace(year=2024)

    assert_rows_equal(
        feeder.deliver([make_vote(10, 9), make_vote(96, 4)]).select(columns),
        [(10, 9, 13, True)],
    )
    corrections = [
        make_vote(10, 0, created_at=newer_ts),
        make_vote(96, 99, created_at=stale_ts),
    ]
    assert_rows_equal(feeder.deliver(corrections).select(columns), [(96, 4, 4, False)])
    assert feeder.deliver(
        [make_vote(96, 4, created_at=newer_ts, nm_municipio=None)]
    ).isEmpty()


@pytest.mark.parametrize(
    "job_type", [results.MunicipalLeaderStream, results.MatchedSwingStream]
)
def test_batch_accesses_state_store_only_for_its_sections(spark, tmp_path, job_type):
    feeder = StreamFeeder(spark, job_type, "raw_votes", tmp_path)
    feeder.deliver(
        [make_vote(10, 1, cd_municipio=municipality) for municipality in range(500)]
    )
    late_batch = made_up.create_arrow_table("raw_votes", [make_vote(10, 2, nr_turno=2)])
    pq.write_table(late_batch, feeder.inbox / "late.parquet")
    job = job_type(spark, str(feeder.job_folder))
    query = job.start(read_parquet_stream(spark, str(feeder.inbox), "raw_votes"))
    query.awaitTermination()
    for operator in query.lastProgress["stateOperators"]:
        assert operator["numRowsUpdated"] == 1
        assert operator["customMetrics"]["rocksdbGetCount"] <= 2


def test_round_matching_passes_only_two_columns_to_python(spark, tmp_path):
    job = results.MatchedSwingStream.scratch(spark)
    stream_df = job.rows(read_parquet_stream(spark, str(tmp_path), "raw_votes"))
    plan_node = stream_df._jdf.queryExecution().analyzed()
    while plan_node.nodeName() != "FlatMapGroupsInPandasWithState":
        plan_node = plan_node.child()
    assert plan_node.child().output().size() == 2


def test_round_matching_handles_duplicates_nulls_and_unusual_state_codes(
    spark, tmp_path
):
    # Synthetic state codes, some of which resemble parts of the composite location key.
    states = ["AA", "", ",", "1,É"]
    max_int = made_up.MAX_INT
    nullable_columns = (
        "sg_uf",
        "cd_municipio",
        "nu_zona",
        "nu_secao",
        "nr_votavel",
        "qt_votos",
    )
    overrides = [
        {"sg_uf": uf, "nu_secao": section}
        for uf in states
        for section in (-1, 0, 1, max_int)
    ]
    overrides += [{column: None} for column in nullable_columns]
    runoff_rows = [
        make_vote(10, max_int, nr_turno=2) | override for override in overrides
    ]

    feeder = StreamFeeder(spark, results.MatchedSwingStream, "raw_votes", tmp_path)
    assert feeder.deliver([*runoff_rows, *runoff_rows, make_vote(20, 1)]).isEmpty()
    swing_df = feeder.deliver(
        [*(make_vote(10, 1) | override for override in overrides), *runoff_rows]
    )
    assert_rows_equal(
        swing_df, [(uf, 10, 4, 4, 12 * max_int, 3.0 * max_int) for uf in states]
    )


def test_large_table_is_replayed_in_size_limited_batches(
    spark, small_data, monkeypatch
):
    monkeypatch.setattr("tallyworks.streaming.job.BATCH_BYTES", 30_000)
    query = ingest.StagingStream.scratch(spark).start(
        replay_table(spark, small_data, "raw_votes")
    )
    query.awaitTermination()
    assert len(query.recentProgress) > 3


def test_multi_file_table_is_replayed_in_place(spark, tmp_path):
    votes_df = made_up.create_input_df(
        spark, "raw_votes", [make_vote(10, count) for count in range(1, 61)]
    )
    votes_df.repartition(6).write.parquet(f"{tmp_path}/raw_votes.parquet")
    job = ingest.StagingStream.scratch(spark)
    query = job.start(replay_table(spark, str(tmp_path), "raw_votes"))
    query.awaitTermination()
    assert str(tmp_path) in query.lastProgress["sources"][0]["description"]
    assert_rows_equal(
        job.result().select("quantidade_votos"), [(count,) for count in range(1, 61)]
    )


def test_running_scoreboard_updates_after_each_file(spark, tmp_path):
    job = results.ScoreboardStream.scratch(spark)
    query = job.start(
        read_parquet_stream(spark, str(tmp_path), "raw_votes"),
        interval="200 milliseconds",
    )
    try:
        assert job.result().isEmpty()
        for candidate_number, votes in [(10, 5), (20, 6)]:
            temp_file = tmp_path / "_draft"
            pq.write_table(
                made_up.create_arrow_table(
                    "raw_votes", [make_vote(candidate_number, votes)]
                ),
                temp_file,
            )
            temp_file.rename(tmp_path / f"{candidate_number}.parquet")
            # The first call may return based on a directory listing started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert (
                job.result().orderBy("ranking_nacional").first()["numero_candidato"]
                == candidate_number
            )
    finally:
        query.stop()


def test_replay_uses_multiple_batches_and_preserves_session_conf(spark, small_data):
    original_conf = dict(spark.conf.getAll)
    query = ingest.DeduplicatedTallyStream.scratch(spark).start(
        replay_table(spark, small_data, "raw_votes")
    )
    query.awaitTermination()
    assert (
        len([progress for progress in query.recentProgress if progress["numInputRows"]])
        == 3
    )
    assert "rocksdbPutCount" in query.lastProgress["stateOperators"][0]["customMetrics"]
    assert dict(spark.conf.getAll) == original_conf

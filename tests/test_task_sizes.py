"""Test that per-task sort, scan and state sizes stay bounded without changing results."""

import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import col, spark_partition_id, when

from tallyworks import session
from tallyworks.analytics import electorate
from tallyworks.marts.catalog import publish_catalog
from tallyworks.marts.fact import build_fact
from tallyworks.marts.staging import read_staged
from tallyworks.marts.tallies import get_latest_versions
from tallyworks.operators import placement, ranking
from tallyworks.plans import corrections, refresh, upkeep, weekly
from tallyworks.quality.consistency import mart_reconciliation
from tallyworks.quality.rows import double_count_impact
from tallyworks.sources.csv_sources import FileList, ManifestSource
from tallyworks.sources.file_store import FileStore
from tallyworks.sources.tables import read_input
from tallyworks.storage import raw_table
from tallyworks.storage.warehouse import STAGING
from tallyworks.streaming.job import replay_table
from tallyworks.streaming.results import MunicipalLeaderStream
from tests import made_up
from tests.compare import assert_matches_statement, assert_rows_equal, collect_records
from tests.made_up import make_archive_row, make_result_csv, make_vote, make_zip


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_published_raw_table_is_not_shuffled_by_source(spark, warehouse, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for votes_by_file, expected in [({"a": 1, "b": 2}, [1, 2]), ({"a": 3}, [2, 3])]:
        votes_df = spark.createDataFrame(
            votes_by_file.items(), "file_path string, qt_votos int"
        )
        warehouse.raw.load(votes_df.select("file_path"), votes_df)
        publish_catalog(warehouse)
        published_df = spark.sql("SELECT qt_votos FROM staging.staging_eleicoes")
        assert "hashpartitioning" not in get_executed_plan(published_df)
        assert_rows_equal(published_df, zip(expected))


@pytest.fixture
def writes(spark, monkeypatch) -> dict[str, dict]:
    """Record the physical plan and Spark settings of each Parquet write, keyed by output path."""
    writes_by_path = {}
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, path, *args):
        writes_by_path[path] = {
            "plan": get_executed_plan(writer._df),
            "open_files": int(
                spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
            ),
            "scan_bytes": spark.conf.get("spark.sql.files.maxPartitionBytes"),
        }
        original_parquet(writer, path, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return writes_by_path


def get_writes_to_folder(writes: dict[str, dict], folder: str) -> list[dict]:
    matching_writes = [write for path, write in writes.items() if folder in path]
    assert matching_writes
    return matching_writes


@pytest.mark.parametrize("open_files", [2, 16])
def test_partitioned_write_uses_concurrent_writers(
    spark, warehouse, writes, monkeypatch, open_files
):
    monkeypatch.setattr(session, "OPEN_FILES", open_files)
    original_conf = dict(spark.conf.getAll)
    rows = [(["AA", "BB", "", "CC"][count % 4], count) for count in range(1, 41)]
    staged_df = made_up.create_staged_df(
        spark, [make_vote(10, count, sg_uf=uf) for uf, count in rows]
    ).coalesce(1)
    stored_df = warehouse.replace(STAGING, staged_df)
    assert [
        write["open_files"] for write in get_writes_to_folder(writes, "/staging/")
    ] == [open_files]
    assert_rows_equal(stored_df.select("uf", "quantidade_votos"), rows)
    assert len(stored_df.inputFiles()) == 4
    assert dict(spark.conf.getAll) == original_conf


def test_last_concurrent_build_restores_session_conf(spark, configure):
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    original_conf = dict(spark.conf.getAll)
    with ExitStack() as stack, ThreadPoolExecutor(1) as pool:
        with session.building_tables(spark):
            pool.submit(stack.enter_context, session.building_tables(spark)).result()
        assert dict(spark.conf.getAll).items() > original_conf.items()
    assert dict(spark.conf.getAll) == original_conf


def test_weekly_run_limits_scan_partition_size(spark, tmp_path, writes):
    archives = [make_archive_row(1, make_zip(("a.csv", make_result_csv(1))))]
    weekly.weekly_run(spark, made_up.write_tables(tmp_path, vote_archives=archives))
    for table in ("staging", "fact", "national", "state", "municipal"):
        (write,) = get_writes_to_folder(writes, f"/{table}/")
        assert write["scan_bytes"] == str(session.SCAN_BYTES)


@pytest.mark.parametrize(
    "rows", [[], [{}, make_vote(10, None), make_vote(10, 1), make_vote(10, 1)]]
)
def test_append_counts_rows_without_rescanning(spark, warehouse, writes, rows):
    assert warehouse.raw.append(
        made_up.create_input_df(spark, "raw_votes", rows), "monday"
    ) == len(rows)
    (write,) = get_writes_to_folder(writes, "/ledger/")
    assert "Aggregate" not in write["plan"]
    ledger_df = warehouse.raw.sources().select(
        "file_path", "rows_kept", "bad_votes", "header"
    )
    assert_rows_equal(ledger_df, [("monday", len(rows), 0, None)])


@pytest.fixture
def small_tasks(monkeypatch) -> None:
    monkeypatch.setattr(placement, "TASK_ROWS", 250)


def has_sort_after_repartition(plan: str) -> bool:
    return bool(re.search(r"Sort \[.*\n.*Exchange shufflepartitionidpassthrough", plan))


def test_merge_shuffles_tallies_once(spark, odd_data, writes, small_tasks):
    assert_matches_statement(
        corrections.vote_upsert(spark, odd_data), "vote_upsert", odd_data
    )
    for write in get_writes_to_folder(writes, "current-votes"):
        assert (
            has_sort_after_repartition(write["plan"])
            and "REBALANCE" not in write["plan"]
        )


@pytest.mark.parametrize("rows", [2_000, 8_000])
def test_partition_size_stays_bounded_as_input_grows(spark, small_tasks, rows):
    state_col = when(col("id") % 2 == 0, col("id") % 100)
    df = spark.range(rows).withColumn("state", state_col)
    repartitioned_df = placement.assign_groups_to_tasks(
        df, ["state", "id"], ["state"], 10
    ).deal(df)
    partition_sizes = Counter(
        partition
        for (partition,) in repartitioned_df.select(spark_partition_id()).collect()
    )
    assert partition_sizes.total() == rows and max(partition_sizes.values()) <= 500


def test_race_calls_repartitions_before_sorting(spark, odd_data, writes, small_tasks):
    assert_matches_statement(
        electorate.race_calls(spark, odd_data), "race_calls", odd_data
    )
    assert has_sort_after_repartition(
        get_writes_to_folder(writes, "current-votes")[0]["plan"]
    )


def test_skewed_tally_key_is_aggregated_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(placement, "TASK_ROWS", 2_000)
    duplicates_df = spark.range(20_000).crossJoin(
        made_up.create_input_df(spark, "raw_votes", [make_vote(10, 1)])
    )
    row_id = col("id").cast("int")
    raw_df = duplicates_df.withColumns(
        {"nu_secao": when(row_id < 500, row_id), "qt_votos": row_id}
    )
    latest_df = get_latest_versions(raw_df.drop("id"))
    plan = get_executed_plan(latest_df)
    assert has_sort_after_repartition(plan) and re.search(
        r"hashpartitioning.*\n.*partial_min", plan
    )
    expected = [
        (None, 19_999, 19_500),
        *((section, section, 1) for section in range(500)),
    ]
    assert_rows_equal(latest_df.select("nu_secao", "qt_votos", "versions"), expected)


def test_corrected_results_repartitions_before_sorting(spark, odd_data, small_tasks):
    corrected_df = corrections.corrected_results(spark, odd_data)
    assert has_sort_after_repartition(get_executed_plan(corrected_df))
    assert_matches_statement(corrected_df, "corrected_results", odd_data)


def test_electorate_audit_repartitions_before_sorting(spark, odd_data, small_tasks):
    audit_df = electorate.electorate_audit(spark, odd_data)
    assert has_sort_after_repartition(get_executed_plan(audit_df))
    assert_matches_statement(audit_df, "electorate_audit", odd_data)


def test_double_count_impact_repartitions_before_sorting(spark, odd_data, small_tasks):
    impact_df = double_count_impact(spark, odd_data)
    assert has_sort_after_repartition(get_executed_plan(impact_df))
    assert_matches_statement(impact_df, "double_count_impact", odd_data)


def test_large_files_with_adjacent_names_are_spread_across_tasks(spark, tmp_path):
    # The contents are synthetic; only the file sizes matter.
    files = [
        (f"landing/{n:03}.csv", b"x\n" * (5_000 if n < 12 else 1)) for n in range(60)
    ]
    store = FileStore(spark, str(tmp_path))
    store.put(spark.createDataFrame(files, "file_path string, content binary"))
    source = ManifestSource(store)
    blocks_df = source.blocks(FileList.measure(source.candidates()))
    rows = collect_records(
        blocks_df.select("file_path", "text", spark_partition_id().alias("task"))
    )
    assert sorted(row["file_path"] for row in rows) == [path for path, _ in files]
    assert (
        max(Counter(row["task"] for row in rows if len(row["text"]) > 2).values()) <= 6
    )


def test_compaction_uses_one_task_per_output_file(spark, tmp_path, writes):
    rows = [make_vote(10, 1, nr_turno=turno) for turno in range(20)]
    report_df = upkeep.raw_table_compaction(
        spark, made_up.write_tables(tmp_path, raw_votes=rows)
    )
    (write,) = get_writes_to_folder(writes, "/rows/version=1")
    assert write["open_files"] and re.search(
        r", 20\), REPARTITION_BY_NUM", write["plan"]
    )
    assert_rows_equal(report_df, [(turno, "AA", 1, 1, 1, 1, 1) for turno in range(20)])


def test_stream_stores_binary_state_and_keeps_tally_keys_distinct(
    spark, tmp_path, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    keys = [
        {column: value}
        for column in ("cd_eleicao", "nu_zona", "nu_secao")
        for value in (0, None)
    ]
    rows = [
        make_vote(10, count, **key)
        for count in (1, made_up.MAX_INT, None)
        for key in keys
    ]
    data_dir = made_up.write_tables(
        tmp_path, raw_votes=[*rows, make_vote(20, 3), make_vote(20, 4, sg_uf="BB")]
    )
    job = MunicipalLeaderStream.scratch(spark)
    leaders_df = job.catch_up(replay_table(spark, data_dir, "raw_votes", batches=2))
    leader_votes = 6 * made_up.MAX_INT
    assert_rows_equal(
        leaders_df, [(1, 1, "Presidente", 10, leader_votes, leader_votes + 7, True)]
    )
    state_store_df = (
        spark.read.format("statestore")
        .option("operatorId", 1)
        .load(f"{job.folder}/progress")
    )
    assert "versions:binary" in state_store_df.schema.simpleString()


def test_rebuild_uses_concurrent_writers_for_large_tables(spark, tmp_path, writes):
    data_dir = made_up.write_tables(
        tmp_path, raw_votes=[make_vote(10, 2), make_vote(10, 3, sg_uf="BB")]
    )
    assert {
        row["agrees"] for row in collect_records(mart_reconciliation(spark, data_dir))
    } == {True}
    for table in ("raw/rows", "staging", "fact", "municipal"):
        (write,) = get_writes_to_folder(writes, f"/{table}/")
        assert write["open_files"] > 0


def test_refresh_ranks_large_partition_in_balanced_tasks(spark, tmp_path, small_tasks):
    rows = [make_vote(10, 1, cd_municipio=i // 2) for i in range(5_000)]
    data_dir = made_up.write_tables(
        tmp_path, raw_votes=rows, incoming_votes=[make_vote(20, 5)]
    )
    fact_df = refresh.fact_slice_refresh(spark, data_dir)
    assert len(fact_df.inputFiles()) == 21
    assert_rows_equal(
        fact_df.groupBy("ranking_municipio").count(), [(1, 2_500), (2, 2_500), (3, 1)]
    )


def test_oversized_contest_is_split_across_tasks(
    spark, tmp_path, small_tasks, monkeypatch
):
    monkeypatch.setattr(ranking, "SMALL_GROUP_ROWS", 50)
    rows = [make_vote(10, i, cd_municipio=max(i, 400)) for i in range(1, 4_001)]
    data_dir = made_up.write_tables(tmp_path, raw_votes=rows)
    fact_df = build_fact(read_staged(spark, data_dir))
    assert "Union" in get_executed_plan(fact_df)
    assert_matches_statement(fact_df, "fact_build", data_dir, ["updated_at"])


def test_latest_votes_limits_scan_partition_size(spark, odd_data, writes, small_tasks):
    original_conf = dict(spark.conf.getAll)
    assert_matches_statement(
        corrections.latest_votes(spark, odd_data), "latest_votes", odd_data
    )
    (write,) = get_writes_to_folder(writes, "latest-votes")
    assert write["scan_bytes"] == str(
        session.SCAN_BYTES
    ) and has_sort_after_repartition(write["plan"])
    assert dict(spark.conf.getAll) == original_conf


def test_electorate_audit_aggregates_and_joins_on_section_key(
    spark, odd_data, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    audit_df = electorate.electorate_audit(spark, odd_data)
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*?)\)", get_executed_plan(audit_df)
    )
    section_key = ["codigo_municipio", "zona", "secao"]
    assert [re.findall(r"(\w+)#", keys) for keys in shuffle_keys] == [
        section_key,
        section_key,
    ]
    assert_matches_statement(audit_df, "electorate_audit", odd_data)


def test_large_partitions_are_written_without_shuffle(
    spark, tmp_path, warehouse, monkeypatch
):
    monkeypatch.setattr(raw_table, "SMALL_FILE_ROWS", 200)
    rows = [make_vote(10, count) for count in range(1, 4_001)]
    rows += [
        make_vote(10, 1, sg_uf=uf, nr_turno=turno)
        for uf in ("aa ", None)
        for turno in (1, None)
    ]
    data_dir = made_up.write_tables(tmp_path / "data", raw_votes=rows * 2)
    raw_df = read_input(spark, data_dir, "raw_votes")
    repartitioned_df = raw_table.repartition_for_write(raw_df)
    assert Counter(repartitioned_df.collect()) == Counter(raw_df.collect())
    shuffle_stages = (
        repartitioned_df._jdf.queryExecution()
        .executedPlan()
        .context()
        .stageCache()
        .values()
    )
    assert (
        shuffle_stages.size() == 1
        and shuffle_stages.head().getRuntimeStatistics().rowCount().get() == 8
    )

    assert {
        row["agrees"]
        for row in collect_records(mart_reconciliation(spark, data_dir, warehouse))
    } == {True}
    assert Counter(warehouse.raw.read().drop("file_path").collect()) == Counter(
        raw_df.collect()
    )


@pytest.mark.parametrize("large", [7, None])
def test_refresh_splits_contest_without_copying_table(
    spark, tmp_path, writes, small_tasks, monkeypatch, large
):
    monkeypatch.setattr(ranking, "SMALL_GROUP_ROWS", 50)
    rows = [make_vote(94 + i % 3, i % 9 + 1, cd_municipio=large) for i in range(600)]
    rows += [
        make_vote(10, 2, cd_municipio=large, cd_cargo=3),
        make_vote(10, 3, cd_municipio=2),
    ]
    rows += [make_vote(10, 4, cd_municipio=large, sg_uf="BB")]
    batch_rows = [make_vote(20, 5, cd_municipio=large)]
    data_dir = made_up.write_tables(
        tmp_path / "apart", raw_votes=rows, incoming_votes=batch_rows
    )
    fact_df = refresh.fact_slice_refresh(spark, data_dir)
    assert [
        "Union" in write["plan"] for write in get_writes_to_folder(writes, "/fact/")
    ] == [True, True]
    assert all("/raw/" in path or "/fact/" in path for path in writes)
    combined_dir = made_up.write_tables(
        tmp_path / "together", raw_votes=rows + batch_rows
    )
    assert_matches_statement(
        fact_df, "fact_build", combined_dir, ["updated_at", "refreshed"]
    )


def test_offices_with_same_label_are_ranked_together(spark):
    rows = [
        make_vote(95, 1, cd_cargo=6),
        make_vote(10, 3, cd_cargo=7),
        make_vote(96, 2),
    ]
    fact_df = build_fact(made_up.create_staged_df(spark, rows))
    assert_rows_equal(
        fact_df.select("nome_cargo", "tipo_voto", "ranking_municipio"),
        [("Outro", "Nominal", 1), ("Outro", "Branco", 2), ("Presidente", "Nulo", 1)],
    )

"""Test that refreshes and merges match a full rebuild and are idempotent and atomic."""

from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from tallyworks.marts.fact import build_fact, with_updated_at
from tallyworks.marts.results import (
    MUNICIPAL_CONTEST_KEY,
    MUNICIPAL_ROW_KEY,
    municipal_mart,
)
from tallyworks.marts.staging import read_staged, stage_votes
from tallyworks.plans import corrections, refresh
from tallyworks.plans.rebuild import rebuild
from tallyworks.quality.consistency import mart_reconciliation
from tallyworks.sources.tables import get_input_path, read_input
from tallyworks.storage.warehouse import DERIVED_TABLES, FACT, MUNICIPAL
from tests import made_up
from tests.compare import (
    assert_matches_statement,
    assert_rows_equal,
    collect_records,
    fetch_statement_records,
)
from tests.made_up import BASE_TIMESTAMP, make_vote


def build_union_query(data_dir: str) -> str:
    paths = [get_input_path(data_dir, name) for name in ("raw_votes", "incoming_votes")]
    return f"FROM read_parquet({paths})"


def failing_column():
    return raise_error("executor lost").cast("int")


def get_row_key(row: dict, key_columns) -> tuple:
    return tuple(row[column] for column in key_columns)


def get_affected_keys(data_dir: str, key_columns) -> set[tuple]:
    batch_query = f"FROM '{get_input_path(data_dir, 'incoming_votes')}'"
    staged_rows = fetch_statement_records(
        "staging_build", data_dir, raw_votes=batch_query
    )
    return {get_row_key(row, key_columns) for row in staged_rows}


def assert_rebuilt_exactly(
    rows: list[dict], affected_keys: set[tuple], key_columns
) -> None:
    latest_update = max(row["updated_at"] for row in rows)
    assert all(
        (row["updated_at"] == latest_update)
        == (get_row_key(row, key_columns) in affected_keys)
        for row in rows
    )


def test_fact_refresh_matches_full_rebuild(spark, data):
    fact_df = refresh.fact_slice_refresh(spark, data)
    ignored_columns = ["updated_at", "refreshed"]
    assert_matches_statement(
        fact_df, "fact_build", data, ignored_columns, raw_votes=build_union_query(data)
    )
    rows = collect_records(fact_df)
    affected_partitions = get_affected_keys(data, ["turno", "uf"])
    assert all(
        row["refreshed"] == ((row["turno"], row["uf"]) in affected_partitions)
        for row in rows
    )
    assert_rebuilt_exactly(rows, affected_partitions, ["turno", "uf"])


def test_mart_refresh_matches_full_rebuild(spark, data):
    mart_df = refresh.municipal_results_refresh(spark, data)
    ignored_columns = ["updated_at", "action"]
    assert_matches_statement(
        mart_df,
        "municipal_results",
        data,
        ignored_columns,
        raw_votes=build_union_query(data),
    )
    rows = collect_records(mart_df)
    previous_by_key = {
        get_row_key(r, MUNICIPAL_ROW_KEY): r
        for r in fetch_statement_records("municipal_results", data)
    }
    for row in rows:
        previous = previous_by_key.get(get_row_key(row, MUNICIPAL_ROW_KEY))
        expected_action = (
            "inserted"
            if not previous
            else "unchanged" if row == row | previous else "updated"
        )
        assert row["action"] == expected_action
    assert_rebuilt_exactly(
        rows, get_affected_keys(data, MUNICIPAL_CONTEST_KEY), MUNICIPAL_CONTEST_KEY
    )


def test_refresh_is_idempotent_and_preserves_unaffected_partitions(
    spark, odd_data, warehouse
):
    warehouse.raw.append(read_input(spark, odd_data, "raw_votes"), "history")
    warehouse.replace(FACT, build_fact(read_staged(spark, odd_data)))
    warehouse.replace(
        MUNICIPAL, municipal_mart(with_updated_at(read_staged(spark, odd_data)))
    )
    unaffected_files = sorted(Path(warehouse.path("fact")).glob("**/state=BB/*"))
    batch_df = read_input(spark, odd_data, "incoming_votes")

    for _ in range(2):
        refresh.refresh_fact(warehouse, batch_df, "week 30")
        refresh.refresh_municipal_mart(warehouse, batch_df, "week 30")

    union_query = build_union_query(odd_data)
    for table, statement in [(FACT, "fact_build"), (MUNICIPAL, "municipal_results")]:
        stored_df = warehouse.read(table)
        assert_matches_statement(
            stored_df, statement, odd_data, ["updated_at"], raw_votes=union_query
        )
    assert unaffected_files and unaffected_files == sorted(
        Path(warehouse.path("fact")).glob("**/state=BB/*")
    )


def test_failed_write_leaves_mart_readable_and_refreshable(spark, warehouse):
    warehouse.raw.append(
        made_up.create_input_df(spark, "raw_votes", [make_vote(10, 1)]), "history"
    )
    mart_df = municipal_mart(with_updated_at(stage_votes(warehouse.raw.read())))
    warehouse.replace(MUNICIPAL, mart_df)
    with pytest.raises(Exception, match="executor lost"):
        warehouse.replace(MUNICIPAL, mart_df.withColumn("turno", failing_column()))
    assert_rows_equal(warehouse.read(MUNICIPAL).select("codigo_municipio"), [(1,)])
    with pytest.raises(FileNotFoundError, match="no finished table"):
        warehouse.read(FACT)

    batch_df = made_up.create_input_df(
        spark, "raw_votes", [make_vote(10, 1, cd_municipio=2)]
    )
    refresh.refresh_municipal_mart(warehouse, batch_df, "week 30")

    assert_rows_equal(
        warehouse.read(MUNICIPAL).select("codigo_municipio"), [(1,), (2,)]
    )


def test_first_batch_initializes_empty_warehouse(spark, warehouse):
    refresh.apply_batch(
        warehouse,
        made_up.create_input_df(spark, "raw_votes", [make_vote(10, 3)]),
        "history",
    )
    assert all(
        warehouse.read(table).first()[table.votes] == 3 for table in DERIVED_TABLES
    )


def test_marts_only_rebuild_preserves_appended_batch(spark, warehouse):
    for batch_name, votes in [("history", 3), ("late", 4)]:
        refresh.apply_batch(
            warehouse,
            made_up.create_input_df(spark, "raw_votes", [make_vote(10, votes)]),
            batch_name,
        )
    rebuild(warehouse, warehouse.raw.read(), ["marts"])
    assert_rows_equal(warehouse.read(FACT).select("quantidade_votos"), [(3,), (4,)])
    assert (
        mart_reconciliation(spark, "unused", warehouse).filter("NOT agrees").isEmpty()
    )

    warehouse.raw.append(
        made_up.create_input_df(spark, "raw_votes", [make_vote(10, 5)]), "never staged"
    )
    mismatches_df = mart_reconciliation(spark, "unused", warehouse).filter("NOT agrees")
    assert_rows_equal(mismatches_df, [("raw", 1, "Presidente", "AA", 7, 12, False)])


def corrupt_files(root: str | Path, pattern: str) -> None:
    """Corrupt the Parquet files in matching directories so that any read of them fails."""
    files = list(Path(root).glob(f"{pattern}/*.parquet"))
    assert files
    for file in files:
        file.write_bytes(b"not Parquet")


def test_refresh_reads_and_writes_only_affected_partitions(spark, warehouse):
    rows = [
        make_vote(10, 3),
        make_vote(20, 5, sg_uf="cc "),
        make_vote(10, 1, sg_uf="BB", cd_municipio=2),
    ]
    refresh.apply_batch(
        warehouse, made_up.create_input_df(spark, "raw_votes", rows), "history"
    )
    for table in ("raw", "staging", "fact"):
        corrupt_files(warehouse.path(table), "**/state=BB")
    batch_df = made_up.create_input_df(spark, "raw_votes", [make_vote(10, 4)])

    refresh.refresh_fact(warehouse, batch_df, "late")
    mart_df = refresh.refresh_municipal_mart(warehouse, batch_df, "late")

    expected = [
        ("AA", 7, 1, "updated"),
        ("CC", 5, 2, "updated"),
        ("BB", 1, 1, "unchanged"),
    ]
    assert_rows_equal(
        mart_df.select("uf", MUNICIPAL.votes, MUNICIPAL.ranking, "action"), expected
    )
    written_partitions = Path(warehouse.root).glob("*/build=0/version=1/turno=1/*")
    assert sorted((path.parts[-5], path.name[-2:]) for path in written_partitions) == [
        ("fact", "AA"),
        ("municipal", "AA"),
        ("municipal", "CC"),
        ("staging", "AA"),
    ]


def test_merge_reads_only_affected_partitions(spark, tmp_path):
    table = corrections.CurrentVotesTable(spark, str(tmp_path))
    table.merge(
        made_up.create_input_df(
            spark, "raw_votes", [make_vote(10, 5), make_vote(10, 5, sg_uf="BB")]
        )
    )
    corrupt_files(tmp_path, "**/state=BB")
    table.merge(made_up.create_input_df(spark, "raw_votes", [make_vote(20, 1)]))
    merged_df = table.read({"turno=1/state=AA"}).select("nr_votavel", "action")
    assert_rows_equal(merged_df, [(10, "kept"), (20, "inserted")])


def test_upsert_above_broadcast_threshold_matches_statement(
    spark, odd_data, monkeypatch
):
    monkeypatch.setattr(corrections, "BROADCAST_ROWS", 0)
    assert_matches_statement(
        corrections.vote_upsert(spark, odd_data), "vote_upsert", odd_data
    )


def test_merge_is_atomic_and_idempotent(spark, tmp_path):
    table = corrections.CurrentVotesTable(spark, str(tmp_path))
    table.merge(
        made_up.create_input_df(
            spark, "raw_votes", [make_vote(10, 5), make_vote(20, 5)]
        )
    )
    correction = make_vote(10, 0, created_at=BASE_TIMESTAMP.replace(year=2026))
    batch_df = made_up.create_input_df(
        spark, "raw_votes", [correction, make_vote(20, 9), make_vote(30, 1)]
    )
    columns = ["nr_votavel", "qt_votos", "action"]

    with pytest.raises(Exception, match="executor lost"):
        table.merge(batch_df.withColumn("qt_votos", failing_column()))
    # Simulate an interrupted write: data files without a commit marker.
    uncommitted_dir = tmp_path / "build=0" / "version=7" / "turno=1" / "state=AA"
    uncommitted_dir.mkdir(parents=True)
    (uncommitted_dir / "part-0.parquet").write_bytes(b"PAR1")
    assert_rows_equal(
        table.read().select(columns), [(10, 5, "inserted"), (20, 5, "inserted")]
    )

    expected = [(10, 0, "updated"), (20, 5, "kept"), (30, 1, "inserted")]
    assert_rows_equal(table.merge(batch_df).select(columns), expected)
    assert_rows_equal(
        table.merge(batch_df).select(columns), [(*row[:2], "kept") for row in expected]
    )

"""End-to-end CLI tests covering a weekly run, a batch append, an ad hoc file load and queries."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyworks.cli import EXIT_BAD_DATA, main
from tallyworks.quality.consistency import reconcile_warehouse
from tallyworks.storage.warehouse import STATE
from tests import made_up
from tests.compare import assert_matches_statement, assert_rows_equal
from tests.made_up import make_result_csv, make_vote


def test_warehouse_lifecycle_end_to_end(spark, warehouse, tmp_path, capsys):
    def run_cli(command: str, *args) -> int:
        return main([command, "--warehouse", warehouse.root, *map(str, args)], spark)

    def query_national_totals(output_name: str):
        query = (
            "SELECT turno, numero_candidato, total_votos FROM mart_resultado_geral_br"
        )
        assert run_cli("sql", query, "--out", tmp_path / output_name) == 0
        return spark.read.parquet(str(tmp_path / output_name))

    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "results.zip").write_bytes(
        made_up.make_zip(("a.csv", make_result_csv(5, 7)))
    )
    assert (
        run_cli(
            "weekly",
            "--archives",
            input_dir,
            "--planned-at",
            "2025-06-01",
            "--retry-delay",
            0,
        )
        == 0
    )
    assert_rows_equal(query_national_totals("weekly"), [(1, 10, 5), (1, 11, 7)])
    stale_state_mart_df = spark.createDataFrame(warehouse.read(STATE).toArrow())

    batch = made_up.create_arrow_table(
        "raw_votes", [make_vote(10, 4, nm_votavel="NOME")]
    )
    pq.write_table(batch, tmp_path / "batch.parquet")
    assert (
        run_cli("append", "--batch", tmp_path / "batch.parquet", "--name", "late") == 0
    )
    assert_rows_equal(query_national_totals("appended"), [(1, 10, 9), (1, 11, 7)])
    assert run_cli("check") == 0

    warehouse.replace(STATE, stale_state_mart_df)
    expected_mismatch = ("state", 1, "Presidente", "AA", 16, 12, False)
    assert_rows_equal(
        reconcile_warehouse(warehouse).filter("NOT agrees"), [expected_mismatch]
    )

    third_round_csv = make_result_csv(2).replace(b"\n1;", b"\n3;")
    (Path(warehouse.root) / "store" / "landing" / "100% late.csv").write_bytes(
        third_round_csv
    )
    assert run_cli("load") == run_cli("rebuild") == 0
    assert "1 rows loaded" in capsys.readouterr().out
    assert_rows_equal(
        query_national_totals("rebuilt"), [(1, 10, 9), (1, 11, 7), (3, 10, 2)]
    )
    assert run_cli("check") == EXIT_BAD_DATA
    assert "accepted_values" in capsys.readouterr().out


def test_job_command_runs_job_by_name(spark, small_data, tmp_path):
    output_path = str(tmp_path / "out")
    main(
        [
            "job",
            "analytics.races.contest_outcomes",
            "--data",
            small_data,
            "--out",
            output_path,
        ],
        spark,
    )
    assert_matches_statement(
        spark.read.parquet(output_path), "contest_outcomes", small_data
    )


def test_missing_archive_directory_raises(spark, warehouse, tmp_path):
    with pytest.raises(FileNotFoundError):
        main(
            ["weekly", "--warehouse", warehouse.root, "--archives", f"{tmp_path}/none"],
            spark,
        )

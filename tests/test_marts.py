"""The marts' rules on hand-made contests, and the warehouse that stores them."""

import pyarrow.parquet as pq
import pytest

from tallyworks.marts.fact import build_fact, fact_build, with_updated_at
from tallyworks.marts.reports import (
    national_top10,
    publish_listing,
    runoff_state_report,
)
from tallyworks.marts.results import (
    municipal_mart,
    municipal_results,
    compute_municipal_standings,
)
from tallyworks.marts.staging import read_staged, staging_build
from tallyworks.marts.views import register_view, register_views
from tallyworks.monitoring.runs import run_status_view
from tallyworks.operators import ranking
from tallyworks.plans.rebuild import rebuild
from tallyworks.quality.checks import check_raw_votes
from tallyworks.storage.warehouse import FACT, MUNICIPAL, NATIONAL, STAGING, STATE
from tests import made_up
from tests.compare import (
    assert_matches_statement,
    assert_rows_equal,
    collect_records,
    fetch_statement_records,
)
from tests.made_up import create_staged_df, make_vote

STANDING_COLUMNS = ["numero_candidato", "percentual_no_municipio", "vencedor_municipio"]


@pytest.mark.parametrize(
    ("votes", "standings"),
    [
        (
            {10: 60, 20: 30, 95: 10},
            [(10, 60.0, True), (20, 30.0, False), (95, 10.0, False)],
        ),
        ({96: 50, 10: 40}, [(96, 55.56, False), (10, 44.44, False)]),
        ({10: 1, 20: 31}, [(20, 96.88, True), (10, 3.13, False)]),
        ({20: 5, 10: 5}, [(10, 50.0, True), (20, 50.0, False)]),
    ],
    ids=["plain", "void leads", "halves round up", "tie"],
)
def test_municipal_contest(spark, votes, standings):
    mart_df = municipal_mart(
        with_updated_at(
            create_staged_df(spark, [make_vote(*tally) for tally in votes.items()])
        )
    )
    ranked_df = mart_df.orderBy("ranking_no_municipio").select(STANDING_COLUMNS)
    assert [tuple(row) for row in ranked_df.collect()] == standings


def test_fact_table_ranks_rows_and_mart_ranks_candidates(spark):
    rows = [
        make_vote(10, 30),
        make_vote(10, 30, nu_zona=2),
        make_vote(20, 40, nu_secao=None),
    ]
    fact_df = build_fact(create_staged_df(spark, rows))
    assert_rows_equal(
        fact_df.select("ranking_municipio", "numero_candidato"),
        [(1, 20), (2, 10), (3, 10)],
    )
    columns = [
        "ranking_no_municipio",
        "numero_candidato",
        "total_zonas",
        "total_secoes",
    ]
    assert_rows_equal(
        municipal_mart(fact_df).select(columns), [(1, 10, 2, 1), (2, 20, 1, 0)]
    )


@pytest.mark.parametrize("job", [fact_build, municipal_results])
def test_splitting_large_contests_preserves_results(spark, odd_data, monkeypatch, job):
    monkeypatch.setattr(ranking, "SMALL_GROUP_ROWS", 20)
    monkeypatch.setattr(ranking, "shuffle_width", lambda _: 100)
    assert_matches_statement(
        job(spark, odd_data), job.__name__, odd_data, ["updated_at"]
    )


def test_staging_filters_by_office_and_overwrites_existing_table(
    spark, odd_data, warehouse
):
    staging_build(spark, odd_data, warehouse=warehouse)
    staged_df = staging_build(spark, odd_data, [3, 6], warehouse)
    offices_df = staged_df.select("codigo_cargo", "nome_cargo").distinct()
    assert_rows_equal(offices_df, [(3, "Governador"), (6, "Outro")])


def test_layers_rebuild_independently_and_are_queryable_with_sql(spark, warehouse):
    rebuild(
        warehouse,
        made_up.create_input_df(spark, "raw_votes", [make_vote(30, 1, sg_uf="ZZ")]),
    )
    rows = [
        make_vote(10, 6, nr_turno=2),
        make_vote(20, 1, nr_turno=2),
        make_vote(95, 3, nr_turno=2),
    ]
    raw_df = made_up.create_input_df(spark, "raw_votes", rows)

    rebuild(warehouse, raw_df, ["staging"])
    assert (warehouse.read(STAGING).count(), warehouse.read(FACT).count()) == (3, 1)
    rebuild(warehouse, raw_df.limit(0), ["marts"])

    tables = map(warehouse.read, (FACT, NATIONAL, STATE, MUNICIPAL))
    assert (
        len({row["updated_at"] for table in tables for row in collect_records(table)})
        == 1
    )
    assert [
        row["numero_candidato"] for row in collect_records(warehouse.report(STATE))
    ] == [10, 95, 20]
    register_views(warehouse)
    shares_query = "SELECT percentual_nacional FROM mart_resultado_geral_br"
    assert_rows_equal(
        spark.sql(f"{shares_query} WHERE tipo_voto = 'Nominal'"), [(60.0,), (10.0,)]
    )
    winners_query = (
        "SELECT uf FROM mart_resultado_por_municipio WHERE vencedor_municipio = true"
    )
    assert_rows_equal(
        spark.sql(f"{winners_query} AND nome_candidato LIKE '%ME 1%'"), [("AA",)]
    )
    assert spark.sql("SELECT duration_seconds FROM v_pipeline_status").isEmpty()


def test_report_is_isolated_from_concurrent_view_replacement(
    spark, tmp_path, monkeypatch
):
    data_dirs = [
        made_up.write_tables(
            tmp_path / str(votes), raw_votes=[make_vote(10, votes, nr_turno=2)]
        )
        for votes in (1, 2)
    ]

    def register_then_replace_view(table, df):
        register_view(table, df)
        monkeypatch.undo()
        assert_rows_equal(
            runoff_state_report(spark, data_dirs[1]).select(STATE.votes), [(2,)]
        )

    monkeypatch.setattr(
        "tallyworks.marts.reports.register_view", register_then_replace_view
    )
    assert_rows_equal(
        runoff_state_report(spark, data_dirs[0]).select(STATE.votes), [(1,)]
    )

    view_df = spark.sql("SELECT total_votos_estado FROM mart_resultado_por_estado")
    assert_rows_equal(view_df, [(2,)])
    assert all("/state/build=" in file for file in view_df.inputFiles())


def test_rebuild_rejects_unknown_layer(spark, warehouse):
    with pytest.raises(ValueError, match="unknown layers"):
        rebuild(warehouse, warehouse.raw.read(), ["facts"])


@pytest.mark.parametrize("job", [national_top10, runoff_state_report, run_status_view])
def test_reports_are_sorted(spark, odd_data, job):
    assert collect_records(job(spark, odd_data)) == fetch_statement_records(
        job.__name__, odd_data
    )


@pytest.mark.parametrize("most_files", [100_000, 3])
def test_listing_is_globally_sorted_across_files(
    spark, configure, odd_data, tmp_path, monkeypatch, most_files
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr("tallyworks.marts.reports._MOST_ORDERED_FILES", most_files)
    mart_df = compute_municipal_standings(read_staged(spark, odd_data))
    publish_listing(mart_df, str(tmp_path / "listing"))
    files = sorted((tmp_path / "listing").glob("*.parquet"))
    actual = [row for file in files for row in pq.read_table(file).to_pylist()]
    expected = fetch_statement_records("municipal_results_export", odd_data)
    assert len(files) == min(8, most_files)
    assert actual == sorted(expected, key=lambda row: row["line_number"])


def test_quality_checks_report_overall_status(spark):
    assert check_raw_votes(
        made_up.create_input_df(spark, "raw_votes", [make_vote(10, 1)])
    ).passed
    report = check_raw_votes(
        made_up.create_input_df(spark, "raw_votes", [make_vote(10, 1, nr_turno=3)] * 2)
    )
    assert not report.passed
    failures_df = report.results.filter("NOT passed").select(
        "table_name", "failing_rows"
    )
    assert_rows_equal(failures_df, [("staging", 2), ("fact", 2), ("national", 1)])

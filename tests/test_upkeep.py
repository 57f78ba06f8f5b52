"""Test the catalog, load ledger, compaction and canonical mart."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tallyworks.marts.canonical import canonical_municipal_results
from tallyworks.marts.catalog import publish_catalog
from tallyworks.plans.loading import load_ledger
from tallyworks.plans.refresh import apply_batch
from tallyworks.plans.upkeep import (
    compact_raw_table,
    raw_table_compaction,
    warehouse_catalog,
)
from tallyworks.quality.files import file_format_profile, file_load_counts
from tallyworks.quality.names import municipality_code_repair
from tallyworks.sources.tables import read_input
from tallyworks.storage.raw_table import RawTable
from tests import brute_force, made_up
from tests.compare import (
    assert_matches_statement,
    assert_rows_equal,
    collect_records,
    fetch_statement_records,
)
from tests.made_up import (
    BASE_TIMESTAMP,
    make_archive_row,
    make_result_csv,
    make_vote,
    make_zip,
)


def test_catalog_describes_every_table_and_column(spark, odd_data):
    data_dictionary = collect_records(warehouse_catalog(spark, odd_data))

    assert len(data_dictionary) == 102
    assert all(
        row["table_description"] and row["column_description"]
        for row in data_dictionary
    )
    statements_by_table = {
        "staging.stg_eleicoes": "staging_build",
        "marts.fct_eleicao": "fact_build",
        "marts.mart_resultado_geral_br": "national_results",
        "marts.mart_resultado_por_estado": "state_results",
        "marts.mart_resultado_por_municipio": "municipal_results",
        "public.v_pipeline_status": "run_status_view",
    }
    for table_name, statement in statements_by_table.items():
        assert_matches_statement(
            spark.table(table_name).drop("updated_at"), statement, odd_data
        )
    inputs_by_table = {
        "staging.staging_eleicoes": "raw_votes",
        "public.pipeline_execution_log": "run_log",
    }
    for table_name, input_name in inputs_by_table.items():
        rows = brute_force.read_table(odd_data, input_name)
        assert_rows_equal(spark.table(table_name), [row.values() for row in rows])
        column_entries = [
            row
            for row in data_dictionary
            if table_name.endswith(f".{row['table_name']}")
        ]
        assert [tuple(row.values())[2:6] for row in column_entries] == [
            (column, dtype, len(rows), sum(row[column] is None for row in rows))
            for column, dtype in read_input(spark, odd_data, input_name).dtypes
        ]


def test_published_tables_reflect_rebuilds_and_refreshes(spark, warehouse):
    publish_catalog(warehouse)
    for batch_name, expected_total in [("history", 3), ("late", 6)]:
        apply_batch(
            warehouse,
            made_up.create_input_df(spark, "raw_votes", [make_vote(10, 3)]),
            batch_name,
        )
        assert_rows_equal(
            spark.sql("SELECT total_votos FROM marts.mart_resultado_geral_br"),
            [(expected_total,)],
        )
        assert_rows_equal(
            spark.sql("SELECT sum(quantidade_votos) FROM marts.fct_eleicao"),
            [(expected_total,)],
        )
    assert all(
        row["comment"] for row in spark.sql("DESCRIBE marts.fct_eleicao").collect()
    )


def test_ledger_matches_file_audits(spark, odd_data, tmp_path):
    files = brute_force.landed_files(odd_data)
    members = [
        (path.removeprefix("landing/"), content) for path, content in files.items()
    ]
    data_dir = made_up.write_tables(
        tmp_path, vote_archives=[make_archive_row(1, make_zip(*members))]
    )
    counts_df = file_load_counts(spark, odd_data)
    audit_df = file_format_profile(spark, odd_data).join(counts_df, "file_path")
    ledger_df = load_ledger(spark, data_dir).drop(
        "archive_id", "header", "missing_columns"
    )
    assert_rows_equal(
        ledger_df,
        [row.values() for row in collect_records(audit_df.select(ledger_df.columns))],
    )


def test_reloading_file_replaces_its_ledger_entry_and_rows(spark, warehouse, tmp_path):
    archive = make_archive_row(
        1,
        make_zip(("a.csv", make_result_csv(1)), ("b.csv", b"\n"), ("c.csv", b"x;y\n1")),
    )
    corrected_csv = (
        '\n"SG_UF",,Nº ,QT_VOTOS,SG_UF\nAA,,,5\nAA,,,0\n,,,1\nAA\n,,,,,\n'.encode(
            "latin1"
        )
    )
    for downloads in (
        [archive],
        [archive, make_archive_row(2, make_zip(("a.csv", corrected_csv)), minutes=1)],
    ):
        data_dir = made_up.write_tables(tmp_path, vote_archives=downloads)
        ledger_df = load_ledger(spark, data_dir, warehouse)

    columns = list(make_vote(1, 1))[:-1]
    missing_columns = [
        column for column in columns if column not in ("sg_uf", "qt_votos")
    ]
    header = ["SG_UF", "", "Nº ", "QT_VOTOS", "SG_UF"]
    assert_rows_equal(
        ledger_df,
        [
            (
                "landing/a.csv",
                2,
                "latin1",
                ",",
                header,
                missing_columns,
                5,
                1,
                1,
                1,
                1,
                1,
            ),
            ("landing/b.csv", 1, "utf-8", ";", [], columns, 0, 0, 0, 0, 0, 0),
            ("landing/c.csv", 1, "utf-8", ";", ["x", "y"], columns, 0, 0, 0, 0, 0, 0),
        ],
    )
    publish_catalog(warehouse)
    assert_rows_equal(
        spark.sql("SELECT qt_votos FROM staging.staging_eleicoes"), [(5,)]
    )


def test_compaction_reports_every_partition(spark, tmp_path):
    rows = [
        make_vote(10, 2, sg_uf=" aa", created_at=BASE_TIMESTAMP + timedelta(days=day))
        for day in range(3)
    ]
    rows += [
        make_vote(10, -9, created_at=None),
        make_vote(10, None, sg_uf=""),
        make_vote(10, 1, sg_uf=None),
        {},
    ]
    assert_rows_equal(
        raw_table_compaction(spark, made_up.write_tables(tmp_path, raw_votes=rows)),
        [
            (1, "AA", 4, 4, -3, 4, 1),
            (1, "", 1, 1, None, 1, 1),
            (1, None, 1, 1, 1, 1, 1),
            (None, None, 1, 1, None, 1, 1),
        ],
    )


def test_compaction_is_atomic_and_preserves_rows(
    spark, odd_data, warehouse, monkeypatch
):
    expected = [row.values() for row in brute_force.read_table(odd_data, "raw_votes")]
    warehouse.raw.append(read_input(spark, odd_data, "raw_votes"), "history")
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(RawTable, "_commit")
        warehouse.raw.compact()
    assert_rows_equal(warehouse.raw.read().drop("file_path"), expected)

    for report in collect_records(compact_raw_table(warehouse, file_rows=300)):
        min_files = -(-report["row_count"] // 300)
        assert min_files <= report["files_after"] <= 2 * min_files - 1

    assert_rows_equal(warehouse.raw.read().drop("file_path"), expected)
    rows_per_file_df = warehouse.raw.read(with_files=True).groupBy("data_file").count()
    assert rows_per_file_df.filter("count > 300").isEmpty()
    assert all("/version=2/" in folder for folder in warehouse.raw.files()[0].folders)
    assert (
        warehouse.raw.append(
            made_up.create_input_df(spark, "raw_votes", [{}]), "history"
        )
        == 0
    )
    assert (
        warehouse.raw.append(made_up.create_input_df(spark, "raw_votes", [{}]), "later")
        == 1
    )
    assert warehouse.raw.read().count() == len(expected) + 1


def test_canonical_mart_merges_spellings_and_fills_missing_codes(spark, tmp_path):
    rows = [
        *[make_vote(10, 1, nm_municipio="SÃO TOMÉ", nm_votavel="B")] * 2,
        make_vote(10, 3, nm_municipio="São Tomé", nm_votavel=None, nu_secao=2),
        *[make_vote(10, 5, cd_municipio=None, nm_municipio="SAO TOM", nm_votavel="A")]
        * 2,
        make_vote(20, 5, cd_municipio=None, nm_municipio="SAO TOM", nm_votavel=None),
        make_vote(
            None, 7, cd_municipio=None, nm_municipio="ELSEWHERE", nm_votavel="WHO"
        ),
        make_vote(
            10, 1, cd_cargo=3, nm_municipio="SÃO TOMÉ", nm_votavel="C", sg_uf="BB"
        ),
    ]
    mart_df = canonical_municipal_results(
        spark, made_up.write_tables(tmp_path, raw_votes=rows)
    )
    columns = "uf codigo_municipio nome_municipio nome_candidato total_votos_municipio"
    assert_rows_equal(
        mart_df.select(*columns.split(), "percentual_no_municipio", "total_secoes"),
        [
            ("AA", 1, "SÃO TOMÉ", "A", 15, 75.0, 2),
            ("AA", 1, "SÃO TOMÉ", None, 5, 25.0, 1),
            ("AA", None, "ELSEWHERE", "WHO", 7, 100.0, 1),
            ("BB", 1, "SÃO TOMÉ", "C", 1, 100.0, 1),
        ],
    )


def test_canonical_mart_matches_mart_built_from_canonicalized_rows(
    spark, data, tmp_path
):
    def get_entity_keys(row: dict) -> dict[str, tuple]:
        contest_state = row["uf"] if row["codigo_cargo"] != 1 else None
        return {
            "nome_municipio": (row["codigo_municipio"],),
            "nome_candidato": (
                row["numero_candidato"],
                row["codigo_cargo"],
                contest_state,
            ),
        }

    staged_rows = fetch_statement_records("staging_build", data)
    spelling_counts = defaultdict(Counter)
    for row in staged_rows:
        for column, key in get_entity_keys(row).items():
            if key[0] is not None and row[column] is not None:
                spelling_counts[key][row[column]] += 1
    repairs = collect_records(municipality_code_repair(spark, data))
    repaired_codes = {
        (row["uf"], row["nome_municipio"]): row["codigo_municipio"] for row in repairs
    }
    for row in staged_rows:
        if row["codigo_municipio"] is None:
            row["codigo_municipio"] = repaired_codes[row["uf"], row["nome_municipio"]]
        for column, key in get_entity_keys(row).items():
            row[column] = max(
                sorted(spelling_counts[key]),
                key=spelling_counts[key].get,
                default=row[column],
            )
    raw_rows = [
        dict(zip(make_vote(1, 1), row.values(), strict=False)) for row in staged_rows
    ]
    canonical_dir = made_up.write_tables(tmp_path, raw_votes=raw_rows)
    mart_df = canonical_municipal_results(spark, data)
    assert_matches_statement(
        mart_df, "municipal_results", canonical_dir, ["updated_at"]
    )

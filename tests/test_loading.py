"""Test that repeated, incremental and interrupted raw table loads never duplicate or lose votes."""

from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from tallyworks import schemas
from tallyworks.plans.loading import (
    get_file_store,
    load_files,
    load_in_batches,
    reload_changed_files,
)
from tallyworks.sources.csv_sources import ManifestSource, StoreSource, TableSource
from tallyworks.storage.folders import VersionedTable
from tests import brute_force, made_up
from tests.compare import assert_rows_equal, collect_records
from tests.made_up import make_result_csv


def make_table_source(spark, **contents: bytes) -> TableSource:
    files = [
        made_up.make_file_row(f"landing/{name}.csv", data)
        for name, data in contents.items()
    ]
    return TableSource(made_up.create_input_df(spark, "vote_files", files))


def test_raw_table_is_empty_with_expected_schema_before_first_load(warehouse):
    assert dict(warehouse.raw.read().dtypes) == schemas.get_column_types(
        schemas.LOADED_VOTES
    )
    assert warehouse.raw.read().isEmpty()


def test_rerun_replaces_only_changed_files(spark, warehouse):
    raw_table = warehouse.raw
    original = make_table_source(
        spark,
        same=make_result_csv(1),
        edited=make_result_csv(2, 2),
        voided=make_result_csv(3),
    )
    assert load_files(raw_table, original) == 4
    unchanged_rows = collect_records(raw_table.read().filter("qt_votos = 1"))
    assert load_files(raw_table, original) == 0

    updated = make_table_source(
        spark,
        same=make_result_csv(1),
        edited=make_result_csv(5),
        voided=make_result_csv(0),
    )
    assert load_files(raw_table, updated) == 1

    assert_rows_equal(raw_table.read().select("qt_votos"), [(1,), (5,)])
    assert collect_records(raw_table.read().filter("qt_votos = 1")) == unchanged_rows
    expected_ledger = [
        ("landing/same.csv", 1),
        ("landing/edited.csv", 1),
        ("landing/voided.csv", 0),
    ]
    assert_rows_equal(
        raw_table.sources().select("file_path", "rows_kept"), expected_ledger
    )

    assert load_files(raw_table, original) == 3
    assert_rows_equal(raw_table.read().select("qt_votos"), [(1,), (2,), (2,), (3,)])


def test_compaction_preserves_rows_and_replaces_data_files(spark, warehouse):
    raw_table = warehouse.raw
    source = make_table_source(
        spark, same=make_result_csv(1), edited=make_result_csv(5)
    )
    load_files(
        raw_table,
        make_table_source(spark, same=make_result_csv(1), edited=make_result_csv(2, 2)),
    )
    load_files(raw_table, source)
    before_df = raw_table.read()

    assert raw_table.compact() == 2

    assert_rows_equal(
        raw_table.read(), [row.values() for row in collect_records(before_df)]
    )
    assert not set(raw_table.read().inputFiles()) & set(before_df.inputFiles())
    assert load_files(raw_table, source) == 0


def test_load_failing_before_ledger_commit_adds_no_visible_rows(
    spark, warehouse, monkeypatch
):
    source = make_table_source(spark, a=make_result_csv(1, 1), b=make_result_csv(2))
    batches = load_in_batches(warehouse.raw, source, min_batches=2)
    assert next(batches) == 2

    original_write = VersionedTable.write

    def fail_on_ledger_write(table, *args):
        if table.folder.endswith("ledger"):
            raise OSError("storage went away")
        original_write(table, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(VersionedTable, "write", fail_on_ledger_write)
        next(batches)
    assert_rows_equal(warehouse.raw.read().select("qt_votos"), [(1,), (1,)])

    assert load_files(warehouse.raw, source) == 1
    assert_rows_equal(warehouse.raw.read().select("qt_votos"), [(1,), (1,), (2,)])


def test_manifest_load_does_not_revert_manually_edited_file(spark, warehouse):
    store = get_file_store(warehouse)
    store.put(make_table_source(spark, a=make_result_csv(1)).table)
    assert load_files(warehouse.raw, ManifestSource(store)) == 1
    Path(store.root, "landing", "a.csv").write_bytes(make_result_csv(22, 33))

    assert load_files(warehouse.raw, StoreSource(store)) == 2

    assert load_files(warehouse.raw, ManifestSource(store)) == 0
    assert_rows_equal(warehouse.raw.read().select("qt_votos"), [(22,), (33,)])


def test_append_resolves_columns_by_name_and_is_idempotent(spark, warehouse):
    batch_df = spark.range(2).select(
        lit(7).alias("qt_votos"), lit("AA").alias("sg_uf"), "id"
    )
    assert warehouse.raw.append(batch_df, "monday") == 2
    assert warehouse.raw.append(batch_df, "monday") == 0
    assert warehouse.raw.append(batch_df, "tuesday") == 2
    assert_rows_equal(
        warehouse.raw.read().select("sg_uf", "nu_zona", "qt_votos"),
        [("AA", None, 7)] * 4,
    )


def test_reload_from_archives_reports_every_file(spark, data):
    existing_files = brute_force.landed_files(data)
    expected = []
    for path, content in (
        existing_files | brute_force.get_landed_members(data)
    ).items():
        old_rows, new_rows = (
            brute_force.load({path: payload})
            for payload in (existing_files.get(path, b""), content)
        )
        action = {None: "added", content: "unchanged"}.get(
            existing_files.get(path), "replaced"
        )
        vote_totals = [
            sum(row["qt_votos"] or 0 for row in rows) for rows in (old_rows, new_rows)
        ]
        expected.append((path, action, len(old_rows), len(new_rows), *vote_totals))
    assert_rows_equal(reload_changed_files(spark, data), expected)

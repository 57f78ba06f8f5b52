"""Tests for inspecting and extracting archives read from a table or a directory."""

import hashlib
import os
import posixpath
from datetime import UTC
from pathlib import Path
from urllib.parse import unquote

import pytest

from tallyworks.sources import archives
from tallyworks.sources.csv_sources import StoreSource
from tallyworks.sources.file_store import RANGE_BYTES, FileStore, encode_location
from tallyworks.sources.task_io import SharedFolder
from tests import brute_force, made_up
from tests.compare import assert_rows_equal, collect_records


def expected_landing(data: str) -> list[tuple]:
    return [
        (path, archive_id, len(content), hashlib.sha256(content).hexdigest())
        for path, (archive_id, content) in brute_force.land_archives(data).items()
    ]


def expected_manifest(data: str) -> list[tuple]:
    rows, first_ids = [], {}
    for archive in brute_force.read_archives_oldest_first(data):
        first_id = first_ids.setdefault(archive["content"], archive["archive_id"])
        entries = brute_force.extract_archive(archive["content"])
        metrics = [None] * 3
        if entries is not None:
            sizes = [len(content) for _, content in entries if content is not None]
            skipped_count = sum(
                content is None and not name.endswith("/") for name, content in entries
            )
            metrics = [len(sizes), sum(sizes), skipped_count]
        rows.append((archive["archive_id"], entries is not None, *metrics, first_id))
    return rows


def test_archive_manifest_matches_reference(spark, data):
    assert_rows_equal(archives.archive_manifest(spark, data), expected_manifest(data))


def test_landing_writes_only_latest_member_per_path(spark, data, tmp_path):
    root = tmp_path / "nested" / "the store"
    store = FileStore(spark, str(root))
    assert_rows_equal(
        archives.archive_landing(spark, data, store), expected_landing(data)
    )

    members = brute_force.get_landed_members(data)
    on_disk = {path: path.read_bytes() for path in tmp_path.rglob("*.csv")}
    assert on_disk == {
        root / encode_location(path): content for path, content in members.items()
    }
    assert all(path.resolve().is_relative_to(root / "landing") for path in on_disk)
    assert_rows_equal(
        store.landed_files().select("file_path"), [(path,) for path in members]
    )


def test_landing_overwrites_stored_files_and_reports_unreadable_archives(
    spark, tmp_path
):
    store = FileStore(spark, str(tmp_path))
    store.put(
        made_up.create_input_df(
            spark, "vote_files", [made_up.make_file_row("landing/a.csv", b"older")]
        )
    )
    downloads = [
        made_up.make_archive_row(1, made_up.make_zip(("a.csv", b"new"))),
        made_up.make_archive_row(2, b"?"),
    ]

    landing = archives.land_archives(
        made_up.create_input_df(spark, "vote_archives", downloads), store
    )

    assert (tmp_path / "landing" / "a.csv").read_bytes() == b"new"
    assert_rows_equal(landing.unreadable.select("archive_id"), [(2,)])
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/unreadable_archives").select("archive_id"),
        [(2,)],
    )


def test_incremental_landing_skips_processed_archives_and_unchanged_files(
    spark, tmp_path
):
    store = FileStore(spark, str(tmp_path))

    def land_downloads(*downloads: dict):
        landing = archives.land_archives(
            made_up.create_input_df(spark, "vote_archives", downloads), store
        )
        return landing.files.select("file_path", "archive_id")

    land_downloads(
        made_up.make_archive_row(
            1, made_up.make_zip(("a.csv", b"same"), ("b.csv", b"old"))
        )
    )
    initial_stat = (tmp_path / "landing" / "a.csv").stat()
    # Use invalid ZIP bytes so that reprocessing the first archive would report it as unreadable.
    processed = made_up.make_archive_row(1, b"?")
    newer = made_up.make_archive_row(
        2, made_up.make_zip(("a.csv", b"same"), ("b.csv", b"new")), minutes=5
    )
    superseded = made_up.make_archive_row(
        3, made_up.make_zip(("b.csv", b"stale")), minutes=1
    )

    for downloads in (
        [processed, newer],
        [processed, newer, superseded],
        [processed, newer, superseded],
    ):
        assert_rows_equal(
            land_downloads(*downloads), [("landing/a.csv", 2), ("landing/b.csv", 2)]
        )

    assert (
        tmp_path / "landing" / "a.csv"
    ).stat().st_mtime_ns == initial_stat.st_mtime_ns
    assert (tmp_path / "landing" / "b.csv").read_bytes() == b"new"
    assert not (tmp_path / "unreadable_archives").exists()
    assert len(list((tmp_path / "manifest").iterdir())) == 3


def test_manifest_fingerprints_match_file_listing(spark, warehouse):
    store = FileStore(spark, warehouse.path("store"))
    sizes = [0, 5, RANGE_BYTES, RANGE_BYTES + 1]
    files = [
        made_up.make_file_row(f"landing/{size}.csv", b"x" * size) for size in sizes
    ]
    store.put(made_up.create_input_df(spark, "vote_files", files))
    manifest_rows = collect_records(store.manifest().drop("modified_at"))
    for path in Path(store.root, "landing").iterdir():
        os.utime(path, (0, 0))
    listing_df = StoreSource(store).candidates().filter("year(modified_at) = 1970")
    assert_rows_equal(
        listing_df.drop("modified_at"), [row.values() for row in manifest_rows]
    )


def test_interrupted_write_preserves_existing_file(tmp_path):
    def yield_chunk_then_fail():
        yield b"half"
        raise OSError("executor lost")

    folder = SharedFolder(tmp_path.as_uri())
    folder.write("landing/a.csv", [b"whole"])
    with pytest.raises(OSError, match="executor lost"):
        folder.write("landing/a.csv", yield_chunk_then_fail())
    assert [path.read_bytes() for path in tmp_path.rglob("*.csv")] == [b"whole"]


def test_archives_in_directory_are_split_across_tasks(
    spark, odd_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(archives, "SHARE_BYTES", 150)
    input_dir = tmp_path / "in box"
    input_dir.mkdir()
    archive_rows = sorted(
        brute_force.read_archives_oldest_first(odd_data),
        key=lambda row: row["archive_id"],
    )
    for archive_id, archive in enumerate(archive_rows, start=1):
        archive["archive_id"] = archive_id
        path = input_dir / f"{archive_id:02}.zip"
        path.write_bytes(archive["content"])
        os.utime(path, (0, archive["fetched_at"].replace(tzinfo=UTC).timestamp()))
    data = made_up.write_tables(tmp_path / "data", vote_archives=archive_rows)

    archives_df = archives.list_archives(spark, str(input_dir))

    assert_rows_equal(archives.describe_archives(archives_df), expected_manifest(data))
    landing = archives.land_archives(
        archives_df, FileStore(spark, str(tmp_path / "store"))
    )
    assert_rows_equal(landing.files, expected_landing(data))


@pytest.mark.parametrize(
    "path", ["landing/_b/..a.csv", "landing/lote 1/relação+2.v1.csv"]
)
def test_encode_location_leaves_safe_paths_unchanged(path):
    assert encode_location(path) == path


@pytest.mark.parametrize(
    "name", ["../a.csv", "/a.csv", "b//.././a.csv", "..\\a.csv", "c:a.csv"]
)
def test_encode_location_is_reversible_and_prevents_path_traversal(name):
    location = encode_location(f"landing/{name}")
    assert location.startswith("landing/") and location == posixpath.normpath(location)
    assert ":" not in location and "\\" not in location
    assert unquote(location) == f"landing/{name}"

"""Tests comparing CSV ingestion against a character-by-character reference parser."""

import csv
import io
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tallyworks.functions.times import utc_now
from tallyworks.marts.tallies import TALLY_KEY
from tallyworks.plans.loading import get_file_store, load_files, raw_vote_load
from tallyworks.quality import files
from tallyworks.schemas import REJECTION_REASONS
from tallyworks.sources.csv_files import HEADER_ALIASES
from tallyworks.sources.csv_sources import StoreSource
from tallyworks.streaming.ingest import stream_file_load
from tests import brute_force, made_up
from tests.compare import assert_rows_equal, collect_records


@pytest.mark.parametrize("seed", range(20))
def test_reference_parser_matches_stdlib_csv(seed):
    content = made_up.make_fuzzed_csv(seed).replace(b"\r", b"")
    expected = csv.reader(io.StringIO(content.decode(), newline=""), delimiter=";")
    assert [fields for _, fields in brute_force.split_csv(content)] == list(
        filter(None, expected)
    )


def test_file_format_profile_matches_reference(spark, data):
    expected = [
        (path, len(content), *brute_force.detect_file_format(content))
        for path, content in brute_force.landed_files(data).items()
    ]
    assert_rows_equal(files.file_format_profile(spark, data), expected)


def test_raw_vote_load_matches_reference(spark, data):
    loaded_df = raw_vote_load(spark, data)
    expected = brute_force.load(brute_force.landed_files(data))
    assert_rows_equal(loaded_df.drop("created_at"), [row.values() for row in expected])
    (timestamp_row,) = collect_records(loaded_df.select("created_at").distinct())
    assert (
        timedelta(0) <= utc_now() - timestamp_row["created_at"] < timedelta(minutes=30)
    )


def test_streaming_load_matches_reference(spark, data):
    groups = defaultdict(list)
    for row in brute_force.load(brute_force.landed_files(data)):
        groups[row["file_path"], row["cd_cargo"]].append(row["qt_votos"])
    expected = [
        (*key, len(votes), sum(filter(None, votes)) or None)
        for key, votes in groups.items()
    ]
    assert_rows_equal(stream_file_load(spark, data), expected)


@pytest.mark.parametrize("range_bytes", [2, 37])
def test_byte_range_reads_match_reference(spark, warehouse, odd_data, range_bytes):
    contents = {
        path: content
        for path, content in brute_force.landed_files(odd_data).items()
        if len(content) < 6000 * range_bytes
    }
    store = get_file_store(warehouse)
    file_rows = [made_up.make_file_row(*file) for file in contents.items()]
    assert store.put(made_up.create_input_df(spark, "vote_files", file_rows)) == len(
        contents
    )
    load_files(warehouse.raw, StoreSource(store, range_bytes))
    expected = [row.values() for row in brute_force.load(contents)]
    assert_rows_equal(warehouse.raw.read().drop("created_at"), expected)


def test_header_alias_report_matches_reference(spark, data):
    parsed_files = map(brute_force.split_csv, brute_force.landed_files(data).values())
    header_counts = Counter(tuple(records[0][1]) for records in parsed_files if records)
    column_by_alias = {
        alias: column for column, aliases in HEADER_ALIASES.items() for alias in aliases
    }
    expected = []
    for header, count in header_counts.items():
        used_indices = brute_force.get_column_positions(list(header)).values()
        for index, name in enumerate(header):
            role = (
                "used"
                if index in used_indices
                else "shadowed" if name in column_by_alias else "unknown"
            )
            expected.append(
                (
                    "|".join(header),
                    index + 1,
                    name,
                    column_by_alias.get(name),
                    role,
                    count,
                )
            )
    assert_rows_equal(files.header_alias_report(spark, data), expected)


def test_file_load_counts_match_reference(spark, data):
    expected = []
    for path, content in brute_force.landed_files(data).items():
        records = brute_force.parse_file(content)
        reason_counts = Counter(record["reason"] for record in records)
        votes = sum(row["qt_votos"] or 0 for row in brute_force.load({path: content}))
        counts = [reason_counts[reason] for reason in (*REJECTION_REASONS, None)]
        expected.append((path, len(records), *counts, votes))
    assert_rows_equal(files.file_load_counts(spark, data), expected)


def test_quarantines_rejected_records(spark, data, tmp_path):
    expected = [
        (path, record["number"], record["reason"], record["text"])
        for path, content in brute_force.landed_files(data).items()
        for record in brute_force.parse_file(content)
        if record["reason"]
    ]
    quarantine_dir = str(tmp_path / "rejected")
    assert_rows_equal(
        files.rejected_record_quarantine(spark, data, quarantine_dir), expected
    )
    assert spark.read.parquet(quarantine_dir).count() == len(expected)


def test_overlapping_files_match_reference(spark, data):
    mtime_by_path = {
        f["file_path"]: f["modified_at"]
        for f in brute_force.read_table(data, "vote_files")
    }
    file_votes_by_key = defaultdict(Counter)
    for row in brute_force.load(brute_force.landed_files(data)):
        row["sg_uf"] = row["sg_uf"] and row["sg_uf"].strip(" ").upper()
        file_votes_by_key[tuple(row[name] for name in TALLY_KEY)][row["file_path"]] += (
            row["qt_votos"] or 0
        )
    metrics_by_path = defaultdict(list)
    for votes in file_votes_by_key.values():
        latest_path = max(sorted(votes), key=mtime_by_path.get)
        for path in votes:
            metrics_by_path[path].append(
                (
                    1,
                    len(votes) > 1,
                    path != latest_path,
                    votes[path] * (path != latest_path),
                )
            )
    totals_by_path = {
        path: list(map(sum, zip(*metrics, strict=True)))
        for path, metrics in metrics_by_path.items()
    }
    expected = [
        (path, *totals, totals[0] == totals[2])
        for path, totals in totals_by_path.items()
    ]
    assert_rows_equal(files.overlapping_files(spark, data), expected)

"""Tests for audit and analytics edge cases that the reference SQL covers rarely or not at all."""

import unicodedata
from collections import defaultdict

import pytest

from tallyworks.analytics.parties import allocate_seats, compute_share_correlations
from tallyworks.monitoring.batches import log_batch, with_int_counts
from tallyworks.quality.names import (
    municipality_code_repair,
    match_missing_municipality_codes,
)
from tallyworks.quality.rows import profile_columns, quarantine_rows
from tallyworks.quality.sections import (
    find_duplicate_results,
    identical_sections,
    find_outlier_sections,
)
from tallyworks.storage.audit_log import Attempt, AuditLog
from tests import brute_force, made_up
from tests.compare import assert_rows_equal, collect_records, fetch_statement_records
from tests.made_up import create_staged_df, make_vote


def normalize_name(name: str) -> str:
    decomposed = unicodedata.normalize("NFD", name)
    return "".join(
        c for c in decomposed if not unicodedata.category(c).startswith("M")
    ).upper()


def test_municipality_code_repair_matches_reference(spark, data):
    known_municipalities = set()
    votes_without_code = defaultdict(list)
    for row in fetch_statement_records("staging_build", data):
        if row["codigo_municipio"] is None:
            votes_without_code[row["uf"], row["nome_municipio"]].append(
                row["quantidade_votos"]
            )
        else:
            known_municipalities.add(
                (
                    row["uf"],
                    normalize_name(row["nome_municipio"]),
                    row["codigo_municipio"],
                )
            )
    expected = []
    for (state, name), votes in votes_without_code.items():
        codes_by_distance = defaultdict(set)
        for known_state, known_name, code in known_municipalities:
            if known_state == state and known_name and normalize_name(name):
                codes_by_distance[
                    brute_force.edit_distance(normalize_name(name), known_name)
                ].add(code)
        distance = min(
            (edits for edits in codes_by_distance if edits <= 2), default=None
        )
        codes = codes_by_distance[distance]
        repaired_code = min(codes) if len(codes) == 1 else None
        expected.append(
            (state, name, len(votes), sum(votes), distance, len(codes), repaired_code)
        )
    assert_rows_equal(municipality_code_repair(spark, data), expected)


def test_proposes_code_only_when_closest_matches_agree(spark):
    names_by_code = {
        1: "SÃO BENTO",
        2: "SAO BENTA",
        3: "RIO CLARO",
        4: "RIO CLARO",
        5: "PORTO ALTO DO SUL",
    }
    expected_matches = {
        "Sa\u0303o Bento": (0, 1, 1),
        "SAO BENT": (1, 2, None),
        "RIO CLARO": (0, 2, None),
        "PRTO ALTO DO SULL": (2, 1, 5),
        "PRTO ALT DO SULL": (None, 0, None),
    }
    rows = [
        make_vote(10, 1, cd_municipio=code, nm_municipio=name)
        for code, name in names_by_code.items()
    ]
    rows += [
        make_vote(10, 1, cd_municipio=None, nm_municipio=name)
        for name in expected_matches
    ]
    repaired_df = match_missing_municipality_codes(create_staged_df(spark, rows)).drop(
        "uf", "row_count", "total_votos"
    )
    assert_rows_equal(
        repaired_df, [(name, *match) for name, match in expected_matches.items()]
    )


def test_profile_of_empty_table_includes_every_column(spark):
    profile = collect_records(
        profile_columns(made_up.create_input_df(spark, "raw_votes", []))
    )
    assert len(profile) == 13
    assert {(row["row_count"], row["distinct_count"]) for row in profile} == {(0, 0)}
    assert [row["padded_count"] for row in profile].count(0) == 4


def test_quarantine_splits_input_without_losing_rows(spark, tmp_path):
    rows = [make_vote(10, 1), *[make_vote(None, 2, nr_turno=3)] * 2]
    valid_df, quarantined_df = quarantine_rows(
        create_staged_df(spark, rows), str(tmp_path)
    )
    assert_rows_equal(valid_df.select("quantidade_votos"), [(1,)])
    assert_rows_equal(
        quarantined_df.select("failed_checks"), [("turno_invalid,candidato_null",)] * 2
    )


def test_flags_extreme_vote_share_as_outlier_unless_other_shares_are_constant(spark):
    shares_by_municipality = {
        1: [50, 52, 54, 56, 99],
        2: [50, 50, 50, 50, 99],
        3: [50, 52, 54, 99],
    }
    rows = [
        make_vote(
            number, votes, nr_turno=2, cd_municipio=municipality, nu_secao=section
        )
        for municipality, leader_shares in shares_by_municipality.items()
        for section, share in enumerate(leader_shares)
        for number, votes in [(10, share), (20, 100 - share)]
    ]
    expected = [(1, 1, 4, 0.99, 0.54, 0.6745 * 0.45 / 0.02)]
    assert_rows_equal(find_outlier_sections(create_staged_df(spark, rows)), expected)


def test_duplicate_results_reference_first_matching_section(spark):
    results = {
        1: {10: 5, 20: 7},
        2: {10: 5, 20: 7},
        3: {10: 7, 20: 5},
        4: {10: 5, 20: 7, 30: 1},
        5: {10: 5},
        6: {10: 5},
    }
    rows = [
        make_vote(*tally, nu_secao=section)
        for section, result in results.items()
        for tally in result.items()
    ]
    resent_row = make_vote(10, 5, nu_secao=2)
    duplicates_df = find_duplicate_results(create_staged_df(spark, [*rows, resent_row]))
    actual_df = duplicates_df.select(
        "secao", "options", "total_votos", "sections_alike", "first_secao"
    )
    assert_rows_equal(
        actual_df,
        [(1, 2, 12, 2, 1), (2, 2, 12, 2, 1), (5, 1, 5, 2, 5), (6, 1, 5, 2, 5)],
    )


def test_identical_sections_detects_runoff_duplicates_and_compares_deputy_votes(
    spark, tmp_path
):
    rows = [
        make_vote(10, 50, nr_turno=turno, nu_secao=section)
        for turno in (1, 2)
        for section in (1, 2)
    ]
    rows += [
        make_vote(1001, section, cd_cargo=7, nu_secao=section) for section in (1, 2)
    ]
    duplicates_df = identical_sections(
        spark, made_up.write_tables(tmp_path, raw_votes=rows)
    )
    assert_rows_equal(duplicates_df.select("turno", "secao"), [(2, 1), (2, 2)])


def test_alternating_audit_log_writers_assign_unique_ids(spark, warehouse):
    attempt = Attempt(
        "weekly",
        made_up.BASE_TIMESTAMP,
        "load",
        made_up.BASE_TIMESTAMP,
        None,
        "running",
    )
    first_writer = warehouse.log
    second_writer = AuditLog(spark, warehouse.log.folder)
    assert [
        log.record(attempt)
        for log in (first_writer, first_writer, second_writer, first_writer)
    ] == [1, 2, 3, 4]


def test_count_above_int_max_is_stored_and_raises_on_downcast(warehouse):
    timestamp = made_up.BASE_TIMESTAMP
    warehouse.log.record(
        Attempt("big", timestamp, "load", timestamp, timestamp, "success", 2**31)
    )
    assert_rows_equal(warehouse.log.read().select("records_processed"), [(2**31,)])
    with pytest.raises(Exception, match="entry 1 counts 2147483648 records"):
        with_int_counts(warehouse.log.read()).collect()


def test_seat_allocation_breaks_ties_by_most_votes_then_lowest_party_number(spark):
    totals = {"AA": {10: 100, 2001: 150, 20: 50}, "BB": {30: 5, 20: 5, 10: 5, 96: 99}}
    rows = [
        make_vote(*tally, cd_cargo=6, sg_uf=uf)
        for uf in totals
        for tally in totals[uf].items()
    ]
    seats_df = allocate_seats(create_staged_df(spark, rows), seats=2).select(
        "uf", "partido", "seats"
    )
    assert_rows_equal(
        seats_df,
        [("AA", 10, 0), ("AA", 20, 2), ("BB", 10, 1), ("BB", 20, 1), ("BB", 30, 0)],
    )


def test_share_correlation_handles_disjoint_sections_and_is_null_for_constant_shares(
    spark,
):
    sections = [
        {(1, 10): 1, (1, 30): 2, (3, 40): 1},
        {(1, 20): 3, (1, 30): 6, (3, 50): 1},
    ]
    rows = [
        make_vote(number, votes, cd_cargo=office, nu_secao=section)
        for section, tallies in enumerate(sections)
        for (office, number), votes in tallies.items()
    ]
    expected = [(10, 40, 1.0), (10, 50, -1.0), (20, 40, -1.0), (20, 50, 1.0)]
    correlations_df = compute_share_correlations(create_staged_df(spark, rows)).drop(
        "uf", "sections"
    )
    assert_rows_equal(correlations_df, [*expected, (30, 40, None), (30, 50, None)])


def test_log_batch_appends_without_modifying_existing_entries(spark, warehouse):
    batch_df = made_up.create_input_df(
        spark, "raw_votes", [make_vote(10, 1), make_vote(10, None, sg_uf=None)]
    )
    initial_entries = collect_records(log_batch(warehouse.log, batch_df).orderBy("id"))
    appended_df = log_batch(warehouse.log, batch_df).select("id", "dag_id", "status")

    assert_rows_equal(
        appended_df, [(3, "lote_??", "failed"), (4, "lote_AA", "success")]
    )
    assert (
        collect_records(warehouse.log.read().filter("id <= 2").orderBy("id"))
        == initial_entries
    )
    assert all(entry["start_time"] <= entry["end_time"] for entry in initial_entries)

"""Edge-case tests with hand-computed results: ties, null keys, exact 50% shares and rounding."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date, datetime, timedelta
from functools import partial

import pytest

from tallyworks.analytics import electorate, geography, parties, races
from tallyworks.marts import reports, results
from tallyworks.monitoring import runs
from tallyworks.plans import corrections
from tallyworks.quality import files, names, rows, sections
from tests.compare import assert_rows_equal
from tests.made_up import (
    BASE_TIMESTAMP,
    make_register_entry,
    make_file_row,
    make_vote,
    write_tables,
)

P, G, S = "Presidente", "Governador", "Senador"
COLUMN_ALIASES = {
    "turno": "nr_turno",
    "uf": "sg_uf",
    "place": "cd_municipio",
    "town": "nm_municipio",
    "zone": "nu_zona",
    "section": "nu_secao",
    "office": "cd_cargo",
    "name": "nm_votavel",
    "at": "created_at",
}


def make_vote_rows(votes: dict[int | None, int | None], **overrides) -> list[dict]:
    """Build one raw vote row per ballot number, resolving overrides through COLUMN_ALIASES."""
    columns = {COLUMN_ALIASES[alias]: value for alias, value in overrides.items()}
    return [make_vote(number, count, **columns) for number, count in votes.items()]


def day(days: int) -> datetime:
    return BASE_TIMESTAMP + timedelta(days=days)


def log(*entries: tuple[str, str | None, dict]) -> list[dict]:
    """Build run log rows with sequential IDs from (task, status, column overrides) tuples."""
    run_defaults = {"dag_id": "a", "execution_date": BASE_TIMESTAMP}
    return [
        {"id": entry_id, **run_defaults, "task_id": task, "status": status} | overrides
        for entry_id, (task, status, overrides) in enumerate(entries)
    ]


def make_time_range(seconds: float) -> dict:
    return {
        "start_time": BASE_TIMESTAMP,
        "end_time": BASE_TIMESTAMP + timedelta(seconds=seconds),
    }


def make_load_event(days: int, record_count: int) -> tuple[str, str, dict]:
    return (
        "load",
        "success",
        {"execution_date": day(days), "records_processed": record_count},
    )


CASES = {}


def register_case(
    job, tables: list[dict] | dict[str, list[dict]], expected: list[tuple], **job_kwargs
):
    tables = tables if isinstance(tables, dict) else {"raw_votes": tables}
    CASES[job.__name__] = partial(job, **job_kwargs), tables, expected


register_case(
    races.contest_outcomes,
    make_vote_rows({20: 3, 10: 5, 96: 50, None: 50})
    + make_vote_rows({20: 2}, uf="BB")
    + make_vote_rows({40: 1}, office=3)
    + make_vote_rows({1: 2, 2: 1, 3: 1}, office=5),
    [
        (1, P, None, 10, 10, 5, 20, 5, 50.0, "runoff"),
        (1, G, "AA", 1, 40, 1, None, None, 100.0, "elected"),
        (1, S, "AA", 4, 1, 2, 2, 1, 50.0, "elected"),
    ],
)
register_case(
    races.victory_margins,
    make_vote_rows({10: 1, 20: 3})
    + make_vote_rows({30: 2, 95: 9}, place=2)
    + make_vote_rows({20: 4, 10: 4}, place=3),
    [
        (1, P, 1, 20, 10, 2, 50.0, 2),
        (1, P, 2, 30, None, 2, 100.0, 3),
        (1, P, 3, 10, 20, 0, 0.0, 1),
    ],
)
register_case(
    races.round_swing,
    make_vote_rows({10: 2, 20: 2})
    + make_vote_rows({20: 3, 30: 1}, turno=2)
    + make_vote_rows({20: 9}, turno=2, place=2),
    [
        ("AA", 1, P, 20, 2, 3, 50.0, 75.0, 25.0, True),
        ("AA", 1, P, 30, 0, 1, 0.0, 25.0, 25.0, False),
    ],
)
register_case(
    races.leader_history,
    make_vote_rows({10: 5})
    + make_vote_rows({96: 6}, at=day(1))
    + make_vote_rows({96: 1}, at=day(2))
    + make_vote_rows({10: 2}, at=day(4)),
    [
        (1, 1, P, date(2025, 3, 9), date(2025, 3, 10), 10, 5),
        (1, 1, P, date(2025, 3, 10), date(2025, 3, 13), 96, 6),
        (1, 1, P, date(2025, 3, 13), None, 10, 7),
    ],
)
register_case(
    races.count_progress,
    make_vote_rows({20: 2})
    + make_vote_rows({10: 4, 20: 2}, at=day(1))
    + make_vote_rows({10: 9}, at=None),
    [
        (1, datetime(2025, 3, 9, 2), 10, 0, 0, 0.0, 25.0, False),
        (1, datetime(2025, 3, 9, 2), 20, 2, 2, 100.0, 25.0, True),
        (1, datetime(2025, 3, 10, 2), 10, 4, 4, 50.0, 100.0, True),
        (1, datetime(2025, 3, 10, 2), 20, 2, 4, 50.0, 100.0, False),
    ],
)
register_case(
    geography.results_rollup,
    make_vote_rows({10: 1}) + make_vote_rows({None: 31}, zone=None),
    [
        ("nation", 1, None, None, None, None, 31, 96.88, 1),
        ("nation", 1, None, None, None, 10, 1, 3.13, 2),
        ("state", 1, "AA", None, None, None, 31, 96.88, 1),
        ("state", 1, "AA", None, None, 10, 1, 3.13, 2),
        ("municipality", 1, "AA", 1, None, None, 31, 96.88, 1),
        ("municipality", 1, "AA", 1, None, 10, 1, 3.13, 2),
        ("zone", 1, "AA", 1, None, None, 31, 100.0, 1),
        ("zone", 1, "AA", 1, 1, 10, 1, 100.0, 1),
    ],
)
register_case(
    geography.blank_void_rates,
    make_vote_rows({95: 1, 96: 1}) + make_vote_rows({None: 5, 10: 1}, place=None),
    [(1, P, "AA", 1, 0, 1, 1, 1.0, 0.25), (1, P, "AA", None, 6, 0, 0, 0.0, 0.25)],
)
register_case(
    geography.candidate_strongholds,
    make_vote_rows({10: 100, 20: 100}, place=2)
    + make_vote_rows({10: 100, 30: 100})
    + make_vote_rows({10: 100}, place=3),
    [
        (1, "AA", P, 10, 1, 1, 100, 0.5, 0.5 / 0.6),
        (1, "AA", P, 10, 2, 2, 100, 0.5, 0.5 / 0.6),
        (1, "AA", P, 20, 1, 2, 100, 0.5, 2.5),
        (1, "AA", P, 30, 1, 1, 100, 0.5, 2.5),
    ],
)
register_case(
    geography.size_band_results,
    make_vote_rows({10: 4}, place=3)
    + make_vote_rows({10: 3, 96: 1}, place=2)
    + make_vote_rows({10: 9}),
    [
        (1, 1, 10, 1, 4, 4, 3, 75.0),
        (1, 1, 96, 1, 4, 4, 1, 25.0),
        (1, 4, 10, 1, 4, 4, 4, 100.0),
        (1, 7, 10, 1, 9, 9, 9, 100.0),
    ],
)
register_case(
    geography.zone_municipality_areas,
    [
        make_vote(10, 1, cd_municipio=code, nu_zona=zone)
        for code, zone in [(3, 1), (2, 1), (2, 2), (1, 2), (4, None)]
    ]
    + make_vote_rows({10: 1}, place=5, uf="BB"),
    [(1, 1, 3, 2), (2, 1, 3, 2), (3, 1, 3, 2), (4, 4, 1, 0), (5, 5, 1, 1)],
)
register_case(
    parties.party_vote_totals,
    make_vote_rows({10: 1, 9: 50, 95: 50})
    + make_vote_rows({10: 2, 1001: 3}, office=6, uf=" aa")
    + make_vote_rows({10123: 4}, office=7, place=None),
    [("AA", 1, 10, 1, 0, 0, 5, 0), ("AA", None, 10, 0, 0, 0, 0, 4)],
)
register_case(
    parties.vote_concentration,
    make_vote_rows({1001: 1, 1002: 2, 10: 9}, office=6)
    + make_vote_rows({1001: 2, 1002: 2}, office=6, place=2)
    + make_vote_rows({1001: 1, 1002: 1}, office=6, place=3),
    [("AA", 6, 1001, 4, 3, 0.375, 1, 2), ("AA", 6, 1002, 5, 3, 0.36, 2, 1)],
)
register_case(
    parties.elected_deputies,
    make_vote_rows({10: 40, 1003: 5, 1002: 5, 1001: 10, 20: 25, 3001: 15}, office=6),
    [
        ("AA", 10, 1, 1001, 10, 2),
        ("AA", 10, 2, 1002, 5, 2),
        ("AA", 20, 1, None, None, 1),
    ],
    seats=3,
)
register_case(
    parties.seat_proportionality,
    make_vote_rows({10: 75, 20: 25}, office=6),
    [("AA", 2, 1, 1.6, 1.0, 25.0, 25)],
    seats=2,
)
register_case(
    corrections.latest_votes,
    make_vote_rows({10: 9}, at=None)
    + make_vote_rows({10: 1}, uf="aa ", name="A")
    + make_vote_rows({10: 2}, name=None)
    + make_vote_rows({10: 2}, name="B"),
    [(1, 710, "AA", 1, "VILA", 1, 1, 1, P, 10, "B", 2, BASE_TIMESTAMP, 4)],
)
register_case(
    corrections.corrected_results,
    {
        "raw_votes": make_vote_rows({10: 9, 20: 3, 30: 5}) * 2,
        "incoming_votes": make_vote_rows({10: 3, 30: 0}, at=day(1))
        + make_vote_rows({20: 99, 95: 2}),
    },
    [
        (1, 10, "Nominal", 3, 37.5, 1),
        (1, 20, "Nominal", 3, 37.5, 2),
        (1, 95, "Branco", 2, 25.0, 3),
    ],
)
register_case(
    corrections.winner_changes,
    {
        "raw_votes": [
            row
            for code in (1, 2, 3)
            for row in make_vote_rows({20: 5, 10: 4}, place=code)
        ],
        "incoming_votes": make_vote_rows({10: 5}, at=day(1))
        + make_vote_rows({96: 6}, place=2)
        + make_vote_rows({10: 99}, place=3)
        + make_vote_rows({30: 1}, place=4),
    },
    [
        (1, 1, P, 20, 5, 10, 5),
        (1, 2, P, 20, 5, None, None),
        (1, 4, P, None, None, 30, 1),
    ],
)
register_case(
    rows.misplaced_votes,
    make_vote_rows({10: 1, 20: 1}, uf="CC")
    + make_vote_rows({10: 1, 20: 1}, uf="BB")
    + make_vote_rows({10: 99}),
    [(1, "AA", 1, 99, "BB"), (1, "CC", 2, 2, "BB")],
)
register_case(
    rows.double_count_impact,
    make_vote_rows({10: 9}, at=None)
    + make_vote_rows({10: 4, 20: 1})
    + make_vote_rows({10: 2}, section=None) * 2,
    [(1, "AA", P, 10, 2, 2, 1, 17, 6, 11), (1, "AA", P, 20, 1, 0, 0, 1, 1, 0)],
)
register_case(
    rows.staging_loss_report,
    make_vote_rows({10: None, 20: -2}, town=None)
    + make_vote_rows({10: 3}, office=None)
    + make_vote_rows({10: 4}, office=6)
    + make_vote_rows({10: 5}, town="")
    + make_vote_rows({10: 6}, uf=None),
    [
        ("AA", "null_votes", 1, 0, 0.2),
        ("AA", "not_positive", 1, -2, 0.2),
        ("AA", "null_office", 1, 3, 0.2),
        ("AA", "other_office", 1, 4, 0.2),
        ("AA", "staged", 1, 5, 0.2),
        (None, "missing_place", 1, 6, 1.0),
    ],
)
register_case(
    names.name_conflicts,
    make_vote_rows({10: 1}, name="ana", town="Vila")
    + make_vote_rows({10: 1}, name=" ANA", uf="BB")
    + make_vote_rows({10: 1}, name=None),
    [
        ("municipality", None, None, 1, "VILA", 2, "VILA"),
        ("municipality", None, None, 1, "Vila", 1, "VILA"),
        ("candidate", 1, None, 10, "ANA", 1, "ANA"),
        ("candidate", 1, None, 10, "ana", 1, "ANA"),
    ],
)
register_case(
    sections.section_total_mismatches,
    make_vote_rows({10: 3, None: 2})
    + make_vote_rows({96: 9}, office=5)
    + make_vote_rows({10: 3}, section=2),
    [(1, 1, 1, 1, 5, None, 9, 4)],
)
register_case(
    sections.missing_sections,
    make_vote_rows({10: 3, 95: 1})
    + make_vote_rows({10: 9}, turno=2, section=None)
    + make_vote_rows({10: 1}, turno=None, office=3, section=2),
    [(1, 1, 1, 2, 4), (1, 1, 2, 1, None), (1, 1, 2, 2, None)],
)
register_case(
    sections.last_digit_test,
    make_vote_rows({10: 50, 20: 57, 30: 49, 95: 51}) * 25
    + make_vote_rows({10: 50}, turno=2) * 49,
    [
        (1, "AA", P, 50, [25, 0, 0, 0, 0, 0, 0, 25, 0, 0], 200.0, True),
        (2, "AA", P, 49, [49, 0, 0, 0, 0, 0, 0, 0, 0, 0], 441.0, False),
    ],
)
register_case(
    files.header_alias_report,
    {
        "vote_files": [
            make_file_row("landing/a.csv", b"SG_UF;QT_VOTOS"),
            make_file_row("landing/b.csv", b"SG_UF|QT_VOTOS"),
        ]
    },
    [
        ("SG_UF|QT_VOTOS", 1, "SG_UF", "sg_uf", "used", 2),
        ("SG_UF|QT_VOTOS", 2, "QT_VOTOS", "qt_votos", "used", 2),
    ],
)
register_case(
    reports.municipalities_won,
    make_vote_rows({10: 5, 20: 5}, place=2)
    + make_vote_rows({10: 5}, place=3, name="X")
    + make_vote_rows({96: 9, 20: 8}),
    [(1, "AA", P, 10, 2, 1, 10, 2)],
)
register_case(
    reports.winner_search,
    make_vote_rows({10: 2}, name="ANA TOLUMBRA")
    + make_vote_rows({10: 2}, name="Tolumbra", place=2)
    + make_vote_rows({20: 2}, name="TOLUMBRA", place=2),
    [(1, 1, P, "AA", "VILA", "ANA TOLUMBRA", 2)],
)
register_case(
    results.office_list_results,
    make_vote_rows({None: 1, 1001: 1, 95: 1}, office=6)
    + make_vote_rows({1001: 2}, office=7),
    [
        (1, "AA", 6, 95, "Outro", "Branco", 1, 33.33, 1),
        (1, "AA", 6, 1001, "Outro", "Nominal", 1, 33.33, 2),
        (1, "AA", 6, None, "Outro", "Nominal", 1, 33.33, 3),
        (1, "AA", 7, 1001, "Outro", "Nominal", 2, 100.0, 1),
    ],
)
register_case(
    runs.task_reliability,
    {
        "run_log": log(
            *(
                ("load", " Success", make_time_range(seconds))
                for seconds in (1, 2.5, -1)
            ),
            ("load", "failed", make_time_range(99)),
            ("load", "running", {"execution_date": day(1)}),
        )
    },
    [
        ("load", date(2025, 3, 3), 4, 3, 1, 0.25, 1.75, 2.5),
        ("load", date(2025, 3, 10), 1, 0, 0, None, None, None),
    ],
)
register_case(
    runs.run_resume_points,
    {
        "run_log": log(
            ("download", "SUCCESS", {}),
            ("download", "failed", {}),
            ("load", "failed", {"error_message": "first"}),
            ("load", " Failed", {"error_message": "second"}),
            ("marts", "success", {"dag_id": "b"}),
        )
    },
    [
        ("a", BASE_TIMESTAMP, "load", 1, 2, "failed", "second"),
        ("b", BASE_TIMESTAMP, "download", 1, 0, None, None),
    ],
)
register_case(
    runs.load_volume_alerts,
    {
        "run_log": log(
            make_load_event(0, 999),
            make_load_event(0, 100),
            make_load_event(1, 50),
            make_load_event(2, 150),
            make_load_event(3, 199),
        )
    },
    [("a", day(1), 50, 100.0, "low"), ("a", day(2), 150, 75.0, "high")],
)
register_case(
    electorate.turnout_rates,
    {
        "raw_votes": make_vote_rows({10: 3, 96: 1}) * 2
        + make_vote_rows({10: 2}, section=None)
        + make_vote_rows({10: 7}, place=2),
        "section_electorate": [
            make_register_entry(*entry) for entry in [(1, 1, 99), (2, 1, 5), (3, 2, 3)]
        ],
    },
    [
        (1, 1, 2, 1, 8, 6, 2, 0.75, 0.25),
        (2, 1, 2, 0, 8, 0, 8, 0.0, 1.0),
        (1, 2, 0, 0, None, 7, None, None, None),
        (2, 2, 0, 0, None, 0, None, None, None),
    ],
)
register_case(
    electorate.race_calls,
    {
        "raw_votes": make_vote_rows({10: 14, 20: 4})
        + make_vote_rows({10: 15, 20: 4}, turno=2)
        + make_vote_rows({10: 10, 20: 10, 30: 10}, office=3)
        + make_vote_rows({101: 1}, office=5, section=None),
        "section_electorate": [
            make_register_entry(1, 1, 50),
            make_register_entry(2, 2, 10),
            make_register_entry(3, 2, -1),
        ],
    },
    [
        (1, P, None, 10, 18, 14, 4, 2, 1, 10, "open"),
        (2, P, None, 10, 19, 15, 4, 2, 1, 10, "elected"),
        (1, G, "AA", 10, 30, 10, 10, 2, 1, 10, "runoff"),
        (1, S, "AA", 101, 1, 1, 0, 2, 0, 0, "elected"),
    ],
)
register_case(
    electorate.electorate_audit,
    {
        "raw_votes": make_vote_rows({10: 5}) * 2
        + make_vote_rows({10: 5, None: 1}, office=7)
        + make_vote_rows({10: 1}, section=2),
        "section_electorate": [
            make_register_entry(1, 1, 5),
            make_register_entry(2, 2, None),
        ],
    },
    [
        (1, 1, 1, 1, 7, 6, 5, 1, "excess_votes"),
        (1, 1, 1, 2, 1, 1, None, None, "unregistered"),
    ],
)


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Run all cases in a thread pool, since a single small job leaves most cores idle."""

    def run_case(data_dir, job, tables, expected) -> None:
        assert_rows_equal(job(spark, write_tables(data_dir, **tables)), expected)

    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_case, tmp_path_factory.mktemp(name), *CASES[name])
        for name in CASES
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_job_output_matches_hand_computed_rows(outcomes, name):
    outcomes[name].result()

"""Synthetic input tables for tests. All names, counts and corrupt files are fake."""

import io
import random
import warnings
import zipfile
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyworks import schemas
from tallyworks.marts.staging import stage_votes
from tallyworks.sources.tables import INPUT_SCHEMAS, get_input_path

# This hour is skipped by daylight saving in the test session's time zone.
BASE_TIMESTAMP = datetime(2025, 3, 9, 2, 30)
MAX_INT = 2**31 - 1

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def create_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    column_types = schemas.get_column_types(INPUT_SCHEMAS[table])
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in column_types.items()
    )
    return pa.Table.from_pylist(rows, schema)


def create_input_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table, rows), INPUT_SCHEMAS[table])


def create_staged_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return stage_votes(create_input_df(spark, "raw_votes", rows), (1, 3, 5, 6, 7))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to `folder` and return its path. Unspecified tables are empty."""
    folder.mkdir(exist_ok=True)
    for table in INPUT_SCHEMAS:
        pq.write_table(
            create_arrow_table(table, tables.get(table, [])),
            get_input_path(str(folder), table),
        )
    return str(folder)


def make_vote(number: int | None, vote_count: int | None, **overrides) -> dict:
    """Build a default first-round presidential vote row with optional column overrides."""
    return {
        "nr_turno": 1,
        "cd_eleicao": 710,
        "sg_uf": "AA",
        "cd_municipio": 1,
        "nm_municipio": "VILA",
        "nu_zona": 1,
        "nu_secao": 1,
        "cd_cargo": 1,
        "ds_cargo_pergunta": "Presidente",
        "nr_votavel": number,
        "nm_votavel": f"NOME {number}",
        "qt_votos": vote_count,
        "created_at": BASE_TIMESTAMP,
    } | overrides


def make_edge_case_votes(seed: int, count: int) -> list[dict]:
    """Generate low-cardinality rows with duplicate keys, tied totals, nulls and extreme values."""
    rng = random.Random(seed)
    edge_case_values = {
        "nr_turno": [0, 3],
        "cd_eleicao": [711],
        "sg_uf": ["aa", " Bb ", "", " ", "ç/=", "01"],
        "cd_municipio": [2**40, -5],
        "nm_municipio": ["", " SÃO TOMÉ 1 ", "São Tomé 2", "SAO TOM 3", " X", "\t"],
        "nu_zona": [0, -1, 64, MAX_INT],
        "nu_secao": [0, -64, 63, 65, 129],
        "cd_cargo": [0, 11],
        "nr_votavel": [5, -7, 9501, MAX_INT],
        "nm_votavel": ["", " TOLUMBRA ", "Tolumbra", "\U0001f5f3", "Ａ"],
        "qt_votos": [0, -1, MAX_INT, -MAX_INT - 1],
        "created_at": [
            datetime(1969, 12, 31, 23, 59, 59, 999999),
            BASE_TIMESTAMP + timedelta(days=400),
        ],
    }
    rows = []
    for _ in range(count):
        municipality = rng.choice([1, 1, 1, 2, 3, 4, 5, 6])
        office = rng.choice([1, 1, 1, 3, 5, 6, 7])
        ballot_numbers = [10, 10, 20, 20, 30, 95, 96] + [1001, 1002, 2001, 30123] * (
            office > 5
        )
        row = make_vote(
            rng.choice(ballot_numbers),
            rng.choice([1, 1, 2, 30, 31, 50, 64, 77]),
            nr_turno=rng.choice([1, 1, 2]),
            sg_uf="AA" if municipality < 4 else "BB",
            cd_municipio=municipality,
            nm_municipio=f"SÃO TOMÉ {min(municipality, 5)}",
            nu_zona=municipality // 2 + rng.choice([1, 2]),
            nu_secao=rng.randint(1, 5),
            cd_cargo=office,
            created_at=BASE_TIMESTAMP
            + timedelta(days=rng.randint(0, 3), minutes=rng.choice([0, 45])),
        )
        if row["nr_votavel"] == 10:
            row["nm_votavel"] = "ANA TOLUMBRA"
        for column, values in edge_case_values.items():
            if rng.random() < 0.03:
                row[column] = rng.choice([None, *values])
        rows += [row] * rng.choice([1] * 9 + [3])
    return rows


def make_edge_case_batch() -> list[dict]:
    """Build new rows plus duplicates and corrections of `make_edge_case_votes`, excluding state BB."""
    rng = random.Random(2)
    existing_rows = rng.sample(make_edge_case_votes(seed=1, count=4000), 900)
    timestamps = [None, BASE_TIMESTAMP - timedelta(days=9), BASE_TIMESTAMP] + [
        BASE_TIMESTAMP + timedelta(days=20)
    ] * 4
    corrected_rows = [
        row
        | {
            "qt_votos": rng.choice([None, 0, 5, 900]),
            "created_at": rng.choice(timestamps),
        }
        for row in existing_rows[100:]
    ]
    new_rows = [
        make_vote(20, 8, sg_uf="CC", cd_municipio=77),
        make_vote(96, 8, sg_uf="CC", cd_municipio=78),
    ]
    rows = (
        existing_rows[:100]
        + corrected_rows
        + new_rows
        + make_edge_case_votes(seed=3, count=100)
    )
    return [row for row in rows if (row["sg_uf"] or "").strip().upper() != "BB"]


def make_register_entry(
    entry_id: int, section: int | None, eligible_voters: int | None, **overrides
) -> dict:
    """Build a voter register entry for a section in the default zone used by `make_vote`."""
    section_key = {"sg_uf": "AA", "cd_municipio": 1, "nu_zona": 1, "nu_secao": section}
    return {
        "entry_id": entry_id,
        **section_key,
        "qt_aptos": eligible_voters,
    } | overrides


def make_edge_case_register() -> list[dict]:
    """Generate voter register entries with conflicts and missing values.

    They cover most sections in `make_edge_case_votes`, plus some unmatched sections.
    """
    rng = random.Random(5)
    return [
        make_register_entry(
            entry_id,
            rng.choice([None, *range(1, 8)]),
            rng.choice([None, -1, 0, 60, 200, 900, 900]) if entry_id else MAX_INT,
            sg_uf=rng.choice(["AA", "AA", " bb ", "BB", "", None]),
            cd_municipio=rng.choice([None, 99, *range(1, 6)]),
            nu_zona=rng.choice([None, *range(1, 5)]),
        )
        for entry_id in rng.sample(range(400), 400)
    ]


def make_edge_case_log() -> list[dict]:
    rng = random.Random(4)
    tasks = ["download", "load", "load", "staging", "marts", "checks", "x"]
    rows = []
    for i in range(900):
        start = BASE_TIMESTAMP + timedelta(seconds=rng.randint(0, 3))
        row = {
            "dag_id": rng.choice(["north", "north", "south", "South"]),
            "task_id": rng.choice(tasks),
            "execution_date": BASE_TIMESTAMP + timedelta(days=3 * rng.randint(0, 9)),
            "status": rng.choice(
                ["success", " SUCCESS ", "failed", "Failed", "running"]
            ),
            "records_processed": rng.choice([0, 50, 100, 100, 100, 200, MAX_INT]),
            "start_time": start,
            "end_time": start
            + timedelta(microseconds=rng.randint(-(10**9), 8 * 10**9)),
            "error_message": rng.choice(["out of\nmemory", "timeout"]),
        }
        partial_row = {
            name: value for name, value in row.items() if rng.random() > 0.05
        }
        rows.append(partial_row | {"id": 3 * i + 1})
    rng.shuffle(rows)
    return rows


CSV_HEADER = "NR_TURNO;SG_UF;CD_MUNICIPIO;NM_MUNICIPIO;NR_SECAO;CD_CARGO;NR_VOTAVEL;NM_VOTAVEL;QT_VOTOS"


def make_result_csv(*vote_counts: int | str, place: int = 1) -> bytes:
    """Build a UTF-8 CSV with one record per vote count, each in its own section."""
    lines = [
        f"1;AA;{place};SÃO TOMÉ;{section};1;{10 + section % 2};NOME;{count}"
        for section, count in enumerate(vote_counts)
    ]
    return "\n".join([CSV_HEADER, *lines, ""]).encode()


def make_file_row(path: str, content: bytes, minutes: int = 0) -> dict:
    modified_at = BASE_TIMESTAMP + timedelta(minutes=minutes)
    return {"file_path": path, "modified_at": modified_at, "content": content}


def make_fuzzed_csv(seed: int, num_fragments: int = 400) -> bytes:
    """Build a CSV header followed by a random mix of quotes, delimiters, newlines and text."""
    alphabet = [
        '"',
        '"',
        '""',
        ";",
        ";",
        ";",
        "\n",
        "\n",
        "\r\n",
        "\r",
        ",",
        "7",
        "7",
        "é",
        " ",
    ]
    body = "".join(random.Random(seed).choices(alphabet, k=num_fragments))
    return f"SG_UF;NM_VOTAVEL;NR_SECAO\n{body}".encode()


def make_malformed_files() -> list[dict]:
    """Build file rows covering every kind of malformed input the loader must handle."""
    bom = b"\xef\xbb\xbf"
    numeric_strings = [
        "7.0",
        " 7 ",
        "007",
        "+7",
        '"8"',
        "7.5",
        "1e3",
        "\t7",
        "٧",
        "-0",
        "-1",
        "2147483648",
    ]
    padded_csv = make_result_csv(1).ljust(199_999, b"\n")
    comma_delimited = make_result_csv(3, 4).decode().replace(";", ",")
    contents_by_name = {
        "plain": make_result_csv(5, 6, 6),
        "deep/er folder/copy": make_result_csv(5, 6, 6),
        "latin": comma_delimited.replace("\n", "\r\n").encode("latin1"),
        "marked": bom + b'"SG_UF";"QT_VOTOS"\r\n\r\n"aa ";"1"\r\n"NA";"2"\r\n"";"3"',
        "marked latin": bom + "SG_UF;NM_MUNICIPIO\nAA;SÃO\n".encode("latin1"),
        "numbers": make_result_csv(
            *numeric_strings, "#NULO#", "NaN", "NA", "NULL", "", "abc", "9" * 40
        ),
        "quotes": b'SG_UF;NM_VOTAVEL;QT_VOTOS\nAA;"a;""b""\r\n\nc";1\nAA;5" tall;2\nAA;"x"y;3\n'
        b'AA;"two\nlines";0\nAA;";";4\n""\n \nAA;"never closed;5\nAA;z;6\n',
        "ragged": b"\n\nSG_UF;QT_VOTOS;NR_SECAO\nAA;1\nAA;2;3;\nAA\nSG_UF;QT_VOTOS;NR_SECAO\n;;\n",
        "aliases": b"QTDE_VOTOS;QT_VOTOS;QT_VOTOS;CD_MUN_SGE; SG_UF;NA\n"
        b"1;2;3;9999999999;AA;x\n4;;6\n",
        "no votes": b"SG_UF;NM_MUNICIPIO;QT_APURADO\nAA; VILA ;0\nAA;;1\n",
        "lower case": b"sg_uf;qt_votos\nAA;1;too;many\n",
        "empty": b"",
        "blank": bom + b"\r\n\n",
        "header only": CSV_HEADER.encode(),
        "cut character": padded_csv + "é;AA;1;É;1;1;10;N;2\n".encode(),
        "cut at the end": padded_csv + b"\xc3",
        "late latin": padded_csv
        + b"\n\n1;AA;1;S\xc3O \xe2\x82 \xed\xa0\x80;1;1;10;N;2\n",
        "long": make_result_csv(
            *[n % 500 if n % 7 else '"\n"' for n in range(9000)], place=2
        ),
        **{f"scrambled {seed}": make_fuzzed_csv(seed) for seed in range(12)},
    }
    contents_by_path = {
        f"landing/{name}.csv": content for name, content in contents_by_name.items()
    }
    ignored_paths = [
        "landing/a.CSV",
        "landing/a.csv.bak",
        "landing_old/a.csv",
        "Landing/a.csv",
    ]
    contents_by_path |= dict.fromkeys(ignored_paths, make_result_csv(1))
    return [
        make_file_row(*file, minutes=i // 2)
        for i, file in enumerate(contents_by_path.items())
    ]


def make_zip(
    *members: tuple[str, bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive, warnings.catch_warnings(
        action="ignore"
    ):
        for name, data in members:
            archive.writestr(zipfile.ZipInfo(name), data, compression)
    return buffer.getvalue()


def make_archive_row(archive_id: int, content: bytes, minutes: int = 0) -> dict:
    return {
        "archive_id": archive_id,
        "archive_name": "results.zip",
        "fetched_at": BASE_TIMESTAMP + timedelta(days=1, minutes=minutes),
        "content": content,
    }


def make_edge_case_archives() -> list[dict]:
    """Build archive rows with name collisions, corrupt content or unsafe member paths."""
    uncompressed_zip = make_zip(
        ("sound.csv", make_result_csv(1)),
        ("bad.csv", make_result_csv(123)),
        compression=zipfile.ZIP_STORED,
    )
    zip_with_note = make_zip(
        ("ok.csv", make_result_csv(2)),
        ("n.txt", b"a note"),
        compression=zipfile.ZIP_STORED,
    )
    unsafe_names = ["../../up.csv", "/root.csv", "_hidden/.a.csv", "a:b%41+ç.csv"]
    unsafe_names += ["x.csv/y.csv", "x.csv", "é%" * 120 + ".csv"]
    duplicate_zip = make_zip(
        ("sub/", b""), ("sub/b.csv", make_result_csv(4, place=3)), ("B.CSV", b"x")
    )
    return [
        make_archive_row(
            9,
            make_zip(
                ("a.csv", make_result_csv(1)), ("plain.csv", make_result_csv(5, 6, 6))
            ),
        ),
        make_archive_row(2, make_zip(("a.csv", make_result_csv(2))), minutes=5),
        make_archive_row(
            3,
            make_zip(("a.csv", make_result_csv(3)), ("a.csv", make_result_csv(30, 31))),
            minutes=5,
        ),
        make_archive_row(4, uncompressed_zip.replace(b";123", b";124"), minutes=9),
        make_archive_row(5, zip_with_note.replace(b"a note", b"A NOTE")),
        make_archive_row(6, uncompressed_zip[:-30]),
        make_archive_row(7, b"<html>Service unavailable</html>"),
        make_archive_row(8, b""),
        make_archive_row(10, make_zip()),
        make_archive_row(12, duplicate_zip),
        make_archive_row(11, duplicate_zip, minutes=1),
        make_archive_row(
            13,
            make_zip(*((name, make_result_csv(7, place=4)) for name in unsafe_names)),
        ),
        make_archive_row(
            14, make_zip(("latin.csv", b""), ("numbers.csv", make_result_csv(9, 9)))
        ),
    ]

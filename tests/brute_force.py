"""Brute-force reference implementations for testing the jobs that cannot be expressed in SQL."""

import codecs
import io
import re
import zipfile
import zlib

import pyarrow.parquet as pq

from tallyworks.sources.csv_files import HEADER_ALIASES
from tallyworks.sources.tables import get_input_path

TEXT_COLUMNS = {"sg_uf", "nm_municipio", "ds_cargo_pergunta", "nm_votavel"}


def read_table(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(get_input_path(data_dir, table)).to_pylist()


def landed_files(data_dir: str) -> dict[str, bytes]:
    return {
        file["file_path"]: file["content"]
        for file in read_table(data_dir, "vote_files")
        if file["file_path"].startswith("landing/")
        and file["file_path"].endswith(".csv")
    }


def detect_file_format(content: bytes) -> tuple[str, str, int, int]:
    sample = content[:200_000]
    try:
        codecs.getincrementaldecoder("utf-8")().decode(sample, final=sample == content)
        encoding = "utf-8"
    except UnicodeDecodeError:
        encoding = "latin1"
    semicolons = sample.count(b";")
    commas = sample.count(b",")
    return encoding, "," if commas > semicolons else ";", semicolons, commas


def split_csv(content: bytes) -> list[tuple[str, list[str]]]:
    """Parse CSV content one character at a time and return each record's raw text and fields."""
    encoding, separator, *_ = detect_file_format(content)
    text = content.removeprefix(codecs.BOM_UTF8).decode(encoding, errors="replace")
    records, raw_text, fields, state = [], "", [""], "start"
    for character in re.findall(r"\r\n|.", text, re.DOTALL):
        if state != "quoted" and character in ("\n", "\r\n"):
            records.append((raw_text, fields))
            raw_text, fields, state = "", [""], "start"
            continue
        raw_text += character
        if character == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif character == separator and state != "quoted":
            fields.append("")
            state = "start"
        else:
            fields[-1] += character
            in_quotes = state == "quoted" or (state == "closed" and character == '"')
            state = "quoted" if in_quotes else "plain"
    return [record for record in [*records, (raw_text, fields)] if record[0]]


def _value(column: str, field: str) -> str | int | None:
    if field in ("", "#NULO#", "NaN", "NA", "NULL"):
        return None
    if column in TEXT_COLUMNS:
        return field
    match = re.fullmatch(r" *([+-]?[0-9]+)(\.0*)? *", field)
    limit = 2**63 if column == "cd_municipio" else 2**31
    return int(match[1]) if match and -limit <= int(match[1]) < limit else None


def get_column_positions(header: list[str]) -> dict[str, int]:
    positions_by_column = {
        column: [header.index(alias) for alias in aliases if alias in header]
        for column, aliases in HEADER_ALIASES.items()
    }
    return {
        column: positions[0]
        for column, positions in positions_by_column.items()
        if positions
    }


def parse_file(content: bytes) -> list[dict]:
    """Return each record after the header, with its raw columns and rejection reason, if any."""
    (_, header), *body = split_csv(content) or [("", [])]
    positions = get_column_positions(header)
    parsed_records = []
    for record_number, (text, fields) in enumerate(body if positions else [], start=1):
        padded_fields = fields + [""] * len(header)
        values = {
            column: _value(column, padded_fields[index])
            for column, index in positions.items()
        }
        failures = {
            "too_many_fields": len(fields) > len(header),
            "missing_place": None
            in (values.get("sg_uf", ""), values.get("nm_municipio", "")),
            "bad_votes": values.get("qt_votos", 1) is None,
            "not_positive": (values.get("qt_votos", 1) or 0) <= 0,
        }
        reason = next((name for name, failed in failures.items() if failed), None)
        row = dict.fromkeys(HEADER_ALIASES) | values
        parsed_records.append(
            {"number": record_number, "text": text, "reason": reason, "row": row}
        )
    return parsed_records


def load(files: dict[str, bytes]) -> list[dict]:
    """Return the expected raw table rows for `files`, without the load timestamp."""
    return [
        {"file_path": path} | record["row"]
        for path, content in files.items()
        for record in parse_file(content)
        if record["reason"] is None
    ]


def extract_archive(content: bytes) -> list[tuple[str, bytes | None]] | None:
    """Return an archive's entries, with content for CSV files only, or `None` if unreadable."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        return [
            (
                entry.filename,
                archive.read(entry) if entry.filename.endswith(".csv") else None,
            )
            for entry in archive.infolist()
        ]
    except (zipfile.BadZipFile, zlib.error):
        return None


def read_archives_oldest_first(data_dir: str) -> list[dict]:
    archives = read_table(data_dir, "vote_archives")
    return sorted(
        archives, key=lambda archive: (archive["fetched_at"], archive["archive_id"])
    )


def land_archives(data_dir: str) -> dict[str, tuple[int, bytes]]:
    """Map each landing path to the archive ID and content of its latest version."""
    return {
        f"landing/{name}": (archive["archive_id"], content)
        for archive in read_archives_oldest_first(data_dir)
        for name, content in extract_archive(archive["content"]) or []
        if content is not None
    }


def get_landed_members(data_dir: str) -> dict[str, bytes]:
    return {path: content for path, (_, content) in land_archives(data_dir).items()}


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for row, a in enumerate(source, start=1):
        prev_costs, costs = costs, [row]
        for column, b in enumerate(target):
            costs.append(
                min(
                    prev_costs[column] + (a != b),
                    prev_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]

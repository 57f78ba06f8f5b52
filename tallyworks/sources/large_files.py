"""Read stored CSV files of any size in parallel, using multiple tasks per file.

A file cannot be split at an arbitrary line break, which may be inside a quoted field. Each byte
range is therefore scanned for both possible start states: outside quotes and inside quotes.
Chaining these small results resolves each range's actual state and the offset of its first record
(the two-pass method in Ge et al., "Speculative Distributed CSV Data Parsing", SIGMOD 2019).
"""

import re
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from tallyworks.functions.csv_text import (
    BYTE_ORDER_MARK,
    balanced_quotes_pattern,
    decode_text,
    record_pattern,
)
from tallyworks.sources.csv_files import SAMPLE_BYTES, parse_header_names, with_format
from tallyworks.sources.file_store import FileStore
from tallyworks.sources.task_io import SharedFolder, map_files
from tallyworks.workspace import materialize

_FILE_COLUMNS = ("file_path", "location", "size_bytes", "encoding", "separator")
_SCAN_SCHEMA = """
    file_path string, location string, size_bytes bigint, encoding string, separator string,
    start bigint,
    outside struct<ends_inside: boolean, first_record: bigint>,
    inside struct<ends_inside: boolean, first_record: bigint>
"""


def split_into_byte_ranges(files: DataFrame, range_bytes: int) -> DataFrame:
    """Split each file into at least one range of up to `range_bytes`, adding `start` and `end`."""
    last_offset = greatest(col("size_bytes") - 1, lit(0))
    ranges = files.withColumn(
        "start", explode(sequence(lit(0), last_offset, lit(range_bytes)))
    )
    return ranges.withColumn("end", least(col("start") + range_bytes, "size_bytes"))


def _read_whole_lines(folder: SharedFolder, piece: dict) -> tuple[int, bytes]:
    """Return the start offset and content of the lines that begin within a byte range."""
    start, end = piece["start"], piece["end"]
    with folder.open(piece["location"]) as file:
        if start > 0:
            file.seek(start - 1)
            file.readline(end - start + 1)
        offset = file.tell()
        if offset >= end:
            return offset, b""
        lines = file.read(end - offset - 1) + file.readline()
    if start == 0 and lines.startswith(BYTE_ORDER_MARK):
        return len(BYTE_ORDER_MARK), lines.removeprefix(BYTE_ORDER_MARK)
    return offset, lines


def _scan_byte_range(folder: SharedFolder, piece: dict) -> Iterator[dict]:
    offset, lines = _read_whole_lines(folder, piece)
    balanced_quotes_regex = re.compile(
        balanced_quotes_pattern(piece["separator"]).encode()
    )
    record_regex = re.compile(record_pattern(piece["separator"]).encode())

    def scan_with_prefix(prefix: bytes) -> dict:
        text = prefix + lines
        first_match = record_regex.search(
            text, record_regex.match(text).end() if prefix else 0
        )
        return {
            "ends_inside": balanced_quotes_regex.fullmatch(text) is None,
            "first_record": (
                offset + first_match.start() - len(prefix) if first_match else None
            ),
        }

    yield {**piece, "outside": scan_with_prefix(b""), "inside": scan_with_prefix(b'"')}


def _align_ranges_to_records(scans: DataFrame) -> DataFrame:
    """Chain the scan results into record-aligned ranges. The windows hold one row per range."""
    file_window = Window.partitionBy("file_path").orderBy("start")
    end_if_outside = col("outside.ends_inside")
    end_if_inside = col("inside.ends_inside")
    # A range resets the quote state if both scans end in the same state; otherwise it preserves
    # or toggles the incoming state.
    segments = scans.withColumn(
        "stretch", count_if(end_if_outside == end_if_inside).over(file_window)
    )
    segment_window = Window.partitionBy("file_path", "stretch").orderBy("start")
    quote_states = segments.withColumn(
        "ends_inside", count_if(end_if_outside).over(segment_window) % 2 == 1
    )
    starts_inside = lag("ends_inside", default=False).over(file_window)
    start = when(starts_inside, col("inside")).otherwise(col("outside"))["first_record"]
    aligned = quote_states.select(*_FILE_COLUMNS, start.alias("start")).dropna(
        subset="start"
    )
    return aligned.withColumns(
        {
            "end": coalesce(lead("start").over(file_window), "size_bytes"),
            "has_header": row_number().over(file_window) == 1,
        }
    )


def read_large_file_blocks(
    store: FileStore, files: DataFrame, range_bytes: int, num_partitions: int
) -> DataFrame:
    """Read stored files as blocks of about `range_bytes`, across `num_partitions` partitions.

    Records are not counted during the scan, so record numbers restart in every block.
    """
    samples = files.withColumns({"start": lit(0), "end": lit(SAMPLE_BYTES + 1)})
    formats = with_format(store.read_ranges(samples)).select(*_FILE_COLUMNS)
    scan_ranges = split_into_byte_ranges(formats, range_bytes).repartition(
        num_partitions
    )
    scans = map_files(
        scan_ranges, partial(_scan_byte_range, store.folder), _SCAN_SCHEMA
    )
    ranges = materialize(_align_ranges_to_records(scans))

    def read_text(byte_ranges: DataFrame) -> DataFrame:
        with_content = store.read_ranges(byte_ranges.repartition(num_partitions))
        return with_content.withColumn(
            "text", decode_text(col("content"), col("encoding"))
        )

    headers = read_text(ranges.filter("has_header")).select(
        "file_path", parse_header_names().alias("header")
    )
    first_record = when(col("has_header"), 0).otherwise(1).cast("long")
    return read_text(ranges.join(headers, "file_path")).select(
        "file_path",
        "encoding",
        "separator",
        "text",
        "header",
        first_record.alias("first_record"),
    )

"""Parse the binary content of result files into typed raw vote rows.

Each file's format (encoding, separator, header) is detected, then it is split into blocks of whole
records and parsed. A block is a row of `file_path`, `encoding`, `separator`, `header`, `text` and
`first_record`, the index of its first record within the file. The header is record 0.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    convert_timezone,
    explode,
    get,
    isnull,
    lit,
    localtimestamp,
    nullifzero,
    octet_length,
    posexplode,
    size,
    substring,
    transform,
    when,
)

from tallyworks import schemas
from tallyworks.functions import csv_text
from tallyworks.session import shuffle_width

LANDING_FOLDER = "landing"
CSV_SUFFIX = ".csv"

# The CSV header names that map to each raw column, in priority order.
HEADER_ALIASES = {
    "nr_turno": ("NR_TURNO",),
    "cd_eleicao": ("CD_ELEICAO",),
    "sg_uf": ("SG_UF",),
    "cd_municipio": ("CD_MUNICIPIO", "CD_MUN_SGE", "CD_MUNICIPIO_TSE"),
    "nm_municipio": ("NM_MUNICIPIO", "NM_MUN_SGE"),
    "nu_zona": ("NU_ZONA", "NR_ZONA"),
    "nu_secao": ("NU_SECAO", "NR_SECAO"),
    "cd_cargo": ("CD_CARGO",),
    "ds_cargo_pergunta": ("DS_CARGO_PERGUNTA", "DS_CARGO"),
    "nr_votavel": ("NR_VOTAVEL", "NR_CANDIDATO"),
    "nm_votavel": ("NM_VOTAVEL", "NM_CANDIDATO"),
    "qt_votos": ("QT_VOTOS", "QTDE_VOTOS", "QT_VOTOS_NOMINAIS", "QT_VOTOS_TOTAL"),
}

# Number of leading bytes sampled to detect a file's encoding and separator.
SAMPLE_BYTES = 200_000

# Files up to this size form one block; larger ones are split every BLOCK_RECORDS records.
MAX_UNSPLIT_BYTES = 256 * 2**10
BLOCK_RECORDS = 2_000

# The `reason` that marks each file's header record, or the placeholder for a missing header.
HEADER = "header"
_FORMAT_COLUMNS = schemas.get_column_names(schemas.FILE_FORMAT)


def filter_landed_csv_files(files: DataFrame) -> DataFrame:
    """Keep files with a lowercase `.csv` suffix at any depth under the landing folder."""
    path = col("file_path")
    return files.filter(
        path.startswith(f"{LANDING_FOLDER}/") & path.endswith(CSV_SUFFIX)
    )


def with_format(files: DataFrame) -> DataFrame:
    """Add the `encoding` and `separator` detected in `content`, plus semicolon and comma counts."""
    sample = substring("content", 1, SAMPLE_BYTES)
    with_counts = files.withColumns(
        {
            "encoding": csv_text.guess_encoding(
                sample, octet_length("content") > SAMPLE_BYTES
            ),
            "semicolons": csv_text.count_byte(sample, ";"),
            "commas": csv_text.count_byte(sample, ","),
        }
    )
    separator = when(col("commas") > col("semicolons"), ",").otherwise(";")
    return with_counts.withColumn("separator", separator)


def parse_header_names() -> Column:
    """Parse the column names from the first record of `text`, or return null if there is none."""
    separator = col("separator")
    header_record = csv_text.extract_first_record(col("text"), separator)
    # Bind the record to a lambda argument so that it is extracted from the text only once.
    return transform(
        array(header_record), lambda record: csv_text.split_fields(record, separator)
    )[0]


def to_whole_file_blocks(files: DataFrame) -> DataFrame:
    """Convert each row of `file_path` and `content` into a single block."""
    body = csv_text.strip_byte_order_mark(col("content"))
    text = csv_text.decode_text(body, col("encoding")).alias("text")
    decoded = with_format(files).select("file_path", "encoding", "separator", text)
    return decoded.withColumns(
        {"header": parse_header_names(), "first_record": lit(0).cast("long")}
    )


def split_into_blocks(files: DataFrame) -> DataFrame:
    """Split large files into repartitioned blocks; keep each small file as one unshuffled block."""
    is_small = octet_length("content") <= MAX_UNSPLIT_BYTES
    text = col("text")
    block_texts = when(isnull("header"), array(lit(""))).otherwise(
        csv_text.split_blocks(text, col("separator"), BLOCK_RECORDS)
    )
    large_file_blocks = (
        to_whole_file_blocks(files.filter(~is_small))
        .select(
            "file_path",
            *_FORMAT_COLUMNS,
            posexplode(block_texts).alias("block", "text"),
        )
        .withColumn("first_record", col("block").cast("long") * BLOCK_RECORDS)
        .drop("block")
        .repartition(shuffle_width(files.sparkSession), "file_path", "first_record")
    )
    return to_whole_file_blocks(files.filter(is_small)).unionByName(large_file_blocks)


def source_position(column: str) -> Column:
    """Return the 1-based position in `header` of a raw column's source field, or null if absent."""
    alias_positions = (
        nullifzero(array_position("header", name)) for name in HEADER_ALIASES[column]
    )
    return coalesce(*alias_positions).cast("int")


def parse_blocks(blocks: DataFrame) -> DataFrame:
    """Parse blocks into one row per record: its number, text, raw columns and rejection `reason`.

    The reason is null for valid records. Short records are padded with nulls, columns missing from
    a file are not validated, and a file with no recognized header name yields no records. Every
    file also yields a `HEADER` row, the only one with `encoding`, `separator` and `header` set.
    """
    separator = col("separator")
    position_columns = {column: f"position_of_{column}" for column in HEADER_ALIASES}
    with_positions = blocks.withColumns(
        {
            "width": size("header"),
            **{position_columns[c]: source_position(c) for c in HEADER_ALIASES},
        }
    )
    has_known_header = coalesce(*position_columns.values()).isNotNull()
    record_texts = when(
        has_known_header, csv_text.split_records(col("text"), separator)
    ).when(
        col("first_record") == 0,
        array(csv_text.extract_first_record(col("text"), separator)),
    )
    records = with_positions.select(
        "*", posexplode(record_texts).alias("offset", "record_text")
    ).withColumn("record_number", col("first_record") + col("offset"))
    column_types = schemas.get_column_types(schemas.RAW_VOTES)
    typed_records = (
        records.withColumn(
            "fields", csv_text.split_fields(col("record_text"), separator)
        )
        .withColumns(
            {
                column: get("fields", col(position) - 1)
                for column, position in position_columns.items()
            }
        )
        .withColumns(
            {
                column: csv_text.parse_field(column, column_types[column])
                for column in position_columns
            }
        )
    )

    def is_value_missing(column: str) -> Column:
        return col(position_columns[column]).isNotNull() & col(column).isNull()

    is_header = col("record_number") == 0
    reason = (
        when(is_header, HEADER)
        .when(size("fields") > col("width"), "too_many_fields")
        .when(
            is_value_missing("sg_uf") | is_value_missing("nm_municipio"),
            "missing_place",
        )
        .when(is_value_missing("qt_votos"), "bad_votes")
        .when(col("qt_votos") <= 0, "not_positive")
    )
    # The explode blocks predicate pushdown on `reason`, which would repeat the parsing.
    exploded_reason = explode(array(reason)).alias("reason")
    format_values = col("encoding"), separator, coalesce("fields", array())
    format_columns = (
        when(is_header, v).alias(name)
        for name, v in zip(_FORMAT_COLUMNS, format_values, strict=True)
    )
    return typed_records.select(
        "file_path",
        "record_number",
        "record_text",
        *HEADER_ALIASES,
        *format_columns,
        exploded_reason,
    )


def parse_files(files: DataFrame) -> DataFrame:
    """Parse the landed CSV files in a table or stream into records, excluding header rows."""
    records = parse_blocks(split_into_blocks(filter_landed_csv_files(files)))
    return records.filter(~col("reason").eqNullSafe(HEADER)).drop(*_FORMAT_COLUMNS)


def with_load_time(records: DataFrame) -> DataFrame:
    """Add `created_at`, the UTC load timestamp that valid records need for the raw table."""
    now = convert_timezone(None, lit("UTC"), localtimestamp())
    return records.withColumn("created_at", now)

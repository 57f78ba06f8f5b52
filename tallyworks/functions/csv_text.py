"""Column expressions for parsing CSV text whose encoding and separator vary by row.

Spark's CSV reader supports one format per scan and preserves neither a record's raw text nor its
position. Result files mix formats, and rejected records must be traceable, so they are parsed with
built-in string functions instead, in a single scan and entirely in the JVM.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    decode,
    is_valid_utf8,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_substr,
    replace,
    split,
    substr,
    substring,
    substring_index,
    transform,
    when,
)

UTF8 = "utf-8"
LATIN1 = "latin1"
BYTE_ORDER_MARK = b"\xef\xbb\xbf"

# Strings that publishers use for missing values.
NULL_TOKENS = ("", "#NULO#", "NaN", "NA", "NULL")

# Matches the contents of a quoted field, where quotes are escaped by doubling.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'

# Matches an incomplete trailing UTF-8 sequence in bytes decoded as Latin-1.
_TRUNCATED_UTF8_PATTERN = (
    r"(?:[\xC2-\xF4]"
    r"|\xE0[\xA0-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]|\xED[\x80-\x9F]"
    r"|(?:\xF0[\x90-\xBF]|[\xF1-\xF3][\x80-\xBF]|\xF4[\x80-\x8F])[\x80-\xBF]?)\z"
)

_INTEGER_PATTERN = r"\A *+[+-]?+[0-9]++(?:\.0*+)?+ *+\z"


def record_pattern(separator: str) -> str:
    """Build a regex, valid in Java and Python, that matches one record without its line ending.

    A quote opens a quoted field only at the start of a field and is literal text elsewhere.
    """
    return rf'(?:[^"\r\n]++|(?<![^{separator}\n])"{_QUOTED_TEXT}"?|"|\r(?!\n))++'


def balanced_quotes_pattern(separator: str) -> str:
    """Build a regex that matches any number of lines with no unterminated quoted field."""
    return rf'(?:[^"]++|(?<=[^{separator}\n])"|"{_QUOTED_TEXT}")*+'


def _dispatch_on_separator(
    separator: Column, build_expr: Callable[[str], Column]
) -> Column:
    """Branch on the separator between two constant patterns to avoid per-row regex compilation."""
    return when(separator == ",", build_expr(",")).otherwise(build_expr(";"))


def count_byte(data: Column, character: str) -> Column:
    """Count the occurrences of an ASCII character in binary data."""
    stripped = replace(data.cast("string"), lit(character))
    return (octet_length(data) - octet_length(stripped)).cast("long")


def guess_encoding(sample: Column, is_truncated: Column) -> Column:
    """Return UTF-8 if the sample is valid UTF-8, otherwise Latin-1, which accepts any bytes.

    A truncated sample may end in the middle of a multi-byte character.
    """
    tail = decode(substring(sample, -3, 3), "ISO-8859-1")
    partial_length = when(
        is_truncated, length(regexp_extract(tail, _TRUNCATED_UTF8_PATTERN, 0))
    ).otherwise(0)
    trimmed_sample = substring(sample, 1, octet_length(sample) - partial_length)
    return when(is_valid_utf8(trimmed_sample.cast("string")), UTF8).otherwise(LATIN1)


def strip_byte_order_mark(content: Column) -> Column:
    """Remove the leading byte-order mark (BOM) from file content, if present."""
    bom_length = len(BYTE_ORDER_MARK)
    has_bom = substring(content, 1, bom_length) == lit(BYTE_ORDER_MARK)
    return when(has_bom, substr(content, lit(bom_length + 1))).otherwise(content)


def decode_text(data: Column, encoding: Column) -> Column:
    """Decode bytes to a string, replacing invalid sequences with U+FFFD."""
    as_utf8 = make_valid_utf8(data.cast("string"))
    return when(encoding == UTF8, as_utf8).otherwise(decode(data, "ISO-8859-1"))


def extract_first_record(text: Column, separator: Column) -> Column:
    """Return the first CSV record, or null if the text contains only empty lines."""
    return regexp_substr(
        text, _dispatch_on_separator(separator, lambda sep: lit(record_pattern(sep)))
    )


def split_records(text: Column, separator: Column) -> Column:
    """Split CSV text into records, skipping empty lines and preserving quoted line breaks."""
    pattern = _dispatch_on_separator(separator, lambda sep: lit(record_pattern(sep)))
    return regexp_extract_all(text, pattern, 0)


def split_blocks(text: Column, separator: Column, records_per_block: int) -> Column:
    """Split CSV text into blocks of `records_per_block` records. Only the last may have fewer."""

    def block_pattern(sep: str) -> Column:
        return lit(rf"(?:{record_pattern(sep)}(?:\r?\n)*+){{1,{records_per_block}}}+")

    return regexp_extract_all(text, _dispatch_on_separator(separator, block_pattern), 0)


def _unquote(field: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_TEXT})"?(.*)'
    unescaped = replace(regexp_extract(field, pattern, 1), lit('""'), lit('"'))
    unquoted = concat(unescaped, regexp_extract(field, pattern, 2))
    return when(field.startswith('"'), unquoted).otherwise(field)


def split_fields(record: Column, separator: Column) -> Column:
    """Split a record into an array of unquoted fields."""

    def has_redundant_quotes(sep: str) -> Column:
        simple_field = rf'(?:"[^"{sep}]*+"|[^"{sep}]*+)'
        return record.rlike(rf"\A{simple_field}(?:{sep}{simple_field})*+\z")

    def field_pattern(sep: str) -> Column:
        return lit(rf'{sep}((?:"{_QUOTED_TEXT}"?)?+[^{sep}]*+)')

    # Fast path: nearly all records have no quotes or only redundant ones, so a plain split works.
    plain_record = when(~record.contains('"'), record).when(
        _dispatch_on_separator(separator, has_redundant_quotes),
        replace(record, lit('"')),
    )
    pattern = _dispatch_on_separator(separator, field_pattern)
    raw_fields = regexp_extract_all(concat(separator, record), pattern, 1)
    return coalesce(split(plain_record, separator), transform(raw_fields, _unquote))


def parse_field(column: str, data_type: str) -> Column:
    """Parse a field as a string or integer, returning null if missing or invalid for `data_type`.

    Integers may have a sign, surrounding spaces and a zero fraction. Strings are not trimmed.
    """
    field = col(column)
    if data_type == "string":
        return when(~field.isin(*NULL_TOKENS), field)
    return when(
        field.rlike(_INTEGER_PATTERN),
        substring_index(field, ".", 1).try_cast(data_type),
    )

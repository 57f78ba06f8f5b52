"""Detect and redact secrets: matches of three regexes, and literals assigned to sensitive names.

The regexes detect secrets by format. Lexing also detects them by usage: a literal assigned to a
name such as `db_pass`, including through other variables or concatenation. Each text is scanned in
the partition that reads it, so scanning needs no shuffle.
"""

import math
import re
from collections import Counter
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat_ws,
    sha2,
    size,
    transform,
)

from tallyworks.llm.assignments import (
    Constant,
    parse_assignments,
    collect_literal_spans,
)
from tallyworks.llm.chunks import map_chunks
from tallyworks.llm.corpus import (
    get_document_texts,
    deduplicate_by_doc_id,
    read_documents,
)

REDACTED = "<redacted>"
MIN_SCORE = 0.5

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "literal")
_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_AWS_ACCESS_KEY_PATTERN = re.compile("AKIA[A-Z0-9]{16,}")
_HEX_PATTERN = re.compile("[0-9a-f]{24,}")

# Confidence that a word in a name, or a pair of adjacent words, indicates a secret.
SENSITIVE_WORDS = {
    **dict.fromkeys(
        "password passwd passphrase secret apikey accesskey privatekey secretkey".split(),
        1.0,
    ),
    **dict.fromkeys(
        "token pwd credential credentials authorization bearer".split(), 0.9
    ),
    **dict.fromkeys(
        "pass pw auth signingkey encryptionkey masterkey sessionkey".split(), 0.8
    ),
    **dict.fromkeys("key salt signature cookie dsn".split(), 0.55),
}
# Name suffixes that indicate metadata about a secret rather than its value, as in `password_file`.
METADATA_WORDS = frozenset(
    "file path dir url uri endpoint name label field prompt hint type length size count id "
    "header format pattern policy expiry timeout".split()
)
# Placeholder values that are not real secrets.
_PLACEHOLDER_PATTERN = re.compile(
    r"(?:none|null|nil|true|false|undefined|required|optional|string|changeme|password|secret)$"
    r"|(.)\1*$|\$\{?\w+\}?$|\{.*\}$|%\(?\w+\)?s?$|<|\[|your[ _-]|example|redacted|placeholder",
    re.IGNORECASE,
)
# An unquoted word or dotted name is treated as code or prose, not as a secret.
_IDENTIFIER_PATTERN = re.compile(r"[^\W\d]+(?:[.-][^\W\d]+)*+[.!?:]?")
_NAME_WORD_PATTERN = re.compile("[A-Z]+(?![a-z])|[A-Z]?[a-z]+")


def score_name_sensitivity(name: str) -> float:
    """Score from 0 to 1 how likely a snake_case, camelCase or dotted name is to hold a secret."""
    words = [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
    if not words or words[-1] in METADATA_WORDS:
        return 0.0
    return max(
        SENSITIVE_WORDS.get(word, 0.0)
        for word in [*words, *map("".join, pairwise(words))]
    )


def score_value_plausibility(constant: Constant) -> float:
    """Score from 0 to 1 how likely a value is to be a secret.

    Higher entropy raises the score, spaces halve it, and placeholders score 0.
    """
    value = constant.value.removeprefix("Bearer ").removeprefix("Basic ")
    if len(value) < 4 or _PLACEHOLDER_PATTERN.match(value):
        return 0.0
    if not constant.quoted and _IDENTIFIER_PATTERN.fullmatch(value):
        return 0.0
    entropy_bits = -sum(n * math.log2(n / len(value)) for n in Counter(value).values())
    return min(0.5 + entropy_bits / 128, 1.0) * (0.5 if " " in value else 1.0)


def find_secret_spans(
    text: str, min_score: float = MIN_SCORE
) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) for each finding, sorted by start and then by `KINDS` order.

    Offsets are in code points. Spans may overlap, but literals fully covered by regex matches are
    omitted.
    """
    may_have_assignment = "=" in text or ":" in text or "</" in text
    candidates = _ASSIGNMENT_PATTERN.finditer(text) if may_have_assignment else ()
    assignments = [match for match in candidates if len(match[2]) >= 6]
    matches_by_kind = (
        assignments,
        _AWS_ACCESS_KEY_PATTERN.finditer(text),
        _HEX_PATTERN.finditer(text),
    )
    spans = [
        (kind, *match.span())
        for kind, matches in zip(PATTERN_KINDS, matches_by_kind, strict=True)
        for match in matches
    ]
    if may_have_assignment:
        covered = bytearray(len(text))
        for _, start, end in spans:
            covered[start:end] = b"\1" * (end - start)
        literals = collect_literal_spans(_find_secret_constants(text, min_score))
        spans += [
            ("literal", start, end)
            for start, end in literals
            if 0 in covered[start:end]
        ]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def _find_secret_constants(text: str, min_score: float) -> list[Constant]:
    """Return constants that score at least `min_score` under their most sensitive assigned name."""
    max_sensitivity: dict[Constant, float] = {}
    for name, constant in parse_assignments(text):
        if (sensitivity := score_name_sensitivity(name)) > max_sensitivity.get(
            constant, 0.0
        ):
            max_sensitivity[constant] = sensitivity
    return [
        candidate
        for candidate, sensitivity in max_sensitivity.items()
        if sensitivity * score_value_plausibility(candidate) >= min_score
    ]


def redact(text: str, min_score: float = MIN_SCORE) -> str:
    """Replace each run of adjacent or overlapping findings in `text` with `REDACTED`."""
    parts, cursor = [], 0
    for _, start, end in find_secret_spans(text, min_score):
        if start > cursor or not parts:
            parts += [text[cursor:start], REDACTED]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def find_secrets(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Return each document's `spans`, as computed by `find_secret_spans`.

    A literal's score is its name's sensitivity times its value's plausibility. A null or empty text
    has no spans. Duplicate ids yield one row, null ids are dropped, and empty input yields no rows.
    """

    def scan_chunk(chunk: pa.RecordBatch) -> list:
        texts = (text.decode(errors="replace") for text in chunk["text"].to_pylist())
        return [chunk["doc_id"], [find_secret_spans(text, min_score) for text in texts]]

    schema = "doc_id long, spans array<struct<kind: string, start: int, end: int>>"
    return map_chunks(get_document_texts(docs), scan_chunk, schema)


def redact_secrets(
    docs: DataFrame, *columns: str, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return `doc_id`, the redacted `text` and the given `columns`.

    Null texts and texts without secrets are unchanged. Duplicate and null ids are handled as in
    `find_secrets`.
    """

    @arrow_udf("string")
    def redact_udf(texts: pa.Array) -> pa.Array:
        decoded = (text and text.decode(errors="replace") for text in texts.to_pylist())
        return pa.array(
            [text and redact(text, min_score) for text in decoded], pa.string()
        )

    return deduplicate_by_doc_id(docs, *columns).withColumn(
        "text", redact_udf(col("text").cast("binary"))
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's findings by kind and position, without exposing the secret values."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )

"""Fuzzy join that finds all string pairs within edit distance two, without a cross join.

Each reference string is split into segments. Two edits affect at most two segments, so removing
those leaves the same remainder in both strings. That remainder is hashed into the join key. It
covers most of the string, so names that only share a common word do not become candidate pairs.
"""

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    length,
    levenshtein,
    lit,
    substring,
    xxhash64,
)

from tallyworks.functions.arithmetic import integer_divide

MAX_EDITS = 2
_NUM_SEGMENTS = 10
_SEGMENT_PAIRS = [list(pair) for pair in combinations(range(_NUM_SEGMENTS), 2)]
# Possible length changes of the two removed segments within `MAX_EDITS` edits.
_LENGTH_DELTAS = [
    [first, second]
    for first, second in product(range(-MAX_EDITS, MAX_EDITS + 1), repeat=2)
    if abs(first) + abs(second) <= MAX_EDITS
]


def _with_signatures(
    df: DataFrame, text_col: str, length_deltas: list[list[int]]
) -> DataFrame:
    """Emit a signature of `text_col` for each removed segment pair and each of `length_deltas`."""
    removed_segments = col("_cut")
    delta = col("_growth")
    original_length = length(text_col) - delta[0] - delta[1]

    def segment_offset(segment: Column) -> Column:
        return integer_divide(original_length * segment, lit(_NUM_SEGMENTS)).cast("int")

    def slice_segments(start: Column, end: Column, shift: Column) -> Column:
        return substring(
            text_col,
            segment_offset(start) + shift + 1,
            segment_offset(end) - segment_offset(start),
        )

    signature = xxhash64(
        original_length,
        removed_segments,
        slice_segments(lit(0), removed_segments[0], lit(0)),
        slice_segments(removed_segments[0] + 1, removed_segments[1], delta[0]),
        slice_segments(
            removed_segments[1] + 1, lit(_NUM_SEGMENTS), delta[0] + delta[1]
        ),
    )
    return (
        df.withColumn("_cut", explode(lit(_SEGMENT_PAIRS)))
        .withColumn("_growth", explode(lit(length_deltas)))
        .select(*df.columns, signature.alias("_signature"))
    )


def find_fuzzy_matches(
    queries: DataFrame, reference: DataFrame, keys: Sequence[str], text_col: str
) -> DataFrame:
    """Match `text_col` values in `queries` to similar ones in `reference` with the same `keys`.

    Returns distinct rows of `keys`, `text_col`, the reference string as `match`, and `distance`:
    the Levenshtein distance in code points, at most two.
    """
    probes = _with_signatures(
        queries.select(*keys, text_col).distinct(), text_col, _LENGTH_DELTAS
    )
    targets = reference.select(*keys, col(text_col).alias("match")).distinct()
    candidates = probes.join(
        _with_signatures(targets, "match", [[0, 0]]), [*keys, "_signature"]
    )
    distance = levenshtein(text_col, "match", MAX_EDITS)
    scored = candidates.select(*keys, text_col, "match", distance.alias("distance"))
    return scored.filter(col("distance") >= 0).distinct()

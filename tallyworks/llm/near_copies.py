"""Groups of near copies within a host, found with built-in expressions only.

Neighbours among a text's smallest shingle hashes are its anchors. Each text is compared, on the
full sets of shingles, with the lowest id at each of its anchors, so a group of any size costs a
few comparisons per member. Only the texts that are compared are shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_intersect,
    broadcast,
    col,
    explode,
    get,
    greatest,
    least,
    lit,
    lower,
    min_by,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    xxhash64,
)

from tallyworks.llm.corpus import WORD_PATTERN
from tallyworks.llm.expressions import with_columns_evaluated_once, index_range
from tallyworks.operators.components import connected_components
from tallyworks.operators.joins import join_group_aggregates
from tallyworks.workspace import materialize_as_parquet

SHINGLE_WORDS = 5
MIN_SHARED_PERCENT = 80
_NUM_ANCHORS = 24
# Ids are screened by this many bits of their hashes, which bounds the broadcast.
_PREFILTER_BITS = 23


def find_near_copy_groups(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """Each of `ids` whose `text` is linked to a lower one of its `host`, and the lowest as `group`.

    Texts are linked if they share 80 percent of their five-word shingles, directly or in a chain.
    """
    pairs = materialize_as_parquet(_find_candidates(texts, ids), "copy-candidates")
    compared = _prefilter_texts(
        texts, pairs.select(explode(array("doc_id", "pivot")).alias("doc_id"))
    )
    compared = materialize_as_parquet(
        compared.select("doc_id", "text"), "copy-texts"
    ).hint("merge")
    both = join_group_aggregates(
        pairs.join(compared, "doc_id"), compared.toDF("pivot", "other"), ["pivot"]
    )
    sets = with_columns_evaluated_once(
        both, ours=_hash_shingles("text"), theirs=_hash_shingles("other")
    )
    counted = with_columns_evaluated_once(
        sets, shared=size(array_intersect("ours", "theirs"))
    )
    either = size("ours") + size("theirs") - col("shared").cast("long")
    links = counted.filter(
        100 * col("shared").cast("long") >= MIN_SHARED_PERCENT * either
    )
    return connected_components(links, "doc_id", "pivot").toDF("doc_id", "group")


def _find_candidates(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """Each document with every `pivot` of its anchors whose size allows a link."""
    shingled = with_columns_evaluated_once(
        _prefilter_texts(texts, ids), shingles=sort_array(_hash_shingles("text"))
    )

    def anchor(value: Column, at: Column) -> Column:
        return xxhash64("host", value, get("shingles", at + 1))

    neighbours = transform(F.slice("shingles", 1, _NUM_ANCHORS), anchor)
    # The whole set is an anchor too, so equal texts meet whoever leads their other anchors.
    anchors = array_append(neighbours, xxhash64("host", "shingles")).alias("anchors")
    sketches = shingled.select(
        "doc_id", size("shingles").cast("long").alias("size"), anchors
    )
    members = materialize_as_parquet(
        sketches.join(ids, "doc_id"), "copy-anchors"
    ).select("doc_id", "size", explode("anchors").alias("anchor"))
    pivots = (
        members.groupBy("anchor")
        .agg(
            F.min("doc_id").alias("pivot"),
            min_by("size", "doc_id").alias("pivot_size"),
            F.count("*").alias("members"),
        )
        .filter(col("members") > 1)
    )
    sizes = "size", "pivot_size"
    return (
        join_group_aggregates(members, pivots, ["anchor"])
        .filter(col("doc_id") != col("pivot"))
        .filter(100 * least(*sizes) >= MIN_SHARED_PERCENT * greatest(*sizes))
        .select("doc_id", "pivot")
        .distinct()
    )


def _prefilter_texts(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The texts of `ids` and some others, picked without a shuffle."""
    screen = shiftrightunsigned(xxhash64("doc_id"), 64 - _PREFILTER_BITS).alias(
        "screen"
    )
    screens = broadcast(ids.select(screen).distinct())
    return texts.select("*", screen).join(screens, "screen", "left_semi").drop("screen")


def _hash_shingles(text: str) -> Column:
    """The distinct hashes of a text's shingles. A shorter text has all its words as one."""

    def hashes(words: Column) -> Column:
        def shingle(start: Column) -> Column:
            return xxhash64(
                *(get(words, start + step) for step in range(SHINGLE_WORDS))
            )

        count = greatest(size(words) - (SHINGLE_WORDS - 1), lit(1))
        return array_distinct(transform(index_range(count), shingle))

    # The one-element array binds the split to a name, so that it happens once.
    return transform(
        array(regexp_extract_all(lower(text), lit(WORD_PATTERN), 0)), hashes
    )[0]

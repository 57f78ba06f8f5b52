"""Quality rules for repetition within a document and boilerplate lines across a host's documents.

Uses only built-in Spark expressions. Counting lines shuffles only their hashes. Full text is
shuffled only to verify a near-duplicate candidate, or if the caller selects the cleaned text.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    flatten,
    get,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from tallyworks.llm.corpus import WORD_PATTERN, get_document_texts, read_documents
from tallyworks.llm.expressions import with_columns_evaluated_once, index_range
from tallyworks.llm.near_copies import find_near_copy_groups
from tallyworks.operators.joins import materialize_with_join_hint
from tallyworks.workspace import materialize_as_parquet

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20
SYMBOL = "[#*$%&|<>]"


@dataclass(frozen=True)
class BoilerplateThresholds:
    """Thresholds for removing boilerplate lines and rejecting documents with too little left.

    A line is removed if it appears in more than `max_documents`, and more than `max_share`, of its
    host's documents. Regardless of host size, it is also removed if it appears in more than
    `ceiling` documents, counting near-duplicates once. `ceiling` is the threshold for a host with
    `ceiling_host` documents, and is 4 by default.

    A document with removed lines is marked `depleted` if fewer than `min_characters`, or less than
    `min_share`, of its normalized characters remain.
    """

    max_documents: int = 4
    max_share: float = 0.01
    min_characters: int = 40
    min_share: float = 0.2
    ceiling_host: int = 400

    @property
    def ceiling(self) -> float:
        """The maximum number of distinct documents that may share a line on any host."""
        return max(self.max_documents, self.max_share * self.ceiling_host)


def apply_quality_rules(
    docs: DataFrame,
    host: str | Column = "source",
    limits: BoilerplateThresholds = BoilerplateThresholds(),
) -> DataFrame:
    """Return each document's statistics, its `text` with boilerplate removed, and a `kept` flag.

    `base_failed` flags documents with fewer than ten words, or over 20% of their words in repeated
    5-grams. `depleted` flags documents that were mostly boilerplate. Either rejects the document.

    Line comparison ignores case, punctuation, whitespace and numeric values. Lines with no letters
    or digits are never removed. Exact duplicates count as one document, so a repeatedly crawled
    page is not mistaken for boilerplate. Null hosts form their own group. Null or empty texts have
    no words and fail. Rows are deduplicated by id, rows without an id are dropped, and empty input
    returns no rows.
    """
    host = col(host) if isinstance(host, str) else host
    texts = get_document_texts(docs, host.cast("string").alias("host"))
    doc_stats = _with_statistics(texts).join(
        _find_boilerplate(texts, limits), "doc_id", "left"
    )

    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    is_depleted = coalesce("depleted", lit(False))
    return doc_stats.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & ~is_depleted).alias("kept"),
        coalesce(array_size("removed"), lit(0)).cast("long").alias("n_removed_lines"),
        is_depleted.alias("depleted"),
        _remove_lines(col("text"), col("removed")).alias("text"),
    )


def _with_statistics(texts: DataFrame) -> DataFrame:
    words, lines = col("words"), col("lines")
    tokenized = with_columns_evaluated_once(
        texts,
        words=regexp_extract_all("text", lit(WORD_PATTERN), 0),
        lines=F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)),
    )
    with_ngrams = with_columns_evaluated_once(
        tokenized, windows=_build_sorted_windows(words)
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count("text", lit(SYMBOL)),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeats(col("windows")),
    }
    return with_ngrams.select(
        "doc_id",
        "text",
        *(count.cast("long").alias(name) for name, count in counts.items())
    )


def _build_sorted_windows(words: Column) -> Column:
    """Return word n-grams with their start positions, sorted so that duplicates are adjacent.

    Returns null if no n-gram repeats. That is the common case, so hashes are checked first to avoid
    building and sorting the n-grams.
    """
    starts = index_range(size(words) - (REPEAT_WINDOW - 1))

    def get_ngram(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(REPEAT_WINDOW)]

    def build_ngram_struct(start: Column) -> Column:
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    hashes = transform(starts, lambda start: xxhash64(*get_ngram(start)))
    has_duplicate_hashes = size(array_distinct(hashes)) < size(starts)
    return when(has_duplicate_hashes, sort_array(transform(starts, build_ngram_struct)))


def _count_words_in_repeats(ngrams: Column) -> Column:
    def is_duplicate(ngram: Column, index: Column) -> Column:
        prev_ngram = get(ngrams, index - 1)
        next_ngram = get(ngrams, index + 1)
        return (ngram["words"] == prev_ngram["words"]) | (
            ngram["words"] == next_ngram["words"]
        )

    def get_word_positions(ngram: Column) -> Column:
        return sequence(ngram["start"], ngram["start"] + (REPEAT_WINDOW - 1))

    repeated_positions = flatten(
        transform(F.filter(ngrams, is_duplicate), get_word_positions)
    )
    return coalesce(array_size(array_distinct(repeated_positions)), lit(0))


def normalised_line(line: Column) -> Column:
    """Lowercase a line, replace each number with 0, and collapse separators to single spaces."""
    # A single space is the most common separator and needs no replacement, so the pattern skips it.
    separator_pattern = r"[^\p{L}\p{M}\p{N}]{2,}|[^\p{L}\p{M}\p{N} ]"
    return trim(
        regexp_replace(
            regexp_replace(lower(line), separator_pattern, " "), "[0-9]+", "0"
        )
    )


def _find_boilerplate(texts: DataFrame, limits: BoilerplateThresholds) -> DataFrame:
    """Return the line numbers to remove and a `depleted` flag for documents with boilerplate."""
    normalized = with_columns_evaluated_once(
        texts, lines=transform(split("text", "\n"), normalised_line)
    )
    total_chars = aggregate("lines", lit(0), lambda acc, line: acc + length(line))
    hashed_docs = normalized.select(
        "doc_id",
        xxhash64("host").alias("host"),
        xxhash64("text").alias("content"),
        total_chars.alias("total"),
        "lines",
    )
    lines = materialize_as_parquet(
        hashed_docs.select("*", posexplode("lines").alias("number", "line"))
        .filter(col("line") != "")
        .withColumns({"size": length("line"), "line": xxhash64("line")})
        .drop("lines"),
        "lines",
    )
    frequent_lines = _find_frequent_lines(lines, texts, limits)
    remaining_chars = col("total") - F.sum("size")
    is_depleted = (remaining_chars < limits.min_characters) | (
        remaining_chars < limits.min_share * col("total")
    )
    return (
        lines.join(
            materialize_with_join_hint(frequent_lines), ["host", "line"], "left_semi"
        )
        .groupBy("doc_id", "total")
        .agg(collect_list("number").alias("removed"), is_depleted.alias("depleted"))
    )


def _find_frequent_lines(
    lines: DataFrame, texts: DataFrame, limits: BoilerplateThresholds
) -> DataFrame:
    """Return the `host` and `line` hashes of all boilerplate lines."""
    key_columns = ["host", "line"]
    doc_count = col("documents")
    # Distinct counts shuffle by content first, which avoids skew from a hot host or line.
    host_counts = lines.groupBy("host").agg(
        count_distinct("content").alias("host_documents")
    )
    shared_lines = materialize_as_parquet(
        lines.groupBy(*key_columns)
        .agg(count_distinct("content").alias("documents"))
        .filter(doc_count > limits.max_documents)
        .join(materialize_with_join_hint(host_counts), "host"),
        "shared-lines",
    )
    is_frequent = doc_count > limits.max_share * col("host_documents")
    frequent_lines = shared_lines.filter(is_frequent).select(*key_columns)
    candidate_lines = shared_lines.filter(
        ~is_frequent & (doc_count > limits.ceiling)
    ).select(*key_columns)
    if candidate_lines.isEmpty():
        return frequent_lines
    occurrences = lines.join(
        materialize_with_join_hint(candidate_lines), key_columns, "left_semi"
    )
    duplicate_groups = find_near_copy_groups(
        texts, occurrences.select("doc_id").distinct()
    )
    lines_over_ceiling = (
        occurrences.join(duplicate_groups, "doc_id", "left")
        .groupBy(*key_columns)
        .agg(count_distinct(coalesce("group", "doc_id")).alias("documents"))
        .filter(doc_count > limits.ceiling)
    )
    return frequent_lines.union(lines_over_ceiling.select(*key_columns))


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(index_range(size(lines)), line_numbers)
        return array_join(
            transform(remaining_indices, lambda index: get(lines, index)), "\n"
        )

    # The one-element array binds the split to a lambda variable, so it is evaluated only once.
    cleaned_text = transform(array(split(text, "\n")), join_remaining_lines)[0]
    return when(line_numbers.isNull(), text).otherwise(cleaned_text)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statistics and quality rule results for every document."""
    return apply_quality_rules(read_documents(spark, data_dir)).drop("text")

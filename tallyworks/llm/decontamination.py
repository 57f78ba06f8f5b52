"""Detect benchmark items in documents, even when their numbers, names and units were changed.

Each text is converted to a template with a typed placeholder in every slot:

    Mara buys 3 kg of rice  ->  <name> buys <number> <unit> of rice

Sliding windows (n-grams) of the templates are hashed and joined. Matches with the same relative
offset form an alignment, which counts only if its slot values map consistently: where the item
repeats a value, the document does too. Names are detected by capitalization, so a second,
case-insensitive match mode leaves them unmasked to catch uppercased or lowercased copies. The
template of a mostly numeric item would match any table, so a third, verbatim mode matches the exact
numbers. The `reading` column identifies the match mode.

Item windows with too few literal tokens are widened until they have enough. Documents are hashed
only at the base width, and a window's prefix determines which wider windows to try at its position.

A document's excerpt is the set of windows it shares with the benchmark. Excerpts are deduplicated
before the join with the items, so each is matched once, however many documents contain it. Only
built-in Spark expressions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrays_zip,
    bool_or,
    broadcast,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    exists,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    sha2,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    substring_index,
    to_json,
    transform,
    when,
    xxhash64,
)

from tallyworks.llm.corpus import get_document_texts, read_benchmark, read_documents
from tallyworks.llm.expressions import with_columns_evaluated_once, index_range
from tallyworks.operators.joins import (
    BROADCAST_ROWS,
    broadcast_if_small,
    join_group_aggregates,
)
from tallyworks.workspace import materialize_as_parquet

# Matches a word, a number or a unit symbol.
TOKEN_PATTERN = r"[\p{L}\p{M}]+|[0-9]+(?:[.,][0-9]+)*+|[%\p{Sc}]"

NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, speed, temperature and currency.
UNITS = """
    mm cm km meter meters metre metres kilometer kilometers kilometre kilometres centimeter
    centimeters inch inches foot feet yard yards mile miles
    mg kg gram grams kilogram kilograms ton tons lb lbs pound pounds oz ounce ounces
    ml liter liters litre litres gallon gallons cup cups
    second seconds minute minutes hour hours day days week weeks month months year years
    mph kph degree degrees percent %
    dollar dollars cent cents euro euros yen $ € £ ¥
""".split()

# Number of prefix hash bits used for prefiltering, which bounds the broadcast size per width.
_PREFILTER_BITS = 23

# Template column for each match mode: all slots masked, names left unmasked, and verbatim.
_MATCH_MODES = ("named", "blind", "tokens")
_VERBATIM_MODE = _MATCH_MODES.index("tokens")


@dataclass(frozen=True)
class LeakThresholds:
    """Thresholds for deciding whether a benchmark item has leaked into a document.

    Windows have `window` tokens; a shorter item is a single window. A window with fewer than
    `min_literals` literal (non-slot) tokens is widened until it has enough or spans the whole item.
    An item that is mostly slots and has fewer than `min_item_literals` literals matches only
    verbatim. An item with fewer than `min_literals` tokens in total never matches.
    An item has leaked if alignments with a consistency of at least `min_consistency` cover at least
    `min_tokens` of its tokens, or at least the fraction `min_share` of them.
    """

    window: int = 8
    min_literals: int = 4
    min_consistency: float = 0.75
    min_tokens: int = 13
    min_share: float = 0.7
    min_item_literals: int = 3


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    thresholds: LeakThresholds = LeakThresholds(),
) -> DataFrame:
    """Return one row per document and leaked item of `benchmark_df` (item_id, text).

    `matched_tokens` is how many of the item's `item_tokens` matched, and `reparameterised` is true
    if any slot value differs. Null and empty texts match nothing. Items with identical text are
    reported under their lowest ID; items with different texts are evaluated separately, even if
    their IDs are equal or null. Documents are deduplicated by `doc_id`, and null IDs are dropped.
    """
    doc_excerpts_df, leaks_df = _find_excerpt_leaks(
        get_document_texts(docs_df), benchmark_df, thresholds
    )
    return join_group_aggregates(doc_excerpts_df, leaks_df, ["excerpt"]).drop("excerpt")


def flag_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    thresholds: LeakThresholds = LeakThresholds(),
) -> DataFrame:
    """Return one row per document with a `contaminated` flag, leaked item count and longest match.

    Ties are broken by lowest `item_id`. It is null for clean documents, and so for all documents if
    the benchmark is empty. Edge cases are handled as in `find_leaks`.
    """
    texts_df = get_document_texts(docs_df)
    longest_match = F.min(struct((-col("matched_tokens")).alias("order"), "item_id"))
    doc_excerpts_df, leaks_df = _find_excerpt_leaks(texts_df, benchmark_df, thresholds)
    leak_summary_df = leaks_df.groupBy("excerpt").agg(
        count("*").alias("n_items"),
        longest_match["item_id"].alias("item_id"),
        F.max("matched_tokens").alias("matched_tokens"),
        bool_or("reparameterised").alias("reparameterised"),
    )
    flagged_df = texts_df.join(
        join_group_aggregates(doc_excerpts_df, leak_summary_df, ["excerpt"]),
        "doc_id",
        "left",
    )
    return flagged_df.select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        *leak_summary_df.columns[1:],
    ).fillna({"n_items": 0, "matched_tokens": 0, "reparameterised": False})


def _find_excerpt_leaks(
    texts_df: DataFrame, benchmark_df: DataFrame, thresholds: LeakThresholds
) -> tuple[DataFrame, DataFrame]:
    """Return the `doc_id` to `excerpt` mapping and the leaked items for each excerpt."""
    item_windows_df = materialize_as_parquet(
        _build_item_windows(benchmark_df, thresholds), "benchmark-windows"
    )
    prefix_width = least("width", lit(thresholds.window))
    num_windows, prefix_widths, max_mode = item_windows_df.agg(
        count("*"), collect_set(prefix_width), F.max("reading")
    ).first()
    width = explode(lit(prefix_widths or [thresholds.window]))
    candidates_df = (
        _explode_window_starts(
            _tokenize_by_mode(texts_df, max_mode or 0).withColumn("width", width)
        )
        .withColumn("screen", _prefilter_key(thresholds.window))
        .withColumnRenamed("width", "head")
        .join(broadcast(item_windows_df.select("screen", "width").distinct()), "screen")
        .filter(
            (col("head") == prefix_width)
            & (col("start") + col("width") <= size("template"))
        )
    )
    doc_windows_df = _with_window_columns(candidates_df).select(
        "doc_id", "start", "key", "values"
    )
    shared_windows_df = doc_windows_df.join(
        broadcast_if_small(item_windows_df.select("key"), num_windows),
        "key",
        "left_semi",
    )
    doc_excerpts_df = materialize_as_parquet(
        _build_excerpts(shared_windows_df), "excerpts"
    )
    excerpt_windows_df = doc_excerpts_df.dropDuplicates(["excerpt"]).select(
        "excerpt", inline("windows")
    )
    matches_df = excerpt_windows_df.join(
        broadcast_if_small(item_windows_df, num_windows), "key"
    )
    return doc_excerpts_df.select("doc_id", "excerpt"), _find_aligned_leaks(
        matches_df, thresholds
    )


def _build_excerpts(shared: DataFrame) -> DataFrame:
    """Collect each document's `windows`, offset from its first one, and hash them as `excerpt`."""
    grouped_df = shared.groupBy("doc_id").agg(
        sort_array(collect_list(struct("start", "key", "values"))).alias("windows"),
        F.min("start").alias("first"),
    )
    relative_windows = transform(
        "windows", lambda w: w.withField("start", w["start"] - col("first"))
    )
    normalized_df = grouped_df.select("doc_id", relative_windows.alias("windows"))
    return normalized_df.withColumn("excerpt", sha2(to_json("windows"), 256))


def _tokenize_by_mode(texts_df: DataFrame, max_mode: int = _VERBATIM_MODE) -> DataFrame:
    """Return lowercase `tokens` and their `template` per text and match mode, up to `max_mode`."""
    raw_tokens = col("written")
    tokens = col("tokens")
    masked_tokens = col("blind")

    def mask_name(token: Column, index: Column) -> Column:
        is_name = (token != get(raw_tokens, index)) & ~_is_slot(token)
        return when(is_name, "<name>").otherwise(token)

    tokenized_df = with_columns_evaluated_once(
        texts_df, written=regexp_extract_all("text", lit(TOKEN_PATTERN), 0)
    )
    lowercased_df = with_columns_evaluated_once(
        tokenized_df, tokens=transform(raw_tokens, lambda token: lower(token))
    )
    masked_df = with_columns_evaluated_once(
        lowercased_df, blind=transform(tokens, _mask_quantity)
    )
    templates_df = with_columns_evaluated_once(
        masked_df, named=transform(masked_tokens, mask_name)
    )
    return templates_df.select(
        *texts_df.drop("text").columns,
        "tokens",
        posexplode(array(*_MATCH_MODES[: max_mode + 1])).alias("reading", "template"),
    )


def _mask_quantity(token: Column) -> Column:
    is_number = F.ascii(token).between(ord("0"), ord("9")) | token.isin(NUMBER_WORDS)
    return (
        when(is_number, "<number>").when(token.isin(UNITS), "<unit>").otherwise(token)
    )


def _is_slot(token: Column) -> Column:
    return token.startswith("<")


def _explode_window_starts(templates_df: DataFrame) -> DataFrame:
    """Explode to one row per `start` position of a sliding window of `width` tokens."""
    return templates_df.withColumn(
        "start", explode(index_range(size("template") - col("width") + 1))
    )


def _prefilter_key(base_width: int) -> Column:
    """Return the high bits of the hash of a window's prefix (at most `base_width` tokens)."""
    start, width = col("start"), col("width")
    # Hashing the tokens by index gives the same result as slicing, without copying each window.
    prefix_tokens = (get("template", start + offset) for offset in range(base_width))
    prefix_hash = when(width >= base_width, xxhash64("reading", *prefix_tokens))
    prefix_hash = prefix_hash.otherwise(
        xxhash64("reading", F.slice("template", start + 1, width))
    )
    return shiftrightunsigned(prefix_hash, 64 - _PREFILTER_BITS)


def _with_window_columns(places: DataFrame) -> DataFrame:
    """Add each window's join key (`key`), template tokens (`parts`) and unmasked `values`."""
    start, width = col("start"), col("width")
    parts = F.slice("template", start + 1, width)
    return places.withColumns(
        {
            "key": xxhash64("reading", parts),
            "parts": parts,
            "values": F.slice("tokens", start + 1, width),
        }
    )


def _literal_positions(parts: Column) -> Column:
    return array_compact(
        transform(parts, lambda token, index: when(~_is_slot(token), index))
    )


def _widen_windows(places: DataFrame, min_literals: int) -> DataFrame:
    """Replace each window with all minimal enclosing windows that have `min_literals` literals.

    Windows extend left, right or both ways, so a partial copy matches wherever it is truncated.
    If the whole template has too few literals, it becomes the only window.
    """
    start = col("start")
    literal_positions = col("literals")
    end = start + col("width")

    def make_span(span_start: Column, span_end: Column) -> Column:
        return struct(span_start.alias("start"), (span_end - span_start).alias("width"))

    def count_literals_before(boundary: Column) -> Column:
        return size(F.filter(literal_positions, lambda pos: pos < boundary))

    def widen_from_literal(index: Column) -> Column:
        first_pos = get(literal_positions, index)
        last_pos = get(literal_positions, index + min_literals - 1)
        return make_span(least(start, first_pos), greatest(end, last_pos + 1))

    num_before_start = count_literals_before(start)
    num_before_end = count_literals_before(end)
    literal_indices = sequence(
        greatest(num_before_end - min_literals, lit(0)),
        least(num_before_start, size(literal_positions) - min_literals),
    )
    spans = (
        when(
            num_before_end - num_before_start >= min_literals,
            array(make_span(start, end)),
        )
        .when(
            size(literal_positions) >= min_literals,
            transform(literal_indices, widen_from_literal),
        )
        .otherwise(array(make_span(lit(0), size("template"))))
    )
    return places.select(
        *places.drop("start", "width", "literals").columns, inline(spans)
    )


def _build_item_windows(
    benchmark_df: DataFrame, thresholds: LeakThresholds
) -> DataFrame:
    """Build the benchmark windows to match. Only those that are mostly quantities match verbatim."""
    min_literals = max(thresholds.min_literals, 1)
    items_df = (
        benchmark_df.dropna(subset="text")
        .groupBy("text")
        .agg(F.min("item_id").alias("item_id"))
    )
    templates_df = with_columns_evaluated_once(
        _tokenize_by_mode(items_df.withColumn("item_key", xxhash64("text"))),
        item_tokens=size("tokens"),
        width=least(size("tokens"), lit(thresholds.window)),
        literals=_literal_positions(col("template")),
    )
    num_literals = size("literals")
    num_tokens = col("item_tokens")
    has_enough_literals = (
        num_literals >= min(thresholds.min_item_literals, min_literals)
    ) | (2 * num_literals >= num_tokens)
    masked_window = transform(
        F.slice("tokens", col("start") + 1, col("width")), _mask_quantity
    )
    window_starts_df = _explode_window_starts(
        templates_df.filter(has_enough_literals & (num_tokens >= min_literals))
    ).filter(
        (col("reading") != _VERBATIM_MODE)
        | (size(_literal_positions(masked_window)) < min_literals)
    )
    return (
        _with_window_columns(_widen_windows(window_starts_df, min_literals))
        .withColumn("screen", _prefilter_key(thresholds.window))
        .drop("tokens", "template")
        .distinct()
        .withColumnsRenamed({"start": "item_start", "values": "item_values"})
    )


def _find_aligned_leaks(matches_df: DataFrame, thresholds: LeakThresholds) -> DataFrame:
    """Group matched windows by alignment and apply the consistency and coverage thresholds.

    Group size is bounded, since an alignment never has more windows than its item.
    """

    def collect_distinct_elements(values: Column) -> Column:
        return array_distinct(flatten(collect_list(values)))

    def to_slot_pair(token: Column) -> Column:
        pair = concat_ws(" ", token["item_values"], token["values"])
        return when(_is_slot(token["parts"]), pair)

    def get_item_value(pair: Column) -> Column:
        return substring_index(pair, " ", 1)

    def get_doc_value(pair: Column) -> Column:
        return substring_index(pair, " ", -1)

    group_cols = ["excerpt", "item_key", "item_id", "item_tokens"]
    item_start = col("item_start")
    slot_pairs = array_compact(
        transform(arrays_zip("parts", "item_values", "values"), to_slot_pair)
    )
    alignments_df = matches_df.groupBy(
        *group_cols, "reading", col("start") - item_start
    ).agg(
        collect_distinct_elements(
            sequence(item_start, item_start + col("width") - 1)
        ).alias("positions"),
        collect_distinct_elements(slot_pairs).alias("slots"),
    )
    # A one-to-one slot mapping has as many distinct pairs as each side has distinct values.
    distinct_counts = (
        size(array_distinct(transform("slots", getter)))
        for getter in (get_item_value, get_doc_value)
    )
    min_distinct_count = least(*distinct_counts)
    has_changed_slot = exists(
        "slots", lambda pair: get_item_value(pair) != get_doc_value(pair)
    )
    matched_tokens = col("matched_tokens")
    return (
        alignments_df.filter(
            min_distinct_count >= thresholds.min_consistency * size("slots")
        )
        .select(
            *group_cols,
            has_changed_slot.alias("changed"),
            explode("positions").alias("position"),
        )
        .groupBy(*group_cols)
        .agg(
            count_distinct("position").alias("matched_tokens"),
            bool_or("changed").alias("reparameterised"),
        )
        .filter(
            (matched_tokens >= thresholds.min_tokens)
            | (matched_tokens >= thresholds.min_share * col("item_tokens"))
        )
        .drop("item_key")
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document in `data_dir` contains a benchmark item."""
    return flag_contaminated(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )

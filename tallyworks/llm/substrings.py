"""Exact substring deduplication across a corpus, using difference-cover anchors.

A difference cover is a set of residues whose differences give every residue modulo its period.
Wherever two equal windows start, a common shift of less than one period aligns both with cover
positions. Hashing a short anchor at only those positions therefore finds every duplicate:

1. Anchors are hashed and shuffled; at a period of 13, that is 4 out of every 13 positions.
2. Each duplicated anchor is expanded to the windows around it. Only these are fingerprinted and
   shuffled, and all but the first occurrence of each fingerprint are duplicates.
3. The words covered by duplicate windows are removed from each document.

No pairwise comparison is needed. Each chunk resolves its local duplicates first and shuffles only
one occurrence under the original key. This limits skew: even a passage that appears in every
document reaches its task only once per chunk.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, collect_list, count, row_number, sha2

from tallyworks.llm.chunks import map_chunks, offsets, expand_run_lengths
from tallyworks.llm.corpus import get_document_texts, read_documents
from tallyworks.llm.hashing import splitmix64, hash_windows, hash_words
from tallyworks.session import session_settings
from tallyworks.workspace import materialize_as_parquet

# Perfect difference sets, keyed by period. These are the smallest possible covers.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove from each document's `text` the words in any window that also occurs earlier.

    Earlier means a lower doc_id, or a lower offset in the same document. Windows of `window` words
    are compared on the original input, using 96-bit fingerprints. The remaining words are joined
    with single spaces. `n_words` counts the input words, and `n_removed` those in `removed` spans.

    A text shorter than a window keeps all its words, and a null text is treated as empty. Rows with
    the same id count as one document, not as duplicates of each other. Rows with a null id are
    dropped, and empty input returns no rows.
    """
    # A longer period needs fewer anchors, but shortens them, causing more false-positive matches.
    period = max(p for p in DIFFERENCE_COVERS if p == 1 or 3 * p <= 2 * window)
    texts = get_document_texts(docs)
    with session_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        anchors = materialize_as_parquet(
            _find_shared_anchors(texts, window, period), "shared-anchors"
        )
    duplicates = _find_repeated_windows(texts.join(anchors, "doc_id"), window, period)

    def deduplicate_chunk(chunk: pa.RecordBatch) -> list:
        texts_with_starts = zip(chunk["text"].to_pylist(), chunk["starts"], strict=True)
        results = [
            _remove_windows(text, starts.values, window)
            for text, starts in texts_with_starts
        ]
        return [chunk["doc_id"], *zip(*results, strict=True)]

    schema = (
        "doc_id long, n_words long, n_removed long, "
        "removed array<struct<start: int, end: int>>, text binary"
    )
    cleaned = map_chunks(
        texts.join(duplicates, "doc_id", "left"), deduplicate_chunk, schema
    )
    return cleaned.withColumn("text", col("text").cast("string"))


def _find_shared_anchors(texts: DataFrame, window: int, period: int) -> DataFrame:
    """Return, per document, the `starts` of anchors that occur more than once in the corpus."""
    anchor_width = window - period + 1
    in_cover = np.isin(np.arange(period), DIFFERENCE_COVERS[period])

    def hash_anchors(chunk: pa.RecordBatch) -> list:
        word_hashes, word_counts = hash_words(chunk["text"].to_pylist())
        doc_idx, start = expand_run_lengths(
            np.where(word_counts < window, 0, word_counts - anchor_width + 1)
        )
        is_anchor = in_cover[start % period]
        doc_idx = doc_idx[is_anchor]
        start = start[is_anchor]
        key = hash_windows(
            word_hashes, offsets(word_counts)[doc_idx] + start, anchor_width
        )
        doc_id = chunk["doc_id"].to_numpy()[doc_idx]
        prev_idx, dup_idx = _find_local_repeats(key)
        is_local_match = np.zeros(len(key), bool)
        is_local_match[prev_idx] = is_local_match[dup_idx] = True
        key[dup_idx] = _make_salted_key(doc_id[dup_idx], start[dup_idx])
        return [key.view(np.int64), doc_id, start, is_local_match]

    anchors = map_chunks(
        texts, hash_anchors, "key long, doc_id long, start int, certain boolean"
    )
    is_global_match = count("*").over(Window.partitionBy("key")) > 1
    return _collect_starts_by_document(anchors.withColumn("met", is_global_match))


def _find_repeated_windows(
    texts_with_anchors: DataFrame, window: int, period: int
) -> DataFrame:
    """Return, per document, the `starts` of windows around shared anchors that also occur earlier."""

    def fingerprint_windows(chunk: pa.RecordBatch) -> list:
        chunk = chunk.sort_by("doc_id")
        word_hashes, word_counts = hash_words(chunk["text"].to_pylist())
        doc_idx, start = expand_run_lengths(word_counts)
        anchor = chunk["starts"].flatten().to_numpy()
        doc_offset = np.repeat(
            offsets(word_counts)[:-1], chunk["starts"].value_lengths()
        )
        near_anchor = _build_coverage_mask(
            doc_offset + np.maximum(anchor - period + 1, 0),
            doc_offset + anchor + 1,
            len(word_hashes),
        )
        candidate_idx = np.flatnonzero(
            near_anchor & (start + window <= word_counts[doc_idx])
        )
        key, check_hash = (
            hash_windows(word_hashes, candidate_idx, window, seed) for seed in (0, 1)
        )
        doc_id = chunk["doc_id"].to_numpy()[doc_idx[candidate_idx]]
        start = start[candidate_idx]
        prev_idx, dup_idx = _find_local_repeats(key)
        dup_idx = dup_idx[check_hash[prev_idx] == check_hash[dup_idx]]
        is_local_duplicate = np.zeros(len(key), bool)
        is_local_duplicate[dup_idx] = True
        key[dup_idx], check_hash[dup_idx] = (
            _make_salted_key(doc_id[dup_idx], start[dup_idx]),
            0,
        )
        return [
            key.view(np.int64),
            check_hash.astype(np.int32),
            doc_id,
            start,
            is_local_duplicate,
        ]

    schema = "key long, check int, doc_id long, start int, certain boolean"
    window_spec = Window.partitionBy("key", "check").orderBy("doc_id", "start")
    is_global_duplicate = row_number().over(window_spec) > 1
    return _collect_starts_by_document(
        map_chunks(texts_with_anchors, fingerprint_windows, schema).withColumn(
            "met", is_global_duplicate
        )
    )


def _collect_starts_by_document(occurrences: DataFrame) -> DataFrame:
    """Collect the start offsets flagged within a chunk or after the shuffle (at most one per word)."""
    flagged = occurrences.filter(col("certain") | col("met"))
    return flagged.groupBy("doc_id").agg(collect_list("start").alias("starts"))


def _find_local_repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of keys that occur again, and the indices of their next occurrences."""
    order = np.argsort(keys, kind="stable")
    match_idx = np.flatnonzero(np.diff(keys[order]) == 0)
    return order[match_idx], order[match_idx + 1]


def _make_salted_key(doc_id: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Build salted keys that spread local duplicates across partitions, in runs that compress well."""
    return splitmix64(
        splitmix64(doc_id.view(np.uint64)) + start.astype(np.uint64) // 64
    )


def _build_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` marking the positions in any of the half-open ranges."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def _remove_windows(
    text: bytes, starts: pa.Array | None, window: int
) -> tuple[int, int, list, bytes]:
    words = text.split()
    if starts is None:
        return len(words), 0, [], b" ".join(words)
    is_removed = _build_coverage_mask(
        starts.to_numpy(), starts.to_numpy() + window, len(words)
    )
    bounds = np.flatnonzero(np.diff(is_removed, prepend=False, append=False)).tolist()
    retained_spans = zip([0, *bounds[1::2]], [*bounds[::2], len(words)], strict=True)
    retained_words = [
        word for start, end in retained_spans for word in words[start:end]
    ]
    removed_spans = list(zip(bounds[::2], bounds[1::2], strict=True))
    return (
        len(words),
        len(words) - len(retained_words),
        removed_spans,
        b" ".join(retained_words),
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's total and removed word counts, and its deduplicated text's SHA-256."""
    cleaned = remove_repeated_passages(read_documents(spark, data_dir))
    digest = sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)

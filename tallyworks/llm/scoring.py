"""Score documents with a hidden Markov language model and a unigram baseline.

Texts are tokenized into ASCII-lowercased words plus one end token. Training token counts are stored
in a table that grows with the corpus, so it is joined and never collected in full.

Each common word is a model symbol. Rare words are emitted in two steps: a state emits the class of
the word's last byte, and the class emits the word in proportion to its count plus 0.5. Each class
reserves another 0.5 for out-of-vocabulary words, so every text has a proper probability.
"""

import math
from collections import Counter
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    length,
    lit,
    log10,
    substring,
)

from tallyworks.llm.chunks import map_chunks, offsets, share
from tallyworks.llm.corpus import get_document_texts, in_fold, read_documents
from tallyworks.llm.markov import (
    SYMBOL_DTYPE,
    HiddenMarkovModel,
    PackedSequences,
    TrainingConfig,
    baum_welch,
    read_sequences,
)
from tallyworks.workspace import materialize_as_parquet

# Words are never empty, so the empty string is safe to use as the end token.
END_TOKEN = b""
NUM_RARE_CLASSES = 256
# Thresholds for a common word: minimum count, minimum fraction of all tokens, maximum byte length.
_COMMON_COUNT = 5
_COMMON_SHARE = 1e-6
_COMMON_BYTES = 64


@dataclass(frozen=True)
class Vocabulary:
    """The model's symbols: 256 rare-word classes, followed by the end token and the common words.

    `counts` holds each symbol's training count, and `masses` the same smoothed by 0.5 per word.
    """

    common: dict[bytes, int]
    counts: np.ndarray
    masses: np.ndarray
    distinct_tokens: int


def score_documents(
    docs: DataFrame,
    held_out: Column | None = None,
    training: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Train on the documents not `held_out` and return every document's log10 probability `score`.

    `base_score` is the log10 probability under a unigram model with add-half smoothing. `n_tokens`
    counts words plus the end token, `n_known` counts those seen in training, and `train_tokens` is
    the total number of training tokens.

    A null or empty text has only the end token. A null `held_out` is treated as false. With no
    training documents, no token is known and scores stay finite. Duplicate ids count once and yield
    one row, null ids are dropped, and empty input yields no rows.
    """
    held_out = lit(False) if held_out is None else coalesce(held_out, lit(False))
    texts = get_document_texts(docs, held_out.alias("held_out"))
    is_train = ~col("held_out")
    token_counts = materialize_as_parquet(
        _count_tokens(texts.filter(is_train)), "token-counts"
    )
    vocab = _build_vocabulary(token_counts)
    sequences = materialize_as_parquet(_encode_sequences(texts, vocab), "symbols")
    model = baum_welch(
        sequences.filter(is_train), vocab.masses / vocab.masses.sum(), training
    )

    train_tokens = int(vocab.counts.sum())
    log_normalizer = math.log10(train_tokens + 0.5 * (vocab.distinct_tokens + 1))
    scored = _score_symbols(sequences, vocab, model).join(
        _score_rare_words(sequences, token_counts), "doc_id", "left"
    )
    rare_log = coalesce("rare_log", lit(0.0))
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (col("common_known") + coalesce("rare_known", lit(0))).alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (col("common_log") + rare_log - col("n_tokens") * log_normalizer).alias(
            "base_score"
        ),
        (col("model_log") + rare_log).alias("score"),
    )


def _tokenize(text: bytes) -> list[bytes]:
    return [*text.lower().split(), END_TOKEN]


def _count_tokens(texts: DataFrame) -> DataFrame:
    def count_chunk(chunk: pa.RecordBatch) -> list:
        counts = Counter()
        for text in chunk["text"]:
            counts.update(_tokenize(text.as_py()))
        return [list(counts), list(counts.values())]

    partial_counts = map_chunks(
        texts.select("text"), count_chunk, "token binary, n long", chunk_bytes=2**25
    )
    return partial_counts.groupBy("token").agg(F.sum("n").alias("n"))


def _build_vocabulary(token_counts: DataFrame) -> Vocabulary:
    """Build the vocabulary on the driver.

    Collects at most 257 aggregate rows, plus as many common words as fit in 16-bit symbol ids.
    """
    class_stats = (
        token_counts.groupBy(substring("token", -1, 1))
        .agg(F.sum("n"), count("*"))
        .collect()
    )
    min_count = max(_COMMON_COUNT, _COMMON_SHARE * sum(n for _, n, _ in class_stats))
    top_words = (
        token_counts.filter(
            (col("n") >= min_count) & length("token").between(1, _COMMON_BYTES)
        )
        .orderBy(desc("n"), "token")
        .limit(np.iinfo(SYMBOL_DTYPE).max - NUM_RARE_CLASSES)
        .toArrow()
    )
    common_tokens = [END_TOKEN, *top_words["token"].to_pylist()]
    symbol_counts = np.concatenate(
        [np.zeros(NUM_RARE_CLASSES + 1, np.int64), top_words["n"].to_numpy()]
    )
    words_per_symbol = np.ones(len(symbol_counts))
    for last_byte, n, num_distinct in class_stats:
        if last_byte:
            symbol_counts[last_byte[0]], words_per_symbol[last_byte[0]] = (
                n,
                num_distinct + 1,
            )
        else:
            symbol_counts[NUM_RARE_CLASSES] = n
    for symbol, word in enumerate(common_tokens[1:], NUM_RARE_CLASSES + 1):
        symbol_counts[word[-1]] -= symbol_counts[symbol]
        words_per_symbol[word[-1]] -= 1
    word_to_symbol = {
        word: symbol for symbol, word in enumerate(common_tokens, NUM_RARE_CLASSES)
    }
    return Vocabulary(
        word_to_symbol,
        symbol_counts,
        symbol_counts + 0.5 * words_per_symbol,
        sum(row[2] for row in class_stats),
    )


def _encode_sequences(texts: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Encode each document as `symbols`. Rare words are encoded by class and listed in `rare`."""
    vocab_broadcast = share(texts.sparkSession, vocab.common)

    def encode(text: bytes) -> tuple[bytes, list[bytes]]:
        tokens = _tokenize(text)
        symbols = np.fromiter(
            map(vocab_broadcast.value.get, tokens, repeat(0)), SYMBOL_DTYPE, len(tokens)
        )
        rare_indices = np.flatnonzero(symbols == 0)
        rare_words = [tokens[i] for i in rare_indices.tolist()]
        symbols[rare_indices] = [word[-1] for word in rare_words]
        return symbols.tobytes(), rare_words

    def encode_chunk(chunk: pa.RecordBatch) -> list:
        encoded = map(encode, chunk["text"].to_pylist())
        return [chunk["doc_id"], chunk["held_out"], *zip(*encoded, strict=True)]

    schema = "doc_id long, held_out boolean, symbols binary, rare array<binary>"
    return map_chunks(texts, encode_chunk, schema)


def _score_symbols(
    sequences: DataFrame, vocab: Vocabulary, model: HiddenMarkovModel
) -> DataFrame:
    """Compute the terms of both scores that do not need individual rare-word counts."""
    is_common = np.arange(len(vocab.counts)) >= NUM_RARE_CLASSES
    log_mass = np.log10(vocab.masses)
    is_known = is_common & (vocab.counts > 0)
    lookup_tables = (
        is_known.astype(np.int64),
        log_mass * is_common,
        log_mass * ~is_common,
    )
    model_broadcast = share(sequences.sparkSession, (model, lookup_tables))

    def score_chunk(chunk: pa.RecordBatch) -> list:
        fitted_model, tables = model_broadcast.value
        symbols, lengths = read_sequences(chunk)
        starts = offsets(lengths)[:-1]
        n_known, common_log, class_log = (
            np.add.reduceat(t[symbols], starts) for t in tables
        )
        model_log = (
            fitted_model.log10_likelihoods(PackedSequences(symbols, lengths))
            - class_log
        )
        return [
            chunk["doc_id"],
            chunk["held_out"],
            lengths,
            n_known,
            common_log,
            model_log,
        ]

    schema = (
        "doc_id long, held_out boolean, n_tokens long, "
        "common_known long, common_log double, model_log double"
    )
    return map_chunks(sequences.drop("rare"), score_chunk, schema, "symbols")


def _score_rare_words(sequences: DataFrame, token_counts: DataFrame) -> DataFrame:
    """Compute the rare-word term of both scores. The join excludes common words, the hot keys."""
    rare_words = sequences.select("doc_id", explode("rare").alias("token"))
    log_mass = log10(coalesce("n", lit(0)) + 0.5)
    return (
        rare_words.join(token_counts, "token", "left")
        .groupBy("doc_id")
        .agg(count("n").alias("rare_known"), F.sum(log_mass).alias("rare_log"))
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, holding out one fifth of the corpus from training."""
    return score_documents(read_documents(spark, data_dir), in_fold(1, 5))

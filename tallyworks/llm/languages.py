"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its common n-grams. The filters are interleaved so that each
cell stores one bit per language: ANDing an n-gram's cells gives a bitmask of the languages that
contain it. A language's coverage of a text is its n-gram hit rate, corrected for the false
positive rate of its filter. The language with the highest coverage is predicted.
"""

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list

from tallyworks.llm.chunks import map_chunks, share
from tallyworks.llm.corpus import get_document_texts, in_fold, read_documents
from tallyworks.llm.hashing import splitmix64
from tallyworks.operators.joins import broadcast_if_small
from tallyworks.workspace import materialize_as_parquet

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
NUM_PROBES = 2
CELLS_PER_NGRAM = 16
# Maximum number of n-grams across all filters, which caps the broadcast size at 80 MB.
MODEL_NGRAMS = 20_000_000

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{M}]{2,}|[^\p{L}\p{M} ]"


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters for `languages`. Bit b of `cells[w]` belongs to language 8w + b."""

    languages: tuple[str, ...]
    cells: np.ndarray
    false_positive_rates: np.ndarray

    @classmethod
    def of(cls, ngrams: dict[str, np.ndarray]) -> "LanguageFilters":
        """Build the filters from each language's n-gram hashes."""
        languages = tuple(sorted(ngrams))
        num_cells = (
            1
            << (
                CELLS_PER_NGRAM * max(map(len, ngrams.values()), default=1)
            ).bit_length()
        )
        cells = np.zeros((-(-len(languages) // 8), num_cells), np.uint8)
        fill_ratios = np.zeros(len(languages))
        for index, language in enumerate(languages):
            cell_indices = np.unique(
                _compute_probe_indices(ngrams[language], num_cells)
            )
            cells[index // 8, cell_indices] |= 1 << index % 8
            fill_ratios[index] = len(cell_indices) / num_cells
        return cls(languages, cells, fill_ratios**NUM_PROBES)

    def coverage(self, ngrams: np.ndarray) -> np.ndarray:
        """Return an unbiased estimate of the fraction of `ngrams` that each language contains."""
        probes = _compute_probe_indices(ngrams, self.cells.shape[1])
        masks = (np.bitwise_and.reduce(cells.take(probes)) for cells in self.cells)
        hits = np.concatenate(
            [np.bincount(mask, minlength=256) @ _BYTE_TO_BITS for mask in masks]
        )
        fp_rates = self.false_positive_rates
        return (hits[: len(fp_rates)] / len(ngrams) - fp_rates) / (1 - fp_rates)

    def predict(self, text: str) -> tuple[str, float]:
        """Return the language with the highest coverage of a normalized text, and its coverage."""
        if not text or not self.languages:
            return UNDETERMINED, 0.0
        scores = self.coverage(_hash_ngrams(text))
        best_index = int(scores.argmax())
        return self.languages[best_index], min(max(float(scores[best_index]), 0.0), 1.0)


def _compute_probe_indices(ngrams: np.ndarray, num_cells: int) -> np.ndarray:
    """Return each n-gram's cell indices, one row per probe, using disjoint bits of its hash."""
    shifts = np.arange(NUM_PROBES, dtype=np.uint64)[:, None] * (64 // NUM_PROBES)
    return ((ngrams >> shifts) & (num_cells - 1)).view(np.int64)


def _normalize_texts(chunk: pa.RecordBatch) -> list[str]:
    """Lowercase texts and surround words with single spaces. Texts with no letters become empty."""
    texts = pa.array(
        [f" {text.decode(errors='replace')} " for text in chunk["text"].to_pylist()]
    )
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _WORD_SEPARATOR_PATTERN, " "
    )
    return pc.if_else(
        pc.match_substring_regex(texts, r"\p{L}"), normalized, ""
    ).to_pylist()


def _hash_ngrams(text: str) -> np.ndarray:
    """Hash all character n-grams of length 2 to `MAX_NGRAM_LENGTH`."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    hashes_by_order = [code_points]
    for offset in range(1, MAX_NGRAM_LENGTH):
        hashes_by_order.append(
            hashes_by_order[-1][:-1] * 0x9E3779B97F4A7C15 + code_points[offset:]
        )
    return splitmix64(np.concatenate(hashes_by_order[1:]))


def train_language_filters(
    docs: DataFrame, min_rate: float = 2e-5, min_relative_rate: float = 0.25
) -> LanguageFilters:
    """Train the filters on the full text of every document with a `lang` label.

    An n-gram is added to a language's filter if its relative frequency is at least `min_rate`,
    which caps the filter at 1 / `min_rate` entries. With very many languages, the `MODEL_NGRAMS`
    budget is split equally. The frequency must also be at least `min_relative_rate` times the
    n-gram's highest frequency in any language, to exclude quoted foreign passages. Rows with no
    language, id or letters are ignored, and rows are deduplicated by id.
    """
    labeled_texts = (
        get_document_texts(docs, "lang").dropna(subset="lang").select("lang", "text")
    )
    partial_counts = map_chunks(
        labeled_texts, _count_ngrams, "lang string, ngram long, n long", "text", 2**20
    )
    counts = materialize_as_parquet(
        partial_counts.groupBy("lang", "ngram").agg(F.sum("n").alias("n")), "ngrams"
    )
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    num_languages = totals.count()
    rate = col("n") / col("total")
    language_ngrams = (
        counts.join(broadcast_if_small(totals, num_languages), "lang")
        .filter(rate >= max(min_rate, num_languages / MODEL_NGRAMS))
        .withColumn("highest", F.max(rate).over(Window.partitionBy("ngram")))
        .filter(rate >= min_relative_rate * col("highest"))
        .groupBy("lang")
        .agg(collect_list("ngram").alias("ngrams"))
        .toArrow()
    )
    hash_arrays = (
        ngrams.values.to_numpy().view(np.uint64) for ngrams in language_ngrams["ngrams"]
    )
    return LanguageFilters.of(
        dict(zip(language_ngrams["lang"].to_pylist(), hash_arrays, strict=True))
    )


def _count_ngrams(chunk: pa.RecordBatch) -> list:
    hashes_by_language = defaultdict(list)
    for language, text in zip(
        chunk["lang"].to_pylist(), _normalize_texts(chunk), strict=True
    ):
        hashes_by_language[language].append(_hash_ngrams(text))
    value_counts = [
        np.unique(np.concatenate(hashes), return_counts=True)
        for hashes in hashes_by_language.values()
    ]
    ngrams, counts = zip(*value_counts, strict=True)
    language_indices = np.repeat(
        np.arange(len(value_counts)), [len(ngram_counts) for ngram_counts in counts]
    )
    languages = pa.array(list(hashes_by_language)).take(language_indices)
    return [languages, np.concatenate(ngrams).view(np.int64), np.concatenate(counts)]


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Return each document's predicted language (`lang_pred`) and its n-gram coverage (`score`).

    Predictions use only the text, and ties go to the language that sorts first. Null texts and
    texts with no letters get "und" with score 0, as do all texts if the model has no languages.
    Rows are deduplicated by id, rows without an id are dropped, and empty input returns no rows.
    """
    broadcast_filters = share(docs.sparkSession, filters)

    def predict(chunk: pa.RecordBatch) -> list:
        return [
            chunk["doc_id"],
            *zip(
                *map(broadcast_filters.value.predict, _normalize_texts(chunk)),
                strict=True,
            ),
        ]

    return map_chunks(
        get_document_texts(docs), predict, "doc_id long, lang_pred string, score double"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, excluding the `held_out` quarter from training."""
    docs = read_documents(spark, data_dir)
    is_held_out = in_fold(2, 4)
    predictions = identify_languages(
        docs, train_language_filters(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )

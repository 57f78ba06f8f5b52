"""License notice detection with a paragraph classifier, confirmed by template matching.

A multinomial logistic regression over binary unigram and bigram features labels each paragraph with
a license family or "unknown". Positive examples are known notices augmented with word dropout and
surrounding prose from the corpus. Negative examples are that prose and legal-sounding sentences
that are not known notices. Probabilities are calibrated on a held-out set. A prediction is
confirmed if the paragraph shares most bigrams with one of the family's templates.
"""

import random
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import chain, product, repeat

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_if,
    lit,
    octet_length,
    pmod,
    posexplode,
    split,
    struct,
    when,
    xxhash64,
)

from tallyworks.llm import license_texts
from tallyworks.llm.chunks import map_chunks, share
from tallyworks.llm.corpus import get_document_texts, read_documents

UNKNOWN = "unknown"
MIN_SIMILARITY = 0.7

# Split after a line that ends a sentence, is too long to be hard-wrapped, or is followed by a line
# with no letters or digits.
PARAGRAPH_BREAK = r"\n(?:(?<=[.!?]\r?\n)|(?<=[^\n]{101}\n)|(?=[^\p{L}\p{N}\n]*+\n))"

# Minimum number of bigrams for a fragment of a long template to count as a full match.
_FRAGMENT_PAIRS = 12
_SAMPLED_BYTES = 4_096
_BYTE_NORMALIZATION_TABLE = bytes(
    byte if bytes([byte]).isalnum() or byte > 127 else ord(" ") for byte in range(256)
).lower()

Words = list[bytes]


def _words(paragraph: bytes) -> Words:
    return paragraph.translate(_BYTE_NORMALIZATION_TABLE).split()


class FeatureVocabulary:
    """Maps the unigrams and bigrams of a set of templates to feature indices, unigrams first."""

    def __init__(self, templates: Sequence[Words]):
        self._words = {word: i for i, word in enumerate(sorted(set(chain(*templates))))}
        self.first_pair = len(self._words)
        encoded_templates = [
            [self._words[word] for word in words] for words in templates
        ]
        bigrams = sorted(
            {
                bigram
                for ids in encoded_templates
                for bigram in zip(ids, ids[1:], strict=False)
            }
        )
        self.size = self.first_pair + len(bigrams)
        # The last row and column are reserved for out-of-vocabulary words.
        self._pairs = np.full((self.first_pair + 1,) * 2, -1, np.int32)
        self._pairs[*np.transpose(bigrams)] = range(self.first_pair, self.size)

    def present(self, paragraphs: Sequence[Words]) -> tuple[np.ndarray, np.ndarray]:
        """Return the sparse binary feature matrix as sorted (paragraph, feature) index arrays."""
        row_ids = np.repeat(
            np.arange(len(paragraphs)), [len(words) for words in paragraphs]
        )
        word_ids = np.fromiter(
            map(self._words.get, chain(*paragraphs), repeat(-1)), np.int64, len(row_ids)
        )
        bigram_ids = np.where(
            row_ids[1:] == row_ids[:-1], self._pairs[word_ids[:-1], word_ids[1:]], -1
        )
        rows = np.concatenate([row_ids, row_ids[1:]])
        features = np.concatenate([word_ids, bigram_ids])
        flat_indices = np.sort((rows * self.size + features)[features >= 0])
        return np.divmod(flat_indices[np.diff(flat_indices, prepend=-1) > 0], self.size)

    def pairs(self, words: Words) -> set[int]:
        """Return the feature indices of a paragraph's in-vocabulary bigrams."""
        _, features = self.present([words])
        return set(features[features >= self.first_pair].tolist())


class NoticeTemplates:
    """Known notices, as (family, text) pairs, to match paragraphs against."""

    def __init__(self, notices: Sequence[tuple[str, str]]):
        self.notices = [(family, _words(text.encode())) for family, text in notices]
        self.families = [UNKNOWN, *sorted({family for family, _ in notices})]
        self.features = FeatureVocabulary([words for _, words in self.notices])
        self._pairs = [
            (family, self.features.pairs(words)) for family, words in self.notices
        ]

    def similarity(self, words: Words, family: str | None = None) -> float:
        """Return the highest bigram overlap ratio with any template, optionally within `family`."""
        bigrams = self.features.pairs(words)
        max_bigrams = max(len(words) - 1, _FRAGMENT_PAIRS)
        return max(
            len(bigrams & template_bigrams)
            / max(min(len(template_bigrams), max_bigrams), 1)
            for template_family, template_bigrams in self._pairs
            if family in (None, template_family)
        )


@dataclass(frozen=True)
class LicenseModel:
    """Classifier over `templates.families`, with `weights[family, feature]` and `bias[family]`."""

    templates: NoticeTemplates
    weights: np.ndarray
    bias: np.ndarray

    def logits(self, paragraphs: Sequence[Words]) -> np.ndarray:
        """Return one row of class logits per paragraph."""
        rows, features = self.templates.features.present(paragraphs)
        weight_sums = [
            np.bincount(rows, weights[features], len(paragraphs))
            for weights in self.weights
        ]
        return np.transpose(weight_sums) + self.bias

    def probabilities(self, paragraphs: Sequence[Words]) -> np.ndarray:
        """Return one row of class probabilities per paragraph, with "unknown" in column 0."""
        return np.exp(_log_softmax(self.logits(paragraphs)))


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def train_license_model(
    docs: DataFrame,
    notices: Sequence[tuple[str, str]] | None = None,
    sample_paragraphs: int = 2_000,
    examples_per_family: int = 300,
    seed: int = 0,
) -> LicenseModel:
    """Fit the classifier to `notices` and at most `sample_paragraphs` paragraphs of `docs`.

    `notices` are (family, text) pairs and default to those in `license_texts`. An empty corpus
    still produces a model, trained with only synthetic examples for the "unknown" class.
    """
    templates = NoticeTemplates(notices or license_texts.templates())
    sample = _sample_paragraphs(docs, sample_paragraphs, seed)
    prose = [words for words in sample if templates.similarity(words) < MIN_SIMILARITY]
    rng = random.Random(seed)
    examples = list(_generate_examples(templates, prose, examples_per_family, rng))
    rng.shuffle(examples)
    num_held_out = len(examples) // 4
    return _calibrate(
        _fit(docs.sparkSession, templates, examples[num_held_out:]),
        examples[:num_held_out],
    )


def _split_paragraphs(texts: DataFrame) -> DataFrame:
    paragraphs = posexplode(split("text", PARAGRAPH_BREAK)).alias("paragraph", "text")
    return texts.select("doc_id", paragraphs)


def _sample_paragraphs(docs: DataFrame, sample_size: int, seed: int) -> list[Words]:
    """Sample paragraphs by hash from about `sample_size` documents, skipping long paragraphs."""
    hash_fraction = pmod(xxhash64(lit(seed), "doc_id"), lit(2**53)) / 2**53
    sampled_docs = docs.filter(hash_fraction * docs.count() < sample_size)
    candidates = _split_paragraphs(sampled_docs).filter(
        octet_length("text") <= _SAMPLED_BYTES
    )
    sample = candidates.orderBy(
        xxhash64(lit(seed), "doc_id", "paragraph"), "text"
    ).limit(sample_size)
    texts = sample.select(col("text").cast("binary")).toArrow()["text"]
    return [_words(text) for text in texts.to_pylist()]


def _generate_examples(
    templates: NoticeTemplates,
    prose: list[Words],
    examples_per_family: int,
    rng: random.Random,
) -> Iterator[tuple[int, Words]]:
    """Yield (label, paragraph) training examples, where label 0 is "unknown"."""

    def sample_context() -> Words:
        return rng.choice(prose) if prose and rng.random() < 0.4 else []

    def augment(notice: Words) -> Words:
        return [
            *sample_context(),
            *(word for word in notice if rng.random() > 0.05),
            *sample_context(),
        ]

    for label, family in enumerate(templates.families[1:], 1):
        notices = [words for name, words in templates.notices if name == family]
        yield from (
            (label, augment(notices[i % len(notices)]))
            for i in range(examples_per_family)
        )
    yield from ((0, words) for words in [*prose, *[[]] * examples_per_family])
    for template, terms in product(
        license_texts.NOTICE_TEMPLATES, license_texts.OTHER_TERMS
    ):
        yield from (
            (0, augment(_words(template.format(terms).encode()))) for _ in range(8)
        )
    legal_words = [word for _, words in templates.notices for word in words]
    for _ in range(2 * examples_per_family):
        yield 0, augment(rng.choices(legal_words, k=rng.randint(1, 12)))


def _fit(
    spark: SparkSession, templates: NoticeTemplates, examples: list[tuple[int, Words]]
) -> LicenseModel:
    vocabulary = templates.features
    rows = []
    for label, words in examples:
        _, indices = vocabulary.present([words])
        rows.append(
            (
                float(label),
                SparseVector(vocabulary.size, indices, np.ones(len(indices))),
            )
        )
    estimator = LogisticRegression(
        family="multinomial",
        regParam=1e-4,
        standardization=False,
        tol=1e-4,
        maxIter=10_000,
    )
    model = estimator.fit(
        spark.createDataFrame(rows, ["label", "features"]).coalesce(1)
    )
    return LicenseModel(
        templates, model.coefficientMatrix.toArray(), model.interceptVector.toArray()
    )


def _calibrate(model: LicenseModel, examples: list[tuple[int, Words]]) -> LicenseModel:
    """Apply the temperature and "unknown" bias shift that maximize the likelihood of `examples`."""
    labels, paragraphs = zip(*examples, strict=True)
    logits = model.logits(paragraphs)
    unknown_mask = np.eye(len(model.bias))[0]

    def log_likelihood(params: tuple[float, float]) -> float:
        scale, shift = params
        return _log_softmax(scale * logits + shift * unknown_mask)[
            range(len(labels)), labels
        ].sum()

    scale, shift = max(
        product(np.geomspace(0.5, 2, 13), np.linspace(-2, 2, 17)), key=log_likelihood
    )
    return replace(
        model,
        weights=scale * model.weights,
        bias=scale * model.bias + shift * unknown_mask,
    )


def find_notices(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """Return one row per `paragraph` whose most likely class is a license `family`.

    Each row has the family's `probability`, the `similarity` to its closest template, and whether
    that match `confirmed` the prediction. Paragraph indices are zero-based. Null texts and missing
    or duplicate ids are handled as in `scan_licenses`.
    """
    return _classify_paragraphs(get_document_texts(docs), model)


def _classify_paragraphs(texts: DataFrame, model: LicenseModel) -> DataFrame:
    broadcast_model = share(texts.sparkSession, model)

    def classify(chunk: pa.RecordBatch) -> list:
        templates = broadcast_model.value.templates
        paragraphs = [_words(text) for text in chunk["text"].to_pylist()]
        probabilities = broadcast_model.value.probabilities(paragraphs)
        labels = probabilities.argmax(axis=1)
        notice_rows = np.flatnonzero(labels)
        families = [templates.families[label] for label in labels[notice_rows]]
        similarities = list(
            map(
                templates.similarity, (paragraphs[row] for row in notice_rows), families
            )
        )
        keys = chunk["doc_id"].take(notice_rows), chunk["paragraph"].take(notice_rows)
        return [
            *keys,
            families,
            probabilities[notice_rows, labels[notice_rows]],
            similarities,
        ]

    schema = "doc_id long, paragraph int, family string, probability double, similarity double"
    notices = map_chunks(_split_paragraphs(texts), classify, schema)
    return notices.withColumn("confirmed", col("similarity") >= MIN_SIMILARITY)


def scan_licenses(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """Return each document's most probable confirmed `license` and its sorted confirmed `families`.

    Ties go to the earlier paragraph. `n_unconfirmed` counts predictions with no template match, for
    review. Documents with no confirmed notice, including null or empty texts, get the license
    "unknown" with null probability and similarity. Rows are deduplicated by id, rows without an id
    are dropped, and empty input returns no rows.
    """
    texts = get_document_texts(docs)
    is_confirmed = col("confirmed")
    sort_key = struct(
        "probability", (-col("paragraph")).alias("order"), "family", "similarity"
    )
    doc_summaries = (
        _classify_paragraphs(texts, model)
        .groupBy("doc_id")
        .agg(
            F.max(when(is_confirmed, sort_key)).alias("best"),
            array_sort(collect_set(when(is_confirmed, col("family")))).alias(
                "families"
            ),
            count_if(is_confirmed).alias("n_notices"),
            count_if(~is_confirmed).alias("n_unconfirmed"),
        )
    )
    scan_results = texts.select("doc_id").join(doc_summaries, "doc_id", "left")
    return scan_results.select(
        "doc_id",
        coalesce("best.family", lit(UNKNOWN)).alias("license"),
        "best.probability",
        "best.similarity",
        concat_ws(",", "families").alias("families"),
        *(
            coalesce(name, lit(0)).alias(name)
            for name in ("n_notices", "n_unconfirmed")
        ),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detected license family for every document."""
    docs = read_documents(spark, data_dir)
    return scan_licenses(docs, train_license_model(docs))

"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the data directory. All but the
last return the `documents` schema, with `n_chars` recomputed if the stage modifies the text.

Every stage drops extra columns, deduplicates by doc_id, drops rows with a null doc_id, and returns
an empty result for empty input. Null languages and sources pass through.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tallyworks.llm.corpus import deduplicate_by_doc_id, read_benchmark, read_documents
from tallyworks.llm.decontamination import flag_contaminated
from tallyworks.llm.line_quality import apply_quality_rules
from tallyworks.llm.near_duplicates import group_near_duplicates
from tallyworks.llm.packing import pack_documents, compute_piece_checksums
from tallyworks.llm.secrets import redact_secrets
from tallyworks.operators.joins import materialize_with_join_hint
from tallyworks.workspace import materialize_as_parquet


def enforce_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip boilerplate lines; drop null, short, repetitive or boilerplate-heavy documents."""
    valid_docs = apply_quality_rules(docs).filter("kept").select("doc_id", "text")
    metadata = deduplicate_by_doc_id(docs, "lang", "source").drop("text")
    return _recompute_n_chars(valid_docs.join(metadata, "doc_id"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest doc_id in each near-duplicate cluster (80% five-word shingle similarity).

    Documents with no words are always kept.
    """
    return _exclude_documents(docs, group_near_duplicates(docs).filter(~col("kept")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item from `sf_dir`. Null and empty texts are kept."""
    flagged = flag_contaminated(docs, read_benchmark(spark, sf_dir))
    return _exclude_documents(docs, flagged.filter("contaminated"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a redaction marker. All documents are kept and null texts stay null."""
    return _recompute_n_chars(redact_secrets(docs, "lang", "source"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning one row per piece with its position and `ids`.

    A null text is encoded as a single end token.
    """
    return compute_piece_checksums(pack_documents(docs), "ids")


STAGES = [
    ("quality_rules", enforce_quality),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs


def _exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join against `rejected`. Texts are shuffled only if the IDs cannot be broadcast."""
    rejected_ids = materialize_with_join_hint(rejected.select("doc_id"))
    return deduplicate_by_doc_id(docs, "lang", "source", "n_chars").join(
        rejected_ids, "doc_id", "left_anti"
    )


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))

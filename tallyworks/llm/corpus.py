"""Corpus table readers and the document preprocessing shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    count,
    crc32,
    lit,
    spark_partition_id,
)

from tallyworks.operators.ranking import ascending, top_n_per_group

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_SCHEMA = "item_id long, text string"

# Words are delimited by ASCII whitespace, consistent with `bytes.split`.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table from `data_dir`."""
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(f"{data_dir}/documents.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `benchmark` table of test items that must not appear in training data."""
    return spark.read.schema(BENCHMARK_SCHEMA).parquet(f"{data_dir}/benchmark.parquet")


def deduplicate_by_doc_id(docs_df: DataFrame, *columns: str | Column) -> DataFrame:
    """Select `doc_id`, `text` and `columns`, keeping one row per ID and dropping null IDs.

    The duplicate check reads only the IDs. Text is shuffled only if there are duplicates, or if
    there are so few partitions that most cores would be idle.
    """
    df = docs_df.select(
        col("doc_id").cast("long"), col("text").cast("string"), *columns
    )
    df = df.filter(col("doc_id").isNotNull())
    max_rows_per_id, num_partitions = (
        df.select("doc_id", spark_partition_id().alias("part"))
        .groupBy("doc_id")
        .agg(count("*").alias("rows"), F.min("part").alias("part"))
        .agg(F.max("rows"), approx_count_distinct("part"))
        .first()
    )
    if max_rows_per_id and max_rows_per_id > 1:
        df = top_n_per_group(
            df, ["doc_id"], ascending(*df.columns[1:]), 1, "_rank"
        ).drop("_rank")
    parallelism = docs_df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, "doc_id")
        if 2 * num_partitions < parallelism
        else df
    )


def get_document_texts(docs_df: DataFrame, *columns: str | Column) -> DataFrame:
    """Apply `deduplicate_by_doc_id` and replace null text with an empty string."""
    return deduplicate_by_doc_id(docs_df, *columns).withColumn(
        "text", coalesce("text", lit(""))
    )


def in_fold(fold_index: int, num_folds: int) -> Column:
    """Check whether a document is in a fold, using the CRC-32 of its ID string mod `num_folds`."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds == fold_index

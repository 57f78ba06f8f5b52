"""Read and write token ids as ORC files sorted by doc_id.

    <path>/shards    one file per doc_id range: doc_id, shard, offset, n_tokens, token_ids
    <path>/manifest  one row per shard: doc_id range, document and token counts, first token offset

ORC stores integers run-length encoded, in stripes that tasks read in parallel. Stripe statistics,
row indexes and Bloom filters on doc_id let a lookup skip all but one row group per document.
"""

import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, count, spark_partition_id

from tallyworks.llm.chunks import map_partition_chunks, offsets
from tallyworks.llm.corpus import get_document_texts, read_documents
from tallyworks.llm.tokens import END_ID, ID_DTYPE, broadcast_encoder, get_task_encoder
from tallyworks.workspace import make_unique_path

ROWS_PER_INDEX_ENTRY = 1_000
SHARD_SCHEMA = (
    "doc_id long, shard int, offset long, n_tokens long, token_ids array<int>"
)
MANIFEST_SCHEMA = "shard int, first_doc_id long, last_doc_id long, documents long, tokens long, first_token long"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str | None = None,
    end_id: int = END_ID,
    stripe_bytes: int = 2**24,
    stripe_rows: int = 100_000,
) -> None:
    """Tokenize every document, append `end_id`, and write the ids to a new directory at `path`.

    A null or empty text is encoded as just `end_id`. Duplicate doc_ids are written once, null
    doc_ids are dropped, and empty input produces a readable, empty dataset. The manifest is written
    last, so an incomplete write cannot be read.
    """
    spark = docs.sparkSession
    encoder_broadcast = broadcast_encoder(spark, tokenizer_file)

    def encode_shard(chunks: Iterator[pa.RecordBatch]) -> Iterator[list]:
        encoder = get_task_encoder(encoder_broadcast)
        tokens_written = 0
        for chunk in chunks:
            encoded = encoder.encode(chunk["text"].to_pylist(), end_id)
            bounds = offsets([len(ids) // ID_DTYPE.itemsize for ids in encoded])
            ids = pa.ListArray.from_arrays(
                bounds, np.frombuffer(b"".join(encoded), "<i4")
            )
            yield [
                chunk["doc_id"],
                chunk["shard"],
                tokens_written + bounds[:-1],
                np.diff(bounds),
                ids,
            ]
            tokens_written += bounds[-1]

    # Sort before encoding; otherwise range-partition sampling would encode the texts twice.
    sorted_texts = (
        get_document_texts(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .withColumn("shard", spark_partition_id())
    )
    orc_options = {
        "compression": "zstd",
        "orc.stripe.size": stripe_bytes,
        "orc.stripe.row.count": stripe_rows,
        "orc.row.index.stride": ROWS_PER_INDEX_ENTRY,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    shards = map_partition_chunks(sorted_texts, encode_shard, SHARD_SCHEMA)
    shards.write.options(**orc_options).orc(f"{path}/shards")
    _manifest(_read_shards(spark, path)).write.orc(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's `token_ids`, token count and global `start` offset.

    Filters on doc_id are pushed down to the ORC statistics and Bloom filters.
    """
    # The manifest has one row per writer task, so it is small enough to broadcast.
    manifest = (
        spark.read.schema(MANIFEST_SCHEMA)
        .orc(f"{path}/manifest")
        .select("shard", "first_token")
    )
    start = (col("first_token") + col("offset")).alias("start")
    joined = _read_shards(spark, path).join(broadcast(manifest), "shard")
    return joined.select("doc_id", start, "n_tokens", "token_ids")


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SHARD_SCHEMA).orc(f"{path}/shards")


def _manifest(shards: DataFrame) -> DataFrame:
    shard_stats = shards.groupBy("shard").agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        count("*").alias("documents"),
        F.sum("n_tokens").alias("tokens"),
    )
    cumulative_tokens = F.sum("tokens").over(Window.orderBy("shard"))
    return shard_stats.withColumn("first_token", cumulative_tokens - col("tokens"))


def ids_crc32(token_ids: str | Column) -> Column:
    """Compute the CRC-32 of a token id array, encoded as little-endian unsigned 32-bit integers."""

    @arrow_udf("long")
    def checksum(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.values.to_numpy().view(ID_DTYPE)
        bounds = pairwise(id_lists.offsets.to_pylist())
        return pa.array(
            [zlib.crc32(ids[start:end]) for start, end in bounds], pa.int64()
        )

    return checksum(token_ids)


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and report each document's offset, length and checksum."""
    path = make_unique_path(spark, "tokens")
    write_token_files(read_documents(spark, data_dir), path)
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", ids_crc32("token_ids").alias("ids_crc32")
    )

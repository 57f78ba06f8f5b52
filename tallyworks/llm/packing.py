"""Pack documents into training sequences using first-fit decreasing bin packing.

A document is split only if it is longer than a sequence. Pieces are hashed into groups of bounded
size, and each group is packed independently. Every group has roughly the corpus's length
distribution, so this wastes little more space than a single global packing.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    octet_length,
    pmod,
    rpad,
    struct,
    when,
    xxhash64,
)

from tallyworks.llm.chunks import map_chunks, expand_run_lengths
from tallyworks.llm.corpus import get_document_texts, read_documents
from tallyworks.llm.tokens import END_ID, ID_DTYPE, broadcast_encoder, get_task_encoder
from tallyworks.session import shuffle_width

SEQUENCE_TOKENS = 2048
_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
# Per-row overhead, so that empty documents also count toward group size.
_ROW_BYTES = 64


class BinTree:
    """A tournament tree over bins: each node stores the maximum free space in its subtree."""

    def __init__(self, num_bins: int, capacity: int):
        self._capacity = capacity
        self._leaves = 1 << max(num_bins - 1, 0).bit_length()
        self._free = [capacity] * (2 * self._leaves)

    def place(self, length: int) -> tuple[int, int]:
        """Put an item into the first bin with room; return that bin and the item's offset."""
        free, node = self._free, 1
        while node < self._leaves:
            node = 2 * node + (free[2 * node] < length)
        placement = node - self._leaves, self._capacity - free[node]
        free[node] -= length
        while node := node // 2:
            free[node] = max(free[2 * node], free[2 * node + 1])
        return placement


def first_fit(lengths: Sequence[int], capacity: int) -> list[tuple[int, int]]:
    """Place items in order and return their bins and offsets. No item may exceed `capacity`."""
    tree = BinTree(len(lengths), capacity)
    return [tree.place(length) for length in lengths]


def pack_documents(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer_file: str | None = None,
    end_id: int = END_ID,
    group_bytes: int = 2**21,
    seed: int = 0,
) -> DataFrame:
    """Return one row per document piece, with its assigned `sequence_id` and `offset`.

    `ids` holds `length` of the document's `doc_tokens` token ids, beginning at `start`, as
    little-endian 32-bit integers. Each group holds about `group_bytes` of text. Sequence ids are
    unique but not consecutive, and deterministic for a given input and `seed`.

    A null or empty text yields one piece containing `end_id`. Length ties are broken by doc_id.
    Duplicate ids are packed once, null ids are dropped, and empty input yields no pieces.
    """
    texts = get_document_texts(docs)
    encoder_broadcast = broadcast_encoder(docs.sparkSession, tokenizer_file)
    (total_bytes,) = texts.agg(
        F.sum(octet_length("text").cast("long") + _ROW_BYTES)
    ).first()
    num_groups = (total_bytes or 0) // group_bytes + 1

    def tokenize_and_split(chunk: pa.RecordBatch) -> list:
        encoded = get_task_encoder(encoder_broadcast).encode(
            chunk["text"].to_pylist(), end_id
        )
        token_counts = np.array([len(ids) // ID_DTYPE.itemsize for ids in encoded])
        doc_indices, piece_indices = expand_run_lengths(-(-token_counts // capacity))
        starts = piece_indices * capacity
        piece_bytes = capacity * ID_DTYPE.itemsize
        pieces = [
            ids[i : i + piece_bytes]
            for ids in encoded
            for i in range(0, len(ids), piece_bytes)
        ]
        lengths = np.minimum(token_counts[doc_indices] - starts, capacity)
        return [
            chunk["doc_id"].take(doc_indices),
            starts,
            lengths,
            token_counts[doc_indices],
            pieces,
        ]

    def pack_group(key: tuple, group: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("start", "ascending"),
        ]
        pieces = group.drop_columns("group").sort_by(sort_keys)
        bins, bin_offsets = np.array(
            first_fit(pieces["length"].to_pylist(), capacity)
        ).T
        pieces = pieces.append_column(
            "sequence_id", pa.array(bins * num_groups + key[0].as_py())
        )
        return pieces.append_column("offset", pa.array(bin_offsets))

    # Assign groups to partitions round-robin; hash partitioning would heavily skew some tasks.
    group_id = pmod(xxhash64(lit(seed), "doc_id", "start"), lit(num_groups))
    return (
        map_chunks(texts, tokenize_and_split, _PIECES_SCHEMA)
        .withColumn("group", group_id.cast("int"))
        .repartitionById(min(num_groups, shuffle_width(docs.sparkSession)), "group")
        .groupBy("group")
        .applyInArrow(pack_group, f"{_PIECES_SCHEMA}, sequence_id long, offset long")
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its `ids`, unpadded `length`, `doc_ids` and `offsets`.

    The ids are padded to `capacity` unless the length is a power of two.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("length")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    pad_bytes = lit(np.array([pad_id], ID_DTYPE).tobytes())
    padded_length = when(bit_count("length") == 1, col("length")).otherwise(capacity)
    return sequences.select(
        "sequence_id",
        "length",
        rpad(ids, (padded_length * ID_DTYPE.itemsize).cast("int"), pad_bytes).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def compute_piece_checksums(pieces: DataFrame, *extra_columns: str) -> DataFrame:
    """Replace each piece's token ids with a CRC32 checksum and append `extra_columns`."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_columns,
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into 2,048-token sequences and return each piece's placement."""
    return compute_piece_checksums(pack_documents(read_documents(spark, data_dir)))

"""Near-duplicate document clustering using LSH banding over SetSketch registers.

1. Documents with identical shingle sets are deduplicated, keeping the lowest id.
2. The rest are hashed into buckets, one per band of registers. A bucket's lowest id is its pivot,
   and buckets with the same pivot form a candidate cluster. Every candidate pair shares a cluster.
3. Each pivot is compared with its cluster: first by estimated, then by exact Jaccard similarity.
4. If a cluster still spans several connected components, members outside the largest are compared
   with all others, in rounds of increasing size, until no link between components can remain.

Clusters are partitioned into tiles of bounded size, and a tile emits only links that merge two
components. A million near duplicates thus cost a few comparisons each, and candidate pairs are
never materialized.
"""

import math
from dataclasses import dataclass
from functools import cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from tallyworks.llm.chunks import ddl_to_arrow_schema, map_chunks, offsets
from tallyworks.llm.corpus import get_document_texts, read_documents
from tallyworks.llm.hashing import hash_windows, hash_words
from tallyworks.llm.setsketch import REGISTER_DTYPE, estimate_similarity, build_sketches
from tallyworks.operators.components import connected_components
from tallyworks.operators.joins import join_group_aggregates, materialize_with_join_hint
from tallyworks.session import shuffle_width
from tallyworks.workspace import materialize_as_parquet

# Each tile has two blocks. A block holds about this many shingles, or 128 short documents.
BLOCK_SHINGLES = 2**18
_DOCUMENT_SHINGLES = 2**11
_LINKS_SCHEMA = "node long, component long"


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size, Jaccard similarity threshold (`percent`) and LSH banding for linking documents.

    With the default bands, the false negative rate is 1 in 190,000 at exactly 80 percent similarity
    and 1 in 170 million at 85 percent. A lower `percent` needs more or shorter bands.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    band_registers: int = 6

    @property
    def registers(self) -> int:
        """Number of registers per sketch."""
        return self.bands * self.band_registers

    @property
    def least_estimate(self) -> float:
        """Minimum estimate for exact verification: five standard errors below the threshold."""
        threshold = self.percent / 100
        return (
            threshold
            - 0.01
            - 5 * math.sqrt(threshold * (1 - threshold) / self.registers)
        )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the text's shingle set. A text shorter than a shingle becomes a single shingle."""
        words = text.lower().split()
        width = min(self.shingle_words, len(words))
        return set(zip(*(words[offset:] for offset in range(width)), strict=False))

    def links(self, left: set, right: set) -> bool:
        """Return whether two non-empty sets meet the Jaccard similarity threshold."""
        overlap = len(left & right)
        return 100 * overlap >= self.percent * (len(left) + len(right) - overlap)


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near duplicates and return each document's `n_shingles`, `component_id` and `kept`.

    Links are transitive. `component_id` is the lowest id in the connected component, and that
    document is kept. Matching ignores ASCII case. A null or blank text has no links, so it is kept.
    Duplicate ids yield one row, null ids are dropped, and empty input yields no rows.
    """
    texts = get_document_texts(docs).withColumn("text", col("text").cast("binary"))
    sketches = materialize_as_parquet(_compute_sketches(texts, similarity), "sketches")
    non_empty = sketches.filter(col("n_shingles") > 0)
    duplicates = materialize_as_parquet(_find_identical_sets(non_empty), "copies")
    clusters = materialize_as_parquet(
        _build_candidate_clusters(
            non_empty.join(duplicates, "doc_id", "left_anti"), similarity
        ),
        "circles",
    )
    candidate_ids = materialize_with_join_hint(clusters.select("doc_id").distinct())
    candidates = texts.join(candidate_ids, "doc_id", "left_semi").join(
        non_empty.drop("digest").join(candidate_ids, "doc_id", "left_semi"), "doc_id"
    )
    components = _find_cluster_components(
        clusters, materialize_as_parquet(candidates, "candidates"), similarity
    )

    component_id = coalesce("component", "node")
    return (
        sketches.join(duplicates, "doc_id", "left")
        .withColumn("node", coalesce("first", "doc_id"))
        .join(components, "node", "left")
        .select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            (col("doc_id") == component_id).alias("kept"),
        )
    )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    width = similarity.shingle_words

    def sketch_chunk(chunk: pa.RecordBatch) -> list:
        word_hashes, word_counts = hash_words(
            text.lower() for text in chunk["text"].to_pylist()
        )
        shingle_hashes = hash_windows(
            word_hashes, np.arange(len(word_hashes) - width + 1), width
        )
        shingle_sets = [
            (
                np.unique(
                    shingle_hashes[start : start + n - width + 1], return_counts=True
                )[0]
                if n >= width
                else hash_windows(word_hashes, np.arange(start, start + min(n, 1)), n)
            )
            for start, n in zip(
                offsets(word_counts).tolist(), word_counts.tolist(), strict=False
            )
        ]
        registers = [
            row.tobytes() for row in build_sketches(shingle_sets, similarity.registers)
        ]
        digests = [xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets]
        return [
            chunk["doc_id"],
            [len(shingles) for shingles in shingle_sets],
            digests,
            registers,
        ]

    schema = "doc_id long, n_shingles long, digest binary, registers binary"
    # Small chunks stay in the CPU cache while they are scanned once per register.
    return map_chunks(texts, sketch_chunk, schema, chunk_bytes=2**19)


def _with_min_doc_id(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Return rows with a non-unique `key`, replacing the key with its lowest doc_id as `name`."""
    key_stats = rows.groupBy(key).agg(
        F.min("doc_id").alias(name), F.count("*").alias("rows")
    )
    return join_group_aggregates(
        rows, key_stats.filter(col("rows") > 1).drop("rows"), [key]
    ).drop(key)


def _find_identical_sets(sketches: DataFrame) -> DataFrame:
    """Return documents that duplicate a lower id's shingle set, with the lowest id as `first`."""
    matches = _with_min_doc_id(sketches.select("doc_id", "digest"), "digest", "first")
    return matches.filter(col("doc_id") != col("first"))


def _build_candidate_clusters(
    sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each document with the `pivot` of every shared bucket and its `weight` in blocks."""
    band_bytes = similarity.band_registers * REGISTER_DTYPE.itemsize
    band = explode(sequence(lit(0), lit(similarity.bands - 1))).alias("band")
    bucket = xxhash64(
        "band", substring("registers", col("band") * band_bytes + 1, band_bytes)
    )
    members = sketches.select("*", band).select(
        "doc_id", "n_shingles", bucket.alias("bucket")
    )
    weight = least((col("n_shingles") + _DOCUMENT_SHINGLES) / BLOCK_SHINGLES, lit(1.0))
    clusters = _with_min_doc_id(members, "bucket", "pivot").distinct()
    return clusters.select("pivot", "doc_id", weight.alias("weight"))


def _find_cluster_components(
    clusters: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Map each linked `node` to the lowest id in its `component`, omitting that lowest node."""
    is_pivot = col("doc_id") == col("pivot")
    initial_members = clusters.withColumns({"group": col("doc_id"), "probe": is_pivot})
    links = _find_probe_links(initial_members, candidates, similarity)
    components = connected_components(links, "node", "component")

    pending = clusters.filter(~is_pivot)
    for round_index in count():
        members = materialize_as_parquet(
            _plan_next_round(pending, components, round_index), "wave"
        )
        num_probes, num_outliers = members.agg(
            count_if("probe"), count_if("stray")
        ).first()
        if num_probes:
            links = materialize_as_parquet(
                _find_probe_links(members, candidates, similarity), "links"
            )
            if not links.isEmpty():
                components = connected_components(
                    components.union(links), "node", "component"
                )
        if num_probes == num_outliers:
            break
        # Drop the probes, which have now been compared with their entire cluster.
        pending = members.filter(~col("probe")).select(*clusters.columns)
    return components


def _plan_next_round(
    pending: DataFrame, components: DataFrame, round_index: int
) -> DataFrame:
    """Return the members of clusters that span several components, flagging the next probes.

    `stray` marks outliers: members outside their cluster's largest component. Up to 4^round_index
    blocks of them become probes; if they are near duplicates, the first block merges them all.
    """
    labels = components.select(col("node").alias("doc_id"), "component")
    members = pending.join(labels, "doc_id", "left").select(
        *pending.columns, coalesce("component", "doc_id").alias("group")
    )
    unresolved_clusters = (
        members.groupBy("pivot", "group")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("pivot")
        .agg(
            F.max(struct("weight", "group"))["group"].alias("largest"),
            ceil(F.sum("weight") - F.max("weight")).alias("stray_blocks"),
        )
        .filter(col("stray_blocks") > 0)
    )
    is_outlier = col("group") != col("largest")
    is_probe = is_outlier & (
        _assign_block("stray_blocks", seed=round_index + 1) < 4**round_index
    )
    return join_group_aggregates(members, unresolved_clusters, ["pivot"]).select(
        *members.columns, is_outlier.alias("stray"), is_probe.alias("probe")
    )


def _assign_block(num_blocks_col: str, seed: int = 0) -> Column:
    return pmod(xxhash64(lit(seed), "doc_id"), col(num_blocks_col))


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Partition each cluster so that every probe shares one tile with each non-pivot member."""
    grid_sizes = members.groupBy("pivot").agg(
        ceil(F.sum(when(col("probe"), col("weight")))).alias("rows"),
        ceil(F.sum("weight")).alias("columns"),
    )
    members_with_grid = join_group_aggregates(
        members, grid_sizes.filter(col("rows") > 0), ["pivot"]
    )

    def make_assignment(row: Column, column: Column, is_probe: bool) -> Column:
        return struct(
            row.alias("row"), column.alias("column"), lit(is_probe).alias("probing")
        )

    def list_blocks(num_blocks_col: str, condition: Column) -> Column:
        return when(condition, sequence(lit(0), col(num_blocks_col) - 1)).otherwise(
            array()
        )

    assignments = concat(
        transform(
            list_blocks("columns", col("probe")),
            lambda i: make_assignment(_assign_block("rows"), i, True),
        ),
        transform(
            list_blocks("rows", col("doc_id") != col("pivot")),
            lambda i: make_assignment(i, _assign_block("columns"), False),
        ),
    )
    return members_with_grid.select("pivot", "doc_id", "group", inline(assignments))


def _find_probe_links(
    members: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare each cluster's probes with its members and return links between components."""
    arrow_schema = ddl_to_arrow_schema(_LINKS_SCHEMA)

    def process_tile(tile: pa.Table) -> pa.Table:
        links = np.array(_find_tile_links(tile, similarity), np.int64).reshape(-1, 2)
        return pa.table(list(links.T), schema=arrow_schema)

    tile_keys = ["pivot", "row", "column"]
    tiled = _assign_tiles(members).join(candidates, "doc_id")
    repartitioned = tiled.repartition(shuffle_width(members.sparkSession), *tile_keys)
    return repartitioned.groupBy(*tile_keys).applyInArrow(process_tile, _LINKS_SCHEMA)


def _find_tile_links(
    tile: pa.Table, similarity: SimilarityConfig
) -> list[tuple[int, int]]:
    """Return the component pairs merged in a tile, skipping comparisons within a component."""
    labels = tile["group"].to_numpy().copy()
    sizes = tile["n_shingles"].to_numpy()
    is_probe = tile["probing"].to_numpy()
    registers = np.frombuffer(b"".join(tile["registers"].to_pylist()), REGISTER_DTYPE)
    registers = registers.reshape(len(tile), -1)
    get_shingles = cache(lambda row: similarity.shingles(tile["text"][row].as_py()))

    links = []
    for probe in np.flatnonzero(is_probe).tolist():
        others = np.flatnonzero(~is_probe & (labels != labels[probe]))
        estimates = estimate_similarity(
            registers[probe], sizes[probe], registers[others], sizes[others]
        )
        for other in others[estimates >= similarity.least_estimate].tolist():
            if labels[other] != labels[probe] and similarity.links(
                get_shingles(probe), get_shingles(other)
            ):
                links.append((labels[other], labels[probe]))
                labels[labels == labels[other]] = labels[probe]
    return links


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near duplicates, by pairs of words."""
    return group_near_duplicates(
        read_documents(spark, data_dir), SimilarityConfig(shingle_words=2)
    )

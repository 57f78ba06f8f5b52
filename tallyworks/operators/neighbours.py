"""Approximate nearest neighbours for every point, at a cost linear in the number of points.

Points are sorted along several Z-order curves, each through a randomly rotated and shifted copy of
the space, and each ordering is split into equal-sized blocks. Nearby points share a block on most
curves, so searching the blocks finds nearly all true neighbours (based on Zhang, Li and Jestes,
"Efficient Parallel kNN Joins for Large Data in MapReduce", EDBT 2012). Because blocks are split by
row count, dense regions and duplicate points cannot skew block sizes.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    least,
    lit,
    sequence,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tallyworks.functions.arithmetic import integer_divide
from tallyworks.functions.vectors import SparseRows, as_matrix, sparse_vector
from tallyworks.operators.moments import ConvergenceError, sum_batches
from tallyworks.operators.ranking import (
    ascending,
    with_global_row_number,
    top_n_per_group,
)
from tallyworks.session import shuffle_width
from tallyworks.workspace import materialize_as_parquet

_COORDINATE_BITS = 16
# Wider vectors are projected to this many dimensions for the curves; distances stay exact.
_CURVE_DIMENSIONS = 32
_PROJECTED_COLUMNS = 4_096
_RECALL_SAMPLE_SIZE = 500
_MAX_DOUBLINGS = 8


def find_nearest_neighbours(
    points: DataFrame,
    width: int,
    count: int,
    seed: int = 0,
    block_rows: int = 1024,
    curves: int = 8,
    min_recall: float = 0.95,
) -> DataFrame:
    """Return `count` rows of `position`, `neighbour` and exact `distance` per `id` in `points`.

    Each `vector` must be an array or sparse vector of `width` elements, with a norm of at most 1.
    The search starts with `curves` curves and doubles them until recall, measured by exact search
    on a sample of 500 points, reaches `min_recall`. `points` is scanned several times.
    """
    if count >= block_rows:
        raise ValueError("a block must hold more points than the neighbours asked for")
    vector = col("vector")
    if isinstance(points.schema["vector"].dataType, ArrayType):
        vector = sparse_vector(sequence(lit(0), lit(width - 1)), vector)
    points = points.select(col("id").cast("long"), vector.alias("vector"))
    rows = points.count()
    search = partial(_search_curves, points, rows, width, count, block_rows)
    random = np.random.default_rng(seed)
    if rows < 2 * block_rows:
        # With a single block the search is exact, so additional curves are redundant.
        return _select_nearest(search(1, random), count)

    candidates = search(curves, random)
    for iteration in range(_MAX_DOUBLINGS):
        nearest = materialize_as_parquet(
            _select_nearest(candidates, count), "neighbours"
        )
        if _estimate_recall(points, nearest, count, block_rows) >= min_recall:
            return nearest
        candidates = nearest.drop("position").union(search(curves << iteration, random))
    raise ConvergenceError("the neighbour search", _MAX_DOUBLINGS)


def _select_nearest(candidates: DataFrame, count: int) -> DataFrame:
    pairs = candidates.repartition("id").groupBy("id", "neighbour")
    deduplicated = pairs.agg(F.min("distance").alias("distance"))
    nearest = top_n_per_group(
        deduplicated, ["id"], ascending("distance", "neighbour"), count, "position"
    )
    return nearest.select("id", "position", "neighbour", "distance")


def _search_curves(
    points: DataFrame,
    rows: int,
    width: int,
    count: int,
    block_rows: int,
    curves: int,
    random: np.random.Generator,
) -> DataFrame:
    """Find each point's nearest neighbours within its block on `curves` new random curves."""
    keyed = _with_curve_keys(points, width, curves, random)
    numbered = with_global_row_number(keyed, ascending("curve", "key", "id"), "place")
    curve_offset = col("place") - 1 - col("curve") * rows
    last_block = max(rows // block_rows, 1) - 1
    block = least(integer_divide(curve_offset, lit(block_rows)), lit(last_block))

    def search(block_points: pa.Table) -> pa.Table:
        return _search_block(block_points.sort_by("id"), count)

    return (
        numbered.select("curve", block.alias("block"), "id", "vector")
        .repartition(shuffle_width(points.sparkSession), "curve", "block")
        .groupBy("curve", "block")
        .applyInArrow(search, "id bigint, neighbour bigint, distance double")
    )


def _estimate_recall(
    points: DataFrame, nearest: DataFrame, count: int, block_rows: int
) -> float:
    """Estimate recall as the share of sampled neighbours with fewer than `count` closer points."""
    sample = broadcast(points.orderBy(xxhash64("id")).limit(_RECALL_SAMPLE_SIZE))
    grouped = nearest.join(sample, "id").groupBy("id", "vector")
    queries = grouped.agg(collect_list("distance").alias("found")).toArrow()
    thresholds = as_matrix(queries["found"], count) ** 2 - 1e-12
    queries = queries.drop_columns("found")

    def count_closer_points(batch: pa.RecordBatch) -> np.ndarray:
        closer_counts = np.zeros(thresholds.shape)
        for block in pa.table(batch).cast(queries.schema).to_batches(block_rows):
            sq_distances, _ = _squared_distances(
                pa.concat_tables([queries, pa.table(block)])
            )
            query_sq_distances = sq_distances[: len(queries), None, len(queries) :]
            closer_counts += (query_sq_distances < thresholds[:, :, None]).sum(axis=2)
        return closer_counts

    return (sum_batches(points, count_closer_points, thresholds.shape) < count).mean()


def _with_curve_keys(
    points: DataFrame, width: int, curves: int, random: np.random.Generator
) -> DataFrame:
    """Emit one row per point and `curve`, with a binary Z-order sort `key` for that curve."""
    input_dims, output_dims = np.clip(width, 1, [_PROJECTED_COLUMNS, _CURVE_DIMENSIONS])
    rotations = np.linalg.qr(random.normal(size=(curves, input_dims, output_dims))).Q
    rotations *= np.sqrt(input_dims / output_dims)
    shifts = random.uniform(1, 3, size=(curves, output_dims))

    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = SparseRows.of(batch["vector"])
            hashed = SparseRows(
                vectors.row, vectors.column % input_dims, vectors.value, len(batch)
            )
            for curve in range(curves):
                keys = _encode_z_order(
                    (hashed.times(rotations[curve]) + shifts[curve]) / 4
                )
                with_curve = batch.append_column("curve", pa.repeat(curve, len(batch)))
                yield with_curve.append_column("key", keys)

    vector_type = "struct<indices: array<int>, values: array<double>>"
    return points.mapInArrow(
        add_keys, f"id bigint, vector {vector_type}, curve bigint, key binary"
    )


def _encode_z_order(coordinates: np.ndarray) -> pa.Array:
    """Interleave the bits of coordinates between 0 and 1, most significant first."""
    rows, width = coordinates.shape
    quantized = np.clip(
        coordinates * 2**_COORDINATE_BITS, 0, 2**_COORDINATE_BITS - 1
    ).astype(np.uint16)
    bit_positions = np.arange(_COORDINATE_BITS - 1, -1, -1, dtype=np.uint16)
    bits = (quantized[:, None, :] >> bit_positions[:, None]) & 1
    keys = np.packbits(bits.reshape(rows, _COORDINATE_BITS * width), axis=1)
    return pa.array([key.tobytes() for key in keys], pa.binary())


def _squared_distances(points: pa.Table) -> tuple[np.ndarray, Callable]:
    """Return approximate pairwise squared distances and a function for exact Euclidean distances.

    Pairs with the same ID are set to infinity in the matrix to exclude self-matches.
    """
    ids = points["id"].to_numpy()
    shared, unshared_sq_norms = SparseRows.of(points["vector"]).shared_and_alone()
    centred = shared - shared.mean(axis=0)
    sq_norms = (centred * centred).sum(axis=1) + unshared_sq_norms
    sq_distances = sq_norms[:, None] + sq_norms - 2 * centred @ centred.T
    sq_distances[ids[:, None] == ids] = np.inf

    def compute_exact_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        diff = shared[left] - shared[right]
        return np.sqrt(
            (diff * diff).sum(axis=1)
            + unshared_sq_norms[left]
            + unshared_sq_norms[right]
        )

    return sq_distances, compute_exact_distances


def _search_block(points: pa.Table, count: int) -> pa.Table:
    ids = points["id"].to_numpy()
    count = min(count, len(points) - 1)
    sq_distances, compute_exact_distances = _squared_distances(points)
    neighbour_idx = np.argpartition(sq_distances, count, axis=1)[:, :count].ravel()
    query_idx = np.repeat(np.arange(len(ids)), count)
    return pa.table(
        {
            "id": ids[query_idx],
            "neighbour": ids[neighbour_idx],
            "distance": compute_exact_distances(query_idx, neighbour_idx),
        }
    )

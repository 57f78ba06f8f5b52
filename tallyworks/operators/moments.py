"""Single-pass sums of small matrices: sufficient statistics for linear models and covariances."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append

from tallyworks.functions.vectors import as_matrix


class ConvergenceError(ArithmeticError):
    """Raised when an iterative fit hits its iteration limit. No partial result is returned."""

    def __init__(self, algorithm: str, iterations: int):
        super().__init__(f"{algorithm} did not converge in {iterations} steps")


def sum_batches(
    df: DataFrame,
    statistic: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum `statistic`, which must be additive over rows, across all Arrow batches of `df`.

    Spark merges the partial sums from each task, so the driver collects only one array of `shape`.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(map(statistic, batches), np.zeros(shape)).ravel()
        nonzero_indices = np.flatnonzero(partial_sum)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": partial_sum[nonzero_indices]}
        )

    partial_sums = df.mapInArrow(sum_partition, "cell bigint, value double")
    cell_totals = (
        partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    )
    result = np.zeros(shape)
    result.flat[cell_totals["cell"].to_numpy()] = cell_totals["value"].to_numpy()
    return result


def sum_vector_statistic(
    df: DataFrame,
    vector: Column,
    width: int,
    statistic: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Like `sum_batches`, but pass each batch's `vector` values as a matrix of `width` columns."""
    vectors = df.select(vector.cast("array<double>").alias("vector"))
    shape = statistic(np.zeros((0, width))).shape
    return sum_batches(
        vectors, lambda batch: statistic(as_matrix(batch[0], width)), shape
    )


def compute_gram_matrices(
    df: DataFrame, vector: Column, width: int, group: Column, num_groups: int
) -> np.ndarray:
    """Compute the Gram matrix of the vectors in each `group` from 0 to `num_groups` - 1."""

    def compute_batch_grams(matrix: np.ndarray) -> np.ndarray:
        group_matrices = (
            matrix[matrix[:, -1] == group_id, :-1] for group_id in range(num_groups)
        )
        return np.array([x.T @ x for x in group_matrices])

    return sum_vector_statistic(
        df, array_append(vector, group.cast("double")), width + 1, compute_batch_grams
    )


def solve_ridge(gram: np.ndarray, penalty: float) -> np.ndarray:
    """Solve for ridge regression weights from a Gram matrix with the target as its last column."""
    num_features = len(gram) - 1
    return np.linalg.solve(
        gram[:-1, :-1] + penalty * np.eye(num_features), gram[:-1, -1]
    )

"""Vector column expressions, and NumPy conversions for use on executors.

Short vectors are stored as dense arrays of doubles. Sparse vectors are structs of `indices`, in
ascending order, and their `values`.
"""

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    from_json,
    lit,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType


def array_literal(values: np.ndarray) -> Column:
    """Encode a vector or matrix as a single literal, regardless of its size."""
    data_type = "array<" * values.ndim + "double" + ">" * values.ndim
    return from_json(lit(json.dumps(values.tolist())), data_type)


def total(vector: Column | str) -> Column:
    """Sum the elements of a vector."""
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x)


def divide_vector(vector: Column | str, divisor: Column) -> Column:
    """Divide each element of a vector by `divisor`."""
    return transform(vector, lambda x: x / divisor)


def subtract_vectors(left: Column | str, right: Column | str) -> Column:
    """Subtract `right` from `left` element-wise."""
    return zip_with(left, right, lambda a, b: a - b)


def dot(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product of two vectors."""
    return total(zip_with(left, right, lambda a, b: a * b))


def as_matrix(vectors: pa.Array | pa.ChunkedArray, num_cols: int) -> np.ndarray:
    """Convert an Arrow column to a matrix with one row per vector. Null elements become NaN."""
    flat_values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return flat_values.reshape(len(vectors), num_cols)


def sparse_vector(indices: Column, values: Column) -> Column:
    """Build a sparse vector struct from index and value arrays."""
    return struct(
        indices.cast("array<int>").alias("indices"),
        values.cast("array<double>").alias("values"),
    )


def collect_sparse(
    index_col: str, value_col: str, condition: Column | None = None
) -> Column:
    """Aggregate (index, value) rows into a sparse vector, optionally filtered by `condition`."""
    entry = struct(index_col, value_col)
    entries = sort_array(
        collect_list(entry if condition is None else when(condition, entry))
    )
    return sparse_vector(entries[index_col], entries[value_col])


def gather_at_indices(dense: Column, sparse_col: str) -> Column:
    """Select the elements of `dense` at the indices of a sparse vector."""
    return transform(f"{sparse_col}.indices", lambda index: dense[index])


def as_ml_vector(sparse_col: str, size: int) -> Column:
    """Convert a sparse vector to an MLlib vector. Only the JSON reader can build one in the JVM."""
    vector_struct = (
        col(sparse_col).withField("type", lit(0)).withField("size", lit(size))
    )
    return from_json(to_json(array(vector_struct)), ArrayType(VectorUDT()))[0]


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix with `count` rows, stored in coordinate (COO) format."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    count: int

    @classmethod
    def of(cls, vectors: pa.Array | pa.ChunkedArray) -> "SparseRows":
        """Build a matrix from an Arrow column of sparse vectors."""
        indices, values = (
            pc.struct_field(vectors, name) for name in ("indices", "values")
        )
        row = np.repeat(
            np.arange(len(vectors)), pc.list_value_length(indices).to_numpy()
        )
        column, value = (
            pc.list_flatten(list_array).to_numpy() for list_array in (indices, values)
        )
        return cls(row, column, value, len(vectors))

    def dense(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the non-empty columns and a dense matrix of only those columns."""
        columns, inverse = np.unique(self.column, return_inverse=True)
        matrix = np.zeros((self.count, len(columns)))
        matrix[self.row, inverse] = self.value
        return columns, matrix

    def shared_and_alone(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the columns shared by multiple rows, and per-row sums of squares of the rest."""
        _, inverse, row_counts = np.unique(
            self.column, return_inverse=True, return_counts=True
        )
        is_shared = row_counts[inverse] > 1
        shared = SparseRows(
            self.row[is_shared],
            self.column[is_shared],
            self.value[is_shared],
            self.count,
        )
        return shared.dense()[1], np.bincount(
            self.row, self.value**2 * ~is_shared, self.count
        )

    def by_row(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the column indices and values of each row."""
        order = np.argsort(self.row, kind="stable")
        indices_by_row = np.split(
            order, np.cumsum(np.bincount(self.row, minlength=self.count))[:-1]
        )
        return [
            (self.column[indices], self.value[indices]) for indices in indices_by_row
        ]

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply this matrix by a dense matrix."""
        sums = (
            np.bincount(self.row, self.value * weights[self.column], self.count)
            for weights in matrix.T
        )
        return np.column_stack(list(sums))

    def transposed(self, num_cols: int) -> "SparseRows":
        """Return the transpose, given this matrix's number of columns."""
        return SparseRows(self.column, self.row, self.value, num_cols)

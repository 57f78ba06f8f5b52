"""Vote transfers from round 1 to the runoff, inferred from changes in section vote shares.

One pass aggregates the cross-products of the shares, for every pair of ballot numbers that co-occur
in a section. These are sufficient statistics for the fit.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyworks.functions.ballots import FIRST_ROUND, ROUNDS, RUNOFF
from tallyworks.functions.vectors import SparseRows, collect_sparse
from tallyworks.marts.staging import (
    SECTION_KEY,
    filter_section_rows,
    filter_presidential,
    read_staged,
    sum_votes,
)
from tallyworks.operators.moments import ConvergenceError
from tallyworks.storage.folders import create_empty_dataframe

_SCHEMA = "origem int, destino int, votos_origem bigint, fraction double"
_MOST_STEPS = 200_000
# Number of largest origins to fit jointly. The rest are fitted one at a time.
_JOINT_ORIGINS = 64
_SECTION_BATCH_SIZE = 1_024
# Statistic kinds per origin: vote total, and share cross-products with round 1 and runoff options.
_VOTES, _WITH_ORIGIN, _WITH_TARGET = range(3)


def _project_onto_simplex(rows: np.ndarray) -> np.ndarray:
    """Project each row onto the probability simplex (non-negative entries that sum to 1)."""
    sorted_desc = -np.sort(-rows, axis=1)
    thresholds = (np.cumsum(sorted_desc, axis=1) - 1) / np.arange(1, rows.shape[1] + 1)
    return np.maximum(rows - thresholds.max(axis=1, keepdims=True), 0)


def _compute_duality_gap(fractions: np.ndarray, gradient: np.ndarray) -> float:
    """Return the duality gap, an upper bound on how much the squared error can still decrease."""
    return 2 * np.sum(fractions * (gradient - gradient.min(axis=1, keepdims=True)))


def _fit_jointly(
    xx: np.ndarray, xy: np.ndarray, start: np.ndarray, tolerance: float
) -> np.ndarray:
    """Run accelerated projected gradient descent, scaled per origin so small ones converge too."""
    scale = np.diag(xx)[:, None]
    step_size = 1 / (scale * np.linalg.eigvalsh(xx / np.sqrt(scale * scale.T))[-1])
    fractions = start
    lookahead = start
    momentum_steps = 0
    for _ in range(_MOST_STEPS):
        if _compute_duality_gap(fractions, xx @ fractions - xy) <= tolerance:
            return fractions
        updated = _project_onto_simplex(lookahead - step_size * (xx @ lookahead - xy))
        should_restart = (
            np.sum(scale * (lookahead - updated) * (updated - fractions)) > 0
        )
        momentum_steps = 0 if should_restart else momentum_steps + 1
        fractions, lookahead = updated, updated + momentum_steps / (
            momentum_steps + 3
        ) * (updated - fractions)
    raise ConvergenceError("the fractions of the largest origins", _MOST_STEPS)


def _fit_transfer_fractions(xx: SparseRows, xy: np.ndarray, yy: float) -> np.ndarray:
    """Solve constrained least squares until the duality gap is within 0.01% of the error."""
    xx_rows = xx.by_row()
    diagonal = np.array(
        [values[columns == row][0] for row, (columns, values) in enumerate(xx_rows)]
    )
    large_origins, small_origins = np.split(
        np.argsort(-diagonal, kind="stable"), [_JOINT_ORIGINS]
    )
    block_xx = np.array(
        [
            np.bincount(*xx_rows[row], len(diagonal))[large_origins]
            for row in large_origins
        ]
    )
    fractions = np.full(xy.shape, 1 / xy.shape[1])

    def compute_gradient(row: int) -> np.ndarray:
        columns, values = xx_rows[row]
        return values @ fractions[columns] - xy[row]

    for _ in range(_MOST_STEPS):
        gradient = np.array([compute_gradient(row) for row in range(len(diagonal))])
        tolerance = (
            1e-4 * max(np.sum(fractions * (gradient - xy)) + yy, 0) + 1e-10 + 1e-14 * yy
        )
        if _compute_duality_gap(fractions, gradient) <= tolerance:
            return fractions
        residual_xy = block_xx @ fractions[large_origins] - gradient[large_origins]
        fractions[large_origins] = _fit_jointly(
            block_xx, residual_xy, fractions[large_origins], tolerance / 4
        )
        for row in small_origins:
            fractions[row] = _project_onto_simplex(
                fractions[row, None] - compute_gradient(row) / diagonal[row]
            )
    raise ConvergenceError("the transfer fractions", _MOST_STEPS)


def _compute_product_sums(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield sums by `kind`, `origin` and `other`; vote rows also carry squared runoff shares."""
    for batch in batches:
        for offset in range(0, len(batch), _SECTION_BATCH_SIZE):
            round_arrays = batch.slice(offset, _SECTION_BATCH_SIZE).columns
            (origins, first_round_votes), (targets, runoff_votes) = (
                SparseRows.of(array).dense() for array in round_arrays
            )
            x, y = (
                counts / counts.sum(axis=1, keepdims=True)
                for counts in (first_round_votes, runoff_votes)
            )
            sums = {
                _VOTES: (first_round_votes.sum(axis=0)[:, None], np.zeros(1, np.int32)),
                _WITH_ORIGIN: (x.T @ x, origins),
                _WITH_TARGET: (x.T @ y, targets),
            }
            for kind, (matrix, column_labels) in sums.items():
                row, column = np.nonzero(matrix)
                yy = np.full(len(row), np.sum(y * y) / len(row) * (kind == _VOTES))
                entries = (
                    np.full(len(row), kind),
                    origins[row],
                    column_labels[column],
                    matrix[row, column],
                )
                yield pa.record_batch(
                    [*entries, yy], ["kind", "origin", "other", "value", "yy"]
                )


def estimate_transfers(staged_df: DataFrame) -> DataFrame:
    """Estimate the fraction of each first-round option's votes that went to each runoff option."""
    round_col = col("turno")
    votes_df = filter_section_rows(filter_presidential(staged_df)).dropna(
        subset="numero_candidato"
    )
    sections_df = (
        sum_votes(
            votes_df.filter(round_col.isin(*ROUNDS)),
            *SECTION_KEY,
            "turno",
            "numero_candidato",
        )
        .groupBy(*SECTION_KEY)
        .agg(
            collect_sparse("numero_candidato", "votos", round_col == FIRST_ROUND).alias(
                "first"
            ),
            collect_sparse("numero_candidato", "votos", round_col == RUNOFF).alias(
                "runoff"
            ),
            (F.min(round_col) < F.max(round_col)).alias("is_paired"),
        )
        .filter("is_paired")
        .select("first", "runoff")
    )
    schema = "kind bigint, origin int, other int, value double, yy double"
    partial_sums_df = sections_df.mapInArrow(_compute_product_sums, schema)
    sums_table = (
        partial_sums_df.groupBy("kind", "origin", "other").sum("value", "yy").toArrow()
    )
    kind, origin, other, value, yy = (
        column.to_numpy() for column in sums_table.columns
    )
    if len(kind) == 0:
        return create_empty_dataframe(staged_df.sparkSession, _SCHEMA)

    votes_mask, xx_mask, xy_mask = (
        kind == code for code in (_VOTES, _WITH_ORIGIN, _WITH_TARGET)
    )
    origins, row = np.unique(origin, return_inverse=True)
    targets, column = np.unique(other[xy_mask], return_inverse=True)
    xx = SparseRows(
        row[xx_mask],
        np.searchsorted(origins, other[xx_mask]),
        value[xx_mask],
        len(origins),
    )
    xy = np.zeros((len(origins), len(targets)))
    xy[row[xy_mask], column] = value[xy_mask]
    origin_totals = np.bincount(row[votes_mask], value[votes_mask]).astype(np.int64)
    output_columns = {
        "origem": np.repeat(origins, len(targets)),
        "destino": np.tile(targets, len(origins)),
        "votos_origem": np.repeat(origin_totals, len(targets)),
        "fraction": _fit_transfer_fractions(xx, xy, yy.sum()).ravel(),
    }
    return staged_df.sparkSession.createDataFrame(pa.table(output_columns), _SCHEMA)


def vote_transfer_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the presidential vote transfer matrix from round 1 to the runoff."""
    return estimate_transfers(read_staged(spark, data_dir))

"""Nearest neighbours, clustering and PCA of municipalities by first-round presidential vote."""

from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, sqrt

from tallyworks.functions import vectors
from tallyworks.functions.ballots import FIRST_ROUND
from tallyworks.marts.staging import filter_presidential, read_staged, sum_votes
from tallyworks.operators.joins import broadcast_if_small
from tallyworks.operators.moments import ConvergenceError, sum_batches
from tallyworks.operators.neighbours import find_nearest_neighbours
from tallyworks.operators.ranking import ascending, with_global_row_number
from tallyworks.session import run_concurrently
from tallyworks.storage.folders import create_empty_dataframe
from tallyworks.workspace import materialize

_MIN_TASKS = 4
_PROFILES_PER_TASK = 100_000
# A variance this small is floating-point error from summing shares.
_VARIANCE_EPSILON = 1e-14
_BASIS_VECTORS = 64
_MOST_PASSES = 5_000


@dataclass(frozen=True)
class Profiles:
    """Each municipality's `total_votos` and `profile`: its vote shares for `width` ballot numbers.

    Profiles are sparse vectors ordered by ballot number, so rare numbers cost only their entries.
    """

    table: DataFrame
    width: int

    @classmethod
    def of(cls, staged_df: DataFrame) -> Self:
        """Build first-round presidential profiles, with blank and void as separate options."""
        votes_df = filter_presidential(staged_df).filter(col("turno") == FIRST_ROUND)
        votes_df = votes_df.dropna(subset=["codigo_municipio", "numero_candidato"])
        candidate_votes_df = materialize(
            sum_votes(votes_df, "codigo_municipio", "numero_candidato")
        )
        ballot_numbers_df = candidate_votes_df.select("numero_candidato").distinct()
        index_df = with_global_row_number(
            ballot_numbers_df, ascending("numero_candidato"), "place"
        )
        width = index_df.count()
        totals_df = (
            candidate_votes_df.join(
                broadcast_if_small(index_df, width), "numero_candidato"
            )
            .withColumn("place", col("place") - 1)
            .groupBy("codigo_municipio")
            .agg(
                F.sum("votos").alias("total_votos"),
                vectors.collect_sparse("place", "votos").alias("profile"),
            )
        )
        shares = vectors.divide_vector("profile.values", col("total_votos"))
        profile = vectors.sparse_vector(col("profile.indices"), shares)
        return cls(materialize(totals_df.withColumn("profile", profile)), width)


def find_nearest_neighbors(
    profiles: Profiles, count: int = 5, seed: int = 0
) -> DataFrame:
    """Find each municipality's `count` approximate nearest neighbours, with exact distances."""
    points_df = profiles.table.select(
        col("codigo_municipio").alias("id"), col("profile").alias("vector")
    )
    neighbours_df = find_nearest_neighbours(points_df, profiles.width, count, seed)
    return neighbours_df.withColumnsRenamed(
        {"id": "codigo_municipio", "neighbour": "vizinho"}
    )


def _fit_clusters(
    points_df: DataFrame, features: Column, count: int, seed: int, starts: int
) -> KMeansModel:
    """Return the best of `starts` k-means runs: most non-empty clusters, then lowest cost."""
    # Initialization samples rows by position in a partition, so the layout must be deterministic.
    num_partitions = max(_MIN_TASKS, points_df.count() // _PROFILES_PER_TASK)
    distinct_df = points_df.groupBy("profile").agg(F.count("*").alias("copies"))
    partitioned_df = distinct_df.repartition(
        num_partitions, "profile"
    ).sortWithinPartitions("profile")
    training_df = materialize(
        partitioned_df.select(features.alias("features"), "copies")
    )
    params = {"k": count, "weightCol": "copies", "initSteps": count, "tol": 1e-4}

    def fit(run_index: int) -> KMeansModel:
        model = KMeans(
            **params, maxIter=_MOST_PASSES, seed=seed * starts + run_index
        ).fit(training_df)
        if model.summary.numIter >= _MOST_PASSES:
            raise ConvergenceError("k-means", _MOST_PASSES)
        return model

    def score_model(model: KMeansModel) -> tuple[int, float]:
        return np.count_nonzero(model.summary.clusterSizes), -np.float32(
            model.summary.trainingCost
        )

    models = run_concurrently(points_df.sparkSession, fit, range(starts))
    return max(models, key=score_model).setPredictionCol("cluster")


def cluster_profiles(
    profiles: Profiles, count: int = 5, seed: int = 0, starts: int = 3
) -> DataFrame:
    """Return each municipality's k-means `cluster` and its `distance` from the centroid."""
    if profiles.width == 0:
        schema = (
            "codigo_municipio bigint, total_votos bigint, cluster int, distance double"
        )
        return create_empty_dataframe(profiles.table.sparkSession, schema)
    features = vectors.as_ml_vector("profile", profiles.width)
    model = _fit_clusters(profiles.table, features, count, seed, starts)
    clustered_df = model.transform(profiles.table.withColumn("features", features))
    centroids = np.zeros((count, profiles.width))
    centroids_df = clustered_df.groupBy("cluster").agg(Summarizer.mean(col("features")))
    for cluster, centroid in centroids_df.collect():
        centroids[cluster] = centroid.toArray()
    # Entries absent from a sparse profile are 0, so each contributes the centroid's squared value.
    centroid_values = vectors.gather_at_indices(
        vectors.array_literal(centroids)[col("cluster")], "profile"
    )
    squared_norm = vectors.array_literal((centroids * centroids).cumsum(axis=1)[:, -1])[
        col("cluster")
    ]
    deviations = vectors.subtract_vectors("profile.values", centroid_values)
    absent_sum_squares = greatest(
        squared_norm - vectors.dot(centroid_values, centroid_values), lit(0.0)
    )
    distance = sqrt(vectors.dot(deviations, deviations) + absent_sum_squares).alias(
        "distance"
    )
    return clustered_df.select("codigo_municipio", "total_votos", "cluster", distance)


def _compute_projected_sums(basis: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
    """Return the profiles' Gram matrix times `basis`, with the profile sums as a final column."""
    rows = vectors.SparseRows.of(batch["profile"])
    weights = np.column_stack([rows.times(basis), np.ones(rows.count)])
    return rows.transposed(len(basis)).times(weights)


def _compute_principal_axes(
    profiles: Profiles, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and unit axes by descending variance, each with its largest entry positive.

    Subspace iteration avoids forming the covariance matrix, and takes one pass if the basis spans
    all profile dimensions. Zero-variance axes are returned as zero vectors.
    """
    shape = profiles.width, min(profiles.width, _BASIS_VECTORS)
    basis = np.linalg.qr(np.random.default_rng(0).normal(size=shape)).Q
    profiles_df = profiles.table.select("profile")
    num_rows = profiles.table.count()
    for _ in range(_MOST_PASSES):
        moments = (
            sum_batches(
                profiles_df,
                partial(_compute_projected_sums, basis),
                (shape[0], shape[1] + 1),
            )
            / num_rows
        )
        mean = moments[:, -1]
        cov_times_basis = moments[:, :-1] - np.outer(mean, mean @ basis)
        variances, eigenvectors = np.linalg.eigh(basis.T @ cov_times_basis)
        variances = variances[::-1][:count]
        eigenvectors = eigenvectors[:, ::-1][:, :count]
        directions = basis @ eigenvectors
        residual = np.abs(cov_times_basis @ eigenvectors - directions * variances).max()
        if residual <= 1e-11 * variances[0] + _VARIANCE_EPSILON:
            return mean, _normalize_axis_signs(variances, directions.T, count)
        basis = np.linalg.qr(cov_times_basis).Q
    raise ConvergenceError("the principal components", _MOST_PASSES)


def _normalize_axis_signs(
    variances: np.ndarray, directions: np.ndarray, count: int
) -> np.ndarray:
    axes = np.zeros((count, directions.shape[1]))
    for axis, variance, direction in zip(axes, variances, directions, strict=False):
        if variance > _VARIANCE_EPSILON:
            magnitudes = np.abs(direction)
            max_index = np.flatnonzero(magnitudes >= magnitudes.max() - 1e-9)[0]
            axis[:] = direction * np.sign(direction[max_index])
    return axes


def project_onto_principal_axes(profiles: Profiles, count: int = 2) -> DataFrame:
    """Project each municipality's profile onto the first `count` principal components."""
    mean, axes = np.zeros(0), np.zeros((count, 0))
    if profiles.width:
        mean, axes = _compute_principal_axes(profiles, count)

    def project_onto(axis: np.ndarray) -> Column:
        weights = vectors.gather_at_indices(vectors.array_literal(axis), "profile")
        return vectors.dot("profile.values", weights) - float(mean @ axis)

    coordinates = (
        project_onto(axis).alias(f"axis_{number}")
        for number, axis in enumerate(axes, 1)
    )
    return profiles.table.select("codigo_municipio", "total_votos", *coordinates)


def similar_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each municipality's five nearest neighbours nationwide by voting profile."""
    return find_nearest_neighbors(Profiles.of(read_staged(spark, data_dir)))


def municipality_clusters(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Group the municipalities into five clusters by their first-round presidential vote."""
    return cluster_profiles(Profiles.of(read_staged(spark, data_dir)), seed=seed)


def voting_axes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project municipalities' first-round presidential votes onto two principal components."""
    return project_onto_principal_axes(Profiles.of(read_staged(spark, data_dir)))

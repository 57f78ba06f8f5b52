"""Multivariate anomaly detection to rank polling sections for audit.

The same voters fill in every ballot of a section, so its metrics are correlated: totals and invalid
vote rates agree across offices and rounds, and the runoff tracks round 1. The model is a
multivariate normal over these features, iteratively refitted with outliers excluded. A section can
be anomalous even when each of its features is individually typical.
"""

from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    asinh,
    col,
    desc,
    greatest,
    lit,
    log,
    size,
    try_divide,
)

from tallyworks.functions.arithmetic import sum_where
from tallyworks.functions.ballots import (
    FIRST_ROUND,
    GOVERNOR,
    PRESIDENT,
    ROUNDS,
    RUNOFF,
    SENATOR,
    is_candidate_number,
)
from tallyworks.functions.vectors import as_matrix
from tallyworks.marts.staging import (
    SECTION_KEY,
    filter_section_rows,
    get_leading_ballot_number,
    filter_presidential,
    read_staged,
    filter_valid_votes,
)
from tallyworks.operators.moments import sum_vector_statistic
from tallyworks.operators.ranking import ascending, with_global_row_number
from tallyworks.workspace import materialize

# Standard deviation floor. Ballot totals usually match exactly, so without it a one-vote
# difference would get an infinite score.
_MIN_SPREAD = 0.01
# Scores are reduced for sections with fewer ballots than this, to allow for sampling noise.
_MIN_BALLOTS = 200
# Sections that score above this are excluded from the next fit.
_TRIM_SCORE = 3.0
_NUM_REFITS = 3


def _build_race_filters() -> dict[str, Column]:
    """Return a row filter for each race that every section should report."""
    races = {
        "president": (PRESIDENT, FIRST_ROUND),
        "governor": (GOVERNOR, FIRST_ROUND),
        "senator": (SENATOR, FIRST_ROUND),
        "runoff": (PRESIDENT, RUNOFF),
    }
    return {
        name: (col("codigo_cargo") == office) & (col("turno") == round_number)
        for name, (office, round_number) in races.items()
    }


def _sum_votes(rows: Column) -> Column:
    return sum_where(rows, "quantidade_votos")


def _build_feature_aggregates(favourite: int | None) -> dict[str, Column]:
    """Build the per-section feature aggregates. A feature is null if a required race is missing."""
    is_invalid = ~is_candidate_number("numero_candidato")
    is_favourite = col("numero_candidato") == lit(favourite)
    race_filters, features = _build_race_filters(), {}
    for name, in_race in race_filters.items():
        total_votes = _sum_votes(in_race)
        features[f"{name}_invalid_rate"] = try_divide(
            _sum_votes(in_race & is_invalid), total_votes
        )
        if name in ("president", "runoff"):
            features[f"{name}_favourite_share"] = try_divide(
                _sum_votes(in_race & is_favourite), total_votes
            )
        if name != "president":
            # Compress large differences so that files loaded twice do not dominate the scores.
            log_ratio = log(
                try_divide(total_votes, _sum_votes(race_filters["president"]))
            )
            features[f"{name}_ballots"] = asinh(log_ratio / _MIN_SPREAD) * _MIN_SPREAD
    return features


@dataclass(frozen=True)
class FeatureDistribution:
    """Mean vector and covariance matrix of the section features."""

    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def from_sums(cls, sums: np.ndarray) -> Self:
        """Estimate the distribution from sums over pairwise-complete observations."""
        counts, totals, products = sums
        means = totals / np.maximum(counts, 1)
        eigenvalues, eigenvectors = np.linalg.eigh(
            products / np.maximum(counts, 1) - means * means.T
        )
        return cls(
            np.diag(means),
            (eigenvectors * np.maximum(eigenvalues, _MIN_SPREAD**2)) @ eigenvectors.T,
        )

    def assess(
        self, figures: np.ndarray, reliability: np.ndarray | float = 1.0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's anomaly score and the index of its top contributing feature.

        The score is the Mahalanobis distance over the row's non-missing features, converted to a
        z-score (Wilson-Hilferty transform) so that rows with fewer features are comparable.
        A `reliability` below 1 inflates a row's expected variance.
        """
        present = ~np.isnan(figures)
        contributions = np.full(figures.shape, -np.inf)
        bitmasks = present @ (1 << np.arange(figures.shape[1]))
        for bitmask in np.unique(bitmasks):
            rows = bitmasks == bitmask
            observed = present[rows.argmax()]
            deviations = figures[np.ix_(rows, observed)] - self.mean[observed]
            precision = np.linalg.inv(self.covariance[np.ix_(observed, observed)])
            contributions[np.ix_(rows, observed)] = deviations * (
                deviations @ precision
            )
        degrees_of_freedom = present.sum(axis=1)
        variance = 2 / (9 * degrees_of_freedom)
        reduced_chi2 = (
            reliability * contributions.sum(axis=1, where=present) / degrees_of_freedom
        )
        return (np.cbrt(reduced_chi2) - 1 + variance) / np.sqrt(
            variance
        ), contributions.argmax(axis=1)


def _compute_pairwise_sums(
    earlier: FeatureDistribution | None, figures: np.ndarray
) -> np.ndarray:
    if earlier is not None:
        figures = figures[earlier.assess(figures)[0] <= _TRIM_SCORE]
    present = (~np.isnan(figures)).astype(float)
    values = np.nan_to_num(figures)
    return np.array([present.T @ present, values.T @ present, values.T @ values])


def rank_sections(staged_df: DataFrame) -> DataFrame:
    """Return each section's `anomaly_score`, top feature (`main_figure`) and 1-based `audit_rank`."""
    votes_df = filter_section_rows(staged_df).filter(col("turno").isin(*ROUNDS))
    first_round_df = filter_valid_votes(filter_presidential(votes_df)).filter(
        col("turno") == FIRST_ROUND
    )
    features = _build_feature_aggregates(get_leading_ballot_number(first_round_df))
    feature_names = np.array(list(features))
    num_features = len(features)
    sections_df = materialize(
        votes_df.groupBy(*SECTION_KEY)
        .agg(
            greatest(*map(_sum_votes, _build_race_filters().values())).alias("ballots"),
            array(*features.values()).alias("figures"),
        )
        .withColumn("figures_known", size(array_compact("figures")))
        .filter(col("figures_known") > 0)
    )
    distribution = None
    for _ in range(1 + _NUM_REFITS):
        sums = sum_vector_statistic(
            sections_df,
            col("figures"),
            num_features,
            partial(_compute_pairwise_sums, distribution),
        )
        distribution = FeatureDistribution.from_sums(sums)

    def score_batch(vectors: pa.Array, ballots: pa.Array) -> pa.Array:
        reliability = np.minimum(ballots.to_numpy() / _MIN_BALLOTS, 1)
        scores, top_indices = distribution.assess(
            as_matrix(vectors, num_features), reliability
        )
        return pa.StructArray.from_arrays(
            [scores, feature_names[top_indices]], ["anomaly_score", "main_figure"]
        )

    score_struct = arrow_udf(score_batch, "anomaly_score double, main_figure string")(
        "figures", "ballots"
    )
    output_columns = (*SECTION_KEY, "ballots", "figures_known", "verdict.*")
    scored_df = sections_df.withColumn("verdict", score_struct).select(*output_columns)
    return with_global_row_number(
        scored_df, [desc("anomaly_score"), *ascending(*SECTION_KEY)], "audit_rank"
    )


def section_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the anomaly model and rank all polling sections for audit."""
    return rank_sections(read_staged(spark, data_dir))

"""Election-night runoff projection from the first sections counted.

Early sections are not representative, so their vote share is biased. The change in share since
round 1 varies far less by location. A regression fits that change on the counted sections and
applies it to the first-round results of the uncounted ones.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, sqrt, struct, transform

from tallyworks.estimates.paired_sections import (
    RIDGE_PENALTY,
    PairedSections,
    build_training_vector,
    predict_runoff_share,
)
from tallyworks.functions.arithmetic import sum_where
from tallyworks.functions.vectors import array_literal
from tallyworks.marts.staging import SECTION_KEY, read_staged
from tallyworks.operators.moments import compute_gram_matrices, solve_ridge
from tallyworks.operators.ranking import ascending, with_global_row_number
from tallyworks.storage.folders import create_empty_dataframe

_SCHEMA = """
    counted_percent int, sections_counted bigint,
    early_share double, final_share double, projected_share double
"""


def _fit_at_cutoffs(
    ordered_df: DataFrame, width: int, cutoffs: Sequence[int]
) -> list[np.ndarray]:
    """Fit a regression on the sections up to each cutoff, weighted by their runoff votes."""
    bucket = sum((col("position") > cutoff).cast("int") for cutoff in cutoffs)
    weighted_vector = transform(
        build_training_vector(), lambda value: value * sqrt("votes_2")
    )
    counted_df = ordered_df.filter(col("position") <= cutoffs[-1])
    cumulative_grams = compute_gram_matrices(
        counted_df, weighted_vector, width + 1, bucket, len(cutoffs)
    ).cumsum(axis=0)
    # The first feature is the constant 1, so gram[0, 0] is the number of votes counted.
    return [
        solve_ridge(gram, RIDGE_PENALTY * gram[0, 0] / cutoff)
        for gram, cutoff in zip(cumulative_grams, cutoffs, strict=True)
    ]


def _build_projection_aggregate(percent: int, cut: int, weights: np.ndarray) -> Column:
    """Build an aggregate over all sections. Only `final_share` uses uncounted runoff votes."""
    is_counted = col("position") <= cut
    favourite_counted = sum_where(is_counted, "favourite_votes_2")
    total_counted = sum_where(is_counted, "votes_2")
    turnout_ratio = total_counted / sum_where(is_counted, "votes_1")
    expected_votes = col("votes_1") * predict_runoff_share(array_literal(weights))
    favourite_remaining, total_remaining = (
        turnout_ratio * sum_where(~is_counted, votes)
        for votes in (expected_votes, "votes_1")
    )
    return struct(
        lit(percent).alias("counted_percent"),
        lit(cut).cast("long").alias("sections_counted"),
        (favourite_counted / total_counted).alias("early_share"),
        (F.sum("favourite_votes_2") / F.sum("votes_2")).alias("final_share"),
        (
            (favourite_counted + favourite_remaining)
            / (total_counted + total_remaining)
        ).alias("projected_share"),
    )


def project_count(
    sections: PairedSections, percents: Sequence[int] = (10, 25, 50)
) -> DataFrame:
    """Replay the runoff count and project the result at each of `percents` of sections counted."""
    ordered_df = with_global_row_number(
        sections.table, ascending("counted_at", *SECTION_KEY), "position"
    )
    num_sections = ordered_df.count()
    if num_sections == 0:
        return create_empty_dataframe(ordered_df.sparkSession, _SCHEMA)
    percents = sorted(percents)
    cutoffs = [(num_sections * percent + 99) // 100 for percent in percents]
    projections = map(
        _build_projection_aggregate,
        percents,
        cutoffs,
        _fit_at_cutoffs(ordered_df, sections.width, cutoffs),
    )
    return ordered_df.agg(array(*projections).alias("projections")).select(
        inline("projections")
    )


def early_count_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the runoff result from the first 10, 25 and 50 percent of the sections."""
    return project_count(PairedSections.of(read_staged(spark, data_dir)))

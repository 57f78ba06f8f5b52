"""Runoff model features for polling sections with votes in both presidential rounds."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    concat,
    desc,
    get,
    greatest,
    least,
    lit,
    min_by,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tallyworks.functions import vectors
from tallyworks.functions.arithmetic import sum_where
from tallyworks.functions.ballots import FIRST_ROUND, ROUNDS, RUNOFF
from tallyworks.marts.staging import (
    SECTION_KEY,
    filter_section_rows,
    filter_presidential,
    sum_votes,
    filter_valid_votes,
)
from tallyworks.operators.joins import join_group_aggregates
from tallyworks.workspace import materialize

# A small L2 penalty keeps the weights of rare candidates finite. Its effect shrinks with more data.
RIDGE_PENALTY = 0.05
# Number of top candidates with their own features. All others are grouped into one.
MAIN_CANDIDATES = 20


def _aggregate_section_totals(
    votes_df: DataFrame, top_candidates: Sequence[int], favourite: int | None
) -> DataFrame:
    """Aggregate per section: round 1 votes, and each round's total, leader and favourite's share."""
    round_col = col("turno")
    candidate_col = col("numero_candidato")
    option_filters = [
        *(candidate_col == candidate for candidate in top_candidates),
        ~candidate_col.isin(*top_candidates),
    ]
    vote_vector = array(
        *(
            sum_where((round_col == FIRST_ROUND) & is_option, "votos")
            for is_option in option_filters
        )
    )
    aggregates = [
        F.min(when(round_col == RUNOFF, col("created_at"))).alias("counted_at"),
        vote_vector.cast("array<double>").alias("ballot_1"),
    ]
    for round_number in ROUNDS:
        total_votes = sum_where(round_col == round_number, "votos")
        favourite_votes = sum_where(
            (round_col == round_number) & (candidate_col == lit(favourite)), "votos"
        )
        sort_key = when(round_col == round_number, struct(-col("votos"), candidate_col))
        aggregates += [
            min_by(candidate_col, sort_key).alias(f"lider_{round_number}"),
            total_votes.alias(f"votes_{round_number}"),
            favourite_votes.alias(f"favourite_votes_{round_number}"),
            try_divide(favourite_votes, total_votes).alias(f"share_{round_number}"),
        ]
    return (
        votes_df.groupBy(*SECTION_KEY, round_col, candidate_col)
        .agg(
            F.sum("quantidade_votos").alias("votos"),
            F.min("created_at").alias("created_at"),
        )
        .groupBy(*SECTION_KEY)
        .agg(*aggregates)
    )


def _with_features(sections_df: DataFrame, num_options: int) -> DataFrame:
    """Keep sections with both rounds, and add round 1 section and municipality features."""
    municipal_vote_vector = array(
        *(F.sum(col("ballot_1")[i]) for i in range(num_options))
    )
    municipalities_df = sections_df.groupBy("codigo_municipio").agg(
        municipal_vote_vector.cast("array<double>").alias("municipal_ballot"),
        F.sum("votes_1").alias("municipal_votes"),
    )
    shares = vectors.divide_vector("ballot_1", col("votes_1"))
    municipal_shares = vectors.divide_vector("municipal_ballot", col("municipal_votes"))
    shares_desc = sort_array(shares, asc=False)
    derived_columns = {
        "features": concat(
            lit([1.0]), shares, vectors.subtract_vectors(municipal_shares, shares)
        ),
        "lead_1": get(shares_desc, 0) - zeroifnull(get(shares_desc, 1)),
    }
    paired_df = sections_df.dropna(subset=["share_1", "share_2"])
    joined_df = join_group_aggregates(
        paired_df, municipalities_df, ["codigo_municipio"]
    )
    return joined_df.withColumns(derived_columns).drop(
        "ballot_1", "municipal_ballot", "municipal_votes"
    )


@dataclass(frozen=True)
class PairedSections:
    """The sections with valid presidential votes in both rounds.

    `features` has `width` entries, all from round 1: an intercept, the section's shares, and the
    municipality's shares minus the section's, which smooths the noise in small sections. `share_1`
    and `share_2` are the shares of the `favourite`; the `challenger` came second in round 1.
    """

    table: DataFrame
    width: int
    favourite: int | None
    challenger: int | None

    @classmethod
    def of(cls, staged_df: DataFrame) -> Self:
        """Aggregate the staged rows per section and derive the features."""
        votes_df = filter_section_rows(
            filter_valid_votes(filter_presidential(staged_df))
        ).filter(col("turno").isin(*ROUNDS))
        first_round_df = sum_votes(
            votes_df.filter(col("turno") == FIRST_ROUND), "numero_candidato"
        )
        top_rows = first_round_df.orderBy(desc("votos"), "numero_candidato").take(
            MAIN_CANDIDATES
        )
        top_candidates = [candidate for candidate, _ in top_rows]
        favourite, challenger, *_ = *top_candidates, None, None
        sections_df = materialize(
            _aggregate_section_totals(votes_df, top_candidates, favourite)
        )
        num_options = len(top_candidates) + 1
        return cls(
            _with_features(sections_df, num_options),
            1 + 2 * num_options,
            favourite,
            challenger,
        )


def build_training_vector() -> Column:
    """Append the regression target, the change in the favourite's share, to the features."""
    return array_append("features", col("share_2") - col("share_1"))


def predict_runoff_share(weights: Column) -> Column:
    """Predict the favourite's runoff share in a section from `weights`, clipped to [0, 1]."""
    raw_prediction = col("share_1") + vectors.dot("features", weights)
    return least(greatest(raw_prediction, lit(0.0)), lit(1.0))

"""Quick count: a runoff estimate from a sample of polling sections, stratified by state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, greatest, least, lit, xxhash64

from tallyworks.functions.arithmetic import percent, sum_or_zero
from tallyworks.functions.ballots import RUNOFF
from tallyworks.marts.staging import (
    SECTION_KEY,
    filter_section_rows,
    filter_presidential,
    read_staged,
    sum_votes,
    filter_valid_votes,
)
from tallyworks.operators.ranking import rank_within_groups
from tallyworks.storage.folders import write_table
from tallyworks.workspace import materialize, make_unique_path

_STATE_SECTION_KEYS = ["uf", *SECTION_KEY]


def sample_sections(
    sections_df: DataFrame,
    seed: int,
    downsample_factor: int = 10,
    min_per_state: int = 30,
) -> DataFrame:
    """Sample 1 in `downsample_factor` sections per state, and add their sampling `weight`.

    Each state gets at least `min_per_state` sections, if available. They are ranked by a seeded
    hash of their key, so the size is exact and the sample is unaffected by partitioning or retries.
    """
    key_hash = xxhash64(lit(seed), *_STATE_SECTION_KEYS)
    sort_keys = [key_hash, *map(col, SECTION_KEY)]
    ranked_df = rank_within_groups(
        sections_df, ["uf"], sort_keys, "draw", {"state_sections": lit(1)}
    )
    stratum_size = col("state_sections")
    sample_size = least(
        stratum_size,
        greatest(lit(min_per_state), ceil(stratum_size / downsample_factor)),
    )
    return ranked_df.filter(col("draw") <= sample_size).withColumn(
        "weight", stratum_size / sample_size
    )


def estimate_runoff(staged_df: DataFrame, sample_path: str, seed: int = 0) -> DataFrame:
    """Write a weighted sample of sections, and estimate each candidate's percentage from it."""
    votes_df = filter_section_rows(
        filter_valid_votes(filter_presidential(staged_df))
    ).filter(col("turno") == RUNOFF)
    sections_df = materialize(
        sum_votes(votes_df, *_STATE_SECTION_KEYS, name="section_votes")
    )
    sample_df = write_table(sample_sections(sections_df, seed), sample_path)
    weight = col("weight")
    sample_size, estimated_total = sample_df.agg(
        count("*"), F.sum(weight * col("section_votes"))
    ).first()
    weighted_df = sum_votes(votes_df, *_STATE_SECTION_KEYS, "numero_candidato").join(
        sample_df, _STATE_SECTION_KEYS, "left"
    )
    candidate_votes = sum_or_zero(weight * col("votos"))
    return weighted_df.groupBy("numero_candidato").agg(
        lit(sections_df.count()).cast("long").alias("sections_total"),
        lit(sample_size).cast("long").alias("sections_sampled"),
        percent(candidate_votes, lit(estimated_total)).alias("percentual_estimado"),
    )


def quick_count(
    spark: SparkSession, data_dir: str, seed: int = 0, folder: str | None = None
) -> DataFrame:
    """Estimate the national runoff from a random sample of sections in every state."""
    folder = folder or make_unique_path(spark, "drawn-sections")
    return estimate_runoff(read_staged(spark, data_dir), folder, seed)

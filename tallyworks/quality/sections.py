"""Audits of polling sections: mismatched totals, missing results and statistical anomalies."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_xor,
    col,
    count_if,
    greatest,
    least,
    lit,
    stack,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tallyworks.functions.arithmetic import sum_where
from tallyworks.functions.ballots import (
    ALL_OFFICES,
    FIRST_ROUND,
    MAJORITY_OFFICES,
    NOMINAL,
    OFFICE_VOTE_COLUMNS,
    PRESIDENT,
    RUNOFF,
)
from tallyworks.marts.results import STATE_CONTEST_KEY
from tallyworks.marts.staging import (
    SECTION_KEY,
    filter_section_rows,
    get_leading_ballot_number,
    filter_presidential,
    read_staged,
    filter_valid_votes,
)
from tallyworks.operators.joins import join_group_aggregates
from tallyworks.operators.ranking import compute_group_medians
from tallyworks.workspace import materialize

# In a normal distribution, the median absolute deviation is this many standard deviations.
_MAD_PER_SIGMA = 0.6745
# Chi-square critical value at the 5% significance level for ten digits (9 degrees of freedom).
_CHI_SQUARE_LIMIT = 16.919
_MIN_OBSERVATIONS = 50


def _sum_votes_if(condition: Column) -> Column:
    """Sum the votes of rows that match `condition`, returning null if none match."""
    return F.sum(when(condition, col("quantidade_votos")))


def find_mismatched_totals(staged: DataFrame) -> DataFrame:
    """Find sections whose ballot totals differ between offices in the same round."""
    office_columns = {
        OFFICE_VOTE_COLUMNS[office]: office for office in MAJORITY_OFFICES
    }
    sections = (
        filter_section_rows(staged)
        .dropna(subset="turno")
        .groupBy("turno", *SECTION_KEY)
        .agg(
            *(
                _sum_votes_if(col("codigo_cargo") == code).alias(name)
                for name, code in office_columns.items()
            )
        )
    )
    gaps = sections.withColumn(
        "gap", greatest(*office_columns) - least(*office_columns)
    )
    return gaps.filter(col("gap") > 0)


def find_unreported_sections(staged: DataFrame) -> DataFrame:
    """List known sections missing a round's presidential result, with the other round's votes."""

    def sum_round_votes(election_round: int) -> Column:
        return _sum_votes_if(
            (col("codigo_cargo") == PRESIDENT) & (col("turno") == election_round)
        )

    sections = (
        filter_section_rows(staged)
        .groupBy(*SECTION_KEY)
        .agg(
            sum_round_votes(FIRST_ROUND).alias("first"),
            sum_round_votes(RUNOFF).alias("runoff"),
        )
    )
    stack_expr = stack(
        lit(2), lit(FIRST_ROUND), "first", "runoff", lit(RUNOFF), "runoff", "first"
    )
    section_rounds = sections.select(
        *SECTION_KEY, stack_expr.alias("turno", "votos", "votos_outro_turno")
    )
    return section_rounds.filter(col("votos").isNull()).drop("votos")


def find_duplicate_results(staged: DataFrame) -> DataFrame:
    """Find sections with identical vote counts in a round, e.g. because of a mislabeled file.

    All matches are returned. Short ballots and small sections can match by chance, so each row
    includes `options` and total votes for context. Results are compared by two 64-bit hashes, and
    each duplicate references the lowest section key in its group rather than every other match.
    """
    result_columns = ("codigo_cargo", "numero_candidato", "quantidade_votos")
    hash_exprs = [
        bit_xor(xxhash64(lit(seed), *result_columns)).alias(f"hash_{seed}")
        for seed in (1, 2)
    ]
    results = materialize(
        staged.select("turno", *SECTION_KEY, *result_columns)
        .dropna(subset=["turno", *SECTION_KEY])
        .distinct()
        .groupBy("turno", *SECTION_KEY)
        .agg(
            F.count("*").alias("options"),
            F.sum(result_columns[-1]).alias("total_votos"),
            *hash_exprs,
        )
    )
    join_keys = ["turno", "hash_1", "hash_2"]
    first_section_exprs = (
        F.min(struct(*SECTION_KEY))[name].alias(f"first_{name}") for name in SECTION_KEY
    )
    hash_groups = results.groupBy(join_keys).agg(
        F.count("*").alias("sections_alike"), *first_section_exprs
    )
    return join_group_aggregates(
        results, hash_groups.filter(col("sections_alike") > 1), join_keys
    ).drop(*join_keys[1:])


def find_outlier_sections(
    staged: DataFrame,
    min_votes: int = 50,
    min_sections: int = 5,
    threshold: float = 3.5,
) -> DataFrame:
    """Find sections where the runoff leader's vote share is far from the municipality's median.

    The score is the modified z-score of Iglewicz and Hoaglin, which is robust to outliers.
    """
    runoff = filter_section_rows(
        filter_valid_votes(filter_presidential(staged))
    ).filter(col("turno") == RUNOFF)
    is_leader = col("numero_candidato") == lit(get_leading_ballot_number(runoff))
    total_votes = F.sum("quantidade_votos")
    sections = materialize(
        runoff.groupBy(*SECTION_KEY)
        .agg(
            (sum_where(is_leader, "quantidade_votos") / total_votes).alias("share"),
            total_votes.alias("all"),
        )
        .filter(col("all") >= min_votes)
    )
    group_keys = ["codigo_municipio"]
    deviation = col("share") - col("median_share")
    medians = compute_group_medians(
        sections, group_keys, "share", "median_share", min_sections
    )
    with_medians = materialize(join_group_aggregates(sections, medians, group_keys))
    abs_deviations = with_medians.withColumn("deviation", F.abs(deviation))
    median_abs_deviations = compute_group_medians(
        abs_deviations, group_keys, "deviation", "mad"
    )
    z_score = try_divide(_MAD_PER_SIGMA * deviation, "mad")
    scored = join_group_aggregates(
        with_medians, median_abs_deviations, group_keys
    ).withColumn("score", z_score)
    return scored.filter(F.abs("score") > threshold).select(
        *SECTION_KEY, "share", "median_share", "score"
    )


def check_last_digit_uniformity(staged: DataFrame, min_votes: int = 50) -> DataFrame:
    """Run a chi-square uniformity test on the last digits of candidate votes per state contest.

    Small counts are excluded because their last digits are naturally non-uniform.
    """
    votes = col("quantidade_votos")
    observations = staged.dropna(subset=["turno", "secao"]).filter(
        (col("tipo_voto") == NOMINAL) & (votes >= min_votes)
    )
    counts = observations.groupBy(*STATE_CONTEST_KEY).agg(
        F.count("*").alias("observations"),
        array([count_if(votes % 10 == digit) for digit in range(10)]).alias(
            "digit_counts"
        ),
    )
    expected = col("observations") / 10
    chi_square = aggregate(
        "digit_counts",
        lit(0.0),
        lambda acc, count: acc + (count - expected) ** 2 / expected,
    )
    has_min_observations = col("observations") >= _MIN_OBSERVATIONS
    scored = counts.withColumn("chi_square", chi_square)
    return scored.withColumn(
        "uneven", has_min_observations & (col("chi_square") > _CHI_SQUARE_LIMIT)
    )


def section_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find polling sections whose ballot totals differ between offices in the same round."""
    return find_mismatched_totals(read_staged(spark, data_dir))


def missing_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List known polling sections that lack a presidential result in either round."""
    return find_unreported_sections(read_staged(spark, data_dir))


def identical_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find polling sections that report identical results across all offices."""
    return find_duplicate_results(read_staged(spark, data_dir, ALL_OFFICES))


def section_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag polling sections whose runoff result is an outlier within their municipality."""
    return find_outlier_sections(read_staged(spark, data_dir))


def last_digit_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each state's section vote counts for a non-uniform last-digit distribution."""
    return check_last_digit_uniformity(read_staged(spark, data_dir))

"""Race analyses: leaders, margins, swing between rounds and count progress over time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    first,
    lag,
    lead,
    lit,
    map_from_entries,
    row_number,
    struct,
    try_divide,
    when,
)

from tallyworks.functions.arithmetic import percent, sum_where
from tallyworks.functions.ballots import (
    FIRST_ROUND,
    OFFICE_NAMES,
    ROUNDS,
    RUNOFF,
    SENATOR,
    constituency,
    leading_ballot_number,
)
from tallyworks.functions.times import hour_start
from tallyworks.marts.results import MUNICIPAL_CONTEST_KEY
from tallyworks.marts.staging import (
    filter_presidential,
    read_staged,
    sum_votes,
    filter_valid_votes,
)
from tallyworks.operators.ranking import ascending, rank_within_groups
from tallyworks.workspace import materialize


def _get_top_two_candidates(votes: DataFrame, race_keys: Sequence[str]) -> DataFrame:
    """Return each race's vote total and the ballot numbers and votes of its top two candidates."""
    rank_window = Window.partitionBy(*race_keys).orderBy(
        desc("votos"), "numero_candidato"
    )
    totals = sum_votes(votes, *race_keys, "numero_candidato")

    def get_value_at_rank(rank: int, col_name: str) -> Column:
        return F.max(when(col("place") == rank, col(col_name)))

    return (
        totals.withColumn("place", row_number().over(rank_window))
        .groupBy(*race_keys)
        .agg(
            F.sum("votos").alias("votos_validos"),
            get_value_at_rank(1, "numero_candidato").alias("numero_primeiro"),
            get_value_at_rank(1, "votos").alias("votos_primeiro"),
            get_value_at_rank(2, "numero_candidato").alias("numero_segundo"),
            get_value_at_rank(2, "votos").alias("votos_segundo"),
        )
    )


def decide_races(staged: DataFrame) -> DataFrame:
    """Return each race's top two candidates by valid votes and its outcome (elected or runoff).

    Senate races and runoffs are won by plurality; all other races require an absolute majority.
    """
    votes = filter_valid_votes(staged).filter(col("turno").isin(*ROUNDS))
    races = _get_top_two_candidates(
        votes.withColumn("uf", constituency("codigo_cargo", "uf")),
        ["turno", "nome_cargo", "uf"],
    )
    is_decided = (
        (col("nome_cargo") == OFFICE_NAMES[SENATOR])
        | (col("turno") == RUNOFF)
        | (col("votos_primeiro") * 2 > col("votos_validos"))
    )
    return races.withColumns(
        {
            "percentual_validos": percent("votos_primeiro", "votos_validos"),
            "outcome": when(is_decided, "elected").otherwise("runoff"),
        }
    )


def compute_municipal_margins(staged: DataFrame) -> DataFrame:
    """Compute each municipal contest's margin, ranked smallest first per round and office."""
    group_keys = ("turno", "nome_cargo")
    votes = filter_valid_votes(staged).dropna(subset=["turno", "codigo_municipio"])
    margin = col("votos_primeiro") - coalesce("votos_segundo", lit(0))
    contests = _get_top_two_candidates(votes, [*group_keys, "codigo_municipio"]).select(
        *group_keys,
        "codigo_municipio",
        "numero_primeiro",
        "numero_segundo",
        margin.alias("margem_votos"),
        percent(margin, "votos_validos").alias("margem_pontos"),
    )
    sort_order = ascending("margem_votos", "codigo_municipio")
    return rank_within_groups(
        materialize(contests), group_keys, sort_order, "closeness_rank"
    )


def compute_swing_between_rounds(staged: DataFrame) -> DataFrame:
    """Compare each runoff candidate's municipal share across rounds and flag new leaders."""
    contest_keys = ("uf", "codigo_municipio", "nome_cargo")
    turno = col("turno")
    totals = (
        filter_valid_votes(staged)
        .filter(turno.isin(*ROUNDS) & col("codigo_municipio").isNotNull())
        .groupBy(*contest_keys, "numero_candidato")
        .agg(
            sum_where(turno == FIRST_ROUND, "quantidade_votos").alias("votos_1"),
            sum_where(turno == RUNOFF, "quantidade_votos").alias("votos_2"),
        )
    )
    contest_window = Window.partitionBy(*contest_keys)

    def compute_share(votes_col: str) -> Column:
        return try_divide(col(votes_col) * 100.0, F.sum(votes_col).over(contest_window))

    def is_leader(votes_col: str) -> Column:
        return col("numero_candidato") == leading_ballot_number(
            "numero_candidato", votes_col
        ).over(contest_window)

    with_swing = totals.withColumns(
        {
            "percentual_1": compute_share("votos_1"),
            "percentual_2": compute_share("votos_2"),
            "swing": compute_share("votos_2") - compute_share("votos_1"),
            "flipped": is_leader("votos_2") & ~is_leader("votos_1"),
        }
    )
    return with_swing.filter((col("votos_2") > 0) & col("percentual_1").isNotNull())


def find_leader_streaks(staged: DataFrame) -> DataFrame:
    """Return the date ranges in which one ballot number led a municipal contest on running totals."""
    dated_votes = staged.dropna(
        subset=["turno", "codigo_municipio", "numero_candidato", "created_at"]
    )
    day = col("created_at").cast("date").alias("valid_from")
    daily_totals = sum_votes(
        dated_votes, *MUNICIPAL_CONTEST_KEY, "numero_candidato", day
    )
    candidate_window = Window.partitionBy(
        *MUNICIPAL_CONTEST_KEY, "numero_candidato"
    ).orderBy("valid_from")
    contest_window = Window.partitionBy(*MUNICIPAL_CONTEST_KEY).orderBy("valid_from")
    # Running totals never decrease, so a day's leader has the highest total seen up to that day.
    leaders = (
        daily_totals.repartition(*MUNICIPAL_CONTEST_KEY)
        .withColumn("running", F.sum("votos").over(candidate_window))
        .select(
            *MUNICIPAL_CONTEST_KEY,
            "valid_from",
            leading_ballot_number("numero_candidato", "running")
            .over(contest_window)
            .alias("numero_candidato"),
            F.max("running").over(contest_window).alias("votos_inicio"),
        )
    )
    is_same_leader = col("numero_candidato").eqNullSafe(
        lag("numero_candidato").over(contest_window)
    )
    streak_starts = leaders.withColumn("continues", is_same_leader).filter(
        ~col("continues")
    )
    return streak_starts.select(
        *MUNICIPAL_CONTEST_KEY,
        "valid_from",
        lead("valid_from").over(contest_window).alias("valid_to"),
        "numero_candidato",
        "votos_inicio",
    )


def compute_hourly_results(staged: DataFrame) -> DataFrame:
    """Compute running presidential results for every candidate in each hour with loaded votes."""
    votes = filter_valid_votes(filter_presidential(staged)).dropna(
        subset=["turno", "created_at"]
    )
    round_window = Window.partitionBy("turno")
    hourly_totals = (
        sum_votes(
            votes, "turno", hour_start("created_at").alias("hora"), "numero_candidato"
        )
        .withColumn("ballot", collect_set("numero_candidato").over(round_window))
        .groupBy("turno", "hora")
        .agg(
            first("ballot").alias("ballot"),
            map_from_entries(collect_list(struct("numero_candidato", "votos"))).alias(
                "new"
            ),
        )
    )
    cumulative_window = Window.partitionBy("turno", "numero_candidato").orderBy("hora")
    running_totals = (
        hourly_totals.withColumn("numero_candidato", explode("ballot"))
        .withColumn("votos_hora", coalesce(col("new")[col("numero_candidato")], lit(0)))
        .drop("ballot", "new")
        .withColumn("votos_acumulados", F.sum("votos_hora").over(cumulative_window))
    )
    hour_window = Window.partitionBy("turno", "hora")
    votes_counted = F.sum("votos_acumulados").over(hour_window)
    leader_number = leading_ballot_number("numero_candidato", "votos_acumulados").over(
        hour_window
    )
    return running_totals.withColumns(
        {
            "percentual": percent("votos_acumulados", votes_counted),
            "percentual_apurado": percent(
                votes_counted, F.sum("votos_hora").over(round_window)
            ),
            "leads": col("numero_candidato") == leader_number,
        }
    )


def contest_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine the outcome of the races for president, governor and senator."""
    return decide_races(read_staged(spark, data_dir))


def victory_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the victory margin in every municipal contest and rank the contests by closeness."""
    return compute_municipal_margins(read_staged(spark, data_dir))


def round_swing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each runoff candidate's change in vote share between rounds, per municipality."""
    return compute_swing_between_rounds(read_staged(spark, data_dir))


def leader_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each municipal contest's leader by load date."""
    return find_leader_streaks(read_staged(spark, data_dir))


def count_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hourly progress of the presidential vote count."""
    return compute_hourly_results(read_staged(spark, data_dir))

"""The national, state and municipal marts: totals, shares, ranks and winners per candidate.

A candidate is identified by ballot number and exact name spelling. Blank and void votes are
included in shares and ranks, and null keys are treated as distinct grouping values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    posexplode,
    row_number,
    shiftright,
    when,
)

from tallyworks.functions.arithmetic import rounded_percent, rounded_ratio, sum_where
from tallyworks.functions.ballots import (
    ALL_OFFICES,
    GOVERNOR,
    NOMINAL,
    PRESIDENT,
    office_code,
)
from tallyworks.marts.fact import with_updated_at
from tallyworks.marts.staging import filter_presidential, read_staged, sum_votes
from tallyworks.operators.ranking import ascending, rank_within_groups, top_n_per_group
from tallyworks.storage.warehouse import (
    MUNICIPAL,
    NATIONAL,
    PARTITION_KEY,
    STATE,
    Warehouse,
)
from tallyworks.workspace import materialize

CANDIDATE_KEY = ("numero_candidato", "nome_candidato", "tipo_voto")
STATE_CONTEST_KEY = ("turno", "uf", "nome_cargo")
MUNICIPAL_CONTEST_KEY = ("turno", "codigo_municipio", "nome_cargo")
MUNICIPAL_ROW_KEY = (*MUNICIPAL_CONTEST_KEY, *CANDIDATE_KEY, "uf", "nome_municipio")


def with_standings(
    totals: DataFrame,
    contest_keys: Sequence[str],
    votes_col: str,
    share: str,
    rank_col: str,
    tie_breakers: Sequence[str] = ("numero_candidato", "nome_candidato"),
) -> DataFrame:
    """Add each candidate's rounded vote share (`share`) and rank (`rank_col`) in the contest.

    `totals` has one row per contest and candidate, so each window partition is bounded by the
    number of candidates in a contest.
    """
    rank_window = Window.partitionBy(*contest_keys).orderBy(
        desc(votes_col), *ascending(*tie_breakers)
    )
    contest_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = totals.withColumns(
        {
            share: F.sum(votes_col).over(contest_window),
            rank_col: row_number().over(rank_window).cast("long"),
        }
    )
    return ranked.withColumn(share, rounded_percent(votes_col, share))


def with_national_standings(totals: DataFrame) -> DataFrame:
    """Add the national share and rank to presidential totals per round and candidate."""
    return with_standings(
        totals, ["turno"], "total_votos", "percentual_nacional", "ranking_nacional"
    )


def _municipal_sort_order() -> list[Column]:
    """Return the sort order used to rank rows within a municipal contest."""
    tie_breakers = ascending(
        "numero_candidato", "nome_candidato", "uf", "nome_municipio"
    )
    return [desc("total_votos_municipio"), *tie_breakers]


def _is_municipal_winner() -> Column:
    """Check whether a ranked row wins its contest. No row wins if blank or void votes lead."""
    return (col("ranking_no_municipio") == 1) & (col("tipo_voto") == NOMINAL)


def municipal_sums(staged: DataFrame) -> DataFrame:
    """Pre-aggregate staged rows per municipal candidate, as input for totals, shares and ranks."""
    return staged.groupBy(*MUNICIPAL_ROW_KEY, "codigo_cargo").agg(
        F.sum("quantidade_votos").alias("quantidade_votos"),
        count("*").alias("fact_rows"),
    )


def national_mart(fact: DataFrame) -> DataFrame:
    """Build presidential results per round, with municipality and state counts per candidate."""
    # Pre-aggregate by location so the two distinct counts do not triple the fact rows.
    location_totals = (
        filter_presidential(fact)
        .groupBy("turno", *CANDIDATE_KEY, "uf", "codigo_municipio")
        .agg(
            F.sum("quantidade_votos").alias("votos"),
            F.max("updated_at").alias("updated_at"),
        )
    )
    totals = location_totals.groupBy("turno", *CANDIDATE_KEY).agg(
        F.sum("votos").alias("total_votos"),
        count_distinct("codigo_municipio").alias("municipios_com_votos"),
        count_distinct("uf").alias("estados_com_votos"),
        F.max("updated_at").alias("updated_at"),
    )
    return with_national_standings(totals).select(NATIONAL.columns)


def state_mart(fact: DataFrame, fact_rows: str | None = None) -> DataFrame:
    """Build results for president and governor per round and state.

    Despite its name, `media_votos_por_municipio` is the mean per fact row. For pre-aggregated
    input, `fact_rows` names the column holding the number of underlying fact rows.
    """
    total_votes = F.sum("quantidade_votos")
    row_count = F.sum(fact_rows) if fact_rows else count("*")
    totals = (
        fact.filter(col("codigo_cargo").isin(PRESIDENT, GOVERNOR))
        .groupBy(*STATE_CONTEST_KEY, *CANDIDATE_KEY)
        .agg(
            total_votes.alias("total_votos_estado"),
            count_distinct("codigo_municipio").alias("municipios_com_votos"),
            rounded_ratio(total_votes, row_count, places=0).alias(
                "media_votos_por_municipio"
            ),
            F.max("updated_at").alias("updated_at"),
        )
    )
    ranked = with_standings(
        totals,
        STATE_CONTEST_KEY,
        "total_votos_estado",
        "percentual_no_estado",
        "ranking_no_estado",
    )
    return ranked.select(STATE.columns)


def aggregate_municipal_totals(fact: DataFrame) -> DataFrame:
    """Aggregate fact rows per municipal candidate, with section statistics, and materialize them.

    All three marts can be derived from the result. `fact_rows` holds the source row count.
    """
    # Zone and section numbers are small and dense, so count them with 64-bit bitmaps. Bitmaps are
    # merged map-side, whereas `count_distinct` would shuffle nearly every fact row.
    votes = col("quantidade_votos")
    number = col("number")
    bucket_stats = (
        fact.select("*", posexplode(array("zona", "secao")).alias("kind", "number"))
        .groupBy(*MUNICIPAL_ROW_KEY, "kind", shiftright(number, 6))
        .agg(
            bit_count(bit_or(expr("shiftleft(1L, number & 63)"))).alias("numbers"),
            F.sum(votes).alias("votes"),
            count("*").alias("rows"),
            F.min(votes).alias("fewest"),
            F.max(votes).alias("most"),
            F.max("updated_at").alias("updated_at"),
        )
    )
    is_zone = col("kind") == 0
    totals = bucket_stats.groupBy(*MUNICIPAL_ROW_KEY).agg(
        F.sum(when(is_zone, col("votes"))).alias("quantidade_votos"),
        sum_where(is_zone, "rows").alias("fact_rows"),
        sum_where(is_zone, "numbers").alias("total_zonas"),
        sum_where(~is_zone, "numbers").alias("total_secoes"),
        F.min("fewest").alias("min_votos_secao"),
        F.max("most").alias("max_votos_secao"),
        F.max("updated_at").alias("updated_at"),
    )
    return materialize(totals).withColumn("codigo_cargo", office_code("nome_cargo"))


def municipal_mart(fact: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Build results and winners per round, municipality and office, with section statistics.

    `total_secoes` counts distinct section numbers, so a number reused in another zone counts once.
    Pass the result of `aggregate_municipal_totals` as `totals` to avoid rescanning `fact`.
    """
    totals = aggregate_municipal_totals(fact) if totals is None else totals
    metrics = {
        "total_votos_municipio": coalesce("quantidade_votos", lit(0)),
        "media_votos_por_secao": rounded_ratio(
            "quantidade_votos", "fact_rows", places=1
        ),
    }
    results = totals.withColumns(metrics).drop(
        "codigo_cargo", "quantidade_votos", "fact_rows"
    )
    # A contest may span states, so rebalance the ranked rows by partition key before writing.
    return (
        _with_municipal_standings(results)
        .select(MUNICIPAL.columns)
        .hint("rebalance", *PARTITION_KEY)
    )


def compute_municipal_standings(staged: DataFrame) -> DataFrame:
    """Compute the municipal mart without the section statistics, which dominate its cost."""
    return _with_municipal_standings(
        materialize(sum_votes(staged, *MUNICIPAL_ROW_KEY, name="total_votos_municipio"))
    )


def get_municipal_winners(staged: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the winning row of each municipal contest, with `per` as extra grouping columns."""
    totals = sum_votes(staged, *per, *MUNICIPAL_ROW_KEY, name="total_votos_municipio")
    contest_keys = (*per, *MUNICIPAL_CONTEST_KEY)
    leaders = top_n_per_group(
        totals, contest_keys, _municipal_sort_order(), 1, "ranking_no_municipio"
    )
    return leaders.filter(_is_municipal_winner())


def _with_municipal_standings(totals: DataFrame) -> DataFrame:
    # Rows with a null municipality code share one contest, a skewed group that grows with the data.
    ranked = rank_within_groups(
        totals,
        MUNICIPAL_CONTEST_KEY,
        _municipal_sort_order(),
        "ranking_no_municipio",
        {"contest_votes": col("total_votos_municipio")},
    )
    result_columns = {
        "percentual_no_municipio": rounded_percent(
            "total_votos_municipio", "contest_votes"
        ),
        "vencedor_municipio": _is_municipal_winner(),
    }
    return ranked.withColumns(result_columns).drop("contest_votes")


def compute_office_standings(staged: DataFrame) -> DataFrame:
    """Compute each ballot number's total, share and rank per round, state and office code."""
    contest_keys = ("turno", "uf", "codigo_cargo")
    totals = sum_votes(
        staged,
        *contest_keys,
        "numero_candidato",
        "nome_cargo",
        "tipo_voto",
        name="total_votos"
    )
    return with_standings(
        totals,
        contest_keys,
        "total_votos",
        "percentual",
        "ranking",
        ["numero_candidato"],
    )


def national_results(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the national mart, overwrite its table, and return it."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return warehouse.replace(
        NATIONAL, national_mart(with_updated_at(read_staged(spark, data_dir)))
    )


def state_results(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the state mart, overwrite its table, and return it."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return warehouse.replace(
        STATE, state_mart(with_updated_at(read_staged(spark, data_dir)))
    )


def municipal_results(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the municipal mart, overwrite its table, and return it."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return warehouse.replace(
        MUNICIPAL, municipal_mart(with_updated_at(read_staged(spark, data_dir)))
    )


def office_list_results(
    spark: SparkSession, data_dir: str, offices: Sequence[int] = ALL_OFFICES
) -> DataFrame:
    """Rank every ballot number per state and office, including deputy offices by default."""
    return compute_office_standings(read_staged(spark, data_dir, offices))

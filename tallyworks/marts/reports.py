"""Common reporting queries on the marts, and the municipal listing export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, min_by, struct

from tallyworks.functions.ballots import NOMINAL, OFFICE_NAMES, PRESIDENT, RUNOFF
from tallyworks.marts.fact import with_updated_at
from tallyworks.marts.results import (
    MUNICIPAL_CONTEST_KEY,
    STATE_CONTEST_KEY,
    compute_municipal_standings,
    national_mart,
    state_results,
)
from tallyworks.marts.staging import read_staged
from tallyworks.marts.views import register_view
from tallyworks.operators.ranking import ascending, with_global_row_number
from tallyworks.session import shuffle_width
from tallyworks.storage.folders import write_table
from tallyworks.storage.warehouse import MUNICIPAL, STATE, Warehouse
from tallyworks.workspace import make_unique_path

LISTING_COLUMNS = (
    "turno",
    "uf",
    "nome_municipio",
    "codigo_municipio",
    "nome_cargo",
    "ranking_no_municipio",
    "numero_candidato",
    "nome_candidato",
    "total_votos_municipio",
    "percentual_no_municipio",
    "vencedor_municipio",
)
# Spark pads part-file numbers to five digits; beyond that, file names no longer sort in order.
_MOST_ORDERED_FILES = 100_000


def get_top_candidates(
    national: DataFrame, count: int = 10, turno: int = RUNOFF
) -> DataFrame:
    """Return a round's top `count` candidates. Blank and void votes leave gaps in the ranks."""
    return (
        national.filter((col("turno") == turno) & (col("tipo_voto") == NOMINAL))
        .select(
            "ranking_nacional", "nome_candidato", "total_votos", "percentual_nacional"
        )
        .orderBy("ranking_nacional")
        .limit(count)
    )


def get_presidential_results_by_state(
    state: DataFrame, turno: int = RUNOFF
) -> DataFrame:
    """Return a round's presidential results from the state mart, ordered by state and rank."""
    report_columns = ("uf", "ranking_no_estado", "nome_candidato")
    return (
        state.filter(
            (col("nome_cargo") == OFFICE_NAMES[PRESIDENT]) & (col("turno") == turno)
        )
        .select(*report_columns, "total_votos_estado", "percentual_no_estado")
        .orderBy("uf", "ranking_no_estado")
    )


def find_wins_by_name(municipal: DataFrame, text: str) -> DataFrame:
    """Return municipal contests won by candidates whose name contains `text` (case-sensitive)."""
    winners = municipal.filter(
        col("vencedor_municipio") & col("nome_candidato").contains(text)
    )
    return winners.select(
        *MUNICIPAL_CONTEST_KEY,
        "uf",
        "nome_municipio",
        "nome_candidato",
        "total_votos_municipio",
    )


def count_municipal_wins(municipal: DataFrame) -> DataFrame:
    """Aggregate municipal wins, majorities and the largest win by state contest and ballot number."""
    votes = col("total_votos_municipio")
    municipality_code = col("codigo_municipio")
    winners = municipal.filter(
        col("vencedor_municipio") & municipality_code.isNotNull()
    )
    return winners.groupBy(*STATE_CONTEST_KEY, "numero_candidato").agg(
        F.count("*").alias("municipios_vencidos"),
        count_if(col("percentual_no_municipio") > 50).alias("com_maioria"),
        F.sum(votes).alias("votos_nas_vitorias"),
        min_by(municipality_code, struct(-votes, municipality_code)).alias(
            "maior_vitoria"
        ),
    )


def publish_listing(municipal: DataFrame, folder: str) -> DataFrame:
    """Write the municipal mart with global row numbers to a new directory and return the result.

    Reading the files in name order yields the rows in the mart's report order.
    """
    sort_order = ascending(*MUNICIPAL.report_order)
    listing = with_global_row_number(
        municipal.select(*LISTING_COLUMNS), sort_order, "line_number"
    )
    if shuffle_width(listing.sparkSession) > _MOST_ORDERED_FILES:
        repartitioned = listing.repartitionByRange(_MOST_ORDERED_FILES, "line_number")
        listing = repartitioned.sortWithinPartitions("line_number")
    return write_table(listing.select("line_number", *LISTING_COLUMNS), folder)


def national_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten presidential candidates in the runoff."""
    return get_top_candidates(
        national_mart(with_updated_at(read_staged(spark, data_dir)))
    )


def runoff_state_report(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the state mart, register it as a SQL view, and report the presidential runoff by state."""
    mart = state_results(spark, data_dir, warehouse)
    register_view(STATE.name, mart)
    return get_presidential_results_by_state(mart)


def winner_search(
    spark: SparkSession, data_dir: str, text: str = "TOLUMBR"
) -> DataFrame:
    """Find the municipalities won by candidates whose name contains `text`."""
    return find_wins_by_name(
        compute_municipal_standings(read_staged(spark, data_dir)), text
    )


def municipalities_won(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the municipalities that each candidate won, per round, state and office."""
    return count_municipal_wins(
        compute_municipal_standings(read_staged(spark, data_dir))
    )


def municipal_results_export(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the full municipal mart as a numbered listing."""
    mart = compute_municipal_standings(read_staged(spark, data_dir))
    return publish_listing(mart, folder or make_unique_path(spark, "listing"))

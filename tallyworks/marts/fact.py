"""The fact table: every staged row with its vote share and rank within its municipal contest."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tallyworks.functions.arithmetic import rounded_percent
from tallyworks.functions.ballots import OFFICE_NAMES, office_name, vote_type
from tallyworks.marts.staging import read_staged
from tallyworks.operators.ranking import ascending, rank_within_groups
from tallyworks.storage.warehouse import FACT, PARTITION_KEY, Warehouse

_CONTEST_KEY = ("codigo_municipio", "turno", "office", "uf")
_TIE_BREAKERS = (
    "numero_candidato",
    "nome_candidato",
    "zona",
    "secao",
    "codigo_eleicao",
    "nome_municipio",
    "created_at",
)


def with_updated_at(staged: DataFrame) -> DataFrame:
    """Add the build time as `updated_at`, the only derived fact column that the marts need."""
    return staged.withColumn("updated_at", lit(datetime.now(UTC)))


def build_fact(
    staged: DataFrame, by_slice: bool = True, from_slices: bool = False
) -> DataFrame:
    """Add each staged row's vote share and rank within its contest.

    Rows are not aggregated, so a candidate has one rank per polling section. Blank and void votes
    are included in ranks and totals. `by_slice` clusters rows by partition key, so each task writes
    to a few partitions instead of a small file to every one. `from_slices` indicates that `staged`
    is read from a table partitioned that way, so a large contest can be isolated without copying
    the other rows.
    """
    votes = col("quantidade_votos")
    # Labels are derived from codes, so keep them out of the shuffle and sort. Offices missing from
    # OFFICE_NAMES share one label and are therefore ranked as one contest.
    labels = {
        "nome_cargo": office_name("codigo_cargo"),
        "tipo_voto": vote_type("numero_candidato"),
    }
    office = when(col("codigo_cargo").isin(*OFFICE_NAMES), col("codigo_cargo"))
    ranked = rank_within_groups(
        staged.drop("cargo", *labels).withColumn("office", office),
        _CONTEST_KEY,
        [votes.desc(), *ascending(*_TIE_BREAKERS)],
        "ranking_municipio",
        {"contest_votes": votes},
        cluster_by=PARTITION_KEY if by_slice else (),
        filed_by=("codigo_municipio", "turno") if from_slices else (),
    ).withColumns(labels)
    vote_share = rounded_percent(votes, "contest_votes")
    return (
        with_updated_at(ranked)
        .withColumn("percentual_votos_municipio", vote_share)
        .select(FACT.columns)
    )


def fact_build(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Create or replace the fact table and return it."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return warehouse.replace(FACT, build_fact(read_staged(spark, data_dir)))

"""Staging layer: filter raw rows and rename their columns for downstream tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, trim

from tallyworks.functions.ballots import (
    MAJORITY_OFFICES,
    PRESIDENT,
    is_candidate_number,
    office_name,
    normalize_state_code,
    vote_type,
)
from tallyworks.sources.tables import read_input
from tallyworks.storage.raw_table import repartition_for_write
from tallyworks.storage.warehouse import STAGING, Warehouse

# The staged columns that identify a polling section.
SECTION_KEY = ("codigo_municipio", "zona", "secao")


def passes_staging_filters(offices: Sequence[int] = MAJORITY_OFFICES) -> Column:
    """Check that a raw row has votes, a state, a municipality name and an office in `offices`."""
    return (
        (col("qt_votos") > 0)
        & col("sg_uf").isNotNull()
        & col("nm_municipio").isNotNull()
        & col("cd_cargo").isin(*offices)
    )


def stage_votes(
    raw: DataFrame, offices: Sequence[int] = MAJORITY_OFFICES, keep: Sequence[str] = ()
) -> DataFrame:
    """Filter, rename, trim and classify raw rows from a batch or streaming DataFrame.

    Rows are not deduplicated, and names keep their case and accents. `keep` lists extra columns of
    `raw` to pass through.
    """
    return raw.filter(passes_staging_filters(offices)).select(
        col("nr_turno").alias("turno"),
        col("cd_eleicao").alias("codigo_eleicao"),
        normalize_state_code("sg_uf").alias("uf"),
        col("cd_municipio").alias("codigo_municipio"),
        trim("nm_municipio").alias("nome_municipio"),
        col("nu_zona").alias("zona"),
        col("nu_secao").alias("secao"),
        col("cd_cargo").alias("codigo_cargo"),
        trim("ds_cargo_pergunta").alias("cargo"),
        col("nr_votavel").alias("numero_candidato"),
        trim("nm_votavel").alias("nome_candidato"),
        col("qt_votos").alias("quantidade_votos"),
        "created_at",
        vote_type("nr_votavel").alias("tipo_voto"),
        office_name("cd_cargo").alias("nome_cargo"),
        *keep,
    )


def filter_presidential(staged: DataFrame) -> DataFrame:
    """Filter staged rows to the presidential race."""
    return staged.filter(col("codigo_cargo") == PRESIDENT)


def filter_valid_votes(staged: DataFrame) -> DataFrame:
    """Filter staged rows to candidate votes, excluding blank, void and null ballot numbers."""
    return staged.filter(is_candidate_number("numero_candidato"))


def filter_section_rows(staged: DataFrame) -> DataFrame:
    """Filter staged rows to those with a complete section key, which excludes zone totals."""
    return staged.dropna(subset=SECTION_KEY)


def sum_votes(staged: DataFrame, *keys: str | Column, name: str = "votos") -> DataFrame:
    """Group by `keys` and sum the votes into the column `name`."""
    return staged.groupBy(*keys).agg(F.sum("quantidade_votos").alias(name))


def get_leading_ballot_number(staged: DataFrame) -> int | None:
    """Return the ballot number with the most votes (lowest on ties), or `None` for empty input."""
    totals = sum_votes(staged, "numero_candidato")
    leader = totals.orderBy(desc("votos"), "numero_candidato").first()
    return leader["numero_candidato"] if leader else None


def read_staged(
    spark: SparkSession, data_dir: str, offices: Sequence[int] = MAJORITY_OFFICES
) -> DataFrame:
    """Read the raw votes in `data_dir` and stage them without persisting the result."""
    return stage_votes(read_input(spark, data_dir, "raw_votes"), offices)


def staging_build(
    spark: SparkSession,
    data_dir: str,
    offices: Sequence[int] = MAJORITY_OFFICES,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write the staging table for `offices`, overwriting any existing one, and return it."""
    warehouse = warehouse or Warehouse.scratch(spark)
    raw = repartition_for_write(read_input(spark, data_dir, "raw_votes"))
    return warehouse.replace(STAGING, stage_votes(raw, offices))

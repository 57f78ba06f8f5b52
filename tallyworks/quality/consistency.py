"""Reconciliation of warehouse tables against the fact table after a load or a partial build."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, explode, lit, when

from tallyworks.functions.arithmetic import sum_or_zero
from tallyworks.functions.ballots import (
    GOVERNOR,
    MAJORITY_OFFICES,
    OFFICE_NAMES,
    PRESIDENT,
)
from tallyworks.marts.staging import stage_votes
from tallyworks.plans.rebuild import MARTS, rebuild
from tallyworks.sources.tables import read_input
from tallyworks.storage.warehouse import (
    FACT,
    MUNICIPAL,
    NATIONAL,
    STAGING,
    STATE,
    TableSpec,
    Warehouse,
)

_RACE_KEY = ("table_name", "turno", "nome_cargo", "uf")
# The raw table is reconciled using only the rows that pass the staging filters.
_STAGED_RAW = replace(STAGING, name="raw")


def _compute_expected_votes(fact: DataFrame) -> DataFrame:
    """Sum fact table votes per state race, with one row for each table that should contain them."""
    office = col("codigo_cargo")
    table_name = col("table_name")
    target_tables = array(
        when(office == PRESIDENT, NATIONAL.name),
        when(office.isin(PRESIDENT, GOVERNOR), STATE.name),
        *(lit(table.name) for table in (MUNICIPAL, STAGING, _STAGED_RAW)),
    )
    return (
        fact.groupBy("turno", "nome_cargo", "uf", office)
        .agg(F.sum("quantidade_votos").alias("fact_votes"))
        .withColumn("table_name", explode(array_compact(target_tables)))
        .withColumn("uf", when(table_name != NATIONAL.name, col("uf")))
        .select(*_RACE_KEY, "fact_votes")
    )


def reconcile(fact: DataFrame, tables: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Compare each table's vote totals with the fact table's by round, office and state.

    The national mart has no state breakdown, so its `uf` is null.
    """
    national_columns = {"nome_cargo": lit(OFFICE_NAMES[PRESIDENT]), "uf": lit(None)}
    votes = _compute_expected_votes(fact)
    for table, df in tables.items():
        aligned = df.withColumns(national_columns) if table == NATIONAL else df
        tagged = aligned.withColumn("table_name", lit(table.name))
        actual_votes = tagged.select(*_RACE_KEY, col(table.votes).alias("mart_votes"))
        votes = votes.unionByName(actual_votes, allowMissingColumns=True)
    sum_exprs = (sum_or_zero(name).alias(name) for name in ("fact_votes", "mart_votes"))
    totals = votes.groupBy(*_RACE_KEY).agg(*sum_exprs)
    return totals.withColumn("agrees", col("fact_votes") == col("mart_votes"))


def reconcile_warehouse(
    warehouse: Warehouse, offices: Sequence[int] = MAJORITY_OFFICES
) -> DataFrame:
    """Reconcile a warehouse's raw table, staging table and marts with its fact table."""
    upstream_tables = {_STAGED_RAW: stage_votes(warehouse.raw.read(), offices)}
    derived_tables = {table: warehouse.read(table) for table in (STAGING, *MARTS)}
    return reconcile(warehouse.read(FACT), upstream_tables | derived_tables)


def mart_reconciliation(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Reconcile `warehouse` by race to detect stale tables and missing or double-counted votes.

    Existing tables are not refreshed. The warehouse is built first only if it has no fact table,
    loading from `data_dir` if its raw table has no sources.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    if not warehouse.has(FACT):
        if warehouse.raw.sources().isEmpty():
            warehouse.raw.append(read_input(spark, data_dir, "raw_votes"), "raw_votes")
        rebuild(warehouse, warehouse.raw.read())
    return reconcile_warehouse(warehouse)

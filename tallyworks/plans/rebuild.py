"""Rebuild the derived tables from the raw table."""

from collections.abc import Collection, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tallyworks.functions.ballots import MAJORITY_OFFICES
from tallyworks.marts.catalog import refresh_catalog
from tallyworks.marts.fact import build_fact
from tallyworks.marts.results import (
    municipal_mart,
    aggregate_municipal_totals,
    national_mart,
    state_mart,
)
from tallyworks.marts.staging import stage_votes
from tallyworks.session import building_tables, run_concurrently
from tallyworks.sources.tables import read_input
from tallyworks.storage.raw_table import repartition_for_write
from tallyworks.storage.warehouse import (
    DERIVED_TABLES,
    FACT,
    MUNICIPAL,
    NATIONAL,
    STAGING,
    STATE,
    TableSpec,
    Warehouse,
)

LAYERS = ("staging", "marts")
MARTS = (NATIONAL, STATE, MUNICIPAL)


def rebuild_staging(
    warehouse: Warehouse, raw: DataFrame, offices: Sequence[int] = MAJORITY_OFFICES
) -> DataFrame:
    """Write the staging table from `raw`, and return it."""
    return warehouse.replace(STAGING, stage_votes(raw, offices))


def write_marts(
    warehouse: Warehouse, fact: DataFrame, marts: Collection[TableSpec]
) -> None:
    """Build `marts` concurrently from the stored fact table, inheriting its build timestamp.

    If the municipal mart is included, the others reuse its totals, so `fact` is scanned once.
    """
    spark = warehouse.spark
    with building_tables(spark):
        if MUNICIPAL in marts:
            source_df, row_count_col = aggregate_municipal_totals(fact), "fact_rows"
        else:
            source_df, row_count_col = fact, None
        builders = {
            NATIONAL: partial(national_mart, source_df),
            STATE: partial(state_mart, source_df, row_count_col),
            MUNICIPAL: partial(municipal_mart, fact, source_df),
        }
        run_concurrently(
            spark, lambda mart: warehouse.replace(mart, builders[mart]()), marts
        )


def rebuild_marts(warehouse: Warehouse) -> DataFrame:
    """Rebuild the fact table from staging, then the marts, and return the fact table."""
    fact = warehouse.replace(
        FACT, build_fact(warehouse.read(STAGING), from_slices=True)
    )
    write_marts(warehouse, fact, MARTS)
    return fact


def rebuild(
    warehouse: Warehouse,
    raw: DataFrame,
    layers: Collection[str] = LAYERS,
    offices: Sequence[int] = MAJORITY_OFFICES,
) -> None:
    """Rebuild the staging layer, the marts layer or both, overwriting the existing tables."""
    if unknown := set(layers) - set(LAYERS):
        raise ValueError(f"unknown layers {sorted(unknown)}; choose from {LAYERS}")
    if "staging" in layers:
        rebuild_staging(warehouse, raw, offices)
    if "marts" in layers:
        rebuild_marts(warehouse)
    refresh_catalog(warehouse)


def summarize_warehouse(warehouse: Warehouse) -> DataFrame:
    """Return the row count, vote total and maximum rank of each stored derived table, per round."""

    def summarize_table(table: TableSpec) -> DataFrame:
        df = warehouse.read(table).withColumn("table_name", lit(table.name))
        return df.groupBy("table_name", "turno").agg(
            count("*").alias("row_count"),
            F.sum(table.votes).alias("total_votos"),
            F.max(table.ranking or lit(None).cast("long")).alias("max_ranking"),
        )

    return reduce(
        DataFrame.unionByName,
        map(summarize_table, filter(warehouse.has, DERIVED_TABLES)),
    )


def warehouse_rebuild(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild staging, the fact table and the marts in one run, and summarize what was written."""
    warehouse = warehouse or Warehouse.scratch(spark)
    rebuild(warehouse, repartition_for_write(read_input(spark, data_dir, "raw_votes")))
    return summarize_warehouse(warehouse)

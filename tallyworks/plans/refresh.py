"""Incrementally refresh stored tables after a batch, rebuilding only the affected data.

Affected data is rebuilt from the raw table, where appends are idempotent by batch name. A refresh
can therefore be rerun, or interrupted and restarted, without double-counting votes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from tallyworks.functions.ballots import MAJORITY_OFFICES
from tallyworks.marts.catalog import refresh_catalog
from tallyworks.marts.fact import build_fact, with_updated_at
from tallyworks.marts.results import (
    MUNICIPAL_CONTEST_KEY,
    MUNICIPAL_ROW_KEY,
    municipal_mart,
)
from tallyworks.marts.staging import stage_votes
from tallyworks.operators.joins import join_null_safe, materialize_with_join_hint
from tallyworks.plans.loading import create_warehouse_with_raw_votes
from tallyworks.plans.rebuild import rebuild, write_marts
from tallyworks.sources.tables import read_input
from tallyworks.storage.slices import get_partition_names
from tallyworks.storage.warehouse import (
    FACT,
    MUNICIPAL,
    NATIONAL,
    PARTITION_KEY,
    STAGING,
    STATE,
    Warehouse,
)
from tallyworks.workspace import materialize_as_parquet


def _get_affected_keys(
    batch: DataFrame, keys: Sequence[str], offices: Sequence[int]
) -> DataFrame:
    return materialize_with_join_hint(
        stage_votes(batch, offices).select(*keys).distinct()
    )


def refresh_fact(
    warehouse: Warehouse,
    batch: DataFrame,
    batch_name: str,
    offices: Sequence[int] = MAJORITY_OFFICES,
) -> DataFrame:
    """Append a batch of raw votes, and rebuild the affected fact partitions (round and state).

    Only those partitions of the raw table are read. The staging table is also refreshed if it
    exists. Returns the full fact table, with `refreshed` flagging rows in the rebuilt partitions.
    """
    warehouse.raw.append(batch, batch_name)
    partitions_df = _get_affected_keys(batch, PARTITION_KEY, offices)
    partition_names = get_partition_names(partitions_df)
    pruned_df = stage_votes(warehouse.raw.read(partition_names), offices)
    staged_df = join_null_safe(pruned_df, partitions_df, PARTITION_KEY, "left_semi")
    if warehouse.has(STAGING):
        warehouse.replace_slices(STAGING, staged_df)
        staged_df = warehouse.read(STAGING, partition_names)
    fact_df = warehouse.replace_slices(FACT, build_fact(staged_df, from_slices=True))
    flagged_df = join_null_safe(
        fact_df, partitions_df.withColumn("refreshed", lit(True)), PARTITION_KEY, "left"
    )
    return flagged_df.fillna(False, ["refreshed"])


def _with_actions(rebuilt_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Add an `action` column by comparing each rebuilt mart row to the candidate's existing row."""
    measures = struct(*rebuilt_df.drop(*MUNICIPAL_ROW_KEY, "updated_at").columns)
    old_measures_df = existing_df.select(*MUNICIPAL_ROW_KEY, measures.alias("old"))
    action = (
        when(col("old").isNull(), "inserted")
        .when(col("old") != measures, "updated")
        .otherwise("unchanged")
    )
    comparison_df = join_null_safe(
        rebuilt_df, old_measures_df, MUNICIPAL_ROW_KEY, "left"
    )
    return comparison_df.withColumn("action", action).drop("old")


def refresh_municipal_mart(
    warehouse: Warehouse,
    batch: DataFrame,
    batch_name: str,
    offices: Sequence[int] = MAJORITY_OFFICES,
) -> DataFrame:
    """Append a batch of raw votes, and recompute the affected municipal contests.

    Only partitions containing those contests are read and overwritten. Returns the full mart, with
    `action` marking each row as inserted, updated or unchanged.
    """
    warehouse.raw.append(batch, batch_name)
    contests_df = _get_affected_keys(batch, MUNICIPAL_CONTEST_KEY, offices)

    def join_contests(df: DataFrame, how: str) -> DataFrame:
        return join_null_safe(df, contests_df, MUNICIPAL_CONTEST_KEY, how)

    # Some of a contest's rows may have the wrong state, so look up their partitions in the mart.
    mart_df = warehouse.read(MUNICIPAL)
    partition_names = get_partition_names(
        join_contests(mart_df, "left_semi")
    ) | get_partition_names(stage_votes(batch, offices))
    existing_df = warehouse.read(MUNICIPAL, partition_names)
    staged_df = with_updated_at(
        join_contests(
            stage_votes(warehouse.raw.read(partition_names), offices), "left_semi"
        )
    )
    rebuilt_df = materialize_as_parquet(
        _with_actions(
            municipal_mart(staged_df), join_contests(existing_df, "left_semi")
        ),
        "contests",
    )
    merged_df = join_contests(existing_df, "left_anti").unionByName(
        rebuilt_df.drop("action")
    )
    warehouse.replace_slices(MUNICIPAL, merged_df.hint("rebalance", *PARTITION_KEY))
    return (
        join_contests(mart_df, "left_anti")
        .withColumn("action", lit("unchanged"))
        .unionByName(rebuilt_df)
    )


def apply_batch(
    warehouse: Warehouse,
    batch: DataFrame,
    batch_name: str,
    offices: Sequence[int] = MAJORITY_OFFICES,
) -> None:
    """Append a batch of raw votes, and refresh staging, the fact table and the marts.

    Falls back to a full rebuild if any of the partitioned tables is missing.
    """
    if not all(map(warehouse.has, (STAGING, FACT, MUNICIPAL))):
        warehouse.raw.append(batch, batch_name)
        rebuild(warehouse, warehouse.raw.read(), offices=offices)
        return
    refresh_fact(warehouse, batch, batch_name, offices)
    refresh_municipal_mart(warehouse, batch, batch_name, offices)
    write_marts(warehouse, warehouse.read(FACT), [NATIONAL, STATE])
    refresh_catalog(warehouse)


def fact_slice_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table, then refresh it with the incoming batch."""
    warehouse = create_warehouse_with_raw_votes(spark, data_dir)
    warehouse.replace(
        FACT, build_fact(stage_votes(warehouse.raw.read()), from_slices=True)
    )
    return refresh_fact(
        warehouse, read_input(spark, data_dir, "incoming_votes"), "incoming_votes"
    )


def municipal_results_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the municipal mart, then refresh it with the incoming batch."""
    warehouse = create_warehouse_with_raw_votes(spark, data_dir)
    warehouse.replace(
        MUNICIPAL, municipal_mart(with_updated_at(stage_votes(warehouse.raw.read())))
    )
    batch = read_input(spark, data_dir, "incoming_votes")
    return refresh_municipal_mart(warehouse, batch, "incoming_votes")

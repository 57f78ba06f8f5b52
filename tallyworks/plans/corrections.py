"""Maintain the current tallies by deduplicating repeated loads and upserting corrections."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, when

from tallyworks import schemas
from tallyworks.functions.ballots import MAJORITY_OFFICES, PRESIDENT
from tallyworks.marts.results import (
    MUNICIPAL_CONTEST_KEY,
    get_municipal_winners,
    with_standings,
)
from tallyworks.marts.staging import stage_votes, sum_votes
from tallyworks.marts.tallies import (
    RAW_PARTITION_KEY,
    TALLY_KEY,
    compare_versions,
    get_latest_versions,
    unpack_raw_columns,
    with_normalized_key,
)
from tallyworks.operators.joins import (
    BROADCAST_ROWS,
    join_null_safe,
    materialize_with_join_hint,
)
from tallyworks.session import building_tables
from tallyworks.sources.tables import read_input
from tallyworks.storage.folders import (
    VERSION_COLUMN,
    conform_to_schema,
    create_empty_dataframe,
    write_table,
)
from tallyworks.storage.slices import PublishedTable, get_partition_names
from tallyworks.workspace import materialize, make_unique_path

_RAW_CONTEST_KEY = ["nr_turno", "cd_municipio", "cd_cargo"]
_RAW_ZONE_KEY = ["cd_municipio", "nu_zona"]
_CURRENT_VOTES_SCHEMA = f"{schemas.RAW_VOTES}, action string"


class CurrentVotesTable:
    """A table with one row per tally and the `action` that the last merge applied to it.

    A merge reads and rewrites only the round and state partitions in its batch, and publishes them
    atomically, so an interrupted merge leaves the previous version intact.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._table = PublishedTable(
            spark, folder, _CURRENT_VOTES_SCHEMA, RAW_PARTITION_KEY
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table or the given `partitions` as of the last completed merge, or else no rows."""
        if not self._table.exists():
            return create_empty_dataframe(self.spark, _CURRENT_VOTES_SCHEMA)
        is_latest_version = col(VERSION_COLUMN) == self._table.latest_version()
        action = when(is_latest_version, col("action")).otherwise("kept")
        return conform_to_schema(
            self._table.read(partitions).withColumn("action", action),
            _CURRENT_VOTES_SCHEMA,
        )

    def merge(self, batch: DataFrame) -> DataFrame:
        """Upsert the batch, keeping the latest version of each tally, and return the table."""
        if self._table.exists():
            current_df = self.read(
                get_partition_names(with_normalized_key(batch), *RAW_PARTITION_KEY)
            )
            publish = self._table.replace_slices
        else:
            current_df = self.read()
            publish = self._table.replace
        publish(merge_tallies(current_df, batch))
        return self.read()


def merge_tallies(current_df: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch of raw rows, returning one row per tally with the `action` applied to it.

    If the batch has few enough zones to broadcast, rows in other zones are not shuffled. Merged
    rows are clustered by round and state, ready to be written.
    """

    def upsert_batch(target_df: DataFrame) -> DataFrame:
        return compare_versions(target_df, batch).select(
            *unpack_raw_columns(col("after")), "action"
        )

    zones_df = materialize(batch.select(_RAW_ZONE_KEY).distinct())
    if zones_df.count() > BROADCAST_ROWS:
        return upsert_batch(current_df)
    affected_df, unaffected_df = (
        join_null_safe(current_df, broadcast(zones_df), _RAW_ZONE_KEY, how)
        for how in ("left_semi", "left_anti")
    )
    return upsert_batch(affected_df).unionByName(
        unaffected_df.withColumn("action", lit("kept"))
    )


def find_changed_winners(raw: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the municipal contests whose winner changes when `batch` is merged into `raw`.

    Tallies are deduplicated to their latest version, and winners are compared by candidate number.
    Only contests in the batch can change, so only their rows are shuffled. A single pass computes
    the winners both before and after the merge.
    """
    batch = batch.filter(col("cd_cargo").isin(*MAJORITY_OFFICES)).dropna(
        subset=_RAW_CONTEST_KEY
    )
    contests_df = materialize_with_join_hint(batch.select(_RAW_CONTEST_KEY).distinct())
    snapshot_suffixes = {"before": "antes", "after": "depois"}
    versions_df = (
        compare_versions(raw.join(contests_df, _RAW_CONTEST_KEY, "left_semi"), batch)
        .unpivot(list(TALLY_KEY), list(snapshot_suffixes), "moment", "version")
        .select(*unpack_raw_columns(col("version")), "moment")
    )
    winners_df = get_municipal_winners(
        stage_votes(versions_df, keep=["moment"]), per=["moment"]
    )
    comparison_df = winners_df.groupBy(*MUNICIPAL_CONTEST_KEY).agg(
        *(
            F.max(when(col("moment") == snapshot, col(source_col))).alias(
                f"{prefix}_{suffix}"
            )
            for snapshot, suffix in snapshot_suffixes.items()
            for prefix, source_col in [
                ("numero", "numero_candidato"),
                ("votos", "total_votos_municipio"),
            ]
        )
    )
    return comparison_df.filter(~col("numero_antes").eqNullSafe(col("numero_depois")))


def compute_restated_results(raw: DataFrame, batch: DataFrame) -> DataFrame:
    """Return presidential standings by candidate number after merging `batch` and deduplicating."""
    is_presidential = col("cd_cargo") == PRESIDENT
    tallies_df = compare_versions(
        raw.filter(is_presidential), batch.filter(is_presidential)
    )
    current_df = tallies_df.select(unpack_raw_columns(col("after")))
    group_keys = ("turno", "numero_candidato", "tipo_voto")
    totals_df = sum_votes(stage_votes(current_df), *group_keys, name="total_votos")
    return with_standings(
        totals_df,
        ["turno"],
        "total_votos",
        "percentual",
        "ranking",
        ["numero_candidato"],
    )


def latest_votes(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Deduplicate repeated loads: write and return the latest version of each tally."""
    # Each scan task sorts its rows from skewed sections and buffers all rows of a wide shuffle.
    with building_tables(spark):
        latest_df = get_latest_versions(read_input(spark, data_dir, "raw_votes"))
        return write_table(latest_df, folder or make_unique_path(spark, "latest-votes"))


def vote_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current tallies, upsert the incoming batch, and return the table."""
    table = CurrentVotesTable(spark, make_unique_path(spark, "current-votes"))
    table.merge(read_input(spark, data_dir, "raw_votes"))
    return table.merge(read_input(spark, data_dir, "incoming_votes"))


def winner_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the municipal contests whose winner changes after the incoming corrections."""
    raw = read_input(spark, data_dir, "raw_votes")
    return find_changed_winners(raw, read_input(spark, data_dir, "incoming_votes"))


def corrected_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corrected national result, with duplicates and spelling variants collapsed."""
    raw = read_input(spark, data_dir, "raw_votes")
    return compute_restated_results(raw, read_input(spark, data_dir, "incoming_votes"))

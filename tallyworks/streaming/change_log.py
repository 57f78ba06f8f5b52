"""Keyed tables updated by streaming upserts, where each micro-batch writes only changed rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tallyworks.operators.ranking import top_n_per_group
from tallyworks.storage.folders import VERSION_COLUMN, VersionedTable

SNAPSHOT_INTERVAL = 50


def commit_batch(table: VersionedTable, rows: DataFrame, batch_id: int) -> None:
    """Write a micro-batch exactly once, even if it is replayed after a restart."""
    if table.has(batch_id):
        # Stateful operators commit their state only when their output is consumed.
        rows.write.format("noop").mode("append").save()
    else:
        table.write(rows, batch_id)


class ChangeLog:
    """An upsert sink that writes one folder of changes per batch and merges them by key on read.

    Periodic snapshots of the merged table limit the number of batches that readers have to scan.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, keys: Sequence[str]
    ):
        self._changes = VersionedTable(spark, f"{folder}/changes", schema)
        self._snapshots = VersionedTable(spark, f"{folder}/snapshots", schema)
        self._keys = keys

    def write(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch of `changes`, which must have at most one row per key."""
        commit_batch(self._changes, changes, batch_id)
        if (batch_id + 1) % SNAPSHOT_INTERVAL == 0:
            self._snapshots.write(self.read(), batch_id)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        latest_snapshot = self._snapshots.versions()[-1:]
        rows = self._snapshots.read(latest_snapshot).union(
            self._changes.read(self._changes.versions(*latest_snapshot))
        )
        return top_n_per_group(
            rows, self._keys, [desc(VERSION_COLUMN)], 1, "_age"
        ).drop(VERSION_COLUMN, "_age")

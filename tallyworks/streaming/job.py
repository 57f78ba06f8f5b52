"""Base classes for checkpointed streaming jobs and streaming readers for the input tables."""

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyworks.session import session_settings, shuffle_width
from tallyworks.sources.tables import INPUT_SCHEMAS, get_input_path, read_input
from tallyworks.storage.folders import get_storage_usage
from tallyworks.streaming.change_log import ChangeLog
from tallyworks.workspace import make_unique_path

BATCH_BYTES = 256 * 2**30
_FILES_PER_REPLAYED_BATCH = 4
_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_STORE_CONF = {
    f"{_STATE_STORE_CONF_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_CONF_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in `folder`, using an input table's schema.

    Each micro-batch is limited to `files_per_batch` files if set, or to `BATCH_BYTES` otherwise.
    """
    rate_limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    reader = spark.readStream.schema(INPUT_SCHEMAS[table])
    return reader.options(**rate_limit or {"maxBytesPerTrigger": BATCH_BYTES}).parquet(
        folder
    )


def replay_table(
    spark: SparkSession, data_dir: str, table: str, batches: int = 3
) -> DataFrame:
    """Replay an input table as a stream of about `batches` micro-batches, e.g. for a backfill.

    Large tables use more micro-batches, of `BATCH_BYTES` each. The file source reads whole files,
    so a table with too few files is first copied and split into smaller ones.
    """
    folder = get_input_path(data_dir, table)
    file_count, total_bytes = get_storage_usage(spark, folder)
    if file_count < max(batches, 2):
        source_df = read_input(spark, data_dir, table)
        folder = make_unique_path(spark, "replay")
        rows_per_file = math.ceil(
            source_df.count() / (batches * _FILES_PER_REPLAYED_BATCH)
        )
        source_df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
        file_count, total_bytes = get_storage_usage(spark, folder)
    is_small = total_bytes <= batches * BATCH_BYTES
    return read_parquet_stream(
        spark, folder, table, math.ceil(file_count / batches) if is_small else None
    )


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and output in one folder.

    When restarted on the same folder, it resumes from the checkpoint with exactly-once semantics.
    """

    # Whether the job's state grows with the data and must be stored on disk instead of the heap.
    has_large_state = False

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create a job with no prior state, at a unique path in the cluster's shared folder."""
        return cls(spark, make_unique_path(spark, "stream"))

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output published so far."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every `interval` (e.g. "1 minute") or with `availableNow`."""
        writer = self.writer(stream).option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with session_settings(self.spark, self._settings()):
            return writer.trigger(**trigger).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input, stop, and return the published result."""
        self.start(stream).awaitTermination()
        return self.result()

    def _settings(self) -> dict[str, str]:
        """Return the query's startup settings, preserving any configured state store provider."""
        settings = {
            "spark.sql.shuffle.partitions": str(shuffle_width(self.spark)),
            # Spark rejects chained stateful operators because a watermark could drop late rows.
            # These jobs set no watermark, so the check is safe to disable.
            "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
        }
        if self.has_large_state and not self.spark.conf.get(
            f"{_STATE_STORE_CONF_PREFIX}.providerClass", None
        ):
            settings |= _ROCKSDB_STATE_STORE_CONF
        return settings


class AppendJob(StreamJob):
    """A streaming job that appends each row to a Parquet table exactly once."""

    schema: str

    @abstractmethod
    def rows(self, stream: DataFrame) -> DataFrame:
        """Return the rows to append."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        sink = self.rows(stream).writeStream.format("parquet")
        return sink.option("path", f"{self.folder}/table")

    def result(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.folder}/table")


class UpsertJob(StreamJob):
    """A streaming aggregation whose changed rows are upserted into a table after each batch."""

    schema: str
    keys: Sequence[str]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._table = ChangeLog(spark, f"{folder}/table", self.schema, self.keys)

    @abstractmethod
    def rows(self, stream: DataFrame) -> DataFrame:
        """Aggregate the stream to one row per key."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            self.rows(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._table.write)
        )

    def result(self) -> DataFrame:
        return self._table.read()

"""Streaming ingestion jobs that load files, stage votes and deduplicate tallies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import DataStreamWriter

from tallyworks import schemas
from tallyworks.marts.staging import stage_votes
from tallyworks.marts.tallies import with_normalized_key
from tallyworks.plans.loading import load_files
from tallyworks.sources.csv_sources import TableSource
from tallyworks.storage.warehouse import Warehouse
from tallyworks.streaming.combine import pre_aggregate_batches
from tallyworks.streaming.job import AppendJob, StreamJob, replay_table


class FileLoadStream(StreamJob):
    """Loads arriving CSV files into the raw table of the warehouse whose root is `folder`.

    Each batch is a load like any other, so the ledger keeps a replayed one from counting twice.
    """

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._load)

    def result(self) -> DataFrame:
        return Warehouse(self.spark, self.folder).raw.read()

    def _load(self, files_df: DataFrame, batch_id: int) -> None:
        load_files(
            Warehouse(files_df.sparkSession, self.folder).raw, TableSource(files_df)
        )


class StagingStream(AppendJob):
    """Cleans and classifies incoming raw rows, and appends them to a staging table."""

    schema = schemas.STAGING

    def rows(self, stream: DataFrame) -> DataFrame:
        return stage_votes(stream)


class DeduplicatedTallyStream(AppendJob):
    """Deduplicates by tally key and vote count, dropping redeliveries but keeping corrections."""

    schema = f"{schemas.TALLY_KEY}, qt_votos int"
    has_large_state = True

    def rows(self, stream: DataFrame) -> DataFrame:
        tallies_df = with_normalized_key(stream.filter(col("qt_votos") > 0))
        tallies_df = tallies_df.select(schemas.get_column_names(self.schema))
        return pre_aggregate_batches(tallies_df).dropDuplicates()


def stream_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored files as a stream, and return row and vote counts per file and office."""
    raw_df = FileLoadStream.scratch(spark).catch_up(
        replay_table(spark, data_dir, "vote_files")
    )
    return raw_df.groupBy("file_path", "cd_cargo").agg(
        count("*").alias("rows_loaded"), F.sum("qt_votos").alias("total_votos")
    )


def stream_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw votes as a stream, and return the stored staging table."""
    return StagingStream.scratch(spark).catch_up(
        replay_table(spark, data_dir, "raw_votes")
    )


def stream_vote_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw votes as a stream, and return all emitted rows."""
    return DeduplicatedTallyStream.scratch(spark).catch_up(
        replay_table(spark, data_dir, "raw_votes")
    )

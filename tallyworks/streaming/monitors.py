"""Streaming jobs that monitor load volume, data quality and task status."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, struct, window

from tallyworks.functions.arithmetic import sum_where
from tallyworks.functions.ballots import normalize_state_code
from tallyworks.monitoring.runs import RUN_KEY, normalized_status
from tallyworks.storage.audit_log import FAILED
from tallyworks.streaming.job import UpsertJob, replay_table

WINDOW_DURATION = "15 minutes"
BAD_ROW_ALERT_PERCENT = 1


def _is_bad_row() -> Column:
    return (
        isnull("sg_uf")
        | isnull("nm_municipio")
        | isnull("cd_cargo")
        | isnull("qt_votos")
        | (col("qt_votos") <= 0)
    )


class LoadWindowStream(UpsertJob):
    """Counts raw rows, bad rows and votes per state and 15-minute load-time window."""

    schema = """
        window_start timestamp_ntz, uf string,
        row_count bigint, bad_rows bigint, total_votos bigint, alert boolean
    """
    keys = ("window_start", "uf")

    def rows(self, stream: DataFrame) -> DataFrame:
        window_metrics_df = (
            stream.dropna(subset="created_at")
            .groupBy(
                window("created_at", WINDOW_DURATION),
                normalize_state_code("sg_uf").alias("uf"),
            )
            .agg(
                count("*").alias("row_count"),
                count_if(_is_bad_row()).alias("bad_rows"),
                sum_where(~_is_bad_row(), "qt_votos").alias("total_votos"),
            )
        )
        should_alert = col("bad_rows") * 100 > col("row_count") * BAD_ROW_ALERT_PERCENT
        return window_metrics_df.withColumns(
            {"window_start": col("window.start"), "alert": should_alert}
        )


class TaskStatusStream(UpsertJob):
    """Tracks the latest attempt of each task in each run, even if events arrive out of order."""

    schema = """
        dag_id string, execution_date timestamp_ntz, task_id string,
        last_id bigint, status string, records_processed int, events bigint, failures bigint
    """
    keys = (*RUN_KEY, "task_id")
    has_large_state = True

    def rows(self, stream: DataFrame) -> DataFrame:
        event = struct(
            "start_time",
            "end_time",
            col("id").alias("last_id"),
            normalized_status().alias("status"),
            "records_processed",
        )
        tasks_df = (
            stream.dropna(subset=self.keys)
            .groupBy(*self.keys)
            .agg(
                F.max(event).alias("current"),
                count("*").alias("events"),
                count_if(normalized_status() == FAILED).alias("failures"),
            )
        )
        return tasks_df.select("*", "current.*")


def stream_load_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw votes and return volume and bad row counts per state and 15-minute window."""
    return LoadWindowStream.scratch(spark).catch_up(
        replay_table(spark, data_dir, "raw_votes")
    )


def stream_task_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the audit log and return the current status of each task in each run."""
    return TaskStatusStream.scratch(spark).catch_up(
        replay_table(spark, data_dir, "run_log")
    )

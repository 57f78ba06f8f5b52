"""Audit logging for incoming batches of raw votes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    format_string,
    isnull,
    lit,
    raise_error,
    when,
)

from tallyworks.functions.ballots import normalize_state_code
from tallyworks.functions.times import utc_now, timestamp_ntz_literal
from tallyworks.sources.tables import read_input
from tallyworks.storage.audit_log import FAILED, SUCCESS, AuditLog
from tallyworks.storage.warehouse import Warehouse
from tallyworks.workspace import materialize

BATCH_WORKFLOW_PREFIX = "lote_"
UNKNOWN_STATE = "??"


def log_batch(log: AuditLog, batch: DataFrame) -> DataFrame:
    """Append one load entry per state in `batch`, and return the new entries.

    A state is marked as failed if any of its rows has a null vote count.
    """
    start_time = timestamp_ntz_literal(utc_now())
    state = coalesce(normalize_state_code("sg_uf"), lit(UNKNOWN_STATE))
    state_stats = materialize(
        batch.groupBy(state.alias("state")).agg(
            F.count("qt_votos").alias("records_processed"),
            bool_or(isnull("qt_votos")).alias("incomplete"),
        )
    )
    entries = state_stats.select(
        concat(lit(BATCH_WORKFLOW_PREFIX), "state").alias("dag_id"),
        lit("load").alias("task_id"),
        start_time.alias("execution_date"),
        when(col("incomplete"), FAILED).otherwise(SUCCESS).alias("status"),
        "records_processed",
        start_time.alias("start_time"),
        timestamp_ntz_literal(utc_now()).alias("end_time"),
        when(col("incomplete"), "missing votes").alias("error_message"),
    )
    return log.append(entries)


def with_int_counts(entries: DataFrame) -> DataFrame:
    """Cast `records_processed` to int, raising on overflow instead of returning null."""
    count = col("records_processed")
    message = format_string(
        "log entry %d counts %d records, too many for an int", "id", count
    )
    checked_count = when(count >= 2**31, raise_error(message)).otherwise(
        count.try_cast("int")
    )
    return entries.withColumn("records_processed", checked_count)


def audit_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the incoming batch in a stored copy of the audit log, one entry per state.

    The log stores counts as bigints. New entries are returned with the input log's schema, so
    evaluating one whose count overflows an int raises an error with the entry's ID.
    """
    log = Warehouse.scratch(spark).log
    log.import_history(read_input(spark, data_dir, "run_log"))
    return with_int_counts(
        log_batch(log, read_input(spark, data_dir, "incoming_votes"))
    )

"""Append-only audit log of the task attempts in each run."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from tallyworks import schemas
from tallyworks.functions.times import timestamp_ntz_literal
from tallyworks.operators.ranking import ascending, with_global_row_number
from tallyworks.storage.folders import (
    TableFiles,
    conform_to_schema,
    create_empty_dataframe,
    exists,
    get_storage_usage,
)

# The tasks of a run in execution order, and the possible statuses of an attempt.
TASKS = ("download", "load", "staging", "marts", "checks")
RUNNING = "running"
SUCCESS = "success"
FAILED = "failed"

# Widen to bigint, since a task's row count can overflow an int.
LOG_SCHEMA = schemas.RUN_LOG.replace(
    "records_processed int", "records_processed bigint"
)


@dataclass(frozen=True)
class Attempt:
    """A single task attempt. A run is identified by `dag_id` and `execution_date`."""

    dag_id: str
    execution_date: datetime
    task_id: str
    start_time: datetime
    end_time: datetime | None
    status: str
    records_processed: int | None = None
    error_message: str | None = None


class AuditLog:
    """A log of immutable entries with increasing ids. It assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        # Cache the last id this instance recorded and the log's size just after that write.
        self._own_id, self._own_size = 0, None

    def read(self) -> DataFrame:
        """Read all log entries."""
        if not exists(self.spark, self.folder):
            return create_empty_dataframe(self.spark, LOG_SCHEMA)
        return self.spark.read.schema(LOG_SCHEMA).parquet(self.folder)

    def files(self) -> TableFiles:
        """Return the log's storage location, creating an empty log if none exists."""
        if not exists(self.spark, self.folder):
            self._add(self.read())
        return TableFiles(self.folder, [self.folder], LOG_SCHEMA)

    def last_id(self) -> int:
        """Return the highest id, or 0 if empty. The cached id is used unless the log has grown."""
        if self._own_size and self._own_size == get_storage_usage(
            self.spark, self.folder
        ):
            return self._own_id
        last_entry = self.read().select("id").orderBy(desc("id")).first()
        return last_entry["id"] if last_entry else 0

    def import_history(self, entries: DataFrame) -> None:
        """Initialize the log with historical entries, preserving their ids."""
        conform_to_schema(entries, LOG_SCHEMA).write.parquet(self.folder)

    def append(self, entries: DataFrame) -> DataFrame:
        """Append `entries` with the next ids, in DAG and task order, and return the stored rows."""
        last_id = self.last_id()
        numbered = with_global_row_number(entries, ascending("dag_id", "task_id"), "id")
        self._add(numbered.withColumn("id", col("id") + last_id))
        return self.read().filter(col("id") > last_id)

    def record(self, attempt: Attempt) -> int:
        """Append one attempt and return its id."""
        entry_id = self.last_id() + 1
        values = {
            name: (
                timestamp_ntz_literal(value)
                if isinstance(value, datetime)
                else lit(value)
            )
            for name, value in vars(attempt).items()
        }
        self._add(
            self.spark.range(entry_id, entry_id + 1, numPartitions=1).withColumns(
                values
            )
        )
        self._own_id, self._own_size = entry_id, get_storage_usage(
            self.spark, self.folder
        )
        return entry_id

    def _add(self, entries: DataFrame) -> None:
        conform_to_schema(entries, LOG_SCHEMA).write.mode("append").parquet(self.folder)

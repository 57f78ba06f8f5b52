"""The weekly job: land the archives, load the files, rebuild the warehouse and check it."""

import logging
import time
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial
from itertools import dropwhile

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import bool_or, col, max_by

from tallyworks.functions.ballots import MAJORITY_OFFICES
from tallyworks.functions.times import utc_now, timestamp_ntz_literal
from tallyworks.marts.catalog import refresh_catalog
from tallyworks.monitoring.runs import normalized_status
from tallyworks.plans.loading import get_file_store, load_files
from tallyworks.plans.rebuild import rebuild_marts, rebuild_staging
from tallyworks.quality.checks import check_warehouse
from tallyworks.sources.archives import land_archives
from tallyworks.sources.csv_sources import ManifestSource
from tallyworks.sources.tables import read_input
from tallyworks.storage.audit_log import FAILED, RUNNING, SUCCESS, TASKS, Attempt
from tallyworks.storage.warehouse import NATIONAL, Warehouse

logger = logging.getLogger(__name__)

ABANDONED_MESSAGE = "the run stopped during this attempt"


@dataclass
class WeeklyRun:
    """One run of the weekly job, identified in the audit log by `workflow` and `planned_at`.

    The log also tracks progress: a rerun with the same identifiers skips the tasks that succeeded.
    Every task is idempotent and returns the number of items it processed.
    """

    warehouse: Warehouse
    archives: DataFrame
    planned_at: datetime = field(default_factory=utc_now)
    workflow: str = "weekly_results"
    offices: Sequence[int] = MAJORITY_OFFICES
    retries: int = 1
    retry_delay_seconds: float = 0

    def download(self) -> int:
        """Land the downloaded archives, and return the file count."""
        return land_archives(
            self.archives, get_file_store(self.warehouse)
        ).files.count()

    def load(self) -> int:
        """Load new and changed files into the raw table, and return the number of rows loaded."""
        return load_files(
            self.warehouse.raw, ManifestSource(get_file_store(self.warehouse))
        )

    def staging(self) -> int:
        """Rebuild the staging table, and return its row count."""
        return rebuild_staging(
            self.warehouse, self.warehouse.raw.read(), self.offices
        ).count()

    def marts(self) -> int:
        """Rebuild the fact table and the marts, and return the fact table's row count."""
        return rebuild_marts(self.warehouse).count()

    def checks(self) -> int:
        """Run and store quality checks, and return their count. Bad data does not fail the task."""
        return check_warehouse(self.warehouse).results.count()

    def run(self) -> None:
        """Run the unfinished tasks in order, aborting if one exhausts its retries."""
        latest_entries = self._latest_entries()
        self._close_open_attempts(latest_entries)
        completed_tasks = {
            entry["task_id"] for entry in latest_entries if entry["succeeded"]
        }
        try:
            for task in dropwhile(lambda task: task in completed_tasks, TASKS):
                logger.info(
                    "starting %s of the run planned at %s", task, self.planned_at
                )
                self._run_with_retries(task)
        finally:
            refresh_catalog(self.warehouse)

    def _latest_entries(self) -> list[Row]:
        """Return this run's latest log entry per task, and whether any attempt `succeeded`."""
        entries_df = self.warehouse.log.read().filter(
            (col("dag_id") == self.workflow)
            & (col("execution_date") == timestamp_ntz_literal(self.planned_at))
            & col("task_id").isin(*TASKS)
        )
        return (
            entries_df.groupBy("task_id")
            .agg(
                max_by(normalized_status(), "id").alias("status"),
                max_by("start_time", "id").alias("start_time"),
                bool_or(normalized_status() == SUCCESS).alias("succeeded"),
            )
            .collect()
        )

    def _close_open_attempts(self, latest_entries: list[Row]) -> None:
        """Mark attempts as failed if their process died before logging a final status."""
        for task, status, start_time, _ in latest_entries:
            if status == RUNNING:
                make_attempt = partial(
                    Attempt, self.workflow, self.planned_at, task, start_time, utc_now()
                )
                self.warehouse.log.record(
                    make_attempt(FAILED, error_message=ABANDONED_MESSAGE)
                )

    def _run_with_retries(self, task: str) -> None:
        for _ in range(self.retries):
            try:
                self._attempt(task)
                return
            except Exception:
                logger.exception("task %s failed and will be tried again", task)
                time.sleep(self.retry_delay_seconds)
        self._attempt(task)

    def _attempt(self, task: str) -> None:
        make_attempt = partial(Attempt, self.workflow, self.planned_at, task, utc_now())
        self.warehouse.log.record(make_attempt(None, RUNNING))
        try:
            record_count = getattr(self, task)()
        except Exception as error:
            message = f"{type(error).__name__}: {error}"
            self.warehouse.log.record(
                make_attempt(utc_now(), FAILED, error_message=message)
            )
            raise
        self.warehouse.log.record(
            make_attempt(utc_now(), SUCCESS, records_processed=record_count)
        )


def weekly_run(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run the full weekly job on the downloaded archives, and return the national mart."""
    warehouse = warehouse or Warehouse.scratch(spark)
    WeeklyRun(warehouse, read_input(spark, data_dir, "vote_archives")).run()
    return warehouse.read(NATIONAL)

"""Recovery drill to verify that an interrupted weekly run resumes on a cluster's own storage.

The drill uses a scratch warehouse. Its tables should match those of an uninterrupted run.
"""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.loading import get_file_store, load_in_batches
from tallyworks.plans.weekly import WeeklyRun
from tallyworks.sources.csv_sources import ManifestSource
from tallyworks.sources.tables import read_input
from tallyworks.storage.warehouse import STATE, Warehouse


class SimulatedCrash(BaseException):
    """Aborts a run as if its process were killed, leaving the attempt open in the audit log."""


class _InterruptedLoadRun(WeeklyRun):
    def load(self) -> int:
        source = ManifestSource(get_file_store(self.warehouse))
        next(load_in_batches(self.warehouse.raw, source, min_batches=2), None)
        raise SimulatedCrash("stopped for a drill, with half of the files loaded")


def simulate_restart(archives: DataFrame) -> Warehouse:
    """Interrupt a weekly run halfway through its load, restart it, and return its warehouse."""
    spark = archives.sparkSession
    interrupted_run = _InterruptedLoadRun(Warehouse.scratch(spark), archives)
    with suppress(SimulatedCrash):
        interrupted_run.run()
    # The restart inherits only the warehouse path and scheduled time from the interrupted run.
    warehouse = Warehouse(spark, interrupted_run.warehouse.root)
    WeeklyRun(warehouse, archives, interrupted_run.planned_at).run()
    return warehouse


def weekly_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume a weekly run that was interrupted during the load, and return its state mart."""
    return simulate_restart(read_input(spark, data_dir, "vote_archives")).read(STATE)

"""Run the warehouse's jobs from the command line, or through `spark-submit`."""

import argparse
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyworks.functions.ballots import MAJORITY_OFFICES
from tallyworks.functions.times import utc_now
from tallyworks.marts.catalog import refresh_catalog, publish_catalog
from tallyworks.marts.views import register_views
from tallyworks.plans.loading import build_ledger_report, get_file_store, load_files
from tallyworks.plans.rebuild import LAYERS, rebuild, summarize_warehouse
from tallyworks.plans.refresh import apply_batch
from tallyworks.plans.upkeep import compact_raw_table
from tallyworks.plans.weekly import WeeklyRun
from tallyworks.quality.checks import check_warehouse
from tallyworks.quality.consistency import reconcile_warehouse
from tallyworks.session import build_session, local_session
from tallyworks.sources.archives import list_archives
from tallyworks.sources.csv_sources import StoreSource
from tallyworks.storage.warehouse import CHECKS, Warehouse

# Exit code for a command that completed but failed data quality checks.
EXIT_BAD_DATA = 3


def _output_result(result: DataFrame, options: argparse.Namespace) -> int:
    if options.out:
        result.write.parquet(options.out)
    else:
        result.show(options.rows, truncate=False)
    return 0


def _report_check_results(results: DataFrame, passed_col: str) -> int:
    failures = results.filter(~col(passed_col))
    if failures.isEmpty():
        return 0
    failures.show(100, truncate=False)
    return EXIT_BAD_DATA


def _run_weekly(spark: SparkSession, options: argparse.Namespace) -> int:
    """Land archives, load them, rebuild all tables and check them."""
    warehouse = Warehouse(spark, options.warehouse)
    WeeklyRun(
        warehouse,
        list_archives(spark, options.archives),
        options.planned_at,
        offices=options.offices,
        retry_delay_seconds=options.retry_delay,
    ).run()
    return _report_check_results(warehouse.report(CHECKS), "passed")


def _load(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load the new and changed CSV files in the warehouse's store/landing folder."""
    warehouse = Warehouse(spark, options.warehouse)
    print(
        f"{load_files(warehouse.raw, StoreSource(get_file_store(warehouse)))} rows loaded"
    )
    refresh_catalog(warehouse)
    return 0


def _run_compact(spark: SparkSession, options: argparse.Namespace) -> int:
    """Rewrite the raw table into few files per round and state."""
    return _output_result(
        compact_raw_table(Warehouse(spark, options.warehouse)), options
    )


def _ledger(spark: SparkSession, options: argparse.Namespace) -> int:
    """Explain every loaded file: its archive, its format, and the records kept and dropped."""
    return _output_result(
        build_ledger_report(Warehouse(spark, options.warehouse).raw), options
    )


def _run_rebuild(spark: SparkSession, options: argparse.Namespace) -> int:
    """Rebuild staging, the marts or both."""
    warehouse = Warehouse(spark, options.warehouse)
    rebuild(warehouse, warehouse.raw.read(), options.layers, options.offices)
    summarize_warehouse(warehouse).orderBy("table_name", "turno").show(100)
    return 0


def _run_append(spark: SparkSession, options: argparse.Namespace) -> int:
    """Append a Parquet batch of raw votes, and refresh what it touches."""
    batch = spark.read.parquet(options.batch)
    apply_batch(
        Warehouse(spark, options.warehouse), batch, options.name, options.offices
    )
    return 0


def _run_check(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run the quality checks, and reconcile all tables with the fact table."""
    warehouse = Warehouse(spark, options.warehouse)
    checks_exit_code = _report_check_results(
        check_warehouse(warehouse).results, "passed"
    )
    return (
        _report_check_results(reconcile_warehouse(warehouse, options.offices), "agrees")
        or checks_exit_code
    )


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run a SQL query on the warehouse's tables, by their bare or their schema names."""
    warehouse = Warehouse(spark, options.warehouse)
    publish_catalog(warehouse)
    register_views(warehouse)
    return _output_result(spark.sql(options.query), options)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run any job on a folder of input tables."""
    job = pkgutil.resolve_name(f"{__package__}.{options.name}")
    return _output_result(job(spark, options.data), options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("tallyworks", description=__doc__)
    parser.add_argument(
        "--local", action="store_true", help="run on this machine alone"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if handler is not _run_job:
            subparser.add_argument(
                "--warehouse", required=True, help="the warehouse's root folder"
            )
        if handler in (_run_weekly, _run_rebuild, _run_append, _run_check):
            subparser.add_argument(
                "--offices", type=int, nargs="+", default=MAJORITY_OFFICES
            )
        if handler in (_run_sql, _run_job, _run_compact, _ledger):
            subparser.add_argument("--out", help="write the result to this new folder")
            subparser.add_argument(
                "--rows", type=int, default=50, help="rows to show otherwise"
            )
        return subparser

    weekly_parser = add_command("weekly", _run_weekly)
    weekly_parser.add_argument(
        "--archives", required=True, help="the folder of downloaded ZIP files"
    )
    weekly_parser.add_argument(
        "--planned-at",
        type=datetime.fromisoformat,
        default=utc_now(),
        help="identifies the run; give the same time again to resume it",
    )
    weekly_parser.add_argument(
        "--retry-delay", type=float, default=300, help="seconds before a retry"
    )
    add_command("load", _load)
    add_command("ledger", _ledger)
    add_command("compact", _run_compact)
    rebuild_parser = add_command("rebuild", _run_rebuild)
    rebuild_parser.add_argument("--layers", nargs="+", choices=LAYERS, default=LAYERS)
    append_parser = add_command("append", _run_append)
    append_parser.add_argument(
        "--batch", required=True, help="a Parquet file or folder"
    )
    append_parser.add_argument(
        "--name", required=True, help="a batch of this name is taken only once"
    )
    add_command("check", _run_check)
    add_command("sql", _run_sql).add_argument("query")
    job_parser = add_command("job", _run_job)
    job_parser.add_argument("name", help="for example analytics.races.contest_outcomes")
    job_parser.add_argument("--data", required=True, help="the folder of input tables")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = spark or (local_session() if options.local else build_session())
    return options.run(spark, options)

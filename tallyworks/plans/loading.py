"""Load the raw table from landed CSV files and incoming batches."""

import logging
import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, asc, col, count, desc, when

from tallyworks.functions.arithmetic import sum_or_zero
from tallyworks.operators.joins import join_null_safe
from tallyworks.operators.ranking import with_global_row_number
from tallyworks.schemas import REJECTION_REASONS
from tallyworks.sources.archives import land_archives
from tallyworks.sources.csv_files import (
    HEADER_ALIASES,
    filter_landed_csv_files,
    parse_blocks,
    source_position,
    with_load_time,
)
from tallyworks.sources.csv_sources import (
    CsvSource,
    FileList,
    ManifestSource,
    TableSource,
)
from tallyworks.sources.file_store import FileStore
from tallyworks.sources.tables import read_input
from tallyworks.storage.raw_table import RawTable
from tallyworks.storage.warehouse import Warehouse
from tallyworks.workspace import materialize

logger = logging.getLogger(__name__)

# Approximate CSV bytes per commit. This bounds how much a restarted load has to reread.
COMMIT_BYTES = 2 * 2**40


def get_file_store(warehouse: Warehouse) -> FileStore:
    """Return the store for the warehouse's landed files."""
    return FileStore(warehouse.spark, warehouse.path("store"))


def _find_changed_files(raw: RawTable, source: CsvSource) -> FileList:
    changed_df = source.candidates().join(
        raw.sources(), ["file_path", "fingerprint"], "left_anti"
    )
    return FileList.measure(materialize(changed_df))


def _split_into_batches(pending: FileList, batches: int) -> Iterator[FileList]:
    """Assign files round-robin in size order, so batches are balanced and non-empty."""
    if batches == 1:
        yield pending
        return
    ranked_df = with_global_row_number(
        pending.files, [desc("size_bytes"), asc("file_path")], "place"
    )
    for batch_index in range(batches):
        yield FileList.measure(
            ranked_df.filter((col("place") - 1) % batches == batch_index).drop("place")
        )


def load_in_batches(
    raw: RawTable, source: CsvSource, min_batches: int = 1
) -> Iterator[int]:
    """Load new and changed files, yielding the number of rows loaded after each commit.

    A changed file's rows replace its previous rows; rows from other files are unaffected. If the
    load is interrupted, the next one resumes with the uncommitted files.
    """
    pending = _find_changed_files(raw, source)
    if pending.count == 0:
        return
    num_batches = max(min_batches, math.ceil(pending.total_bytes / COMMIT_BYTES))
    for batch in _split_into_batches(pending, min(num_batches, pending.count)):
        rows_loaded = raw.load(
            batch.files, with_load_time(parse_blocks(source.blocks(batch)))
        )
        logger.info(
            "kept %d rows of %d files; the ledger has each file's count",
            rows_loaded,
            batch.count,
        )
        yield rows_loaded


def load_files(raw: RawTable, source: CsvSource) -> int:
    """Load new and changed files into the raw table, and return the number of rows loaded."""
    return sum(load_in_batches(raw, source))


def build_ledger_report(raw: RawTable) -> DataFrame:
    """Report each loaded file's origin, format, and kept and rejected counts from the ledger."""
    missing_columns = (
        when(source_position(column).isNull(), column) for column in HEADER_ALIASES
    )
    rows_kept = col("rows_kept")
    return (
        raw.sources()
        .dropna(subset="fingerprint")
        .select(
            *("file_path", "archive_id", "encoding", "separator", "header"),
            array_compact(array(*missing_columns)).alias("missing_columns"),
            sum(map(col, REJECTION_REASONS), rows_kept).alias("records"),
            *REJECTION_REASONS,
            rows_kept.alias("kept"),
        )
    )


def _summarize_files(raw: RawTable, suffix: str) -> DataFrame:
    counts_df = (
        raw.read()
        .groupBy("file_path")
        .agg(
            count("*").alias(f"rows_{suffix}"),
            sum_or_zero("qt_votos").alias(f"votes_{suffix}"),
        )
    )
    files_df = raw.sources().select("file_path", col("version").alias(f"load_{suffix}"))
    return files_df.join(counts_df, "file_path", "left")


def apply_archives(warehouse: Warehouse, archives: DataFrame) -> DataFrame:
    """Land new archives, reload the files that they change, and report on every loaded file."""
    store = get_file_store(warehouse)
    before_df = _summarize_files(warehouse.raw, "before")
    land_archives(archives, store)
    load_files(warehouse.raw, ManifestSource(store))
    action = (
        when(col("load_before").isNull(), "added")
        .when(col("load_before") != col("load_after"), "replaced")
        .otherwise("unchanged")
    )
    metric_cols = ["rows_before", "rows_after", "votes_before", "votes_after"]
    comparison_df = _summarize_files(warehouse.raw, "after").join(
        before_df, "file_path", "left"
    )
    return comparison_df.select(
        "file_path", action.alias("action"), *metric_cols
    ).fillna(0, metric_cols)


def append_batch(raw: RawTable, batch: DataFrame, name: str) -> DataFrame:
    """Append a batch, and compare the table before and after by round and load date."""
    group_keys = ["nr_turno", col("created_at").cast("date").alias("load_date")]
    before_df = raw.read().groupBy(group_keys).agg(count("*").alias("rows_before"))
    raw.append(batch, name)
    after_df = (
        raw.read()
        .groupBy(group_keys)
        .agg(count("*").alias("rows_after"), F.sum("qt_votos").alias("votes_after"))
    )
    comparison_df = join_null_safe(
        after_df, before_df, ["nr_turno", "load_date"], "left"
    )
    return comparison_df.fillna(0, ["rows_before"]).select(
        "nr_turno", "load_date", "rows_before", "rows_after", "votes_after"
    )


def create_warehouse_with_raw_votes(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse seeded with the raw votes in `data_dir`."""
    warehouse = Warehouse.scratch(spark)
    warehouse.raw.append(read_input(spark, data_dir, "raw_votes"), "raw_votes")
    return warehouse


def raw_vote_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load landed CSV files of varying formats into the raw table, and return it."""
    warehouse = warehouse or Warehouse.scratch(spark)
    load_files(warehouse.raw, TableSource(read_input(spark, data_dir, "vote_files")))
    return warehouse.raw.read()


def load_ledger(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Land and load the downloaded archives, and return the per-file ledger report."""
    warehouse = warehouse or Warehouse.scratch(spark)
    store = get_file_store(warehouse)
    land_archives(read_input(spark, data_dir, "vote_archives"), store)
    load_files(warehouse.raw, ManifestSource(store))
    return build_ledger_report(warehouse.raw)


def reload_changed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored files, then apply newer archives without duplicating republished votes."""
    warehouse = Warehouse.scratch(spark)
    store = get_file_store(warehouse)
    store.put(filter_landed_csv_files(read_input(spark, data_dir, "vote_files")))
    load_files(warehouse.raw, ManifestSource(store))
    return apply_archives(warehouse, read_input(spark, data_dir, "vote_archives"))


def raw_batch_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the incoming batch to the stored raw table, and report how the table grew."""
    raw = create_warehouse_with_raw_votes(spark, data_dir).raw
    return append_batch(
        raw, read_input(spark, data_dir, "incoming_votes"), "incoming_votes"
    )

"""Warehouse maintenance: SQL catalog publishing and raw table compaction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct

from tallyworks.functions.ballots import normalize_state_code
from tallyworks.marts.catalog import (
    PUBLISH_LOCK,
    build_data_dictionary,
    refresh_catalog,
    publish_catalog,
)
from tallyworks.operators.joins import join_null_safe
from tallyworks.plans.loading import create_warehouse_with_raw_votes
from tallyworks.plans.rebuild import rebuild
from tallyworks.sources.tables import read_input
from tallyworks.storage.raw_table import FILE_ROWS, unsorted_layout
from tallyworks.storage.warehouse import Warehouse

_PARTITION_KEY = ["nr_turno", "uf"]


def compact_raw_table(warehouse: Warehouse, file_rows: int = FILE_ROWS) -> DataFrame:
    """Compact the raw table, and report row counts and before/after file counts per partition."""

    def read_raw_with_files() -> DataFrame:
        return warehouse.raw.read(with_files=True).withColumn(
            "uf", normalize_state_code("sg_uf")
        )

    file_count = count_distinct("data_file")
    before_df = (
        read_raw_with_files()
        .groupBy(_PARTITION_KEY)
        .agg(file_count.alias("files_before"))
    )
    warehouse.raw.compact(file_rows)
    refresh_catalog(warehouse)
    after_df = (
        read_raw_with_files()
        .groupBy(
            *_PARTITION_KEY,
            "data_file",
            struct(col("created_at").cast("date")).alias("day")
        )
        .agg(count("*").alias("rows"), F.sum("qt_votos").alias("votes"))
        .groupBy(_PARTITION_KEY)
        .agg(
            F.sum("rows").alias("row_count"),
            count_distinct("day").alias("load_days"),
            F.sum("votes").alias("total_votos"),
            file_count.alias("files_after"),
        )
    )
    comparison_df = join_null_safe(after_df, before_df, _PARTITION_KEY)
    return comparison_df.select(*after_df.columns[:-1], "files_before", "files_after")


def raw_table_compaction(
    spark: SparkSession, data_dir: str, file_rows: int = FILE_ROWS
) -> DataFrame:
    """Write the raw votes to separate files per load date, then compact them."""
    warehouse = Warehouse.scratch(spark)
    daily_layout = unsorted_layout(col("created_at").cast("date"))
    warehouse.raw.append(
        read_input(spark, data_dir, "raw_votes"), "raw_votes", daily_layout
    )
    return compact_raw_table(warehouse, file_rows)


def warehouse_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse, publish it to the catalog's schemas, and return its data dictionary."""
    warehouse = create_warehouse_with_raw_votes(spark, data_dir)
    warehouse.log.import_history(read_input(spark, data_dir, "run_log"))
    rebuild(warehouse, warehouse.raw.read())
    with PUBLISH_LOCK:
        publish_catalog(warehouse)
        return build_data_dictionary(spark)

"""Publish warehouse tables to the session catalog as `schema.table`, with descriptions.

Each table is exposed as a view with documented columns, over external Parquet tables that point at
the current files. Publishing copies no data and replaces each view in a single statement.
"""

import hashlib
import threading
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, count_if, inline, isnull, lit, struct

from tallyworks import schemas
from tallyworks.marts import descriptions
from tallyworks.marts.views import SQL_NAMES
from tallyworks.operators.joins import choose_join_hint
from tallyworks.storage.folders import VERSION_COLUMN, TableFiles, exists
from tallyworks.storage.slices import NULL_PARTITION
from tallyworks.storage.warehouse import DERIVED_TABLES, Warehouse

TABLES_BY_SCHEMA = {
    "staging": ("raw", "staging"),
    "marts": ("fact", "national", "state", "municipal"),
    "public": ("audit_log", "run_status"),
}
QUALIFIED_NAMES = {
    table: f"{schema}.{SQL_NAMES[table]}"
    for schema, tables in TABLES_BY_SCHEMA.items()
    for table in tables
}
# This directory exists once a warehouse is published. Each view records its warehouse in a property.
_CATALOG_FOLDER = "catalog"
_OWNER_PROPERTY = "warehouse"
_STATUS_COLUMNS = """
    id bigint, dag_id string, task_id string, execution_date timestamp_ntz, status string,
    records_processed int, duration_seconds double, error_message string
"""
_LATEST_ENTRIES_SQL = f"""(
    SELECT *, CAST(end_time - start_time AS decimal(19, 6)) AS duration_seconds
    FROM {QUALIFIED_NAMES["audit_log"]} ORDER BY execution_date DESC NULLS FIRST, id DESC LIMIT 100
)"""

# The views are session-wide, so threads hold this lock to publish them and read them back.
PUBLISH_LOCK = threading.RLock()


def publish_catalog(warehouse: Warehouse) -> None:
    """Point the catalog views at the current tables in `warehouse`."""
    spark = warehouse.spark
    internal_schema = f"files_{_hash_strings(warehouse.root)}"
    register_table = partial(_register_external_table, spark, internal_schema)
    create_view = partial(_create_view, warehouse)
    with PUBLISH_LOCK:
        for schema in (*TABLES_BY_SCHEMA, internal_schema):
            location = _quote_sql_string(warehouse.path(f"{_CATALOG_FOLDER}/{schema}"))
            spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {location}")

        raw_table, ledger_table = map(register_table, warehouse.raw.files())
        create_view(
            "raw",
            schemas.RAW_VOTES,
            _build_current_rows_sql(
                raw_table, ledger_table, warehouse.raw.thinned_loads()
            ),
        )
        for table in DERIVED_TABLES:
            if warehouse.has(table):
                create_view(
                    table.name, table.schema, register_table(warehouse.files(table))
                )
            else:
                spark.sql(f"DROP VIEW IF EXISTS {QUALIFIED_NAMES[table.name]}")
        create_view("audit_log", schemas.RUN_LOG, register_table(warehouse.log.files()))
        create_view("run_status", _STATUS_COLUMNS, _LATEST_ENTRIES_SQL)


def refresh_catalog(warehouse: Warehouse) -> None:
    """Republish the catalog after a change, if its views point at this warehouse."""
    spark = warehouse.spark
    raw_view = QUALIFIED_NAMES["raw"]
    if not exists(spark, warehouse.path(_CATALOG_FOLDER)):
        return
    with PUBLISH_LOCK:
        if spark.catalog.tableExists(raw_view):
            owner = spark.sql(
                f"SHOW TBLPROPERTIES {raw_view} ('{_OWNER_PROPERTY}')"
            ).first()["value"]
            if owner == warehouse.root:
                publish_catalog(warehouse)


def build_data_dictionary(spark: SparkSession) -> DataFrame:
    """Return the type, description, row count and null count of every published column."""
    return reduce(
        DataFrame.unionByName,
        (_describe_table(spark, name) for name in QUALIFIED_NAMES.values()),
    )


def _quote_sql_string(text: str) -> str:
    return "'{}'".format(text.replace("\\", "\\\\").replace("'", "\\'"))


def _hash_strings(*texts: str) -> str:
    return hashlib.sha256("\n".join(texts).encode()).hexdigest()[:20]


def _register_external_table(
    spark: SparkSession, schema: str, files: TableFiles
) -> str:
    """Register `files` in `schema` and return a table name unique to that set of directories."""
    name = f"{schema}.table_{_hash_strings(files.root, *sorted(files.folders))}"
    partitioning = f"PARTITIONED BY ({', '.join(files.levels)})" if files.levels else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({files.schema}) USING parquet {partitioning} "
        f"LOCATION {_quote_sql_string(files.root)}"
    )
    if files.levels and files.folders:
        partitions = (
            _build_partition_clause(files.root, folder) for folder in files.folders
        )
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(partitions)}")
    spark.catalog.refreshTable(name)
    return name


def _build_current_rows_sql(
    raw_table: str, ledger_table: str, superseded_counts: Mapping[int, int]
) -> str:
    """Build SQL for `raw_table`, excluding rows that the ledger marks as superseded.

    Only the loads in `superseded_counts` are anti-joined. A delivered batch is a single source, so
    a join that shuffled by source would skew the whole batch into one task.
    """
    if not superseded_counts:
        return raw_table
    load_ids = ", ".join(map(str, superseded_counts))
    return f"""(
        SELECT * FROM {raw_table} WHERE {VERSION_COLUMN} NOT IN ({load_ids})
        UNION ALL
        SELECT /*+ {choose_join_hint(sum(superseded_counts.values()))}(l) */ r.*
        FROM (SELECT * FROM {raw_table} WHERE {VERSION_COLUMN} IN ({load_ids})) r
        ANTI JOIN (SELECT file_path, replaces FROM {ledger_table} WHERE replaces IN ({load_ids})) l
        ON r.file_path = l.file_path AND r.{VERSION_COLUMN} = l.replaces
    )"""


def _build_partition_clause(root: str, folder: str) -> str:
    key_values = (
        segment.split("=") for segment in folder.removeprefix(f"{root}/").split("/")
    )
    partition_spec = (
        f"{k} = {'NULL' if v == NULL_PARTITION else _quote_sql_string(v)}"
        for k, v in key_values
    )
    return (
        f"PARTITION ({', '.join(partition_spec)}) LOCATION {_quote_sql_string(folder)}"
    )


def _create_view(warehouse: Warehouse, table: str, schema: str, source: str) -> None:
    column_types = schemas.get_column_types(schema)
    column_defs = (
        f"{name} COMMENT {_quote_sql_string(descriptions.COLUMN_DESCRIPTIONS[name])}"
        for name in column_types
    )
    select_exprs = (
        f"CAST({name} AS {data_type}) AS {name}"
        for name, data_type in column_types.items()
    )
    warehouse.spark.sql(
        f"CREATE OR REPLACE VIEW {QUALIFIED_NAMES[table]} ({', '.join(column_defs)}) "
        f"COMMENT {_quote_sql_string(descriptions.TABLE_DESCRIPTIONS[table])} "
        f"TBLPROPERTIES ('{_OWNER_PROPERTY}' = {_quote_sql_string(warehouse.root)}) "
        f"AS SELECT {', '.join(select_exprs)} FROM {source}"
    )


def _describe_table(spark: SparkSession, qualified_name: str) -> DataFrame:
    df, (schema, table) = spark.table(qualified_name), qualified_name.split(".")
    description = spark.catalog.getTable(qualified_name).description
    column_profiles = (
        struct(
            lit(field.name).alias("column_name"),
            lit(field.dataType.simpleString()).alias("data_type"),
            count("*").alias("row_count"),
            count_if(isnull(field.name)).alias("null_count"),
            lit(description).alias("table_description"),
            lit(field.metadata["comment"]).alias("column_description"),
        )
        for field in df.schema
    )
    return df.agg(array(*column_profiles).alias("columns")).select(
        lit(schema).alias("schema_name"),
        lit(table).alias("table_name"),
        inline("columns"),
    )

"""Temporary views over the warehouse tables, so analysts can query them with `spark.sql`."""

from pyspark.sql import DataFrame

from tallyworks.monitoring.runs import get_recent_entries
from tallyworks.storage.warehouse import DERIVED_TABLES, Warehouse

# Maps internal table names to the view names used in analysts' queries.
SQL_NAMES = {
    "raw": "staging_eleicoes",
    "staging": "stg_eleicoes",
    "fact": "fct_eleicao",
    "national": "mart_resultado_geral_br",
    "state": "mart_resultado_por_estado",
    "municipal": "mart_resultado_por_municipio",
    "audit_log": "pipeline_execution_log",
    "run_status": "v_pipeline_status",
}


def register_view(table_name: str, df: DataFrame) -> None:
    """Register `df` as the temporary view for `table_name`, visible to the whole session."""
    df.createOrReplaceTempView(SQL_NAMES[table_name])


def register_views(warehouse: Warehouse) -> None:
    """Register a view for every table in `warehouse`. Call it again after a rebuild."""
    log = warehouse.log.read()
    register_view("raw", warehouse.raw.read())
    register_view("audit_log", log)
    register_view("run_status", get_recent_entries(log))
    for table in filter(warehouse.has, DERIVED_TABLES):
        register_view(table.name, warehouse.read(table))

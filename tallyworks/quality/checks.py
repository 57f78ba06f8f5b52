"""The declared checks on the warehouse's tables: required values and accepted values."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if

from tallyworks.marts.fact import build_fact, with_updated_at
from tallyworks.marts.results import (
    compute_municipal_standings,
    municipal_sums,
    national_mart,
    state_mart,
)
from tallyworks.marts.staging import stage_votes
from tallyworks.sources.tables import read_input
from tallyworks.storage.warehouse import CHECKS, DERIVED_TABLES, Warehouse
from tallyworks.workspace import materialize, materialize_as_parquet

logger = logging.getLogger(__name__)

# The columns of each table that must not be null.
REQUIRED_COLUMNS = {
    "raw": ("qt_votos",),
    "staging": (
        "turno",
        "uf",
        "nome_municipio",
        "codigo_cargo",
        "numero_candidato",
        "quantidade_votos",
        "tipo_voto",
    ),
    "fact": (
        "turno",
        "uf",
        "codigo_municipio",
        "nome_cargo",
        "quantidade_votos",
        "percentual_votos_municipio",
        "ranking_municipio",
    ),
    "national": ("turno", "ranking_nacional", "total_votos", "percentual_nacional"),
    "state": ("uf", "nome_cargo", "total_votos_estado", "percentual_no_estado"),
    "municipal": (
        "codigo_municipio",
        "nome_municipio",
        "total_votos_municipio",
        "vencedor_municipio",
    ),
}

# Accepted values by table and column. Nulls pass these checks.
ACCEPTED_VALUES = {
    "staging": {
        "turno": (1, 2),
        "codigo_cargo": (1, 3, 5),
        "tipo_voto": ("Nominal", "Branco", "Nulo"),
    },
    "fact": {"turno": (1, 2), "nome_cargo": ("Presidente", "Governador", "Senador")},
    "national": {"turno": (1, 2)},
    "state": {"nome_cargo": ("Presidente", "Governador")},
    "municipal": {"vencedor_municipio": (True, False)},
}


@dataclass(frozen=True)
class Check:
    """A column constraint: accepted values if `accepted` is given, otherwise not null."""

    table: str
    column: str
    accepted: tuple | None = None

    @property
    def name(self) -> str:
        """The check type, as reported in the results."""
        return "not_null" if self.accepted is None else "accepted_values"

    def fails(self) -> Column:
        """Return a predicate that is true for rows that violate the constraint."""
        value = col(self.column)
        return value.isNull() if self.accepted is None else ~value.isin(*self.accepted)


DECLARED_CHECKS = (
    *(
        Check(table, column)
        for table, columns in REQUIRED_COLUMNS.items()
        for column in columns
    ),
    *(
        Check(table, column, values)
        for table, columns in ACCEPTED_VALUES.items()
        for column, values in columns.items()
    ),
)


@dataclass(frozen=True)
class CheckReport:
    """The `results` of a set of checks, one row per check, and whether they all `passed`."""

    results: DataFrame
    passed: bool


def _count_failures(rows: DataFrame, checks: Sequence[Check]) -> DataFrame:
    counts = rows.agg(
        array([count_if(check.fails()) for check in checks]).alias("counts")
    )
    stack_args = ", ".join(
        f"'{check.table}', '{check.column}', '{check.name}', counts[{index}]"
        for index, check in enumerate(checks)
    )
    return counts.selectExpr(
        f"stack({len(checks)}, {stack_args}) AS (table_name, column_name, check_name, failing_rows)"
    )


def run_checks(
    tables: Mapping[str, DataFrame], checks: Sequence[Check] = DECLARED_CHECKS
) -> CheckReport:
    """Run all `checks` in a single pass per table. Failures are logged and do not stop the run."""
    table_results = [
        _count_failures(
            tables[table], [check for check in checks if check.table == table]
        )
        for table in dict.fromkeys(check.table for check in checks)
    ]
    failure_counts = reduce(DataFrame.unionByName, table_results)
    results = materialize(failure_counts.withColumn("passed", col("failing_rows") == 0))
    failures = results.filter(~col("passed")).drop("passed").collect()
    for table, column, check_name, row_count in failures:
        logger.warning(
            "check %s on %s.%s fails for %d rows", check_name, table, column, row_count
        )
    return CheckReport(results, passed=not failures)


def check_warehouse(warehouse: Warehouse) -> CheckReport:
    """Run the declared checks on the warehouse tables and overwrite the check results table."""
    derived_tables = {table.name: warehouse.read(table) for table in DERIVED_TABLES}
    report = run_checks({"raw": warehouse.raw.read(), **derived_tables})
    return CheckReport(warehouse.replace(CHECKS, report.results), report.passed)


def check_raw_votes(raw: DataFrame) -> CheckReport:
    """Run the declared checks on `raw` and its derived tables, without publishing them.

    `raw` is scanned once for staging and again for a single column. All marts share one aggregate.
    """
    staged = materialize_as_parquet(stage_votes(raw).drop("cargo"), "staged")
    sums = with_updated_at(
        materialize_as_parquet(municipal_sums(staged), "municipal-sums")
    )
    return run_checks(
        {
            "raw": raw,
            "staging": staged,
            "fact": build_fact(staged, by_slice=False),
            "national": national_mart(sums),
            "state": state_mart(sums, "fact_rows"),
            "municipal": compute_municipal_standings(sums),
        }
    )


def quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of every declared check. Use `check_raw_votes` for the overall status."""
    return check_raw_votes(read_input(spark, data_dir, "raw_votes")).results

"""The warehouse: a root folder containing the raw table, its derived tables and the audit log."""

from collections.abc import Collection
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tallyworks import schemas
from tallyworks.operators.ranking import ascending
from tallyworks.storage.audit_log import AuditLog
from tallyworks.storage.folders import TableFiles, conform_to_schema
from tallyworks.storage.raw_table import RawTable
from tallyworks.storage.slices import PublishedTable
from tallyworks.workspace import make_unique_path

# A refresh can replace each partition independently.
PARTITION_KEY = ("turno", "uf")


@dataclass(frozen=True)
class TableSpec:
    """Definition of a derived table: its folder name, schema and sort order for reports.

    `votes` and `ranking` name the vote count and rank columns, if the table has them.
    """

    name: str
    schema: str
    votes: str | None = None
    ranking: str | None = None
    report_order: tuple[str, ...] = ()
    sliced: bool = False

    @property
    def columns(self) -> list[str]:
        """The column names, in schema order."""
        return schemas.get_column_names(self.schema)


STAGING = TableSpec("staging", schemas.STAGING, "quantidade_votos", sliced=True)
FACT = TableSpec(
    "fact", schemas.FACT, "quantidade_votos", "ranking_municipio", sliced=True
)
NATIONAL = TableSpec(
    "national",
    schemas.NATIONAL_MART,
    "total_votos",
    "ranking_nacional",
    ("turno", "ranking_nacional"),
)
STATE = TableSpec(
    "state",
    schemas.STATE_MART,
    "total_votos_estado",
    "ranking_no_estado",
    ("turno", "uf", "nome_cargo", "ranking_no_estado"),
)
MUNICIPAL = TableSpec(
    "municipal",
    schemas.MUNICIPAL_MART,
    "total_votos_municipio",
    "ranking_no_municipio",
    (
        "turno",
        "uf",
        "nome_municipio",
        "nome_cargo",
        "ranking_no_municipio",
        "codigo_municipio",
    ),
    sliced=True,
)
CANONICAL_MUNICIPAL = replace(MUNICIPAL, name="canonical_municipal", sliced=False)
CHECKS = TableSpec(
    "checks", schemas.CHECK_RESULTS, report_order=("table_name", "column_name")
)
DERIVED_TABLES = (STAGING, FACT, NATIONAL, STATE, MUNICIPAL)


class Warehouse:
    """Reads and publishes the tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.raw = RawTable(spark, self.path("raw"))
        self.log = AuditLog(spark, self.path("audit_log"))

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in the cluster's shared folder."""
        return cls(spark, make_unique_path(spark, "warehouse"))

    def path(self, name: str) -> str:
        """Return the folder path of the table called `name`."""
        return f"{self.root}/{name}"

    def has(self, table: TableSpec) -> bool:
        """Return whether `table` has a committed build."""
        return self._published(table).exists()

    def files(self, table: TableSpec) -> TableFiles:
        """Return the current files of `table`."""
        return self._published(table).files()

    def read(
        self, table: TableSpec, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read `table` or the given `partitions`. Raise `FileNotFoundError` if it was never built."""
        return conform_to_schema(self._published(table).read(partitions), table.schema)

    def report(self, table: TableSpec) -> DataFrame:
        """Read `table`, sorted by its report order if it has one."""
        df = self.read(table)
        return df.orderBy(ascending(*table.report_order)) if table.report_order else df

    def replace(self, table: TableSpec, df: DataFrame) -> DataFrame:
        """Publish `df` as `table` and return it. Readers see the previous build until the commit."""
        self._published(table).replace(df.selectExpr(table.columns))
        return self.read(table)

    def replace_slices(self, table: TableSpec, df: DataFrame) -> DataFrame:
        """Atomically replace the partitions present in `df`, and return the whole table."""
        self._published(table).replace_slices(df.selectExpr(table.columns))
        return self.read(table)

    def _published(self, table: TableSpec) -> PublishedTable:
        partition_by = PARTITION_KEY if table.sliced else ()
        return PublishedTable(
            self.spark, self.path(table.name), table.schema, partition_by
        )

"""The municipal mart with repaired codes and canonical names, so spelling variants group together."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from tallyworks.functions.ballots import constituency
from tallyworks.marts.fact import with_updated_at
from tallyworks.marts.results import municipal_mart, municipal_sums
from tallyworks.marts.staging import read_staged
from tallyworks.operators.joins import join_null_safe, materialize_with_join_hint
from tallyworks.quality.names import most_common_name, match_missing_municipality_codes
from tallyworks.storage.warehouse import CANONICAL_MUNICIPAL, Warehouse
from tallyworks.workspace import materialize_as_parquet

# Maps each entity's name column to its key columns.
_ENTITY_KEYS = {
    "nome_municipio": ["codigo_municipio"],
    "nome_candidato": ["numero_candidato", "codigo_cargo", "constituency"],
}


def with_canonical_names(staged: DataFrame) -> DataFrame:
    """Fill in missing municipality codes and standardize each entity on its most frequent name.

    Name frequencies are computed before codes are filled in. Rows that still have no municipality
    code or ballot number keep their original name.
    """
    constituency_column = {"constituency": constituency("codigo_cargo", "uf")}
    totals = materialize_as_parquet(
        municipal_sums(staged), "municipal-sums"
    ).withColumns(constituency_column)
    code_lookup = match_missing_municipality_codes(totals).select(
        "uf", "nome_municipio", col("codigo_municipio").alias("repaired")
    )
    df = staged.join(
        materialize_with_join_hint(code_lookup.dropna()),
        ["uf", "nome_municipio"],
        "left",
    ).withColumns(
        {
            "codigo_municipio": coalesce("codigo_municipio", "repaired"),
            **constituency_column,
        }
    )
    for name_column, keys in _ENTITY_KEYS.items():
        canonical_names = (
            totals.dropna(subset=[keys[0], name_column])
            .groupBy(*keys, name_column)
            .agg(F.sum("fact_rows").alias("rows"))
            .groupBy(keys)
            .agg(most_common_name(name_column, "rows").alias("preferred"))
        )
        joined = join_null_safe(
            df, materialize_with_join_hint(canonical_names), keys, "left"
        )
        df = joined.withColumn(name_column, coalesce("preferred", name_column)).drop(
            "preferred"
        )
    return df.select(staged.columns)


def canonical_municipal_results(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Create or replace the canonical municipal mart and return it."""
    warehouse = warehouse or Warehouse.scratch(spark)
    canonicalized = with_updated_at(with_canonical_names(read_staged(spark, data_dir)))
    return warehouse.replace(CANONICAL_MUNICIPAL, municipal_mart(canonicalized))

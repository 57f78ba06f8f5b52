"""Deduplication and upsert logic for tallies.

A tally is the vote count for one ballot number in one section, and may be loaded many times.
Tallies are partitioned by section into tasks of bounded size, each covering few rounds and states.
Partial aggregation reduces even millions of duplicates to one row per task before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, struct, when

from tallyworks import schemas
from tallyworks.functions.ballots import normalize_state_code
from tallyworks.functions.times import descending_time_key
from tallyworks.operators.placement import aggregate_small_groups

# The raw columns that identify a tally. Sorts compare the first column fastest, so a
# high-cardinality column comes first.
TALLY_KEY = (
    "cd_municipio",
    "nr_votavel",
    "nu_secao",
    "nu_zona",
    "cd_cargo",
    "nr_turno",
    "cd_eleicao",
    "sg_uf",
)
RAW_PARTITION_KEY = ("nr_turno", "sg_uf")
_SECTION_KEY = ("cd_municipio", "nu_zona", "nu_secao")
_NAME_COLUMNS = ("nm_municipio", "ds_cargo_pergunta", "nm_votavel")


def with_normalized_key(raw: DataFrame) -> DataFrame:
    """Trim and uppercase the state code to match its form in the tally key."""
    return raw.withColumn("sg_uf", normalize_state_code("sg_uf"))


def _version_struct() -> Column:
    """Pack a row's values into a struct ordered by latest, most votes, then names, nulls last."""
    fields = []
    for column, sort_key in [
        ("created_at", descending_time_key("created_at")),
        ("qt_votos", -col("qt_votos").cast("long")),
    ]:
        fields += [isnull(column), sort_key, column]
    for column in _NAME_COLUMNS:
        fields += [isnull(column), column]
    return struct(fields)


def _aggregate_by_tally(df: DataFrame, *aggregates: Column) -> DataFrame:
    return aggregate_small_groups(
        with_normalized_key(df), TALLY_KEY, aggregates, _SECTION_KEY, RAW_PARTITION_KEY
    )


def unpack_raw_columns(version: Column) -> list[Column]:
    """Rebuild the raw schema's columns from the tally key and a version struct."""
    return [
        col(name) if name in TALLY_KEY else version[name].alias(name)
        for name in schemas.get_column_names(schemas.RAW_VOTES)
    ]


def get_latest_versions(raw: DataFrame) -> DataFrame:
    """Deduplicate to the latest version of each tally, with its input row count in `versions`."""
    tallies = _aggregate_by_tally(
        raw, F.min(_version_struct()).alias("latest"), count("*").alias("versions")
    )
    return tallies.select(*unpack_raw_columns(col("latest")), "versions")


def compare_versions(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the `before` and `after` versions and upsert `action` for each tally in either input.

    A tally is updated only by a strictly newer version, so stale and duplicate rows are ignored.
    A null timestamp is treated as the oldest.
    """
    columns = schemas.get_column_names(schemas.RAW_VOTES)
    is_incoming = col("is_offered")
    tagged_existing = existing.select(*columns, lit(False).alias("is_offered"))
    tallies = _aggregate_by_tally(
        tagged_existing.union(batch.select(*columns, lit(True))),
        F.min(when(~is_incoming, _version_struct())).alias("before"),
        F.min(when(is_incoming, _version_struct())).alias("offered"),
    )
    old, new = col("before"), col("offered")
    is_newer = coalesce(
        new["created_at"] > old["created_at"], new["created_at"].isNotNull()
    )
    action = when(old.isNull(), "inserted").when(is_newer, "updated").otherwise("kept")
    after = when(old.isNull() | is_newer, new).otherwise(old)
    return tallies.select(*TALLY_KEY, old, after.alias("after"), action.alias("action"))

"""Name audits: spelling variants that split an entity in the marts, and missing code recovery."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from tallyworks.functions.ballots import constituency
from tallyworks.functions.text import folded
from tallyworks.marts.staging import read_staged
from tallyworks.operators.fuzzy import find_fuzzy_matches
from tallyworks.operators.joins import join_group_aggregates
from tallyworks.operators.ranking import top_n_per_group
from tallyworks.workspace import materialize

_ENTITY_KEY = ("entity", "codigo_cargo", "uf", "code")


def _entity_name_struct(
    entity: str, office: Column, state: Column, code: str, name: str
) -> Column:
    return struct(
        lit(entity).alias("entity"),
        office.cast("int").alias("codigo_cargo"),
        state.cast("string").alias("uf"),
        col(code).cast("long").alias("code"),
        col(name).alias("name"),
    )


def most_common_name(name: str, rows: str) -> Column:
    """Aggregate to the name with the highest row count, breaking ties by ascending code point."""
    return min_by(name, struct(-col(rows), name))


def find_conflicting_names(staged: DataFrame) -> DataFrame:
    """List conflicting spellings per municipality or candidate, along with the most common one."""
    office = col("codigo_cargo")
    state = constituency("codigo_cargo", "uf")
    entity_names = array(
        _entity_name_struct(
            "municipality", lit(None), lit(None), "codigo_municipio", "nome_municipio"
        ),
        _entity_name_struct(
            "candidate", office, state, "numero_candidato", "nome_candidato"
        ),
    )
    name_counts = (
        staged.select(inline(entity_names))
        .dropna(subset=["code", "name"])
        .groupBy(*_ENTITY_KEY, "name")
        .agg(count("*").alias("row_count"))
    )
    preferred_name = most_common_name("name", "row_count")
    conflicts = (
        name_counts.groupBy(*_ENTITY_KEY)
        .agg(count("*").alias("spellings"), preferred_name.alias("preferred_name"))
        .filter(col("spellings") > 1)
    )
    return join_group_aggregates(name_counts, conflicts.drop("spellings"), _ENTITY_KEY)


def match_missing_municipality_codes(staged: DataFrame) -> DataFrame:
    """Fuzzy-match municipality names that have no code to known names in the same state.

    Matching ignores case and accents and allows an edit distance of up to two. A code is proposed
    only if all of the closest matches share it.
    """
    code = col("codigo_municipio")
    join_keys = ["uf", "folded"]
    municipalities = materialize(
        staged.groupBy("uf", "nome_municipio", code)
        .agg(
            count("*").alias("row_count"),
            F.sum("quantidade_votos").alias("total_votos"),
        )
        .withColumn("folded", folded("nome_municipio"))
    )
    matchable = municipalities.filter(col("folded") != "")
    lookup = matchable.filter(code.isNotNull())
    missing_code = matchable.filter(code.isNull())
    # Most names match exactly, so only the rest need fuzzy matching.
    exact_matches = lookup.join(missing_code, join_keys, "left_semi").select(
        *join_keys, lit(0).alias("distance"), code
    )
    fuzzy_matches = find_fuzzy_matches(
        missing_code.join(lookup, join_keys, "left_anti"), lookup, ["uf"], "folded"
    )
    matches_by_distance = (
        fuzzy_matches.join(
            lookup.select("uf", col("folded").alias("match"), code), ["uf", "match"]
        )
        .drop("match")
        .unionByName(exact_matches)
        .groupBy(*join_keys, "distance")
        .agg(count_distinct(code).alias("matches"), F.min(code).alias("nearest"))
    )
    best_matches = top_n_per_group(
        matches_by_distance, join_keys, [asc("distance")], 1, "place"
    )
    return (
        municipalities.filter(code.isNull())
        .join(best_matches, join_keys, "left")
        .select(
            "uf",
            "nome_municipio",
            "row_count",
            "total_votos",
            "distance",
            coalesce("matches", lit(0)).alias("matches"),
            when(col("matches") == 1, col("nearest")).alias("codigo_municipio"),
        )
    )


def name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find municipalities and candidates with several spellings, and choose one for each."""
    return find_conflicting_names(read_staged(spark, data_dir))


def municipality_code_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover missing municipality codes from names that may be misspelled."""
    return match_missing_municipality_codes(read_staged(spark, data_dir))

"""Audits of the vote rows: column profiles, quarantine, staging losses and duplicates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    first,
    isnull,
    length,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.types import IntegralType, StringType

from tallyworks.functions.arithmetic import sum_or_zero, sum_where
from tallyworks.functions.ballots import MAJORITY_OFFICES, ROUNDS, normalize_state_code
from tallyworks.marts.staging import SECTION_KEY, read_staged
from tallyworks.operators.placement import aggregate_small_groups
from tallyworks.sources.tables import read_input
from tallyworks.storage.folders import write_table
from tallyworks.storage.warehouse import PARTITION_KEY
from tallyworks.workspace import make_unique_path


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column: null count, exact distinct count, min, max, max length and padding.

    The input is scanned once and reduced to value counts per column. All statistics are derived
    from those counts, which stay small for low-cardinality columns.
    """
    integer_columns = [
        f.name for f in df.schema if isinstance(f.dataType, IntegralType)
    ]
    string_columns = [f.name for f in df.schema if isinstance(f.dataType, StringType)]
    unpivoted = df.select(
        [col(column_name).cast("string") for column_name in df.columns]
    ).unpivot([], df.columns, "column_name", "value")
    value_counts = unpivoted.groupBy("column_name", "value").agg(
        count("*").alias("rows")
    )
    # Add a zero-count null per column so every column is reported even if the input is empty.
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(df.columns)), lit(None), lit(0)
    )
    value = col("value")
    column_name = col("column_name")
    numeric_value = when(column_name.isin(integer_columns), value).cast("long")
    is_padded = value.startswith(" ") | value.endswith(" ")
    return (
        value_counts.union(placeholders)
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            sum_where(value.isNull(), "rows").alias("null_count"),
            count(value).alias("distinct_count"),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
            when(column_name.isin(string_columns), F.max(length(value))).alias(
                "max_length"
            ),
            when(column_name.isin(string_columns), sum_where(is_padded, "rows")).alias(
                "padded_count"
            ),
        )
    )


def with_failed_checks(staged: DataFrame) -> DataFrame:
    """Add `failed_checks`: the comma-separated checks that a row fails, or an empty string."""
    election_round = col("turno")
    failure_conditions = {
        "turno_null": election_round.isNull(),
        "turno_invalid": ~election_round.isin(*ROUNDS),
        "municipio_null": col("codigo_municipio").isNull(),
        "candidato_null": col("numero_candidato").isNull(),
    }
    failed_checks = (
        when(condition, name) for name, condition in failure_conditions.items()
    )
    return staged.withColumn("failed_checks", concat_ws(",", *failed_checks))


def quarantine_rows(staged: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Split staged rows into the tables `clean` and `quarantine` under `folder`; return both."""
    checked = with_failed_checks(staged)
    is_valid = col("failed_checks") == ""
    clean = write_table(
        checked.filter(is_valid).drop("failed_checks"), f"{folder}/clean"
    )
    return clean, write_table(checked.filter(~is_valid), f"{folder}/quarantine")


def compute_staging_losses(
    raw: DataFrame, offices: Sequence[int] = MAJORITY_OFFICES
) -> DataFrame:
    """Count the rows and votes dropped by each staging filter, and those retained, per state."""
    votes = col("qt_votos")
    office = col("cd_cargo")
    outcome = (
        when(votes.isNull(), "null_votes")
        .when(votes <= 0, "not_positive")
        .when(isnull("sg_uf") | isnull("nm_municipio"), "missing_place")
        .when(office.isNull(), "null_office")
        .when(~office.isin(*offices), "other_office")
        .otherwise("staged")
    )
    counts = raw.groupBy(
        normalize_state_code("sg_uf").alias("uf"), outcome.alias("outcome")
    ).agg(count("*").alias("row_count"), sum_or_zero(votes).alias("total_votos"))
    state_row_count = F.sum("row_count").over(Window.partitionBy("uf"))
    return counts.withColumn("row_share", col("row_count") / state_row_count)


def summarize_duplicate_votes(staged: DataFrame) -> DataFrame:
    """Compare loaded votes with each tally's latest row, per state contest and ballot number."""
    candidate_key = ("turno", "uf", "nome_cargo", "numero_candidato")
    votes = col("quantidade_votos")
    tally_key = (*SECTION_KEY, *candidate_key, "codigo_eleicao", "codigo_cargo")
    agg_exprs = [
        count("*").alias("rows"),
        (F.min(votes) != F.max(votes)).alias("conflicting"),
        F.sum(votes).alias("loaded"),
        max_by(votes, struct("created_at", votes)).alias("current"),
    ]
    tallies = aggregate_small_groups(
        staged, tally_key, agg_exprs, SECTION_KEY, PARTITION_KEY
    )
    return tallies.groupBy(*candidate_key).agg(
        count("*").alias("tallies"),
        count_if(col("rows") > 1).alias("repeated_tallies"),
        count_if("conflicting").alias("conflicting_tallies"),
        F.sum("loaded").alias("votes_loaded"),
        F.sum("current").alias("votes_current"),
        (F.sum("loaded") - F.sum("current")).alias("excess_votes"),
    )


def find_state_mismatches(staged: DataFrame) -> DataFrame:
    """Find votes whose state differs from the most common state for their municipality code."""
    grouped = staged.dropna(subset="codigo_municipio").groupBy("codigo_municipio", "uf")
    counts = grouped.agg(
        count("*").alias("row_count"), F.sum("quantidade_votos").alias("votos")
    )
    frequency_window = Window.partitionBy("codigo_municipio").orderBy(
        desc("row_count"), "uf"
    )
    with_home_state = counts.withColumn("home_uf", first("uf").over(frequency_window))
    return with_home_state.filter(col("uf") != col("home_uf"))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the raw table."""
    return profile_columns(read_input(spark, data_dir, "raw_votes"))


def quality_failing_rows(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Quarantine staged rows that fail checks, and return them with their failure reasons."""
    folder = folder or make_unique_path(spark, "checked-rows")
    _, quarantined = quarantine_rows(read_staged(spark, data_dir), folder)
    return quarantined


def staging_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw table with staging for each state."""
    return compute_staging_losses(read_input(spark, data_dir, "raw_votes"))


def double_count_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate loads inflate each candidate's state total."""
    return summarize_duplicate_votes(read_staged(spark, data_dir))


def misplaced_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find votes with an incorrect state code, which count toward the wrong state's results."""
    return find_state_mismatches(read_staged(spark, data_dir))

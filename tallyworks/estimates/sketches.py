"""Approximate aggregates using bounded-size sketches that can be merged across tasks and days."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    when,
    xxhash64,
)

from tallyworks.functions.ballots import constituency
from tallyworks.marts.staging import (
    SECTION_KEY,
    filter_section_rows,
    filter_presidential,
    read_staged,
    sum_votes,
)
from tallyworks.storage.folders import write_table
from tallyworks.workspace import make_unique_path

# 2^14 HyperLogLog registers give a standard error of 0.8%, so a 5% error is six standard errors.
_SKETCH_PRECISION = 14
_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# A quantile's rank error is at most the number of values divided by this.
_QUANTILE_ACCURACY = 1_000


def _build_section_sketch() -> Column:
    has_section = isnotnull("codigo_municipio") & isnotnull("zona") & isnotnull("secao")
    return hll_sketch_agg(when(has_section, xxhash64(*SECTION_KEY)), _SKETCH_PRECISION)


def _estimate_distinct_count(sketch: Column) -> Column:
    """Estimate a sketch's distinct count. The self-union makes it independent of row order."""
    return hll_sketch_estimate(hll_union(sketch, sketch))


def estimate_candidate_reach(staged_df: DataFrame) -> DataFrame:
    """Return each candidate's exact vote total and approximate municipality and section counts."""
    state = constituency("codigo_cargo", "uf").alias("uf")
    municipality_sketch = hll_sketch_agg("codigo_municipio", _SKETCH_PRECISION)
    return staged_df.groupBy("turno", "nome_cargo", state, "numero_candidato").agg(
        F.sum("quantidade_votos").alias("total_votos"),
        _estimate_distinct_count(municipality_sketch).alias("municipios_aprox"),
        _estimate_distinct_count(_build_section_sketch()).alias("secoes_aprox"),
    )


def build_daily_summaries(staged_df: DataFrame) -> DataFrame:
    """Compute the row count and a sketch of distinct sections per round, state and load date."""
    dated_df = filter_section_rows(staged_df).dropna(subset=["turno", "created_at"])
    return dated_df.groupBy(
        "turno", "uf", col("created_at").cast("date").alias("load_date")
    ).agg(count("*").alias("row_count"), _build_section_sketch().alias("sections"))


def estimate_sections_reported(summaries_df: DataFrame) -> DataFrame:
    """Estimate daily and cumulative counts of reporting sections from the daily summaries alone."""
    cumulative_window = Window.partitionBy("turno", "uf").orderBy("load_date")
    cumulative_df = summaries_df.withColumn(
        "to_date", hll_union_agg("sections").over(cumulative_window)
    )
    return cumulative_df.select(
        "turno",
        "uf",
        "load_date",
        "row_count",
        _estimate_distinct_count(col("sections")).alias("sections_day"),
        _estimate_distinct_count(col("to_date")).alias("sections_to_date"),
    )


def estimate_share_quantiles(staged_df: DataFrame) -> DataFrame:
    """Estimate share quantiles per round, state and presidential number, where it has votes."""
    section_keys = ("turno", "uf", *SECTION_KEY)
    votes_df = filter_presidential(staged_df).dropna(
        subset=[*section_keys, "numero_candidato"]
    )
    totals_df = sum_votes(votes_df, *section_keys, "numero_candidato")
    share = col("votos") / F.sum("votos").over(Window.partitionBy(*section_keys))
    quantiles = percentile_approx(
        "share", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        totals_df.withColumn("share", share)
        .groupBy("turno", "uf", "numero_candidato")
        .agg(
            count("*").alias("sections"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def approx_candidate_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of municipalities and polling sections where each candidate has votes."""
    return estimate_candidate_reach(read_staged(spark, data_dir))


def approx_sections_reporting(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write the daily summaries and use them to estimate how many sections have reported."""
    summaries_df = build_daily_summaries(read_staged(spark, data_dir))
    return estimate_sections_reported(
        write_table(
            summaries_df, output_path or make_unique_path(spark, "daily-sections")
        )
    )


def approx_section_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of each presidential candidate's share across a state's sections."""
    return estimate_share_quantiles(read_staged(spark, data_dir))

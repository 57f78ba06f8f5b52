"""Compare results with the voter register: turnout, race calls and section audits.

Tallies are deduplicated to their latest version. The section join key is only municipality, zone
and section number.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from tallyworks.analytics.races import decide_races
from tallyworks.functions.arithmetic import sum_where
from tallyworks.functions.ballots import (
    ALL_OFFICES,
    MAJORITY_OFFICES,
    OFFICE_NAMES,
    PRESIDENT,
    ROUNDS,
    RUNOFF,
    SENATOR,
    constituency,
    normalize_state_code,
)
from tallyworks.marts.staging import SECTION_KEY, filter_section_rows, stage_votes
from tallyworks.marts.tallies import get_latest_versions
from tallyworks.operators.joins import join_group_aggregates, join_null_safe
from tallyworks.sources.tables import read_input
from tallyworks.workspace import materialize_as_parquet

_RACE_KEYS = ("turno", "nome_cargo", "uf")
_ZONE_KEYS = ("codigo_municipio", "zona")


def get_registered_sections(entries: DataFrame) -> DataFrame:
    """Return each section's `uf` and `aptos` (eligible voters) from its latest valid entry.

    Entries with an incomplete section key or a null or negative voter count are ignored.
    """
    column_mapping = dict(
        zip(("cd_municipio", "nu_zona", "nu_secao"), SECTION_KEY, strict=True)
    )
    valid_entries = filter_section_rows(
        entries.withColumnsRenamed(column_mapping)
    ).filter(col("qt_aptos") >= 0)
    return valid_entries.groupBy(*SECTION_KEY).agg(
        max_by("qt_aptos", "entry_id").alias("aptos"),
        max_by(normalize_state_code("sg_uf"), "entry_id").alias("uf"),
    )


def current_votes(raw: DataFrame, offices: Sequence[int]) -> DataFrame:
    """Stage the latest version of each tally for the given offices, across both rounds."""
    # Round and office are part of a tally's key, so they can be filtered before the shuffle.
    filtered = raw.filter(
        col("cd_cargo").isin(*offices) & col("nr_turno").isin(*ROUNDS)
    )
    return stage_votes(get_latest_versions(filtered), offices)


def compute_turnout(votes: DataFrame, sections: DataFrame) -> DataFrame:
    """Compute registered and reporting sections, turnout and abstention per municipality and round.

    `votes` must cover a single office. Zone totals and unregistered sections count as turnout, so
    abstention can be negative. Rates are null when there are no eligible voters.
    """
    round_sums = (
        sum_where(col("turno") == turno, "quantidade_votos") for turno in ROUNDS
    )
    votes_by_section = votes.dropna(subset="codigo_municipio").groupBy(*SECTION_KEY)
    round_vote_pairs = arrays_zip(lit(list(ROUNDS)), "rounds")
    eligible, turnout = F.sum("aptos"), F.sum("votos")
    return (
        votes_by_section.agg(array(*round_sums).alias("rounds"))
        .join(sections, list(SECTION_KEY), "full")
        .withColumn("rounds", coalesce("rounds", lit([0] * len(ROUNDS))))
        .select(
            "codigo_municipio",
            "aptos",
            inline(round_vote_pairs).alias("turno", "votos"),
        )
        .groupBy("turno", "codigo_municipio")
        .agg(
            count("aptos").alias("secoes"),
            count_if(isnotnull("aptos") & (col("votos") > 0)).alias("secoes_apuradas"),
            eligible.alias("aptos"),
            turnout.alias("comparecimento"),
            (eligible - turnout).alias("abstencoes"),
            try_divide(turnout, eligible).alias("taxa_comparecimento"),
            try_divide(eligible - turnout, eligible).alias("taxa_abstencao"),
        )
    )


def call_races(votes: DataFrame, sections: DataFrame) -> DataFrame:
    """Return each race's `outcome`, or "open" if pending sections could still change it."""
    votes = materialize_as_parquet(
        votes.withColumn("uf", constituency("codigo_cargo", "uf")).select(
            *_RACE_KEYS,
            *SECTION_KEY,
            "codigo_cargo",
            "numero_candidato",
            "quantidade_votos",
        ),
        "current-votes",
    )
    # Emit each section once for its state's races and once with a null `uf` for national races.
    electorates = sections.withColumn(
        "uf", explode(array_distinct(array("uf", lit(None))))
    )
    registered = electorates.groupBy("uf").agg(
        count("*").alias("secoes"), F.sum("aptos").alias("aptos")
    )
    reported = (
        _get_reported_sections(votes, electorates)
        .groupBy(*_RACE_KEYS)
        .agg(
            count("*").alias("secoes_apuradas"), F.sum("aptos").alias("aptos_apurados")
        )
    )
    races = join_null_safe(decide_races(votes), registered, ["uf"], "left")
    races = join_null_safe(races, reported, _RACE_KEYS, "left").fillna(0)

    leader_votes, runner_up_votes, valid_votes = (
        col(f"votos_{suffix}") for suffix in ("primeiro", "segundo", "validos")
    )
    pending_voters = col("aptos") - col("aptos_apurados")
    is_plurality_race = (col("nome_cargo") == OFFICE_NAMES[SENATOR]) | (
        col("turno") == RUNOFF
    )
    outcome = (
        when(
            is_plurality_race,
            when(leader_votes - runner_up_votes > pending_voters, "elected"),
        )
        .when(2 * leader_votes > valid_votes + pending_voters, "elected")
        .when(2 * leader_votes + pending_voters <= valid_votes, "runoff")
    )
    return races.select(
        *_RACE_KEYS,
        "numero_primeiro",
        valid_votes,
        leader_votes,
        runner_up_votes,
        "secoes",
        (col("secoes") - col("secoes_apuradas")).alias("secoes_pendentes"),
        pending_voters.alias("aptos_pendentes"),
        coalesce(outcome, lit("open")).alias("outcome"),
    )


def _get_reported_sections(votes: DataFrame, electorates: DataFrame) -> DataFrame:
    """Return the registered sections that have reported in each race.

    A section has reported if it has its own vote rows, or if its zone has only zone-level totals.
    """
    locations = (
        votes.dropna(subset=_ZONE_KEYS).select(*_RACE_KEYS, *SECTION_KEY).distinct()
    )
    total_only_zones = (
        locations.groupBy(*_RACE_KEYS, *_ZONE_KEYS)
        .agg(count("secao").alias("named"))
        .filter("named = 0")
    )
    section_matches = join_group_aggregates(
        filter_section_rows(locations), electorates, [*SECTION_KEY, "uf"]
    )
    return section_matches.unionByName(
        join_group_aggregates(
            electorates, total_only_zones.drop("named"), [*_ZONE_KEYS, "uf"]
        )
    )


def audit_sections(
    votes: DataFrame, sections: DataFrame, offices: Sequence[int] = ALL_OFFICES
) -> DataFrame:
    """Find sections that are unregistered or have more votes than voters, per round and office.

    `votes` must be the output of `current_votes` for `offices`. Totals stay pivoted to one row per
    section until after the register join, so the aggregation and the join share one shuffle.
    """
    race_columns = {
        f"votos_{turno}_{office}": (turno, office)
        for turno in ROUNDS
        for office in offices
    }
    agg_exprs, race_structs = [], []
    for col_name, (turno, office) in race_columns.items():
        in_race = (col("turno") == turno) & (col("codigo_cargo") == office)
        agg_exprs.append(F.sum(when(in_race, col("quantidade_votos"))).alias(col_name))
        race_structs.append(
            struct(lit(turno), lit(office), col(col_name).alias("votos"))
        )
    unpivoted_totals = inline(array(race_structs)).alias(
        "turno", "codigo_cargo", "total_votos"
    )
    excess = col("total_votos") - col("aptos")
    finding = when(isnull("aptos"), "unregistered").when(excess > 0, "excess_votes")
    return (
        filter_section_rows(votes)
        .groupBy(*SECTION_KEY)
        .agg(*agg_exprs)
        .join(sections, list(SECTION_KEY), "left")
        .select(*SECTION_KEY, "aptos", unpivoted_totals)
        .select("turno", *SECTION_KEY, "codigo_cargo", "total_votos", "aptos")
        .withColumns({"excess": excess, "finding": finding})
        .dropna(subset=["total_votos", "finding"])
    )


def _read_inputs(
    spark: SparkSession, data_dir: str, offices: Sequence[int]
) -> list[DataFrame]:
    return [
        current_votes(read_input(spark, data_dir, "raw_votes"), offices),
        get_registered_sections(read_input(spark, data_dir, "section_electorate")),
    ]


def turnout_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute presidential turnout and abstention per municipality and round."""
    return compute_turnout(*_read_inputs(spark, data_dir, [PRESIDENT]))


def race_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine which races are decided regardless of the sections that have yet to report."""
    return call_races(*_read_inputs(spark, data_dir, MAJORITY_OFFICES))


def electorate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find polling sections that are unregistered or report more votes than eligible voters."""
    return audit_sections(*_read_inputs(spark, data_dir, ALL_OFFICES))

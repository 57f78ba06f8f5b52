"""Geographic analyses: rollups, strongholds, size bands and areas connected by shared zones."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_count,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    grouping_id,
    lit,
    posexplode,
    struct,
)

from tallyworks.functions.arithmetic import (
    percent,
    sum_or_zero,
    sum_where,
    integer_divide,
)
from tallyworks.functions.ballots import BLANK, NOMINAL, VOID
from tallyworks.marts.results import STATE_CONTEST_KEY, with_standings
from tallyworks.marts.staging import (
    filter_presidential,
    read_staged,
    sum_votes,
    filter_valid_votes,
)
from tallyworks.operators.components import connected_components
from tallyworks.operators.joins import join_group_aggregates
from tallyworks.operators.ranking import ascending, rank_within_groups, top_n_per_group
from tallyworks.workspace import materialize

# Rollup levels; each groups by one more location column than the previous one.
_LEVELS = ("nation", "state", "municipality", "zone")
_LOCATION_COLUMNS = ("uf", "codigo_municipio", "zona")


def rollup_presidential_results(staged: DataFrame) -> DataFrame:
    """Compute presidential standings at the national, state, municipality and zone levels."""
    candidate_keys = ("turno", "numero_candidato")
    zone_totals = sum_votes(
        filter_presidential(staged), *candidate_keys, *_LOCATION_COLUMNS
    )
    grouping_sets = [
        [*candidate_keys, *_LOCATION_COLUMNS[:depth]] for depth in range(len(_LEVELS))
    ]
    depth = len(_LOCATION_COLUMNS) - bit_count(grouping_id())
    totals = zone_totals.groupingSets(
        grouping_sets, *candidate_keys, *_LOCATION_COLUMNS
    ).agg(lit(list(_LEVELS))[depth].alias("level"), F.sum("votos").alias("total_votos"))
    contest_keys = ("level", "turno", *_LOCATION_COLUMNS)
    return with_standings(
        totals.select(*contest_keys, "numero_candidato", "total_votos"),
        contest_keys,
        "total_votos",
        "percentual",
        "ranking",
        ["numero_candidato"],
    )


def compute_invalid_vote_rates(staged: DataFrame) -> DataFrame:
    """Compute the blank and void vote rate for each municipal contest and for its state."""
    contest_keys = ("turno", "nome_cargo", "uf")
    ballot_number = col("numero_candidato")
    municipal_totals = staged.groupBy(*contest_keys, "codigo_municipio").agg(
        sum_where(col("tipo_voto") == NOMINAL, "quantidade_votos").alias(
            "votos_nominais"
        ),
        sum_where(ballot_number == BLANK, "quantidade_votos").alias("votos_brancos"),
        sum_where(ballot_number == VOID, "quantidade_votos").alias("votos_nulos"),
    )
    invalid_votes = col("votos_brancos") + col("votos_nulos")
    total_votes = invalid_votes + col("votos_nominais")
    state_rates = municipal_totals.groupBy(*contest_keys).agg(
        (F.sum(invalid_votes) / F.sum(total_votes)).alias("taxa_estado")
    )
    return join_group_aggregates(
        municipal_totals.withColumn("taxa", invalid_votes / total_votes),
        state_rates,
        contest_keys,
    )


def get_top_municipalities(
    staged: DataFrame, count: int = 5, min_votes: int = 200
) -> DataFrame:
    """Return each candidate's top `count` municipalities per state, ranked by vote share.

    Municipalities with fewer than `min_votes` valid votes in the contest are excluded. `lift` is
    the ratio of the candidate's municipal share to their statewide share.
    """
    candidate_keys = [*STATE_CONTEST_KEY, "numero_candidato"]
    votes = filter_valid_votes(staged).dropna(subset=["turno", "codigo_municipio"])
    totals = materialize(
        sum_votes(votes, *candidate_keys, "codigo_municipio", name="total_votos")
    )

    def sum_contest_votes(*location_cols: str) -> Column:
        return F.sum("total_votos").over(
            Window.partitionBy(*STATE_CONTEST_KEY, *location_cols)
        )

    municipal_shares = (
        totals.withColumn("size", sum_contest_votes("codigo_municipio"))
        .filter(col("size") >= min_votes)
        .withColumn("share", col("total_votos") / col("size"))
    )
    state_shares = (
        totals.groupBy(candidate_keys)
        .agg(F.sum("total_votos").alias("total_votos"))
        .select(
            *candidate_keys,
            (col("total_votos") / sum_contest_votes()).alias("state_share")
        )
    )
    sort_order = [desc("share"), asc("codigo_municipio")]
    top_municipalities = top_n_per_group(
        municipal_shares, candidate_keys, sort_order, count, "position"
    ).join(state_shares, candidate_keys)
    lift = (col("share") / col("state_share")).alias("lift")
    return top_municipalities.select(
        *candidate_keys, "position", "codigo_municipio", "total_votos", "share", lift
    )


def aggregate_by_size_band(staged: DataFrame, num_bands: int = 10) -> DataFrame:
    """Aggregate presidential results into `num_bands` quantile bands by ascending municipality size."""
    municipality_keys = ("turno", "codigo_municipio")
    votes = filter_presidential(staged).dropna(
        subset=[*municipality_keys, "numero_candidato"]
    )
    municipalities = materialize(
        sum_votes(votes, *municipality_keys, "numero_candidato")
        .groupBy(*municipality_keys)
        .agg(
            F.sum("votos").alias("size"),
            collect_list(struct("numero_candidato", "votos")).alias("ballot"),
        )
    )
    sort_order = ascending("size", "codigo_municipio")
    ranked = rank_within_groups(
        municipalities, ["turno"], sort_order, "position", {"count": lit(1)}
    )
    band = (integer_divide((col("position") - 1) * num_bands, "count") + 1).cast("int")
    totals = (
        ranked.select(
            "turno", band.alias("band"), "size", posexplode("ballot").alias("i", "on")
        )
        .groupBy("turno", "band", "on.numero_candidato")
        .agg(
            count_if(col("i") == 0).alias("municipios"),
            F.min("size").alias("min_size"),
            F.max("size").alias("max_size"),
            F.sum("on.votos").alias("total_votos"),
        )
    )
    band_window = Window.partitionBy("turno", "band")
    return totals.withColumns(
        {
            "municipios": F.sum("municipios").over(band_window),
            "min_size": F.min("min_size").over(band_window),
            "max_size": F.max("max_size").over(band_window),
            "percentual": percent(
                "total_votos", F.sum("total_votos").over(band_window)
            ),
        }
    )


def find_connected_areas(staged: DataFrame) -> DataFrame:
    """Assign each municipality to an area: its connected component via shared electoral zones."""
    municipality_col = "codigo_municipio"
    zone_keys = ["uf", "zona"]
    memberships = materialize(
        staged.dropna(subset=municipality_col)
        .select(municipality_col, *zone_keys)
        .distinct()
    )
    # Edges to each zone's lowest municipality code give the same components as all-pairs edges.
    zones = (
        memberships.dropna(subset="zona")
        .groupBy(zone_keys)
        .agg(F.min(municipality_col).alias("anchor"))
    )
    components = connected_components(
        join_group_aggregates(memberships, zones, zone_keys), municipality_col, "anchor"
    )
    zone_counts = zones.groupBy(col("anchor").alias(municipality_col)).agg(
        F.count("*").alias("zones")
    )
    municipalities = materialize(
        memberships.select(municipality_col)
        .distinct()
        .join(
            components.withColumnRenamed("node", municipality_col),
            municipality_col,
            "left",
        )
        .join(zone_counts, municipality_col, "left")
        .select(
            municipality_col,
            coalesce("component", municipality_col).alias("area_id"),
            "zones",
        )
    )
    areas = municipalities.groupBy("area_id").agg(
        F.count("*").alias("area_municipios"), sum_or_zero("zones").alias("area_zonas")
    )
    return join_group_aggregates(municipalities, areas, ["area_id"]).select(
        municipality_col, *areas.columns
    )


def results_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return presidential results from national level down to zone level in one table."""
    return rollup_presidential_results(read_staged(spark, data_dir))


def blank_void_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each municipality's blank and void vote rate with the statewide rate."""
    return compute_invalid_vote_rates(read_staged(spark, data_dir))


def candidate_strongholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each candidate's top five municipalities by vote share in every state."""
    return get_top_municipalities(read_staged(spark, data_dir))


def size_band_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare presidential results across ten size bands of municipalities."""
    return aggregate_by_size_band(read_staged(spark, data_dir))


def zone_municipality_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the smallest areas in which results by zone and by municipality can be compared."""
    return find_connected_areas(read_staged(spark, data_dir))

"""Party and candidate analyses: votes by office, seat allocation, concentration and correlation."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    asc,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    max_by,
    row_number,
    sequence,
    shiftright,
    size,
    sqrt,
    struct,
    when,
)

from tallyworks.functions.arithmetic import sum_where, integer_divide
from tallyworks.functions.ballots import (
    ALL_OFFICES,
    DEPUTY_OFFICES,
    FEDERAL_DEPUTY,
    FIRST_ROUND,
    GOVERNOR,
    OFFICE_VOTE_COLUMNS,
    PRESIDENT,
    party_number,
)
from tallyworks.marts.staging import (
    SECTION_KEY,
    filter_section_rows,
    read_staged,
    sum_votes,
    filter_valid_votes,
)
from tallyworks.operators.ranking import top_n_per_group
from tallyworks.workspace import materialize

# Party numbers have two digits. Deputy candidate numbers are longer and start with the party number.
_MIN_PARTY_NUMBER = 10
_MIN_DEPUTY_CANDIDATE_NUMBER = 100


def _get_first_round_votes(staged: DataFrame, *offices: int) -> DataFrame:
    return filter_valid_votes(staged).filter(
        (col("turno") == FIRST_ROUND) & col("codigo_cargo").isin(*offices)
    )


def _get_party_votes(staged: DataFrame, *offices: int) -> DataFrame:
    votes = _get_first_round_votes(staged, *offices).filter(
        col("numero_candidato") >= _MIN_PARTY_NUMBER
    )
    return votes.withColumn("partido", party_number("numero_candidato"))


def pivot_party_votes_by_office(staged: DataFrame) -> DataFrame:
    """Sum each party's first-round votes per municipality, with one column per office."""
    office_sums = (
        sum_where(col("codigo_cargo") == office, "quantidade_votos").alias(col_name)
        for office, col_name in OFFICE_VOTE_COLUMNS.items()
    )
    location_cols = ("uf", col("codigo_municipio").alias("cd_municipio"))
    return (
        _get_party_votes(staged, *ALL_OFFICES)
        .groupBy(*location_cols, "partido")
        .agg(*office_sums)
    )


def _apply_dhondt(party_totals: DataFrame, seats: int) -> DataFrame:
    """Add the `seats` each party wins in its state, applying the D'Hondt method to `total_votos`."""
    if seats < 1:
        raise ValueError("a state needs at least one seat")
    votes = col("total_votos")
    divisor = col("divisor")
    # Distinct quotients differ by at least 1 / seats^2, so integers at that scale sort them exactly.
    quotient_parts = [
        integer_divide(votes, divisor),
        integer_divide(votes % divisor * seats**2, divisor),
    ]
    rank_window = Window.partitionBy("uf").orderBy(
        *map(desc, quotient_parts), votes.desc(), "partido"
    )
    return (
        party_totals.withColumn("divisor", explode(sequence(lit(1), lit(seats))))
        .withColumn("claim", row_number().over(rank_window))
        .groupBy(party_totals.columns)
        .agg(count_if(col("claim") <= seats).cast("int").alias("seats"))
    )


def allocate_seats(staged: DataFrame, seats: int = 20) -> DataFrame:
    """Allocate each state's federal deputy `seats` to parties by highest averages (D'Hondt).

    Ties are broken by most votes, then by lowest party number.
    """
    party_totals = sum_votes(
        _get_party_votes(staged, FEDERAL_DEPUTY), "uf", "partido", name="total_votos"
    )
    return _apply_dhondt(party_totals, seats)


def assign_seats_to_candidates(staged: DataFrame, seats: int = 20) -> DataFrame:
    """Assign each party's seats to its candidates with the most individual votes.

    Party-only votes count toward the seat allocation but not toward any candidate. Returns one row
    per seat: if a party has fewer candidates than seats, vacant seats have a null candidate number.
    """
    party_keys = ["uf", "partido"]
    votes = _get_party_votes(staged, FEDERAL_DEPUTY)
    totals = materialize(
        sum_votes(votes, *party_keys, "numero_candidato", name="total_votos")
    )
    party_totals = totals.groupBy(party_keys).agg(
        F.sum("total_votos").alias("total_votos")
    )
    allocation = _apply_dhondt(party_totals, seats).select(
        *party_keys, col("seats").alias("party_seats")
    )
    candidates = totals.filter(col("numero_candidato") >= _MIN_DEPUTY_CANDIDATE_NUMBER)
    sort_order = [desc("total_votos"), asc("numero_candidato")]
    ranked_candidates = top_n_per_group(
        candidates, party_keys, sort_order, seats, "list_position"
    )
    return (
        allocation.filter(col("party_seats") > 0)
        .withColumn("list_position", explode(sequence(lit(1), "party_seats")))
        .join(ranked_candidates, [*party_keys, "list_position"], "left")
        .select(
            *party_keys,
            "list_position",
            "numero_candidato",
            "total_votos",
            "party_seats"
        )
    )


def compute_proportionality(allocation: DataFrame) -> DataFrame:
    """Compute party fragmentation and vote-seat disproportionality per state of a seat allocation.

    The effective number of parties is the Laakso-Taagepera index. `disproportionality` is the
    Gallagher index, in percentage points.
    """
    state_window = Window.partitionBy("uf")
    vote_share = col("vote_share")
    seat_share = col("seat_share")
    shares = allocation.withColumns(
        {
            "vote_share": col("total_votos") / F.sum("total_votos").over(state_window),
            "seat_share": col("seats") / F.sum("seats").over(state_window),
        }
    )
    return shares.groupBy("uf").agg(
        count("*").alias("parties"),
        count_if(seat_share > 0).alias("parties_with_seats"),
        (1 / F.sum(vote_share**2)).alias("effective_parties_by_votes"),
        (1 / F.sum(seat_share**2)).alias("effective_parties_by_seats"),
        (100 * sqrt(F.sum((vote_share - seat_share) ** 2) / 2)).alias(
            "disproportionality"
        ),
        sum_where(seat_share == 0, "total_votos").alias("unrepresented_votes"),
    )


def compute_local_concentration(staged: DataFrame) -> DataFrame:
    """Compute each deputy candidate's vote concentration across the state's municipalities.

    `concentration` is the Herfindahl index. `municipios_metade` is the minimum number of
    municipalities that account for half of the candidate's votes.
    """
    candidate_keys = ("uf", "codigo_cargo", "numero_candidato")
    votes = _get_first_round_votes(staged, *DEPUTY_OFFICES).filter(
        (col("numero_candidato") >= _MIN_DEPUTY_CANDIDATE_NUMBER)
        & isnotnull("codigo_municipio")
    )
    # Group municipalities with equal vote counts into one row. V votes allow at most sqrt(2V)
    # distinct counts, which bounds the window size regardless of the number of municipalities.
    histogram = (
        sum_votes(votes, *candidate_keys, "codigo_municipio")
        .groupBy(*candidate_keys, "votos")
        .agg(count("*").alias("places"), F.min("codigo_municipio").alias("lowest_code"))
    )
    vote_count = col("votos")
    frequency = col("places")
    cumulative_window = Window.partitionBy(*candidate_keys).orderBy(vote_count.desc())
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_totals = histogram.withColumns(
        {
            "total": F.sum(vote_count * frequency).over(full_window),
            "above": F.sum(vote_count * frequency).over(cumulative_window)
            - vote_count * frequency,
        }
    )
    votes_to_half = greatest(shiftright(col("total") + 1, 1) - col("above"), lit(0))
    municipalities_needed = least(
        integer_divide(votes_to_half + vote_count - 1, vote_count), frequency
    )
    metrics = with_totals.groupBy(*candidate_keys).agg(
        F.max("total").alias("total_votos"),
        F.sum(frequency).alias("municipios"),
        F.sum(frequency * (vote_count / col("total")) ** 2).alias("concentration"),
        F.sum(municipalities_needed).alias("municipios_metade"),
        max_by("lowest_code", vote_count).alias("principal_municipio"),
    )
    raw_column_names = {"codigo_cargo": "cd_cargo", "numero_candidato": "nr_votavel"}
    return metrics.withColumnsRenamed(raw_column_names)


def _compute_share_moments(staged: DataFrame) -> DataFrame:
    """Aggregate products of presidential and governor vote shares over each state's sections.

    Both of a section's share arrays get a sentinel entry with a null number and a share of 1. Its
    products equal the original shares, so the same pass yields their sums and the section count.
    """
    office = col("codigo_cargo")
    votes = filter_section_rows(_get_first_round_votes(staged, PRESIDENT, GOVERNOR))
    totals = sum_votes(votes, "uf", *SECTION_KEY, office, "numero_candidato")
    share = col("votos") / F.sum("votos").over(
        Window.partitionBy("uf", *SECTION_KEY, office)
    )

    def collect_shares(office_code: int) -> Column:
        entry = struct(col("numero_candidato").alias("number"), "share")
        sentinel = struct(
            lit(None).cast("int").alias("number"), lit(1.0).alias("share")
        )
        return array_append(collect_list(when(office == office_code, entry)), sentinel)

    sections = (
        totals.repartition("uf", *SECTION_KEY)
        .withColumn("share", share)
        .groupBy("uf", *SECTION_KEY)
        .agg(
            collect_shares(PRESIDENT).alias("presidents"),
            collect_shares(GOVERNOR).alias("governors"),
        )
        .filter((size("presidents") > 1) & (size("governors") > 1))
    )
    product = col("x") * col("y")
    return (
        sections.select(
            "uf", "governors", inline("presidents").alias("numero_presidente", "x")
        )
        .select("*", inline("governors").alias("numero_governador", "y"))
        .groupBy("uf", "numero_presidente", "numero_governador")
        .agg(
            count("*").alias("present"),
            F.sum(product).alias("sum"),
            F.sum(product * product).alias("squares"),
            (F.min(product) < F.max(product)).alias("differs"),
        )
    )


def compute_share_correlations(staged: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of section vote shares per state and president-governor pair."""
    moments = materialize(_compute_share_moments(staged))
    president = col("numero_presidente")
    governor = col("numero_governador")
    stats_struct = struct("present", "sum", "squares", "differs")
    section_counts = moments.filter(president.isNull() & governor.isNull())
    president_moments = moments.filter(president.isNotNull() & governor.isNull())
    governor_moments = moments.filter(president.isNull() & governor.isNotNull())
    pair_keys = ["uf", "numero_presidente", "numero_governador"]
    pairs = (
        section_counts.select("uf", col("present").alias("sections"))
        .join(president_moments.select("uf", president, stats_struct.alias("x")), "uf")
        .join(governor_moments.select("uf", governor, stats_struct.alias("y")), "uf")
        .join(moments.select(*pair_keys, col("sum").alias("xy")), pair_keys, "left")
    )
    n = col("sections")
    x = col("x")
    y = col("y")

    def compute_centered_norm(stats: Column) -> Column:
        has_variance = stats["differs"] | (stats["present"] < n)
        return when(has_variance, sqrt(F.abs(stats["squares"] - stats["sum"] ** 2 / n)))

    co_moment = coalesce("xy", lit(0.0)) - x["sum"] * y["sum"] / n
    # Clamp to [-1, 1]: rounding error can leave the norm product just below the absolute co-moment.
    norm_product = compute_centered_norm(x) * compute_centered_norm(y)
    correlation = when(
        norm_product > 0, co_moment / greatest(norm_product, F.abs(co_moment))
    )
    return pairs.select(*pair_keys, n, correlation.alias("correlation"))


def party_vote_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each party's first-round votes for all five offices, per municipality."""
    return pivot_party_votes_by_office(read_staged(spark, data_dir, ALL_OFFICES))


def deputy_seat_allocation(
    spark: SparkSession, data_dir: str, seats: int = 20
) -> DataFrame:
    """Allocate federal deputy seats to parties in each state based on their votes."""
    return allocate_seats(read_staged(spark, data_dir, [FEDERAL_DEPUTY]), seats)


def elected_deputies(spark: SparkSession, data_dir: str, seats: int = 20) -> DataFrame:
    """List the federal deputy candidates elected for each party in each state."""
    return assign_seats_to_candidates(
        read_staged(spark, data_dir, [FEDERAL_DEPUTY]), seats
    )


def seat_proportionality(
    spark: SparkSession, data_dir: str, seats: int = 20
) -> DataFrame:
    """Measure how proportional each state's federal deputy seats are to its votes."""
    return compute_proportionality(deputy_seat_allocation(spark, data_dir, seats))


def vote_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each deputy candidate's votes are across municipalities."""
    return compute_local_concentration(read_staged(spark, data_dir, DEPUTY_OFFICES))


def ticket_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the section-level vote shares of candidates for president and governor."""
    return compute_share_correlations(read_staged(spark, data_dir))

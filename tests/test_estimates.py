"""Validate estimates and models using exact results, brute-force references and holdout accuracy."""

import math
import random
from functools import cache

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tallyworks.estimates import (
    anomalies,
    profiles,
    runoff,
    sampling,
    sketches,
    transfers,
)
from tallyworks.estimates.paired_sections import PairedSections
from tallyworks.estimates.projection import early_count_projection, project_count
from tallyworks.marts.staging import read_staged
from tallyworks.operators.moments import ConvergenceError
from tests import brute_force
from tests.compare import assert_rows_equal, collect_records, fetch_statement_records
from tests.made_up import create_staged_df, make_vote, write_tables

SECTION_KEY = ["codigo_municipio", "zona", "secao"]


@pytest.fixture(scope="module")
def stray_data(tmp_path_factory, small_data) -> str:
    """Extend the sample election with single-vote rows for 1,500 spurious ballot numbers."""
    rows = brute_force.read_table(small_data, "raw_votes")
    rng = random.Random(0)
    for turno, num_spurious in [(1, 1500), (2, 60)]:
        source_rows = [
            row for row in rows if (row["cd_cargo"], row["nr_turno"]) == (1, turno)
        ]
        numbers = range(100, 100 + num_spurious)
        rows += [
            rng.choice(source_rows) | {"nr_votavel": number, "qt_votos": 1}
            for number in numbers
        ]
    return write_tables(tmp_path_factory.mktemp("strays"), raw_votes=rows)


@pytest.fixture(params=["medium_data", "odd_data", "stray_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


@cache
def staged_rows(data: str) -> pd.DataFrame:
    return pd.DataFrame(fetch_statement_records("staging_build", data))


def read_presidential_votes(
    data: str, turno: int, location_keys: list[str], valid_only: bool
) -> pd.DataFrame:
    rows = staged_rows(data).dropna(subset=[*location_keys, "numero_candidato"])
    rows = rows[(rows.codigo_cargo == 1) & (rows.turno == turno)]
    return rows[~rows.numero_candidato.isin([95, 96])] if valid_only else rows


def pivot_presidential_votes(
    data: str, turno: int, location_keys: list[str], valid_only: bool = False
) -> pd.DataFrame:
    """Pivot presidential votes to one row per location and one column per ballot number."""
    rows = read_presidential_votes(data, turno, location_keys, valid_only)
    return rows.pivot_table(
        "quantidade_votos", location_keys, "numero_candidato", "sum", fill_value=0
    )


def compute_vote_shares(votes: pd.DataFrame) -> pd.DataFrame:
    return votes.div(votes.sum(axis=1), axis=0)


def get_paired_rounds(
    data: str, valid_only: bool = True
) -> tuple[pd.DataFrame, pd.DataFrame, int]:
    round1, round2 = (
        pivot_presidential_votes(data, turno, SECTION_KEY, valid_only)
        for turno in (1, 2)
    )
    common_sections = round1.index.intersection(round2.index).sort_values()
    return (
        round1.loc[common_sections],
        round2.loc[common_sections],
        round1.sum().idxmax(),
    )


def table(df, index) -> pd.DataFrame:
    return pd.DataFrame(collect_records(df)).set_index(index).sort_index()


def is_close_count(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def filter_rows_for_result(
    rows: pd.DataFrame, result: dict, keys: list[str]
) -> pd.DataFrame:
    for key in keys:
        rows = rows[
            rows[key].isna() if result[key] is None else rows[key] == result[key]
        ]
    return rows


def test_candidate_coverage(spark, data):
    rows = staged_rows(data).assign(uf=lambda df: df.uf.where(df.codigo_cargo != 1))
    keys = ["numero_candidato", "turno", "nome_cargo", "uf"]
    results = collect_records(sketches.approx_candidate_coverage(spark, data))
    assert len(results) == len(rows[keys].drop_duplicates())
    for result in results:
        group = filter_rows_for_result(rows, result, keys)
        assert result["total_votos"] == group.quantidade_votos.sum()
        assert is_close_count(
            result["municipios_aprox"], group.codigo_municipio.nunique()
        )
        assert is_close_count(
            result["secoes_aprox"], len(group[SECTION_KEY].dropna().drop_duplicates())
        )


def test_coverage_estimates_are_invariant_to_duplicates_and_partitioning(spark):
    municipality_codes = explode(sequence(lit(1).cast("long"), lit(60_000)))
    staged_df = create_staged_df(spark, [make_vote(10, 1)]).withColumn(
        "codigo_municipio", municipality_codes
    )
    baseline, with_duplicates = (
        sketches.estimate_candidate_reach(df)
        .select("municipios_aprox", "secoes_aprox")
        .first()
        for df in (staged_df, staged_df.union(staged_df).repartition(7))
    )
    assert baseline == with_duplicates
    assert all(is_close_count(estimate, 60_000) for estimate in baseline)


def test_sections_reporting(spark, data):
    rows = staged_rows(data).dropna(subset=["turno", "created_at", *SECTION_KEY])
    rows = rows.assign(day=rows.created_at.dt.date)
    results = collect_records(sketches.approx_sections_reporting(spark, data))
    assert len(results) == len(rows[["turno", "uf", "day"]].drop_duplicates())
    for result in results:
        group = filter_rows_for_result(rows, result, ["turno", "uf"])
        daily = group[group.day == result["load_date"]]
        cumulative = group[group.day <= result["load_date"]]
        assert result["row_count"] == len(daily)
        assert is_close_count(
            result["sections_day"], len(daily[SECTION_KEY].drop_duplicates())
        )
        assert is_close_count(
            result["sections_to_date"], len(cumulative[SECTION_KEY].drop_duplicates())
        )


def test_section_quantiles(spark, data):
    rows = staged_rows(data)
    section_keys = ["turno", "uf", *SECTION_KEY]
    rows = rows[rows.codigo_cargo == 1]
    votes = rows.groupby([*section_keys, "numero_candidato"]).quantidade_votos.sum()
    share = votes / votes.groupby(section_keys).transform("sum")
    groups = share.groupby(["turno", "uf", "numero_candidato"])
    results = table(sketches.approx_section_quantiles(spark, data), groups.keys)
    assert len(results) == len(groups)
    for key, values in groups:
        sorted_values, n = sorted(values), len(values)
        assert results.sections[key] == n
        for name, q in {"p05": 0.05, "p50": 0.5, "p95": 0.95}.items():
            min_rank = max(math.floor((q - 0.01) * n), 1)
            max_rank = math.ceil((q + 0.01) * n)
            assert results[name][key] in sorted_values[min_rank - 1 : max_rank]


def test_quick_count(spark, data, tmp_path):
    votes = pivot_presidential_votes(data, 2, ["uf", *SECTION_KEY], valid_only=True)
    stratum_sizes = votes.groupby("uf").size()
    expected_sizes = np.minimum(
        stratum_sizes, np.maximum(30, np.ceil(stratum_sizes / 10))
    )
    sample_dir = str(tmp_path / "sample")

    result = table(
        sampling.quick_count(spark, data, folder=sample_dir), "numero_candidato"
    )

    sample = table(spark.read.parquet(sample_dir), ["uf", *SECTION_KEY])
    assert (
        sample.index.is_unique and (sample.groupby("uf").size() == expected_sizes).all()
    )
    assert np.allclose(sample.groupby("uf").weight.sum(), stratum_sizes)
    assert (result.sections_total == len(votes)).all()
    assert (result.sections_sampled == len(sample)).all()
    weighted_totals = votes.loc[sample.index].mul(sample.weight, axis=0).sum()
    assert np.allclose(
        result.percentual_estimado, 100 * weighted_totals / weighted_totals.sum()
    )


def test_quick_count_is_within_tolerance_and_deterministic_per_seed(spark, medium_data):
    votes = pivot_presidential_votes(medium_data, 2, SECTION_KEY, valid_only=True).sum()
    baseline, same_seed, different_seed = (
        table(sampling.quick_count(spark, medium_data, seed), "numero_candidato")
        for seed in (1, 1, 2)
    )
    abs_errors = (baseline.percentual_estimado - 100 * votes / votes.sum()).abs()
    assert (abs_errors <= 100 / np.sqrt(baseline.sections_sampled)).all()
    assert np.allclose(baseline, same_seed) and not np.allclose(
        baseline, different_seed
    )


def test_similar_municipalities(spark, data):
    shares = compute_vote_shares(
        pivot_presidential_votes(data, 1, ["codigo_municipio"])
    )
    expected = []
    for code, vector in shares.iterrows():
        distances = ((shares.drop(code) - vector) ** 2).sum(axis=1) ** 0.5
        nearest = distances.sort_values(kind="stable").head(5).items()
        expected += [
            (int(code), rank, int(neighbour), d)
            for rank, (neighbour, d) in enumerate(nearest, 1)
        ]
    assert_rows_equal(profiles.similar_municipalities(spark, data), expected)


def test_clustering_converges(spark, data):
    votes = pivot_presidential_votes(data, 1, ["codigo_municipio"])
    result = table(profiles.municipality_clusters(spark, data), "codigo_municipio")
    assert list(result.total_votos) == list(votes.sum(axis=1))
    assert set(result.cluster) == set(range(5))
    centroids = (
        compute_vote_shares(votes).groupby(result.cluster.to_numpy()).mean().to_numpy()
    )
    distances = np.linalg.norm(
        compute_vote_shares(votes).to_numpy()[:, None] - centroids, axis=2
    )
    assert np.allclose(
        result.distance, distances[range(len(result)), result.cluster], atol=1e-9
    )
    assert (result.distance <= distances.min(axis=1) + 0.001).all()


def test_clusters_do_not_depend_on_partitioning(spark, medium_data):
    original = profiles.Profiles.of(read_staged(spark, medium_data))
    repartitioned = profiles.Profiles(original.table.repartition(5), original.width)
    expected = [
        row.values()
        for row in collect_records(profiles.cluster_profiles(original, starts=1))
    ]
    assert_rows_equal(profiles.cluster_profiles(repartitioned, starts=1), expected)


def test_five_distinct_profiles_form_five_clusters_despite_imbalance(spark):
    vote_counts = [1] * 200 + [2, 3, 4, 999_999]
    rows = [
        make_vote(number, votes, cd_municipio=municipality)
        for municipality, vote_count in enumerate(vote_counts)
        for number, votes in [(10, vote_count), (20, 1_000_000 - vote_count)]
    ]
    clusters_df = profiles.cluster_profiles(
        profiles.Profiles.of(create_staged_df(spark, rows)), starts=1
    )
    assert_rows_equal(
        clusters_df.groupBy("cluster").count().select("count"), [(200,), *[(1,)] * 4]
    )


def test_voting_axes(spark, data):
    shares = compute_vote_shares(
        pivot_presidential_votes(data, 1, ["codigo_municipio"])
    )
    centred = (shares - shares.mean()).to_numpy()
    axes = np.linalg.svd(centred, full_matrices=False).Vh[:2]
    axes *= np.sign(axes[[0, 1], np.abs(axes).argmax(axis=1)])[:, None]
    result = table(profiles.voting_axes(spark, data), "codigo_municipio")
    assert np.allclose(result[["axis_1", "axis_2"]], centred @ axes.T, atol=1e-9)


def test_two_candidate_pca_has_one_axis_oriented_to_lower_ballot_number(spark):
    rows = [
        make_vote(10, 3),
        make_vote(20, 1),
        make_vote(10, 1, cd_municipio=2),
        make_vote(20, 3, cd_municipio=2),
    ]
    projected_df = profiles.project_onto_principal_axes(
        profiles.Profiles.of(create_staged_df(spark, rows))
    )
    assert_rows_equal(
        projected_df, [(1, 4, 0.125**0.5, 0.0), (2, 4, -(0.125**0.5), 0.0)]
    )


def test_transfer_matrix_is_near_optimal(spark, data):
    round1, round2, _ = get_paired_rounds(data, valid_only=False)
    round1, round2 = (votes.loc[:, votes.any()] for votes in (round1, round2))
    result = table(transfers.vote_transfer_matrix(spark, data), ["origem", "destino"])
    fractions = result.fraction.unstack()
    assert list(fractions.columns) == list(round2.columns)
    assert dict(result.votos_origem.groupby("origem").max()) == dict(round1.sum())
    assert (result.fraction >= 0).all() and np.allclose(fractions.sum(axis=1), 1)
    # The loss is convex, so its linear approximation bounds the optimality gap.
    x = compute_vote_shares(round1).to_numpy()
    fitted_matrix = fractions.to_numpy()
    residuals = x @ fitted_matrix - compute_vote_shares(round2).to_numpy()
    gradient = 2 * x.T @ residuals
    assert (gradient * fitted_matrix).sum() - gradient.min(axis=1).sum() <= 0.001 * (
        residuals**2
    ).sum()


def test_runoff_share_model_outperforms_uniform_swing_baseline(spark, medium_data):
    round1, round2, round1_leader = get_paired_rounds(medium_data)
    result = table(runoff.runoff_share_model(spark, medium_data), SECTION_KEY)
    assert np.allclose(result.share_1, compute_vote_shares(round1)[round1_leader])
    assert np.allclose(result.share_2, compute_vote_shares(round2)[round1_leader])
    assert result.predicted.between(0, 1).all()
    rmse = ((result.predicted - result.share_2) ** 2).mean() ** 0.5
    assert rmse < 0.9 * np.std(result.share_2 - result.share_1)


def test_flip_probabilities_have_high_auc_and_are_calibrated(spark, medium_data):
    round1, round2, _ = get_paired_rounds(medium_data)
    result = table(runoff.section_flip_model(spark, medium_data), SECTION_KEY)
    assert list(result.lider_1) == list(round1.idxmax(axis=1))
    assert list(result.lider_2) == list(round2.idxmax(axis=1))
    assert (result.flipped == (result.lider_1 != result.lider_2)).all()
    flipped, stable = (
        result.probability[result.flipped == label].to_numpy()
        for label in (True, False)
    )
    assert (flipped[:, None] > stable).mean() > 0.9
    assert abs(result.probability.mean() - result.flipped.mean()) < 0.01


def test_flip_probabilities_are_robust_to_missing_rows(spark, medium_data):
    """Round 1 cannot predict missing runoff rows, so measure AUC only where both finalists have rows."""
    staged_df = read_staged(spark, medium_data)
    staged_df = staged_df.where(
        pmod(xxhash64(*SECTION_KEY, "turno", "numero_candidato"), 8) > 0
    )
    result = table(runoff.predict_flips(PairedSections.of(staged_df)), SECTION_KEY)
    finalists_df = staged_df.where(
        "codigo_cargo = 1 AND turno = 2 AND numero_candidato < 95"
    ).dropna()
    counts_df = finalists_df.groupBy(SECTION_KEY).agg(
        count_distinct("numero_candidato").alias("numbers")
    )
    complete = result[
        result.index.isin(table(counts_df.where("numbers = 2"), SECTION_KEY).index)
    ]
    flipped, stable = (
        complete.probability[complete.flipped == label].to_numpy()
        for label in (True, False)
    )
    assert (flipped[:, None] > stable).mean() > 0.85
    assert abs(result.probability.mean() - result.flipped.mean()) < 0.01


@pytest.mark.parametrize(
    ("model", "output"),
    [(runoff.predict_shares, "predicted"), (runoff.predict_flips, "probability")],
)
def test_predictions_have_no_target_leakage_within_municipality(
    spark, odd_data, model, output
):
    staged_df = read_staged(spark, odd_data)
    condition = "codigo_municipio = 1 AND turno = 2 AND numero_candidato = 20"
    perturbed_votes = when(expr(condition), 5000).otherwise(col("quantidade_votos"))
    before, after = (
        table(model(PairedSections.of(df)), SECTION_KEY)[output]
        for df in (staged_df, staged_df.withColumn("quantidade_votos", perturbed_votes))
    )
    assert list(before.index) == list(get_paired_rounds(odd_data)[0].index)
    assert before.between(0, 1).all()
    assert np.allclose(before.loc[1], after.loc[1], rtol=0, atol=1e-9)
    assert not np.allclose(before.drop(1), after.drop(1))


def test_spurious_ballot_numbers_share_a_feature_and_can_lead_a_section(
    spark, stray_data
):
    round1, round2, round1_leader = get_paired_rounds(stray_data)
    sections = PairedSections.of(read_staged(spark, stray_data))
    flips, shares = (
        table(model(sections), SECTION_KEY)
        for model in (runoff.predict_flips, runoff.predict_shares)
    )
    assert list(flips.lider_1) == list(round1.idxmax(axis=1))
    assert list(flips.lider_2) == list(round2.idxmax(axis=1))
    assert np.allclose(shares.share_1, compute_vote_shares(round1)[round1_leader])
    assert (
        flips.probability.between(0, 1).all() and shares.predicted.between(0, 1).all()
    )


@pytest.mark.parametrize(
    ("module", "limit", "job"),
    [
        (transfers, "_MOST_STEPS", transfers.vote_transfer_matrix),
        (runoff, "_MOST_NEWTON_STEPS", runoff.section_flip_model),
        (profiles, "_MOST_PASSES", profiles.municipality_clusters),
    ],
)
def test_fit_raises_convergence_error_at_iteration_limit(
    spark, odd_data, monkeypatch, module, limit, job
):
    monkeypatch.setattr(module, limit, 1)
    with pytest.raises(ConvergenceError):
        job(spark, odd_data)


def sort_sections_by_count_time(data: str, sections: pd.Index) -> pd.Index:
    times = (
        read_presidential_votes(data, 2, SECTION_KEY, valid_only=True)
        .groupby(SECTION_KEY)
        .created_at.min()
    )
    return times[sections].sort_values(kind="stable").index


def test_early_and_final_shares_are_exact(spark, data):
    _, round2, round1_leader = get_paired_rounds(data)
    sorted_votes = round2.loc[sort_sections_by_count_time(data, round2.index)]
    expected = []
    for percent in (10, 25, 50):
        counted = sorted_votes.head(math.ceil(len(sorted_votes) * percent / 100))
        early_share, final_share = (
            float(x[round1_leader].sum() / x.sum().sum()) for x in (counted, round2)
        )
        expected.append((percent, len(counted), early_share, final_share))
    assert_rows_equal(
        early_count_projection(spark, data).drop("projected_share"), expected
    )


def test_projections_are_accurate_without_leakage_from_uncounted_sections(
    spark, medium_data
):
    result = table(early_count_projection(spark, medium_data), "counted_percent")
    assert ((result.early_share - result.final_share).abs() > 0.03).all()
    assert ((result.projected_share - result.final_share).abs() < 0.01).all()

    last_section = sort_sections_by_count_time(
        medium_data, get_paired_rounds(medium_data)[1].index
    )[-1]
    is_last_section = array(*SECTION_KEY) == lit([int(part) for part in last_section])
    perturbed_votes = when(is_last_section & (col("turno") == 2), 10**6).otherwise(
        col("quantidade_votos")
    )
    perturbed_df = read_staged(spark, medium_data).withColumn(
        "quantidade_votos", perturbed_votes
    )
    perturbed_result = table(
        project_count(PairedSections.of(perturbed_df)), "counted_percent"
    )
    assert np.allclose(
        perturbed_result.projected_share, result.projected_share, rtol=0, atol=1e-9
    )
    assert not np.allclose(perturbed_result.final_share, result.final_share)


def test_runoff_inconsistent_with_first_round_ranks_first_for_audit(spark):
    rng = np.random.default_rng(11)
    rows = []
    for section in range(300):
        base_votes = 50 + section // 3
        for office, turno in [(1, 1), (3, 1), (5, 1), (1, 2)]:
            # Inject an anomaly: give section 7 a runoff result typical of a very different section.
            votes = (140 if (section, turno) == (7, 2) else base_votes) + int(
                rng.integers(-5, 6)
            )
            tallies = {10: votes, 20: 190 - votes, 96: int(rng.integers(8, 13))}
            overrides = {"nu_secao": section, "cd_cargo": office, "nr_turno": turno}
            if (section % 10, office) != (0, 5):
                rows += [make_vote(*tally, **overrides) for tally in tallies.items()]

    ranked = table(anomalies.rank_sections(create_staged_df(spark, rows)), "audit_rank")

    assert list(ranked.index) == list(range(1, 301))
    assert ranked.secao[1] == 7 and ranked.main_figure[1].endswith("favourite_share")
    assert ranked.anomaly_score[1] > 3 * ranked.anomaly_score[2]


def test_every_section_gets_a_finite_anomaly_score(spark, data):
    rows = staged_rows(data)
    eligible_rows = rows[
        (rows.turno == 1) | ((rows.turno == 2) & (rows.codigo_cargo == 1))
    ]
    ranked = table(anomalies.section_anomaly_model(spark, data), "audit_rank")
    assert len(ranked) == len(eligible_rows[SECTION_KEY].dropna().drop_duplicates())
    assert (
        np.isfinite(ranked.anomaly_score).all()
        and ranked.anomaly_score.is_monotonic_decreasing
    )

import math
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallyworks.llm.markov import (
    SYMBOL_DTYPE,
    HiddenMarkovModel,
    PackedSequences,
    TrainingConfig,
    baum_welch,
)
from tallyworks.llm.scoring import language_model_scores, score_documents
from tests.llm.brute_force import compute_unigram_scores
from tests.llm.made_up import collect_by_doc_id, create_documents_df

SEQUENCES = [[2], [0, 3, 3, 1, 2], [1, 0], [3, 3, 0, 1, 1]]


@pytest.fixture
def model() -> HiddenMarkovModel:
    dirichlet = np.random.default_rng(1).dirichlet
    return HiddenMarkovModel(
        dirichlet([1] * 3), dirichlet([1] * 3, 3), dirichlet([1] * 4, 3)
    )


def make_steps(sequences) -> PackedSequences:
    return PackedSequences(
        np.concatenate(sequences), np.array([len(sequence) for sequence in sequences])
    )


def compute_path_probabilities(
    model: HiddenMarkovModel, symbols: list[int]
) -> dict[tuple, float]:
    """Return the joint probability of `symbols` and each possible hidden state path."""
    return {
        path: model.start[path[0]]
        * math.prod(model.transition[state_pair] for state_pair in pairwise(path))
        * math.prod(model.emission[path, symbols])
        for path in product(range(3), repeat=len(symbols))
    }


def test_forward_algorithm_sums_over_all_paths(model):
    expected = [
        math.log10(sum(compute_path_probabilities(model, symbols).values()))
        for symbols in SEQUENCES
    ]
    assert model.log10_likelihoods(make_steps(SEQUENCES)) == pytest.approx(expected)


def test_long_sequences_do_not_underflow(model):
    uniform_emission_model = HiddenMarkovModel(
        model.start, model.transition, np.full((3, 10), 0.1)
    )
    assert uniform_emission_model.log10_likelihoods(
        make_steps([[7] * 20_000])
    ) == pytest.approx([-20_000])


def test_expected_counts_weight_paths_by_posterior_probability(model):
    expected = np.zeros((3, 1 + 3 + 4))
    for symbols in SEQUENCES:
        path_probabilities = compute_path_probabilities(model, symbols)
        for path, probability in path_probabilities.items():
            events = [
                (path[0], 0),
                *((state, 1 + next_state) for state, next_state in pairwise(path)),
            ]
            events += [
                (state, 4 + symbol) for state, symbol in zip(path, symbols, strict=True)
            ]
            for event in events:
                expected[event] += probability / sum(path_probabilities.values())
    assert model.expected_counts(make_steps(SEQUENCES)) == pytest.approx(expected)


def test_training_increases_likelihood_regardless_of_partitioning(spark):
    rng = np.random.default_rng(0)
    sequences = [rng.integers(0, 3, 60) + 3 * (i % 2) for i in range(80)]
    sequences_df = spark.createDataFrame(
        [(sequence.astype(SYMBOL_DTYPE).tobytes(),) for sequence in sequences],
        "symbols binary",
    )

    def fit_and_score(num_partitions: int, passes: int) -> float:
        fitted = baum_welch(
            sequences_df.repartition(num_partitions),
            np.full(6, 1 / 6),
            TrainingConfig(2, passes),
        )
        return fitted.log10_likelihoods(make_steps(sequences)).sum()

    log_likelihood = fit_and_score(1, 4)
    assert fit_and_score(1, 0) < fit_and_score(1, 1) < log_likelihood
    assert log_likelihood == pytest.approx(fit_and_score(5, 4), rel=1e-5)
    assert log_likelihood == pytest.approx(
        80 * (60 * math.log10(1 / 3) + math.log10(1 / 2)), rel=0.01
    )


@pytest.mark.parametrize(("passes", "warns"), [(1, True), (10**6, False)])
def test_training_stops_on_convergence_or_logs_warning(spark, caplog, passes, warns):
    symbols = np.array([0] * 89 + [1] * 9, SYMBOL_DTYPE).tobytes()
    sequences_df = spark.range(1, numPartitions=1).select(lit(symbols).alias("symbols"))
    fitted = baum_welch(sequences_df, np.full(2, 0.5), TrainingConfig(1, passes))
    assert fitted.emission[0] == pytest.approx([0.9, 0.1], rel=1e-4)
    assert ("has not converged" in caplog.text) == warns


def test_baseline_matches_brute_force(spark, corpus, texts):
    scored = collect_by_doc_id(language_model_scores(spark, corpus))
    expected = compute_unigram_scores(texts)
    assert scored.keys() == expected.keys()
    for doc_id, row in scored.items():
        assert -math.inf < row.pop("score") < 0
        assert row == pytest.approx(expected[doc_id], rel=1e-9)


def test_model_beats_the_baseline_on_held_out_text(spark, medium_data):
    scores = language_model_scores(spark, medium_data).where("held_out").toPandas()
    assert (scores.score > scores.base_score).mean() > 0.9
    assert (scores.score.sum() - scores.base_score.sum()) / scores.n_tokens.sum() > 0.2


def test_empty_training_set_yields_uniform_model(spark):
    (row,) = collect_by_doc_id(
        score_documents(
            create_documents_df(spark, ["a b"]), lit(True), TrainingConfig(passes=1)
        )
    ).values()
    assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (3, 0, 0)
    assert row["base_score"] == pytest.approx(0)
    assert row["score"] == pytest.approx(3 * math.log10(1 / 257))

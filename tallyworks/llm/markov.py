"""A hidden Markov model over symbol sequences, trained with distributed Baum-Welch.

Each sequence is a row with a binary `symbols` column. In each iteration, every task runs
forward-backward on its partition and emits expected counts, which Spark sums. Only these
aggregates, which are the same size as the model, are collected to the driver.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.chunks import (
    map_partition_chunks,
    offsets,
    expand_run_lengths,
    share,
)

logger = logging.getLogger(__name__)

SYMBOL_DTYPE = np.dtype("<u2")


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and stopping criteria for Baum-Welch training.

    Each iteration scans all symbols and increases their likelihood. Training stops when the gain in
    log10 probability per symbol falls below `tolerance`, or with a warning after `passes`
    iterations. Training splits sequences into segments of `piece_length`, so long sequences can be
    processed as a vectorized batch. Scoring never splits sequences.
    """

    states: int = 8
    passes: int = 6
    piece_length: int = 256
    seed: int = 0
    tolerance: float = 1e-5


class PackedSequences:
    """Sequences packed in time-major order, longest first, so each time step is a single slice."""

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray):
        self.sequences = len(lengths)
        self.sequence, time_steps = expand_run_lengths(lengths)
        length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
        step_offsets = offsets(np.bincount(time_steps))
        self.place = step_offsets[time_steps] + length_ranks[self.sequence]
        self.symbols = np.empty(len(symbols), np.intp)
        self.symbols[self.place] = symbols
        self.first = slice(0, step_offsets[1])
        self._bounds = step_offsets.tolist()

    def moves(self, backwards: bool = False) -> Iterator[tuple[slice, slice]]:
        """Yield (previous, current) slices of the sequences active at each step after the first."""
        steps = range(1, len(self._bounds) - 1)
        for step in reversed(steps) if backwards else steps:
            prev_start, start, end = self._bounds[step - 1 : step + 2]
            yield slice(prev_start, prev_start + end - start), slice(start, end)


@dataclass(frozen=True)
class HiddenMarkovModel:
    """HMM probabilities: `start[state]`, `transition[state, next]`, `emission[state, symbol]`."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    def log10_likelihoods(self, batch: PackedSequences) -> np.ndarray:
        """Return each sequence's exact log10 likelihood, marginalized over all state paths."""
        _, scales = self._forward(batch, self.emission.take(batch.symbols, axis=1))
        return np.bincount(
            batch.sequence, np.log10(scales)[batch.place], batch.sequences
        )

    def expected_counts(self, batch: PackedSequences) -> np.ndarray:
        """Return the expected start, transition and emission counts for each state."""
        emission_probs = self.emission.take(batch.symbols, axis=1)
        forward, scales = self._forward(batch, emission_probs.copy())
        emission_probs /= scales
        backward = np.ones_like(forward)
        transitions = np.zeros(self.transition.shape)
        for previous, current in batch.moves(backwards=True):
            weighted_backward = emission_probs[:, current] * backward[:, current]
            transitions += forward[:, previous] @ weighted_backward.T
            backward[:, previous] = self.transition @ weighted_backward
        forward *= backward
        num_symbols = self.emission.shape[1]
        emissions = [
            np.bincount(batch.symbols, weights, num_symbols) for weights in forward
        ]
        starts = forward[:, batch.first].sum(axis=1)
        return np.column_stack(
            [starts, transitions * self.transition, np.array(emissions)]
        )

    def _forward(
        self, batch: PackedSequences, emission_probs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return normalized forward probabilities and scale factors. Overwrites `emission_probs`."""
        scales = np.empty(len(batch.symbols), emission_probs.dtype)

        def update_step(current: slice, prior: np.ndarray) -> None:
            joint = emission_probs[:, current]
            joint *= prior
            joint /= np.add.reduce(joint, out=scales[current])

        update_step(batch.first, self.start[:, None])
        transposed_transition = np.ascontiguousarray(self.transition.T)
        for previous, current in batch.moves():
            update_step(current, transposed_transition @ emission_probs[:, previous])
        return emission_probs, scales

    def in_single_precision(self) -> "HiddenMarkovModel":
        """Return a float32 copy, which is precise enough for expected counts and twice as fast."""
        params = self.start, self.transition, self.emission
        return HiddenMarkovModel(*(param.astype(np.float32) for param in params))


def read_sequences(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated `symbols` and the lengths of a chunk of non-empty sequences."""
    rows = chunk["symbols"].to_pylist()
    lengths = np.fromiter(map(len, rows), np.int64) // SYMBOL_DTYPE.itemsize
    return np.frombuffer(b"".join(rows), SYMBOL_DTYPE), lengths


def baum_welch(
    sequences: DataFrame,
    background: np.ndarray,
    config: TrainingConfig = TrainingConfig(),
) -> HiddenMarkovModel:
    """Fit an HMM to `sequences`. `background` must give every symbol a positive prior probability.

    If there are no sequences, every state's emission distribution equals `background`.
    """
    model = _initialize_model(background, config)
    gain = np.inf
    prior = background * len(background) / config.states
    for _ in range(config.passes):
        counts = _compute_expected_counts(sequences, model, config.piece_length)
        starts, transitions, emissions = np.split(
            counts, [1, 1 + config.states], axis=1
        )
        model, total_gain = _reestimate_model(
            model, starts[:, 0] + 0.1, transitions + 0.1, emissions + prior
        )
        gain = total_gain / max(emissions.sum(), 1)
        if gain < config.tolerance:
            return model
    logger.warning(
        "Baum-Welch has not converged in %d passes; the last gained %.2g in log10 per symbol",
        config.passes,
        gain,
    )
    return model


def _reestimate_model(
    model: HiddenMarkovModel, *counts: np.ndarray
) -> tuple[HiddenMarkovModel, float]:
    """Re-estimate the model from start, transition and emission counts (M-step).

    Also returns the improvement in fit to these counts, which is a lower bound on the gain in log10
    posterior probability and needs no extra pass over the data.
    """
    old_params = (model.start, model.transition, model.emission)
    new_params = list(map(_normalize_counts, counts))
    terms = zip(counts, old_params, new_params, strict=True)
    gain = sum((count * np.log10(new / old)).sum() for count, old, new in terms)
    return HiddenMarkovModel(*new_params), gain


def _initialize_model(
    background: np.ndarray, config: TrainingConfig
) -> HiddenMarkovModel:
    """Initialize with random emissions and sticky transitions, so states specialize quickly."""
    num_states = config.states
    noise = np.random.default_rng(config.seed).lognormal(
        0, 1, (num_states, len(background))
    )
    transition = 0.9 * np.eye(num_states) + 0.1 / num_states
    return HiddenMarkovModel(
        np.full(num_states, 1 / num_states),
        transition,
        _normalize_counts(background * noise),
    )


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / counts.sum(axis=-1, keepdims=True)


def _compute_expected_counts(
    sequences: DataFrame, model: HiddenMarkovModel, segment_length: int
) -> np.ndarray:
    """Sum the expected counts of all sequences under `model` (E-step)."""
    num_states, num_symbols = model.emission.shape
    shape = num_states, 1 + num_states + num_symbols
    broadcast_model = share(sequences.sparkSession, model.in_single_precision())

    def count_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[list]:
        counts = np.zeros(shape)
        for chunk in chunks:
            symbols, lengths = read_sequences(chunk)
            sequence_indices, segment_indices = expand_run_lengths(
                -(-lengths // segment_length)
            )
            segment_sizes = np.minimum(
                lengths[sequence_indices] - segment_indices * segment_length,
                segment_length,
            )
            counts += broadcast_model.value.expected_counts(
                PackedSequences(symbols, segment_sizes)
            )
        nonzero_events = np.flatnonzero(counts.any(axis=0))
        yield [nonzero_events, *counts[:, nonzero_events]]

    state_columns = [f"state_{state}" for state in range(num_states)]
    schema = ", ".join(["event int", *(f"{name} double" for name in state_columns)])
    symbols_df = sequences.select("symbols")
    partial_counts = map_partition_chunks(
        symbols_df, count_partition, schema, "symbols", 2**19
    )
    totals = (
        partial_counts.groupBy("event")
        .agg(*(F.sum(name).alias(name) for name in state_columns))
        .toArrow()
    )
    broadcast_model.destroy()
    counts = np.zeros(shape)
    counts[:, totals["event"].to_numpy()] = [
        totals[name].to_numpy() for name in state_columns
    ]
    return counts

"""Stateful operators that convert incoming rows into deltas for running totals.

A streaming sum cannot retract earlier input. Spark's state store tracks each polling section's
votes so far, so they can be retracted on a correction or emitted once both rounds match. Each state
key covers a small bucket of adjacent sections, so a large municipality is spread across all tasks,
and a micro-batch reads only the state of the sections that it contains.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, concat_ws, lit, shiftright, when
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tallyworks import schemas
from tallyworks.functions.ballots import FIRST_ROUND, MAJORITY_OFFICES, ROUNDS, RUNOFF
from tallyworks.functions.times import epoch_microseconds
from tallyworks.marts.staging import passes_staging_filters
from tallyworks.marts.tallies import with_normalized_key
from tallyworks.streaming.combine import pre_aggregate_batches

_SECTIONS_PER_STATE_BITS = 4
_MIN_INT64 = -(2**63)

# The integer columns of a tally version. Sorting by them puts each tally's latest version last.
_CANDIDATE_KEY = ("nr_turno", "cd_municipio", "cd_cargo", "nr_votavel")
_VALUE_COLUMNS = ("at", "reported", "counted")
_VERSION_COLUMNS = (*_CANDIDATE_KEY, "cd_eleicao", "nu_secao", *_VALUE_COLUMNS)
_LOCATION_KEY = ("cd_municipio", "nu_zona", "near")
_PACKED_SCHEMA = (
    "sg_uf string, cd_municipio bigint, nu_zona bigint, near bigint, versions binary"
)

_VOTE_CHANGES_SCHEMA = "turno int, codigo_municipio bigint, codigo_cargo int, numero_candidato int, votos bigint"
_VOTE_CHANGE_COLUMNS = pd.Index(schemas.get_column_names(_VOTE_CHANGES_SCHEMA))
_MATCH_DELTA_SCHEMA = "uf string, numero_candidato int, matched_sections bigint, votos_1 bigint, votos_2 bigint"
_MATCH_STATE_SCHEMA = """
    sections array<int>, numbers array<int>, votos_1 array<bigint>, votos_2 array<bigint>
"""

# Maps (section, ballot number) to (first-round votes, runoff votes).
Tallies = dict[tuple[int, int], tuple[int, int]]
# Takes a state key's input rows and stored tallies, updates the tallies in place and returns deltas.
StateUpdateFunc = Callable[[Iterator[list[int]], Tallies], list[tuple]]


def compute_vote_deltas(raw_df: DataFrame) -> DataFrame:
    """Compute the deltas that new tally versions apply to each candidate's municipal total.

    The versions for a state key are shuffled and stored as a serialized integer matrix, which
    avoids per-row overhead in both Spark and Python.
    """
    section_bucket = shiftright("nu_secao", _SECTIONS_PER_STATE_BITS)
    value_cols = {
        "at": epoch_microseconds("created_at"),
        "reported": col("qt_votos"),
        "counted": when(passes_staging_filters(), col("qt_votos")).otherwise(0),
    }
    numeric_cols = dict.fromkeys([*_LOCATION_KEY, *_VERSION_COLUMNS])
    versions_df = (
        with_normalized_key(raw_df)
        .where(col("cd_cargo").isin(*MAJORITY_OFFICES))
        .dropna(subset=["nr_turno", "sg_uf", "cd_municipio", "nr_votavel"])
        .withColumns({"near": section_bucket, **value_cols})
        .select(
            "sg_uf",
            *(coalesce(name, lit(_MIN_INT64)).alias(name) for name in numeric_cols),
        )
    )
    packed_df = versions_df.mapInArrow(_pack_versions, _PACKED_SCHEMA).select(
        concat_ws(",", *_LOCATION_KEY, "sg_uf").alias("place"), "versions"
    )
    return packed_df.groupBy("place").applyInPandasWithState(
        _update_version_state,
        _VOTE_CHANGES_SCHEMA,
        "versions binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )


def _is_group_start(sorted_keys: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first row of each run of equal keys."""
    return np.append(True, (sorted_keys[1:] != sorted_keys[:-1]).any(axis=1))


def _is_latest(sorted_versions: np.ndarray) -> np.ndarray:
    """Return a mask selecting the latest version of each tally."""
    return np.append(
        _is_group_start(sorted_versions[:, : -len(_VALUE_COLUMNS)])[1:], True
    )


def _pack_versions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize the latest version of each tally into one row per Arrow batch and state key."""
    for batch in filter(len, batches):
        encoded_ufs = batch["sg_uf"].dictionary_encode()
        columns = np.array(
            [
                encoded_ufs.indices,
                *(batch[name] for name in (*_LOCATION_KEY, *_VERSION_COLUMNS)),
            ]
        )
        sorted_rows = columns.T[np.lexsort(columns[::-1])]
        state_keys, versions = np.hsplit(
            sorted_rows[_is_latest(sorted_rows)], [1 + len(_LOCATION_KEY)]
        )
        group_starts = np.flatnonzero(_is_group_start(state_keys))
        uf_indices, *location_cols = state_keys[group_starts].T
        packed = [group.tobytes() for group in np.split(versions, group_starts[1:])]
        yield pa.record_batch(
            [encoded_ufs.dictionary.take(uf_indices), *location_cols, packed],
            schemas.get_column_names(_PACKED_SCHEMA),
        )


def _update_version_state(
    _, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    state_bytes = bytes(state.get[0]) if state.exists else b""
    for pdf in frames:
        packed = b"".join([state_bytes, *pdf["versions"]])
        versions = np.frombuffer(packed, np.int64).reshape(-1, len(_VERSION_COLUMNS))
        sort_indices = np.lexsort(versions.T[::-1])
        sorted_versions = versions[sort_indices]
        was_latest = sort_indices < len(state_bytes) // versions[0].nbytes
        is_latest = _is_latest(sorted_versions)
        state_bytes = sorted_versions[is_latest].tobytes()
        candidate_keys = sorted_versions[:, : len(_CANDIDATE_KEY)]
        counted_votes = sorted_versions[:, -1]
        group_starts = np.flatnonzero(_is_group_start(candidate_keys))
        vote_deltas = np.add.reduceat(
            counted_votes * is_latest - counted_votes * was_latest, group_starts
        )
        if vote_deltas.any():
            changes = np.column_stack([candidate_keys[group_starts], vote_deltas])[
                vote_deltas != 0
            ]
            yield pd.DataFrame(changes, columns=_VOTE_CHANGE_COLUMNS)
    state.update((state_bytes,))


def compute_match_deltas(votes_df: DataFrame) -> DataFrame:
    """Compute deltas for the round comparison from staged rows with a section and ballot number.

    A newly matched section emits all its accumulated votes; one already matched emits only new votes.
    """
    round_col = col("turno")
    vote_count = col("quantidade_votos").cast("long")
    by_round_df = votes_df.where(round_col.isin(*ROUNDS)).select(
        _build_state_key("codigo_municipio", "zona", "secao"),
        *("secao", "numero_candidato"),
        when(round_col == FIRST_ROUND, vote_count).otherwise(0).alias("votos_1"),
        when(round_col == RUNOFF, vote_count).otherwise(0).alias("votos_2"),
    )
    aggregated_df = pre_aggregate_batches(by_round_df, sums=["votos_1", "votos_2"])
    return _apply_with_section_state(
        aggregated_df, _update_match_state, _MATCH_DELTA_SCHEMA
    )


def _update_match_state(rows: Iterator[list[int]], so_far: Tallies) -> list[tuple]:
    deltas = defaultdict(lambda: (0, 0, 0))
    for section, ballot_number, first_round, runoff in rows:
        old_votes = so_far.get((section, ballot_number), (0, 0))
        new_votes = so_far[section, ballot_number] = (
            old_votes[0] + first_round,
            old_votes[1] + runoff,
        )
        if all(new_votes):
            delta, total = (
                (0, first_round, runoff) if all(old_votes) else (1, *new_votes)
            ), deltas[ballot_number]
            deltas[ballot_number] = (
                total[0] + delta[0],
                total[1] + delta[1],
                total[2] + delta[2],
            )
    return [(ballot_number, *delta) for ballot_number, delta in deltas.items()]


def _build_state_key(municipality_col: str, zone_col: str, section_col: str) -> Column:
    """Build the state store key from three numbers and `uf`, which is last as it may be any text."""
    section_bucket = shiftright(section_col, _SECTIONS_PER_STATE_BITS)
    return concat_ws(",", municipality_col, zone_col, section_bucket, "uf").alias(
        "place"
    )


def _apply_with_section_state(
    rows: DataFrame, update_func: StateUpdateFunc, schema: str
) -> DataFrame:
    """Apply `update_func` to each `place` group, and prepend the group's `uf` to each delta.

    Spark converts every column of every group to pandas separately, which dominates the cost for
    groups this small. Each row's numeric values are therefore sent to Python in one array column.
    """
    values_array = array(*rows.drop("place").columns).alias("numbers")
    output_cols = pd.Index(schemas.get_column_names(schema))

    def update_state(
        key: tuple[str], frames: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        state_rows = zip(*state.get, strict=True) if state.exists else ()
        tallies = {
            (section, ballot_number): (first_round, runoff)
            for section, ballot_number, first_round, runoff in state_rows
        }
        deltas = update_func(
            (row.tolist() for pdf in frames for row in pdf["numbers"]), tallies
        )
        state.update(
            (*zip(*tallies, strict=True), *zip(*tallies.values(), strict=True))
        )
        if deltas:
            uf = key[0].split(",", 3)[-1]
            yield pd.DataFrame(
                [(uf, *row) for row in deltas], columns=output_cols, dtype=object
            )

    return (
        rows.select("place", values_array)
        .groupBy("place")
        .applyInPandasWithState(
            update_state,
            schema,
            _MATCH_STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )

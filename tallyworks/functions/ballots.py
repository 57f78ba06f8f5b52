"""Election constants and column expressions for offices, vote types, states and parties."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    min_by,
    struct,
    substring,
    trim,
    upper,
    when,
)

# Office codes and their display labels in the marts.
PRESIDENT = 1
GOVERNOR = 3
SENATOR = 5
FEDERAL_DEPUTY = 6
STATE_DEPUTY = 7
OFFICE_NAMES = {PRESIDENT: "Presidente", GOVERNOR: "Governador", SENATOR: "Senador"}
OTHER_OFFICE = "Outro"

# Column names for reports pivoted by office.
OFFICE_VOTE_COLUMNS = {
    PRESIDENT: "votos_presidente",
    GOVERNOR: "votos_governador",
    SENATOR: "votos_senador",
    FEDERAL_DEPUTY: "votos_deputado_federal",
    STATE_DEPUTY: "votos_deputado_estadual",
}

MAJORITY_OFFICES = (PRESIDENT, GOVERNOR, SENATOR)
DEPUTY_OFFICES = (FEDERAL_DEPUTY, STATE_DEPUTY)
ALL_OFFICES = MAJORITY_OFFICES + DEPUTY_OFFICES

# Ballot numbers reserved for non-candidate votes, and the labels of the three vote types.
BLANK = 95
VOID = 96
VOTE_TYPES = {BLANK: "Branco", VOID: "Nulo"}
NOMINAL = "Nominal"

FIRST_ROUND = 1
RUNOFF = 2
ROUNDS = (FIRST_ROUND, RUNOFF)


def _map_code_to_label(
    code_col: str, labels: Mapping[int, str], default: str
) -> Column:
    cases = (when(col(code_col) == code, label) for code, label in labels.items())
    return coalesce(*cases, lit(default))


def office_name(office_col: str) -> Column:
    """Map an office code to its label."""
    return _map_code_to_label(office_col, OFFICE_NAMES, OTHER_OFFICE)


def office_code(name_col: str) -> Column:
    """Map an office label to its code, or null for the catch-all `OTHER_OFFICE` label."""
    return coalesce(
        *(when(col(name_col) == label, code) for code, label in OFFICE_NAMES.items())
    )


def vote_type(ballot_number_col: str) -> Column:
    """Classify a vote as blank, void or nominal. A null ballot number counts as nominal."""
    return _map_code_to_label(ballot_number_col, VOTE_TYPES, NOMINAL)


def is_candidate_number(ballot_number_col: str) -> Column:
    """Return true for a candidate number, false for blank or void, and null for null input."""
    return ~col(ballot_number_col).isin(BLANK, VOID)


def normalize_state_code(state_col: str) -> Column:
    """Trim and uppercase a state code."""
    return upper(trim(state_col))


def constituency(office_col: str, state_col: str) -> Column:
    """Return the state a ballot number is scoped to, or null for the national presidential race."""
    return when(col(office_col) != PRESIDENT, col(state_col))


def party_number(ballot_number_col: str) -> Column:
    """Extract the party number from the first two digits of a ballot number."""
    return substring(col(ballot_number_col).cast("string"), 1, 2).cast("int")


def leading_ballot_number(ballot_number_col: str, votes_col: str) -> Column:
    """Aggregate to the ballot number with the most votes, breaking ties by lowest number."""
    return min_by(ballot_number_col, struct(-col(votes_col), ballot_number_col))

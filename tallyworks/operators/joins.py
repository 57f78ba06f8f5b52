"""Null-safe joins and size-aware broadcast hints."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from tallyworks.workspace import materialize

# Broadcast threshold in rows: tens of megabytes for a table with a few key columns.
BROADCAST_ROWS = 250_000


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like `left.join(right, keys, how)`, but with null-safe key equality.

    `how` is one of "inner", "left", "full", "left_semi" and "left_anti".
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_aliases), conditions, how)
    if how == "full":
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def join_group_aggregates(
    rows: DataFrame, aggregates: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join each row to its group's aggregates in a way that tolerates skewed keys.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a
    shuffle. A plain join would reuse the partitioning of `aggregates` and leave a hot key in one
    task. Null-safe keys are hashed differently, which forces a separate shuffle on that side.
    """
    return join_null_safe(rows, aggregates, keys, how)


def choose_join_hint(count: int) -> str:
    """Return the join strategy hint for a narrow table of `count` rows."""
    return "broadcast" if count <= BROADCAST_ROWS else "merge"


def broadcast_if_small(df: DataFrame, count: int) -> DataFrame:
    """Hint a broadcast join if a narrow table of `count` rows is small, else a sort-merge join."""
    return df.hint(choose_join_hint(count))


def materialize_with_join_hint(df: DataFrame) -> DataFrame:
    """Materialize a narrow table, count its rows, and hint a broadcast join if it is small.

    AQE would also switch to a broadcast, but only after shuffling the large side of the join.
    """
    materialized = materialize(df)
    return broadcast_if_small(materialized, materialized.count())

"""Skew-tolerant row numbers, totals and medians per group.

A window sorts each group in one task. That is the cheapest plan for small groups, but it stalls
on a municipality with a third of the country's rows. Skewed groups are instead range-partitioned
by their sort order: each task numbers its own partition and adds the row count of the preceding
partitions as an offset.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    broadcast,
    col,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from tallyworks.operators.joins import join_null_safe
from tallyworks.operators.placement import TASK_COLUMN, assign_groups_to_tasks
from tallyworks.session import shuffle_width
from tallyworks.workspace import materialize, materialize_as_parquet

# Groups of up to this many rows are never worth splitting.
SMALL_GROUP_ROWS = 50_000


def ascending(*columns: str) -> list[Column]:
    """Return sort expressions in the project's tie-breaking order: ascending, nulls last."""
    return [asc_nulls_last(column) for column in columns]


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    count: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `count` rows of each group, with their row numbers in `rank_col`.

    Spark limits every group to `count` rows before the shuffle, so skew does not matter.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_col, row_number().over(window)).filter(
        col(rank_col) <= count
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column], rank_col: str
) -> DataFrame:
    """Number all rows 1..n by `order_by` in `rank_col`, without a single-partition shuffle.

    The result is sorted in that order, both within and across partitions.
    """
    single_group_df = df.withColumns(
        {"_group": lit(0), "_origin": spark_partition_id()}
    )
    return _rank_by_range(single_group_df, order_by, rank_col, {})


def rank_within_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    rank_col: str,
    totals: Mapping[str, Column] | None = None,
    cluster_by: Sequence[str] = (),
    filed_by: Sequence[str] = (),
) -> DataFrame:
    """Number each group's rows 1..n by `order_by` in `rank_col`. Grouping is null-safe.

    `totals` maps extra column names to expressions to sum over each group. `cluster_by` lists keys
    whose groups should be colocated in as few tasks as their size allows. `df` is read twice,
    first to compute group sizes, so it should be a table or a checkpoint.

    Separating skewed groups copies all rows once. For a stored table, avoid the copy by setting
    `filed_by` to keys that support file pruning: only the skewed groups' files are then reread.
    """
    totals = totals or {}
    width = shuffle_width(df.sparkSession)
    assignment = assign_groups_to_tasks(
        df, keys, cluster_by, SMALL_GROUP_ROWS, width=width
    )

    def rank_non_skewed(input_df: DataFrame) -> DataFrame:
        if assignment.is_small and not cluster_by:
            return _rank_by_window(input_df, keys, order_by, rank_col, totals)
        return _rank_by_window(
            assignment.deal(input_df), [*keys, TASK_COLUMN], order_by, rank_col, totals
        ).drop(TASK_COLUMN)

    if assignment.large is None:
        return rank_non_skewed(df)
    non_skewed_df, skewed_df = _split_skewed_groups(
        df, keys, assignment.large, filed_by
    )
    salted_df = skewed_df.withColumn("_origin", monotonically_increasing_id())
    return rank_non_skewed(non_skewed_df).unionByName(
        _rank_by_range(salted_df, order_by, rank_col, totals)
    )


def compute_group_medians(
    df: DataFrame, keys: Sequence[str], value: str, median_col: str, min_count: int = 1
) -> DataFrame:
    """Return the exact median of `value` for each group with at least `min_count` non-null values.

    Unlike the built-in aggregate, this never holds a group's values in one task's memory.
    """
    values_df = df.select(*keys, value).filter(col(value).isNotNull())
    ranked_df = rank_within_groups(
        values_df, keys, ascending(value), "_place", {"_size": lit(1)}
    )
    is_middle_row = (2 * col("_place") - col("_size")).between(0, 2)
    middle_df = ranked_df.filter(is_middle_row & (col("_size") >= min_count))
    return middle_df.groupBy(*keys).agg(avg(value).alias(median_col))


def _split_skewed_groups(
    df: DataFrame,
    keys: Sequence[str],
    skewed_keys_df: DataFrame,
    filed_by: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into non-skewed rows and skewed rows, adding the `_group` ID to the latter."""

    def join_skewed_keys(input_df: DataFrame, how: str) -> DataFrame:
        return join_null_safe(input_df, broadcast(skewed_keys_df), keys, how)

    if filed_by:
        pruned_df = df
        key_rows = skewed_keys_df.select(*filed_by).collect()
        for key in filed_by:
            values = {row[key] for row in key_rows}
            is_match = col(key).isin(sorted(values - {None}))
            pruned_df = pruned_df.filter(
                is_match | isnull(key) if None in values else is_match
            )
        return join_skewed_keys(df, "left_anti"), join_skewed_keys(pruned_df, "inner")
    flagged_df = join_skewed_keys(df, "left").withColumn(
        "is_split", isnotnull("_group")
    )
    partitioned_df = materialize_as_parquet(flagged_df, "groups", ["is_split"])
    non_skewed_df = partitioned_df.filter("NOT is_split").drop("_group")
    skewed_df = partitioned_df.filter("is_split")
    return non_skewed_df.drop("is_split"), skewed_df.drop("is_split")


def _rank_by_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    rank_col: str,
    totals: Mapping[str, Column],
) -> DataFrame:
    rank_window = Window.partitionBy(*keys).orderBy(*order_by)
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {name: F.sum(expr).over(group_window) for name, expr in totals.items()}
    return df.withColumns(
        {rank_col: row_number().over(rank_window).cast("long"), **sums}
    )


def _rank_by_range(
    df: DataFrame,
    order_by: Sequence[Column],
    rank_col: str,
    totals: Mapping[str, Column],
) -> DataFrame:
    """Rank rows within each `_group` using range partitioning. Assumes there are few groups."""
    # `_origin` (the source partition or row ID) salts the range key, so even duplicate rows are
    # spread out. Range bounds are resampled on every evaluation; the checkpoint pins them.
    partitioned_df = materialize(
        df.repartitionByRange("_group", *order_by, "_origin")
        .sortWithinPartitions("_group", *order_by)
        .withColumns(
            {"_piece": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
        .drop("_origin")
    )
    # This has at most one row per partition plus one per group, which bounds the broadcast size.
    partition_stats_df = partitioned_df.groupBy("_group", "_piece").agg(
        F.max("_row").alias("_last_row"),
        F.count("*").alias("_rows"),
        *(F.sum(expr).alias(name) for name, expr in totals.items()),
    )
    group_window = Window.partitionBy("_group")
    last_rank = F.sum("_rows").over(group_window.orderBy("_piece"))
    offsets_df = partition_stats_df.select(
        "_group",
        "_piece",
        (last_rank - col("_last_row")).alias("_offset"),
        *(F.sum(name).over(group_window).alias(name) for name in totals),
    )
    return partitioned_df.join(broadcast(offsets_df), ["_group", "_piece"]).select(
        *df.drop("_group", "_origin").columns,
        (col("_row") + col("_offset")).alias(rank_col),
        *totals,
    )

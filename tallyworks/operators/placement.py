"""Assign groups to tasks by row count, to limit the sort size per task as the data grows.

Spark sizes tasks by compressed bytes. A vote takes 5 bytes in a file and over 200 in a sort, so a
task of the usual size would hold gigabytes.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from tallyworks.operators.joins import join_null_safe
from tallyworks.session import shuffle_width

TASK_COLUMN = "_task"
TASK_ROWS = 500_000

# Spark writes a shuffle without buffering for up to this many tasks. At that limit, tasks grow to
# `_MAX_GROWTH_FACTOR` times their target size before more are added.
_MAX_UNBUFFERED_TASKS = 200
_MAX_GROWTH_FACTOR = 6
_MEASURED_SIZES = 2_000
_SAMPLE_FRACTION = 0.01


@dataclass(frozen=True)
class TaskAssignment:
    """A partitioning plan that maps each row to a task.

    `task` is the task ID expression. `large` holds the keys of any skewed groups, with their IDs
    in `_group`.
    """

    rows: int
    tasks: int
    task: Column
    large: DataFrame | None

    @property
    def is_small(self) -> bool:
        """Whether all rows fit in a single task."""
        return self.rows <= TASK_ROWS

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition by task. Grouping by the keys and `TASK_COLUMN` needs no further shuffle."""
        return df.withColumn(TASK_COLUMN, self.task).repartitionById(
            self.tasks, TASK_COLUMN
        )


def assign_groups_to_tasks(
    df: DataFrame,
    keys: Sequence[str],
    cluster_by: Sequence[str],
    small_group_rows: int,
    sample_fraction: float = 1.0,
    width: int | None = None,
) -> TaskAssignment:
    """Balance groups across tasks, using exact row counts or estimates from a sample.

    Groups with the same `cluster_by` values go to adjacent tasks. A group is skewed if it has more
    than `small_group_rows` rows and exceeds either one task's row count or half of an even split
    across `width` tasks. `width` defaults to the session's shuffle width.
    """
    spark = df.sparkSession
    skew_divisor = 2 * (width or shuffle_width(spark))
    row_count, level = col("_rows"), col("_level")
    cluster = xxhash64(*cluster_by) if cluster_by else lit(0).cast("long")
    # Rollup levels: 0 is the grand total (sorts first), 1 the cluster, 2 the group unless small.
    levels = sequence(lit(0), when(row_count > small_group_rows, 2).otherwise(1))
    top_counts = (
        (df.sample(sample_fraction, seed=0) if sample_fraction < 1 else df)
        .groupBy(*keys)
        .agg(ceil(count("*") / sample_fraction).alias("_rows"))
        .withColumn("_level", explode(levels))
        .groupBy(when(level == 1, cluster), when(level == 2, struct(*keys)))
        .agg(F.sum(row_count).alias("_rows"))
        .orderBy(row_count.desc())
        .take(2 * skew_divisor + _MEASURED_SIZES)
    )
    total_rows = top_counts[0]["_rows"] if top_counts else 1
    num_tasks = _choose_task_count(spark, total_rows)
    task_rows = math.ceil(total_rows / num_tasks)
    large_clusters = {
        key: size
        for key, _, size in top_counts
        if key is not None and size > task_rows / 8
    }
    task_id = (
        _position(cluster, xxhash64(*keys), large_clusters, num_tasks * task_rows)
        / task_rows
    ).cast("int")
    skewed_keys = [
        key
        for _, key, size in top_counts
        if key and size > min(task_rows, total_rows / skew_divisor)
    ]
    if not skewed_keys:
        return TaskAssignment(total_rows, num_tasks, task_id, None)
    records = [
        {**key.asDict(), "_group": group_id} for group_id, key in enumerate(skewed_keys)
    ]
    schema = df.select(*keys).schema.add("_group", "long")
    skewed_keys_df = spark.createDataFrame(pa.Table.from_pylist(records), schema)
    return TaskAssignment(total_rows, num_tasks, task_id, skewed_keys_df)


def aggregate_small_groups(
    df: DataFrame,
    keys: Sequence[str],
    agg_exprs: Sequence[Column],
    colocate_by: Sequence[str],
    cluster_by: Sequence[str],
) -> DataFrame:
    """Compute `df.groupBy(*keys).agg(*agg_exprs)`, optimized for mostly single-row groups.

    Map-side aggregation of such groups sorts a task's entire input and barely reduces it, so rows
    are first repartitioned by `cluster_by` and `colocate_by`. Only skewed values of those keys are
    aggregated before the shuffle. Sampling is used to size the tasks and does not affect results.
    """
    partition_keys = [*cluster_by, *colocate_by]
    assignment = assign_groups_to_tasks(
        df, partition_keys, cluster_by, TASK_ROWS, _SAMPLE_FRACTION
    )

    def repartition_and_aggregate(rows: DataFrame) -> DataFrame:
        return (
            assignment.deal(rows)
            .groupBy(*keys, TASK_COLUMN)
            .agg(*agg_exprs)
            .drop(TASK_COLUMN)
        )

    if assignment.large is None:
        return repartition_and_aggregate(df)
    skewed_df, non_skewed_df = (
        join_null_safe(df, broadcast(assignment.large), partition_keys, how)
        for how in ("left_semi", "left_anti")
    )
    return repartition_and_aggregate(non_skewed_df).unionByName(
        skewed_df.groupBy(*keys).agg(*agg_exprs)
    )


def _choose_task_count(spark: SparkSession, rows: int) -> int:
    tasks_by_size = rows / TASK_ROWS
    tasks_by_cores = min(spark.sparkContext.defaultParallelism, 20 * tasks_by_size)
    return math.ceil(
        max(
            2,
            tasks_by_cores,
            min(tasks_by_size, _MAX_UNBUFFERED_TASKS),
            tasks_by_size / _MAX_GROWTH_FACTOR,
        )
    )


def _position(
    cluster: Column, group: Column, cluster_sizes: dict[int, int], length: int
) -> Column:
    """Map a group to a position in `[0, length)`.

    Each cluster in `cluster_sizes` gets a contiguous range. Every other cluster hashes to a single
    position in the remaining range.
    """
    *starts, end = accumulate(cluster_sizes.values(), initial=0)
    fallback_position = length - 1 - pmod(cluster, max(length - end, 1))
    if not cluster_sizes:
        return fallback_position
    entries = (
        f"{cluster_hash}L, struct({start}L AS start, {size}L AS size)"
        for (cluster_hash, size), start in zip(
            cluster_sizes.items(), starts, strict=True
        )
    )
    cluster_range = try_element_at(expr(f"map({', '.join(entries)})"), cluster)
    return coalesce(
        cluster_range["start"] + pmod(group, cluster_range["size"]), fallback_position
    )

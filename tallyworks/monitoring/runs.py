"""Audit log reports: recent entries, task reliability, incomplete runs and anomalous loads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    desc,
    desc_nulls_first,
    explode,
    get,
    lit,
    lower,
    max_by,
    sequence,
    size,
    struct,
    trim,
    try_divide,
    when,
)

from tallyworks.functions.times import seconds_between, week_start
from tallyworks.operators.ranking import (
    ascending,
    compute_group_medians,
    rank_within_groups,
)
from tallyworks.sources.tables import read_input
from tallyworks.storage.audit_log import FAILED, SUCCESS, TASKS
from tallyworks.workspace import materialize

RUN_KEY = ("dag_id", "execution_date")


def normalized_status() -> Column:
    """Return the `status` column, trimmed and lowercased."""
    return lower(trim("status"))


def get_recent_entries(log: DataFrame, count: int = 100) -> DataFrame:
    """Return the latest `count` entries with their durations. Null execution dates sort first."""
    return (
        log.orderBy(desc_nulls_first("execution_date"), desc("id"))
        .limit(count)
        .select(
            "id",
            "dag_id",
            "task_id",
            "execution_date",
            "status",
            "records_processed",
            seconds_between("start_time", "end_time").alias("duration_seconds"),
            "error_message",
        )
    )


def compute_weekly_reliability(log: DataFrame) -> DataFrame:
    """Compute the failure rate and the duration of successful attempts per task and week."""
    group_keys = ["task_id", "week_start"]
    succeeded = normalized_status() == SUCCESS
    duration_seconds = seconds_between("start_time", "end_time")
    entries = log.dropna(subset=["task_id", "execution_date"]).withColumns(
        {
            "week_start": week_start("execution_date"),
            "seconds": when(succeeded & (duration_seconds >= 0), duration_seconds),
        }
    )
    counts = entries.groupBy(group_keys).agg(
        F.count("*").alias("entries"),
        count_if(succeeded).alias("successes"),
        count_if(normalized_status() == FAILED).alias("failures"),
        F.max("seconds").alias("max_seconds"),
    )
    medians = compute_group_medians(entries, group_keys, "seconds", "median_seconds")
    return counts.join(medians, group_keys, "left").select(
        *group_keys,
        "entries",
        "successes",
        "failures",
        try_divide("failures", col("successes") + col("failures")).alias(
            "failure_rate"
        ),
        "median_seconds",
        "max_seconds",
    )


def _task_summary(task: str) -> Column:
    """Aggregate a run's entries into the completion flag, failure count and last entry of `task`."""
    is_task = col("task_id") == task
    entry = struct(normalized_status().alias("status"), "error_message")
    return struct(
        lit(task).alias("task_id"),
        (count_if(is_task & (normalized_status() == SUCCESS)) > 0).alias("done"),
        count_if(is_task & (normalized_status() == FAILED)).alias("failures"),
        max_by(entry, when(is_task, col("id"))).alias("last"),
    )


def find_incomplete_runs(log: DataFrame) -> DataFrame:
    """Return the runs in which a task never succeeded, each with the first such task."""
    task_summaries = array(*map(_task_summary, TASKS))
    runs = (
        log.dropna(subset=RUN_KEY).groupBy(*RUN_KEY).agg(task_summaries.alias("tasks"))
    )
    runs_with_pending = runs.withColumn(
        "pending", F.filter("tasks", lambda task: ~task["done"])
    )
    first_pending = get("pending", 0)
    return runs_with_pending.filter(size("pending") > 0).select(
        *RUN_KEY,
        first_pending["task_id"].alias("resume_task"),
        (len(TASKS) - size("pending")).alias("tasks_done"),
        first_pending["failures"].alias("failures"),
        first_pending["last"]["status"].alias("last_status"),
        first_pending["last"]["error_message"].alias("last_error"),
    )


def find_anomalous_loads(
    log: DataFrame, lookback: int = 4, factor: int = 2
) -> DataFrame:
    """Return loads at least `factor` times above or below their workflow's moving average.

    The baseline covers up to `lookback` previous loads, including anomalous ones.
    """
    loads = materialize(
        log.filter((col("task_id") == "load") & (normalized_status() == SUCCESS))
        .dropna(subset=[*RUN_KEY, "records_processed"])
        .groupBy(*RUN_KEY)
        .agg(max_by("records_processed", "id").alias("records"))
    )
    # Explode each load to the positions whose baseline includes it. A sliding window would process
    # a workflow's entire history in a single task.
    numbered = rank_within_groups(
        loads, ["dag_id"], ascending("execution_date"), "position"
    )
    exploded = numbered.withColumn("ahead", explode(sequence(lit(0), lit(lookback))))
    is_current = col("ahead") == 0
    with_baseline = exploded.groupBy("dag_id", col("position") + col("ahead")).agg(
        F.max(when(is_current, col("execution_date"))).alias("execution_date"),
        F.max(when(is_current, col("records"))).alias("records_processed"),
        avg(when(~is_current, col("records"))).alias("baseline"),
    )
    records = col("records_processed")
    baseline = col("baseline")
    alert = when(records <= baseline / factor, "low").when(
        records >= baseline * factor, "high"
    )
    flagged = with_baseline.filter((baseline > 0) & alert.isNotNull())
    return flagged.select(*RUN_KEY, records, baseline, alert.alias("alert"))


def run_status_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recent entries of the audit log with their durations."""
    return get_recent_entries(read_input(spark, data_dir, "run_log"))


def task_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each task's weekly failure rate and duration."""
    return compute_weekly_reliability(read_input(spark, data_dir, "run_log"))


def run_resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incomplete runs and the task from which each must resume."""
    return find_incomplete_runs(read_input(spark, data_dir, "run_log"))


def load_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag loads that are far smaller or larger than their workflow's recent ones."""
    return find_anomalous_loads(read_input(spark, data_dir, "run_log"))

"""Spark session helpers with settings tuned for the jobs. The jobs also run on any other session."""

import threading
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Per-candidate sketches exceed the default of 128 groups, which forces sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A weekly run plans more stages than fit in the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

LOCAL_DEFAULTS = {
    "spark.driver.memory": "8g",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.shuffle.partitions": "8",
    # Parallelize reads even for small files and shuffles.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.files.openCostInBytes": "256k",
    # Single-user local runs need no class loader isolation, listing jobs or FileContext renames.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}

# Per-task limits on input bytes and open output files during table builds. Vote data compresses
# so well that an input partition of this size holds millions of rows.
SCAN_BYTES = 16 * 2**20
OPEN_FILES = 16

_SETTINGS_LOCK = threading.RLock()
_BUILD_COUNT_LOCK = threading.Lock()
_active_builds: Counter[SparkSession] = Counter()
_build_cleanups: dict[SparkSession, ExitStack] = {}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and cluster sizing come from `spark-submit`."""
    options = {**DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName("tallyworks").config(map=options).getOrCreate()


def local_session(
    cores: int | str = "*", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session, sized for development and tests."""
    return build_session(
        {"spark.master": f"local[{cores}]", **LOCAL_DEFAULTS, **(settings or {})}
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings while holding a lock, and restore them on exit."""
    with _SETTINGS_LOCK, _override_settings(spark, settings):
        yield


@contextmanager
def building_tables(spark: SparkSession) -> Iterator[None]:
    """Use small input partitions and concurrent writers, so partitioned writes skip the sort.

    A task that writes to more than `OPEN_FILES` partitions sorts its remaining rows. Builds may
    overlap across threads, and the last to finish restores the settings.
    """
    with _BUILD_COUNT_LOCK:
        if not _active_builds[spark]:
            _build_cleanups[spark] = _override_settings(
                spark, _get_build_settings(spark)
            )
        _active_builds[spark] += 1
    try:
        yield
    finally:
        with _BUILD_COUNT_LOCK:
            _active_builds[spark] -= 1
            if not _active_builds[spark]:
                del _active_builds[spark]
                _build_cleanups.pop(spark).close()


def _get_build_settings(spark: SparkSession) -> dict[str, str]:
    max_bytes_key = "spark.sql.files.maxPartitionBytes"
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    return {
        # A planned write reads the next setting twice, and fails if it changes in between.
        "spark.sql.optimizer.plannedWrite.enabled": "false",
        "spark.sql.maxConcurrentOutputFileWriters": str(OPEN_FILES),
        max_bytes_key: str(min(SCAN_BYTES, parse_bytes(spark.conf.get(max_bytes_key)))),
    }


def _override_settings(spark: SparkSession, settings: Mapping[str, str]) -> ExitStack:
    with ExitStack() as stack:
        for key, value in settings.items():
            previous_value = spark.conf.get(key, None)
            spark.conf.set(key, value)
            if previous_value is None:
                stack.callback(spark.conf.unset, key)
            else:
                stack.callback(spark.conf.set, key, previous_value)
        return stack.pop_all()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_width(spark: SparkSession) -> int:
    """Return the partition count for work whose cost is poorly predicted by its size in bytes.

    A cluster may scale up, so the configured shuffle partition count is the minimum. In local
    mode, more tasks than cores only add overhead.
    """
    cores = spark.sparkContext.defaultParallelism
    if is_local(spark):
        return cores
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def run_concurrently(spark: SparkSession, job: Callable, arguments: Collection) -> list:
    """Call `job` on each of `arguments` concurrently, so their Spark jobs share the cluster."""
    with ThreadPoolExecutor(len(arguments)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), arg) for arg in arguments
        ]
    return [future.result() for future in futures]

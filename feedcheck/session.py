"""Spark session configuration and a helper for running independent actions concurrently."""

import math
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Spark sizes input splits by compressed bytes, but records expand about 20x when a task sorts them.
SPLIT_BYTES = 16 << 20

_STATE_STORE = "spark.sql.streaming.stateStore"
_PARTITION_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Tracks the last value set by `tune_shuffle_partitions` to distinguish it from a user override.
_TUNED_PARTITIONS = "feedcheck.fittedPartitions"
_TUNING_LOCK = Lock()

RUNTIME_DEFAULTS = {
    # A task holds its whole split in memory when sorting records into date partitions or counting their IDs.
    "spark.sql.files.maxPartitionBytes": str(SPLIT_BYTES),
    # A shuffled ID takes under ten bytes, so this is about a million entries in a task's hash table.
    _PARTITION_SIZE: "8m",
    # Split skewed join partitions even when the next step could have reused the join's partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Records compress so well that Spark's default 4 MB minimum split leaves most cores idle on a day's input.
    "spark.sql.files.openCostInBytes": "512k",
    # The JVM won't JIT-compile larger methods, and interpreting them is slower than skipping whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Spark's default, INT96, has no column statistics, which prevents data skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The streaming jobs never drop late data, so their state must be able to grow beyond the heap.
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}

STARTUP_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured Spark session. If `master` is omitted, use the spark-submit setting."""
    builder = SparkSession.builder.appName("feedcheck").config(
        map={**STARTUP_DEFAULTS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return apply_defaults(builder.getOrCreate())


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply `RUNTIME_DEFAULTS` without overriding explicitly configured values."""
    for key, value in RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def tune_shuffle_partitions(scan_df: DataFrame) -> DataFrame:
    """Configure at least one initial shuffle partition per input split and return `scan_df` unchanged.

    The setting is session-wide. Adaptive query execution coalesces small partitions but never splits
    aggregation partitions, so with a fixed count the data per task would grow with the table.
    A user-configured initial partition count takes precedence.
    """
    conf = scan_df.sparkSession.conf
    num_splits = math.ceil(
        scan_df._jdf.queryExecution().analyzed().stats().sizeInBytes() / SPLIT_BYTES
    )
    with _TUNING_LOCK:
        initial_partitions = conf.get(_INITIAL_PARTITIONS, None)
        if initial_partitions and initial_partitions != conf.get(
            _TUNED_PARTITIONS, None
        ):
            return scan_df
        target_partitions = max(num_splits, int(initial_partitions or 0))
        if target_partitions > int(conf.get("spark.sql.shuffle.partitions")):
            conf.set(_TUNED_PARTITIONS, target_partitions)
            conf.set(_INITIAL_PARTITIONS, target_partitions)
        elif initial_partitions:
            conf.unset(_INITIAL_PARTITIONS)
    return scan_df


def get_initial_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial shuffle partition count, which `tune_shuffle_partitions` may have increased."""
    return spark._jsparkSession.sessionState().conf().numShufflePartitions()


def file_sized_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily use Spark's larger 64 MB advisory partition size for writes that produce a file per partition.

    Applies only when the current size matches `RUNTIME_DEFAULTS`.
    """
    is_default = (
        spark.conf.get(_PARTITION_SIZE, None) == RUNTIME_DEFAULTS[_PARTITION_SIZE]
    )
    return temporary_settings(spark, {_PARTITION_SIZE: "64m"} if is_default else {})


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, Any]
) -> Iterator[None]:
    """Apply session settings within a `with` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that small writes do not queue behind large ones.

    Results are returned in submission order. An exception is raised only after all actions have finished.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]

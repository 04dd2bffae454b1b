"""Scratch storage for intermediate results, in a shared directory so that they survive executor loss."""

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from feedcheck.sources.files import Location


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where tasks share the driver's disk and memory."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only local mode can do without one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="feedcheck-"))
    return configured_dir or sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a shared temporary directory that lasts for the lifetime of the application."""
    return (
        Location(spark, get_checkpoint_dir(spark))
        .make_temporary_folder(f"feedcheck-{purpose}")
        .path
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows`, preserving partitioning and order."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to temporary Parquet files and read them back.

    Unlike a checkpoint, the result supports column pruning and has size statistics, which Spark
    uses to decide on broadcast joins.
    """
    return _write_and_read(
        rows.sparkSession, create_scratch_dir(rows.sparkSession, "rows"), rows
    )


@contextmanager
def short_lived_tables(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a `materialize` function whose results are bound to `spark` and deleted on exit.

    Streaming jobs need this: they run indefinitely, and their micro-batch session has AQE disabled.
    """
    with Location(spark, get_checkpoint_dir(spark)).short_lived_folder(
        "feedcheck-increment"
    ) as folder:
        yield partial(_write_and_read, spark, folder.path)


def _write_and_read(spark: SparkSession, folder: str, rows: DataFrame) -> DataFrame:
    path = f"{folder}/{uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)

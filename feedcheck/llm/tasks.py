"""Shared helpers for corpus jobs: running vectorized code on slices of text and joining findings back to documents."""

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, struct, xxhash64

from feedcheck.session import temporary_settings
from feedcheck.sources.files import Location
from feedcheck.sources.scratch import materialize, create_scratch_dir

# Vectorized code needs tens of bytes of memory per byte of text, so limit the input size per call.
SLICE_BYTES = 2 << 20


@lru_cache(maxsize=1)
def ship_library(spark: SparkSession) -> None:
    """Ship feedcheck to the executors once, so it does not have to be installed on them."""
    package_dir = Path(__file__).resolve().parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    scratch_dir = create_scratch_dir(spark, "code")
    target = Location(spark, f"{scratch_dir}/{Path(scratch_dir).name}.zip")
    target.create_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(target.absolute())


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive row slices with a total size of at most `limit`. An oversized row gets its own slice."""
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + limit, "right")),
        )
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Return row slices of about `limit` bytes each, without splitting any text."""
    return slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 64, limit
    )


def make_text_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `func(texts, *other_columns)` on slices of bounded size."""
    ship_library(spark)

    def apply(*columns: pa.Array) -> pa.Array:
        slices = text_slices(columns[0], slice_bytes)
        return pa.concat_arrays(
            [func(*(column[row_slice] for column in columns)) for row_slice in slices]
        )

    # Mark as nondeterministic, or Spark inlines the UDF into every filter on its result and re-evaluates it.
    return arrow_udf(apply, return_type).asNondeterministic()


def materialize_and_free_shuffle(df: DataFrame) -> DataFrame:
    """Write `df` to the shared scratch directory and immediately clean up the shuffle files used to compute it."""
    with temporary_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(df)


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def document_key() -> Column:
    """Build the join key column `key`, which distinguishes documents even if a doc_id is null or shared by several texts."""
    return struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    ).alias("key")


def join_findings(
    documents: DataFrame, findings: DataFrame, how: str = "left"
) -> DataFrame:
    """Join documents to `findings` on `key`, nesting the document columns in a `row` struct to avoid name collisions.

    Findings grow with the corpus, so they are never broadcast. They are far smaller than the texts, and a shuffle hash
    join avoids sorting the texts. Copies of a text have their own keys, so there are no hot keys.
    """
    keyed_df = documents.select(struct("*").alias("row"), document_key())
    return keyed_df.join(findings.hint("shuffle_hash"), "key", how)

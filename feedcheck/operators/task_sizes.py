"""Limit the number of rows that a single task has to sort or hold in a hash table."""

import math
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    xxhash64,
)

# About 500 MB of records once sorted. A typical input split holds about half as many rows.
MAX_TASK_ROWS = 2_000_000


@dataclass(frozen=True)
class SizeStats:
    """Size statistics from an earlier pass over a DataFrame, reused to avoid another scan.

    Attributes:
        tasks_fit: Whether `exceeds_task_row_limit` is known to be false for every row.
        per_key: A checkpoint of the `row_count` per key. Only keys too rare to be hot keys may be omitted.
    """

    tasks_fit: bool = False
    per_key: DataFrame | None = None


UNKNOWN_SIZE_STATS = SizeStats()


def exceeds_task_row_limit() -> Column:
    """Return whether a row comes after the first `MAX_TASK_ROWS` rows of its partition."""
    # The low 33 bits of this id are the row's index within its partition.
    return monotonically_increasing_id() % (1 << 33) >= MAX_TASK_ROWS


def fits_one_task(row_count: int) -> bool:
    """Return whether `row_count` is within the per-task row limit."""
    return row_count <= MAX_TASK_ROWS


def num_partitions_for(row_count: int) -> int:
    """Return the number of partitions needed for about `MAX_TASK_ROWS / 2` rows each."""
    return math.ceil(2 * row_count / MAX_TASK_ROWS)


def split_large_partitions(
    rows: DataFrame, known: SizeStats = UNKNOWN_SIZE_STATS
) -> DataFrame:
    """Repartition to about `MAX_TASK_ROWS / 2` rows per partition if any partition exceeds `MAX_TASK_ROWS`.

    Small input splits cannot enforce the limit, because a task reads an entire Parquet row group. Unless `known`
    shows that all partitions fit, their rows are counted first and shuffled only if necessary. `rows` is then scanned
    twice, so it should be a table pruned to the required columns. Identical rows within a partition stay together.
    """
    if known.tasks_fit:
        return rows
    partition_sizes = dict(rows.groupBy(spark_partition_id()).count().collect())
    if all(map(fits_one_task, partition_sizes.values())):
        return rows
    bucket_counts = [
        num_partitions_for(partition_sizes.get(index, 0))
        for index in range(max(partition_sizes) + 1)
    ]
    # Shuffle output may be partitioned differently on the second scan.
    partition_id = spark_partition_id() % len(bucket_counts)
    offset, num_buckets = (
        expr(f"array({', '.join(map(str, values))})")[partition_id]
        for values in (accumulate(bucket_counts, initial=0), bucket_counts)
    )
    # Unlike its position in the partition, a row's hash is stable across task retries.
    bucket = pmod(xxhash64(*rows.columns), greatest(num_buckets, lit(1))).cast("int")
    return rows.repartitionById(sum(bucket_counts), offset + bucket)

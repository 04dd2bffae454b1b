"""Skew-aware joins of a very large table (one key may hold a third of its rows) to a lookup with few rows per key."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from feedcheck.functions.cells import total
from feedcheck.operators.task_sizes import (
    UNKNOWN_SIZE_STATS,
    SizeStats,
    split_large_partitions,
    fits_one_task,
    num_partitions_for,
)
from feedcheck.session import get_initial_shuffle_partitions

# Each lookup row represents a delivery or a block of ids, so a broadcast of this size avoids
# shuffling hundreds of millions of records.
MAX_BROADCAST_BYTES = 128 << 20
# Building a broadcast takes several times its size in driver heap.
MAX_BROADCAST_HEAP_SHARE = 1 / 64

# Sample fraction for hot key detection. It only affects partitioning, never the join result.
PROBED_SHARE = 0.001
MAX_HOT_KEYS = 1000
# Without hot key detection, every key is salted and the lookup is replicated once per salt bucket.
MAX_UNIFORM_SALT_BUCKETS = 256

_MIN_SAMPLE_COUNT = 10
_SALT_BUCKETS_PER_TASK = 4
_ROW_BYTES, _FIELD_BYTES = 16, 8


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    known: SizeStats = UNKNOWN_SIZE_STATS,
) -> DataFrame:
    """Inner or left join `lookup`, broadcasting it if it is small and otherwise shuffling with hot keys salted.

    `lookup` is read twice, so it should be a table or a checkpoint, pruned to the required columns.
    Spark's own optimizations fall short here: it only learns a checkpoint's size after shuffling both sides,
    and it detects skew by compressed size, which misses a hot key whose rows are nearly identical.
    """
    if _can_broadcast(rows.sparkSession, _size_in_bytes(lookup)):
        return rows.join(broadcast(lookup), list(key), how)
    hot_keys = _find_hot_keys(
        rows, key, get_initial_shuffle_partitions(rows.sparkSession), known
    )
    if not hot_keys:
        return rows.join(lookup, list(key), how)
    # Salt by input partition, which is bounded in size and stable across task retries.
    salted_rows, salted_lookup = _add_salt(
        rows, lookup, key, hot_keys, spark_partition_id()
    )
    return salted_rows.join(salted_lookup, [*key, "_salt"], how).drop("_salt")


def join_with_bounded_partitions(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    row_count: int,
    known: SizeStats = UNKNOWN_SIZE_STATS,
) -> DataFrame:
    """Inner join like `join_lookup`, keeping the `row_count` output rows in partitions small enough to sort.

    Splitting partitions up front only helps a broadcast join, since a shuffle would merge them again.
    Both sides should be pruned to the required columns.
    """
    if fits_one_task(row_count):
        return join_lookup(rows, lookup, key, known=known)
    if _can_broadcast(rows.sparkSession, _size_in_bytes(lookup)):
        return split_large_partitions(rows, known).join(broadcast(lookup), list(key))
    num_partitions = max(
        num_partitions_for(row_count), get_initial_shuffle_partitions(rows.sparkSession)
    )
    # All rows of a hot key may be in one row group, so salting by input partition alone would not split them.
    salt_source = xxhash64(spark_partition_id(), *rows.columns)
    salted_dfs = _add_salt(
        rows, lookup, key, _find_hot_keys(rows, key, num_partitions, known), salt_source
    )
    # Assign a key's salt buckets to consecutive partitions. Hashing could put many in the same one.
    partition_id = pmod(
        F.hash(*key).cast("bigint") + col("_salt"), lit(num_partitions)
    ).cast("int")
    partitioned_rows, partitioned_lookup = (
        df.withColumn("_task", partition_id).repartitionById(num_partitions, "_task")
        for df in salted_dfs
    )
    # A shuffle hash join holds only one lookup partition per task. A sort-merge join would also buffer the sorted rows.
    return partitioned_rows.join(
        partitioned_lookup.hint("shuffle_hash"), [*key, "_salt", "_task"]
    ).drop("_salt", "_task")


def exclude_keys(
    rows: DataFrame, excluded: DataFrame, key: Sequence[str], id_column: str
) -> DataFrame:
    """Anti join `excluded` without triggering a job or blocking predicate pushdown to the scan of `rows`.

    If the files of `excluded` are too large for Spark to broadcast, every key is salted by `id_column`.
    """
    spark = rows.sparkSession
    excluded_keys = excluded.select(*key)
    if (
        excluded_keys._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= _broadcast_threshold(spark)
    ):
        return rows.join(excluded_keys, list(key), "left_anti").select(*rows.columns)
    num_buckets = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")) * _SALT_BUCKETS_PER_TASK,
        MAX_UNIFORM_SALT_BUCKETS,
    )
    salted_rows = rows.withColumn(
        "_salt", pmod(xxhash64(id_column), lit(num_buckets)).cast("int")
    )
    salted_keys = excluded_keys.withColumn(
        "_salt", explode(sequence(lit(0), lit(num_buckets - 1)))
    )
    return salted_rows.join(salted_keys, [*key, "_salt"], "left_anti").select(
        *rows.columns
    )


def prefilter(
    rows: DataFrame, target_ids: DataFrame, id_column: str, id_count: int
) -> DataFrame:
    """Filter `rows` to `target_ids` if those can be broadcast; otherwise return `rows` unchanged.

    Intended for rows that will be aggregated and then joined with `target_ids` anyway. Shuffling them
    first would cost more than the aggregation.
    """
    if not _can_broadcast(rows.sparkSession, id_count * (_ROW_BYTES + _FIELD_BYTES)):
        return rows
    return rows.join(broadcast(target_ids.select(id_column)), id_column, "left_semi")


def may_be_hot_key(row_count: Column) -> Column:
    """Return whether a key has enough rows that a join might salt it."""
    return row_count * PROBED_SHARE > _MIN_SAMPLE_COUNT


def _can_broadcast(spark: SparkSession, size_in_bytes: int) -> bool:
    """Return whether the size is within the broadcast limit, honoring an explicitly configured threshold."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold", None) is not None:
        return size_in_bytes <= _broadcast_threshold(spark)
    max_heap_bytes = getattr(spark._jvm, "java.lang.Runtime").getRuntime().maxMemory()
    return size_in_bytes <= min(
        MAX_BROADCAST_BYTES, max_heap_bytes * MAX_BROADCAST_HEAP_SHARE
    )


def _broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def _size_in_bytes(rows: DataFrame) -> int:
    fixed_width_types = (NumericType, BooleanType, DateType, TimestampType)
    variable_width_columns = [
        field.name
        for field in rows.schema
        if not isinstance(field.dataType, fixed_width_types)
    ]
    lengths = (
        zeroifnull(octet_length(col(name).cast("string")))
        for name in variable_width_columns
    )
    row_size = total([lit(_ROW_BYTES + _FIELD_BYTES * len(rows.columns)), *lengths])
    return rows.agg(F.sum(row_size)).first()[0] or 0


def _add_salt(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    hot_keys: dict[int, int],
    salt_source: Column,
) -> tuple[DataFrame, DataFrame]:
    """Add `_salt` to both sides: bucket `rows` by `salt_source` and replicate `lookup` across each key's buckets."""
    map_entries = ", ".join(
        f"{key_hash}L, {count}" for key_hash, count in hot_keys.items()
    )
    num_buckets = (
        coalesce(expr(f"map({map_entries})")[xxhash64(*key)], lit(1))
        if hot_keys
        else lit(1)
    )
    # Equal keys only produce the same hash if they have the same type.
    lookup = lookup.withColumns(
        {name: col(name).try_cast(rows.schema[name].dataType) for name in key}
    )
    return (
        rows.withColumn("_salt", pmod(salt_source, num_buckets).cast("int")),
        lookup.withColumn("_salt", explode(sequence(lit(0), num_buckets - 1))),
    )


def _find_hot_keys(
    rows: DataFrame, key: Sequence[str], num_partitions: int, known: SizeStats
) -> dict[int, int]:
    """Map each hot key's hash to its salt bucket count, sizing buckets to a fraction of the average partition."""
    key_hash = xxhash64(*key).alias("key_hash")
    if known.per_key is None:
        counts = (
            rows.select(key_hash)
            .sample(PROBED_SHARE, seed=0)
            .rollup("key_hash")
            .count()
        )
    else:
        expected_sample_count = (F.sum("row_count") * PROBED_SHARE).alias("count")
        counts = (
            known.per_key.select(key_hash, "row_count")
            .rollup("key_hash")
            .agg(expected_sample_count)
        )
    # The rollup adds a grand total row whose hash is None.
    sample_counts = dict(counts.orderBy(desc("count")).take(MAX_HOT_KEYS + 1))
    bucket_size = max(
        sample_counts.pop(None, 0) / (num_partitions * _SALT_BUCKETS_PER_TASK),
        _MIN_SAMPLE_COUNT,
    )
    return {
        key_hash: math.ceil(count / bucket_size)
        for key_hash, count in sample_counts.items()
        if count > bucket_size
    }

"""Row numbering, top-N and quantile operators that never sort a whole table or group in one task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from feedcheck.functions.numbers import quantile_rank
from feedcheck.sources.scratch import checkpoint

Order = Sequence[Column | str]

# monotonically_increasing_id stores the row index in the lower 33 bits and the partition id in the upper bits.
_ROW_INDEX_BITS = 33


def with_row_number(
    df: DataFrame, order_by: Order, output_column: str = "position"
) -> DataFrame:
    """Sort by `order_by`, which should have few ties, and add consecutive row numbers starting at 1.

    An unpartitioned window would run in a single task. Instead, each range partition numbers its own
    rows, and only the partition counts are collected to compute offsets. The sort is checkpointed
    because its range boundaries are sampled and would differ between the two reads.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumn(output_column, monotonically_increasing_id())
    )
    partition_id = shiftright(output_column, _ROW_INDEX_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    partition_offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id
    ]
    return sorted_df.withColumn(
        output_column,
        partition_offset + col(output_column).bitwiseAND((1 << _ROW_INDEX_BITS) - 1),
    )


def top_per_group(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: Order,
    limit: int = 1,
    output_column: str | None = None,
) -> DataFrame:
    """Return the top `limit` rows per group, with their 1-based rank in `output_column` if given.

    Spark also applies rank limits of up to 1,000 before the shuffle, so a skewed group shuffles only
    `limit` rows from each task.
    """
    rank_column = output_column or "_place"
    row_number = F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order_by))
    top_df = df.withColumn(rank_column, row_number).filter(col(rank_column) <= limit)
    return (
        top_df.withColumn(rank_column, col(rank_column).cast("bigint"))
        if output_column
        else top_df.drop(rank_column)
    )


def exact_quantiles(
    df: DataFrame,
    group_keys: Sequence[str],
    value_column: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Compute each named quantile q per group as the non-null value at rank ceil(q * n).

    A single global sort distributes large groups across many tasks. Quantiles are then looked up
    by their position in that sort.
    """
    non_null_df = df.filter(col(value_column).isNotNull()).select(
        *group_keys, value_column, spark_partition_id().alias("origin")
    )
    # Range partitioning cannot split equal sort keys, so a very common value needs a tiebreaker.
    ranked_df = with_row_number(non_null_df, [*group_keys, value_column, "origin"])
    group_ranges = ranked_df.groupBy(*group_keys).agg(
        (F.min("position") - 1).alias("before"), count("*").alias("size")
    )
    quantile_positions = [
        struct(
            lit(name).alias("quantile"),
            (col("before") + quantile_rank(col("size"), quantile)).alias("position"),
        )
        for name, quantile in quantiles.items()
    ]
    return (
        group_ranges.select(*group_keys, inline(array(*quantile_positions)))
        .join(ranked_df.select("position", value_column), "position")
        .groupBy(*group_keys)
        .agg(
            *(
                F.max(when(col("quantile") == name, col(value_column))).alias(name)
                for name in quantiles
            )
        )
    )

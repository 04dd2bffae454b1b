"""Detect distribution shift between a batch and its source's earlier batches, even when all rates look normal.

Proportions are compared by cross-multiplying their denominators. The sums are then integer-valued,
so identical distributions have a distance of exactly 0.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lag,
    lead,
    lit,
    spark_partition_id,
    when,
    zeroifnull,
)

from feedcheck.functions.numbers import safe_divide
from feedcheck.functions.windows import WEEK_DAYS, date_range_window
from feedcheck.operators.joins import join_lookup
from feedcheck.sources.scratch import checkpoint
from feedcheck.tables import BATCH_KEY

# Batch pairs with more amounts than this in total are range-partitioned across several tasks.
LARGE_PAIR_ROWS = 1_000_000


def status_mix_shift(records: DataFrame, days: int = WEEK_DAYS) -> DataFrame:
    """Compute the total variation distance between a batch's statuses and those of the preceding `days` days.

    The distance is the sum of each status's excess over its baseline share, so only statuses present
    in the batch are needed. Status is free text, so its cardinality can be as high as the record count.
    Statuses with equal counts are therefore aggregated before the rows are partitioned by source.
    """
    baseline_count = F.sum("now").over(
        date_range_window(-days, -1, "source_id", "status")
    )
    record_count = F.sum(col("now") * col("statuses"))
    size_columns = {
        "records": record_count.over(date_range_window(0, 0, "source_id")),
        "baseline_records": zeroifnull(
            record_count.over(date_range_window(-days, -1, "source_id"))
        ),
    }
    batch_size = col("records").cast("double")
    baseline_size = col("baseline_records").cast("double")
    excess = greatest(col("now") * baseline_size - col("before") * batch_size, lit(0.0))
    return (
        records.groupBy(*BATCH_KEY, "status")
        .agg(count("*").alias("now"))
        .withColumn("before", zeroifnull(baseline_count))
        .groupBy(*BATCH_KEY, "now", "before")
        .agg(count("*").alias("statuses"))
        .withColumns(size_columns)
        .groupBy(*BATCH_KEY, *size_columns)
        .agg(
            safe_divide(
                F.sum(excess * col("statuses")), batch_size * baseline_size
            ).alias("mix_distance"),
            F.sum(when(col("before") == 0, col("statuses")).otherwise(0)).alias(
                "new_statuses"
            ),
        )
    )


def amount_distribution_shift(
    records: DataFrame, large_pair_rows: int = LARGE_PAIR_ROWS
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between the finite amounts of consecutive batches.

    The CDF gap is a running sum over both batches' sorted amounts: it increases at one batch's amounts
    and decreases at the other's. Large pairs are range-partitioned by amount. Each partition is reduced
    to its total increment and its minimum and maximum gap, which are then combined using a prefix sum.
    """
    amounts = records.filter(F.abs("amount") < math.inf).select(*BATCH_KEY, "amount")
    batches = checkpoint(_with_adjacent_batches(amounts))
    max_batch_size = batches.agg(F.max("amounts")).first()[0] or 0
    histogram = amounts.groupBy(*BATCH_KEY, "amount").agg(count("*").alias("copies"))
    increments = _cdf_gap_increments(join_lookup(histogram, batches, BATCH_KEY))

    sliced = increments.filter(col("pair_rows") <= large_pair_rows).withColumn(
        "slice", lit(0)
    )
    if 2 * max_batch_size > large_pair_rows:
        large_pairs = increments.filter(
            col("pair_rows") > large_pair_rows
        ).repartitionByRange(*BATCH_KEY, "amount")
        sliced = sliced.union(large_pairs.withColumn("slice", spark_partition_id()))

    slice_window = Window.partitionBy(*BATCH_KEY, "slice").orderBy("amount")
    slice_offset = F.sum("step").over(
        Window.partitionBy(*BATCH_KEY).orderBy("slice")
    ) - col("step")
    unnormalized_max_gaps = (
        sliced.withColumn("gap", F.sum("step").over(slice_window))
        .groupBy(*BATCH_KEY, "slice")
        .agg(
            F.sum("step").alias("step"),
            F.min("gap").alias("low"),
            F.max("gap").alias("high"),
        )
        .withColumn(
            "gap",
            greatest(
                F.abs(slice_offset + col("low")), F.abs(slice_offset + col("high"))
            ),
        )
        .groupBy(*BATCH_KEY)
        .agg(F.max("gap").alias("gap"))
    )
    max_gap = col("gap") / (col("amounts").cast("double") * col("previous_amounts"))
    pairs = batches.join(unnormalized_max_gaps, list(BATCH_KEY))
    return pairs.select(
        *BATCH_KEY,
        "previous_date",
        "amounts",
        "previous_amounts",
        max_gap.alias("max_gap"),
    )


def _with_adjacent_batches(amounts: DataFrame) -> DataFrame:
    """Count the amounts in each batch and add the date and count of the previous and next batches."""
    source_window = Window.partitionBy("source_id").orderBy("batch_date")
    adjacent_columns = {
        "previous_date": lag("batch_date").over(source_window),
        "previous_amounts": lag("amounts").over(source_window),
        "next_date": lead("batch_date").over(source_window),
        "next_amounts": lead("amounts").over(source_window),
    }
    return (
        amounts.groupBy(*BATCH_KEY)
        .agg(count("*").alias("amounts"))
        .withColumns(adjacent_columns)
    )


def _cdf_gap_increments(histogram: DataFrame) -> DataFrame:
    """Compute each amount's CDF gap increment for its batch's two pairs, each keyed by its later batch."""
    stack_expr = "stack(2, batch_date, previous_amounts, next_date, -next_amounts) as (batch_date, weight)"
    return (
        histogram.selectExpr("source_id", "amount", "copies", "amounts", stack_expr)
        .dropna(subset=["weight"])
        .selectExpr(
            *BATCH_KEY,
            "amount",
            "copies * double(weight) as step",
            "amounts + abs(weight) as pair_rows",
        )
    )

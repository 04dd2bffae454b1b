"""Deterministic sampling for manual review."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    explode,
    least,
    lit,
    ln,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from feedcheck.functions.cells import row_hash, is_floating, count_missing_values
from feedcheck.operators.metrics import RECORD_COLUMNS
from feedcheck.operators.ranking import top_per_group

REVIEW_ROWS = 20


def sample_per_group(
    df: DataFrame, group_columns: Sequence[str], size: int, seed: int = 0
) -> DataFrame:
    """Sample `size` rows per group uniformly without replacement. Smaller groups are returned in full.

    Each row gets an exponential arrival time derived from its content hash, and the earliest rows are
    selected, so the sample is independent of row order. Duplicate rows would all get the same time,
    so they are counted instead and only their first `size` arrivals are generated: with c copies
    remaining, the next interarrival time is an exponential variate divided by c.
    """
    columns = df.columns
    # Grouping would normalize -0.0 to 0.0. A round trip through string preserves it.
    float_types = {
        name: df.schema[name].dataType for name in columns if is_floating(df, name)
    }
    distinct_rows = (
        df.withColumns({name: col(name).cast("string") for name in float_types})
        .groupBy(*columns)
        .agg(count("*").alias("_copies"))
        .withColumn("_content", row_hash(columns))
    )

    def add_interarrival_time(elapsed: Column, copy_number: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64("_content", lit(seed), copy_number), 11) + 1
        ) / 2.0**53
        return elapsed - ln(uniform) / (col("_copies") - copy_number + 1)

    arrivals = distinct_rows.withColumn(
        "_copy", explode(sequence(lit(1), least("_copies", lit(size))))
    )
    arrivals = arrivals.withColumn(
        "_time", aggregate(sequence(lit(1), "_copy"), lit(0.0), add_interarrival_time)
    )
    sampled = top_per_group(
        arrivals, group_columns, ["_time", "_content"], size
    ).select(*columns)
    return sampled.withColumns(
        {name: col(name).cast(data_type) for name, data_type in float_types.items()}
    )


def review_sample(
    records: DataFrame, size: int = REVIEW_ROWS, seed: int = 0
) -> DataFrame:
    """Sample each source's records with a missing id, event time or customer, for its owner to review."""
    incomplete = records.filter(
        count_missing_values(records, RECORD_COLUMNS.critical) > 0
    )
    return sample_per_group(incomplete, ["source_id"], size, seed)
